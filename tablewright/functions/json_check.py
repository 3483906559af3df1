"""Strict check that a text is exactly one JSON object (RFC 8259).

Spark's own parsers are lenient in different ways: ``from_json`` accepts
single quotes and ``NaN``; ``parse_json`` is strict about tokens but stops
after the first value and refuses duplicate keys, which RFC 8259 permits.
So the check runs in two tiers:

1. JVM side, for every row: parse the text as a variant inside ``[`` ``]``
   and as a value inside ``{`` ``}``. It is valid when both succeed and the
   array holds exactly one object. Text after the object, even a closing
   bracket of either kind, fails one of the two.
2. Python side, only for the rows that tier 1 refused (besides malformed
   texts, those with repeated keys, very long numbers or keys, or deep
   nesting): a vectorised pandas UDF runs ``json.loads`` with NaN and
   Infinity refused and numbers left as text.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def strict_object(text: Column) -> Column:
    """True when the JVM variant parser reads the text as exactly one object."""
    v = F.try_parse_json(_wrapped(text))
    return (
        v.isNotNull()
        & (F.json_array_length(_wrapped(text)) == 1)
        & F.schema_of_variant(F.variant_get(v, "$[0]", "variant")).startswith("OBJECT")
        & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    )


def refuse_constant(name: str):
    raise ValueError(name)


def _is_object(s: str) -> bool:
    try:
        return isinstance(json.loads(s, parse_constant=refuse_constant, parse_int=str, parse_float=str), dict)
    except (ValueError, RecursionError):
        return False


@pandas_udf(T.BooleanType())
def exact_object(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else _is_object(s))


def with_object_flag(df: DataFrame, text_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the text is exactly one JSON object. NULL text gives NULL.

    One scan: the JVM verdict stands for every row it accepts; the Python
    check receives the text only of rows that it refused, and NULL for all others.
    """
    text = F.col(text_col)
    strict = F.coalesce(strict_object(text), F.lit(False))
    tagged = df.withColumn("_strict", strict).withColumn(
        "_doubt", text.isNotNull() & ~F.col("_strict")
    )
    exact = exact_object(F.when(F.col("_doubt"), text))
    return tagged.withColumn(
        flag, F.when(text.isNull(), F.lit(None)).when(F.col("_doubt"), exact).otherwise(F.col("_strict"))
    ).drop("_strict", "_doubt")


def not_an_object(df: DataFrame, text_col: str) -> DataFrame:
    """Rows whose text is NULL or not exactly one JSON object, in one scan.

    The JVM check filters first, so only refused rows reach the Python
    check. The Python step is marked non-deterministic so that the
    optimizer keeps it above that filter instead of merging the filters.
    """
    text = F.col(text_col)
    refused = df.where(text.isNull() | ~F.coalesce(strict_object(text), F.lit(False)))
    checked = refused.withColumn("_exact", F.coalesce(exact_object.asNondeterministic()(text), F.lit(False)))
    return checked.where(text.isNull() | ~F.col("_exact")).drop("_exact")
