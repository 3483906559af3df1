"""Typed columns from the JSON payloads of the activity feed."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tablewright.functions.json_check import refuse_constant, strict_object
from tablewright.operators.activity import dedupe_events

#: Payload members by the kind of value that their column takes.
MEMBERS = {
    "action": "string", "number": "long", "ref": "string", "ref_type": "string", "size": "long", "head": "string", "message": "string",
    "body": "string", "tag": "string", "forkee_id": "long", "old_name": "string", "new_name": "string",
}
VARIANT_KINDS = {"string": "STRING", "long": "BIGINT"}


def _long_or_none(digits: str) -> int | None:
    value = int(digits) if len(digits) <= 20 else None
    return value if value is not None and -(1 << 63) <= value < 1 << 63 else None


def _plain_members(text: str) -> str | None:
    try:
        value = json.loads(text, parse_constant=refuse_constant, parse_int=_long_or_none, parse_float=lambda _: None)
    except (ValueError, RecursionError):
        return None
    return json.dumps({k: value[k] for k in MEMBERS if type(value.get(k)) in (str, int)}) if isinstance(value, dict) else None


@pandas_udf(T.StringType())
def plain_members(texts: pd.Series) -> pd.Series:
    """The members with a column of their own as a plain JSON object; NULL if the text isn't exactly one object."""
    return texts.map(lambda s: None if s is None else _plain_members(s))


def payload_columns(activity: DataFrame) -> DataFrame:
    """Each event once, with `payload_ok` and a typed column for each of MEMBERS.

    `payload_ok` tells whether the payload is exactly one JSON object. A member of another kind than its
    column, an absent one and all members of other payloads are NULL. Whole numbers count if they are
    written without fraction or exponent and fit 64 bits. Of a repeated name the last value counts.

    The JVM reads nearly all payloads. Those that it refuses though they may be right, such as ones with
    repeated names, go through Python, which returns only the members needed.
    """
    text = F.col("payload")
    events = dedupe_events(activity).select(
        "event_id", "event_type", "created_at", F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"), "payload",
        F.coalesce(strict_object(text), F.lit(False)).alias("strict"),
    )
    checked = events.withColumn("plain", plain_members(F.when(~F.col("strict"), text)))
    read = checked.withColumn("members", F.try_parse_json(F.when(F.col("strict"), text).otherwise(F.col("plain"))))

    def member(name: str, kind: str) -> Column:
        found = F.schema_of_variant(F.variant_get("members", f"$.{name}", "variant")) == VARIANT_KINDS[kind]
        return F.when(found, F.variant_get("members", f"$.{name}", kind)).alias(name)

    return read.select(
        "event_id", "event_type", "created_at", "actor_id", "repo_id", (F.col("strict") | F.col("plain").isNotNull()).alias("payload_ok"),
        *(member(name, kind) for name, kind in MEMBERS.items()),
    )
