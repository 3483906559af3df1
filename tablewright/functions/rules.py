"""Value rules of the declared types, as JVM-side column expressions.

Every rule looks at the value cast to a string; NULL always passes.

=============  ===========================================================  ============
Type           Accepted when                                                Reason
=============  ===========================================================  ============
VARCHAR(n)     at most n code points once trailing spaces (U+0020) go        too_long
BIGINT         trimmed of spaces: optional sign, decimal digits, in 64 bits  not_bigint
BIT(1)         trimmed of spaces and lower-cased: 0, 1, false or true        not_bit
=============  ===========================================================  ============

Accepted values are stored as: VARCHAR the first n code points (so shorter
values keep their spaces), BIGINT the long, BIT(1) true for 1 and true.

The expressions are plain built-ins, so they stay inside whole-stage codegen
and need no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.specs import BIGINT, BIT, VARCHAR, ColumnSpec

TOO_LONG = "too_long"
NOT_BIGINT = "not_bigint"
NOT_BIT = "not_bit"

# Digits only, up to the very end: no line break, exponent, hex, underscores or fractions.
_BIGINT_PATTERN = r"\A[+-]?[0-9]+\z"
# The four accepted spellings of a one-bit flag, after trim and lower-case.
_BIT_TRUE = ["1", "true"]
_BIT_VALUES = ["0", "1", "false", "true"]


def as_text(c: Column) -> Column:
    return c.cast("string")


def varchar_ok(text: Column, n: int) -> Column:
    return text.isNull() | (F.char_length(F.rtrim(text)) <= F.lit(n))


def varchar_store(text: Column, n: int) -> Column:
    return F.substring(text, 1, n)


def bigint_value(text: Column) -> Column:
    """The accepted 64-bit value, NULL when the text breaks the BIGINT rule."""
    t = F.trim(text)
    return F.when(t.rlike(_BIGINT_PATTERN), t.try_cast("bigint"))


def bigint_ok(text: Column) -> Column:
    return text.isNull() | bigint_value(text).isNotNull()


def bit_ok(text: Column) -> Column:
    return text.isNull() | F.lower(F.trim(text)).isin(*_BIT_VALUES)


def bit_value(text: Column) -> Column:
    t = F.lower(F.trim(text))
    return F.when(t.isin(*_BIT_VALUES), t.isin(*_BIT_TRUE))


def value_ok(spec: ColumnSpec, text: Column) -> Column:
    if spec.kind == VARCHAR:
        return varchar_ok(text, spec.length)
    if spec.kind == BIGINT:
        return bigint_ok(text)
    return bit_ok(text)


def stored_value(spec: ColumnSpec, text: Column) -> Column:
    if spec.kind == VARCHAR:
        return varchar_store(text, spec.length)
    if spec.kind == BIGINT:
        return bigint_value(text)
    return bit_value(text)


def reason_of(spec: ColumnSpec) -> str:
    return {VARCHAR: TOO_LONG, BIGINT: NOT_BIGINT, BIT: NOT_BIT}[spec.kind]


def violation(spec: ColumnSpec, text: Column) -> Column:
    """A (column_name, reason, raw_value) struct when the value is rejected, else NULL."""
    return F.when(
        ~value_ok(spec, text),
        F.struct(
            F.lit(spec.name).alias("column_name"),
            F.lit(reason_of(spec)).alias("reason"),
            text.alias("raw_value"),
        ),
    )
