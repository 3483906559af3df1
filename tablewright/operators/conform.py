"""Fit DataFrames to a declared spec and report the values that do not fit.

``conform_to_schema`` is a single projection (plus a filter in ``drop`` mode):
it matches columns by name ignoring case, fills missing declared columns
with NULL, drops undeclared columns, applies the value rules of
:mod:`tablewright.functions.rules` and keeps duplicate rows. ``rejected_rows``
lists every rejected value with ``inline`` over a filtered array of
violation structs. Neither operator shuffles, so both scale with the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import rules
from tablewright.specs import TableSpec

ON_INVALID = ("fail", "drop", "keep")


class RejectedValueError(RuntimeError):
    """Raised in fail mode; names the table, column and reason, never the value."""


def source_columns(df: DataFrame, spec: TableSpec, renames: Mapping[str, str] | None = None) -> dict[str, str | None]:
    """Map each declared column to the input column that feeds it, or None.

    Names match ignoring case. ``renames`` maps input names to declared names
    (for example ``{"id": "users_id"}``); an input column already carrying
    the declared name wins over a renamed one.
    """
    by_lower = {c.lower(): c for c in df.columns}
    renamed = {}
    for src, dst in (renames or {}).items():
        if src.lower() in by_lower:
            renamed[dst.lower()] = by_lower[src.lower()]
    out = {}
    for col in spec.columns:
        key = col.name.lower()
        out[col.name] = by_lower.get(key) or renamed.get(key)
    return out


def value_texts(df: DataFrame, spec: TableSpec, renames: Mapping[str, str] | None = None) -> list[tuple]:
    """(column spec, text expression) for every declared column; NULL when absent."""
    src = source_columns(df, spec, renames)
    out = []
    for col in spec.columns:
        name = src[col.name]
        text = rules.as_text(F.col(f"`{name}`")) if name else F.lit(None).cast("string")
        out.append((col, text))
    return out


def rejection_count(df: DataFrame, spec: TableSpec, renames: Mapping[str, str] | None = None) -> Column:
    """Number of rejected values in the row, as an int expression."""
    parts = [F.when(~rules.value_ok(c, t), 1).otherwise(0) for c, t in value_texts(df, spec, renames)]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def has_rejection(df: DataFrame, spec: TableSpec, renames: Mapping[str, str] | None = None) -> Column:
    """True when any value of the row breaks its declared type."""
    conds = [~rules.value_ok(c, t) for c, t in value_texts(df, spec, renames)]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def conformed_columns(df: DataFrame, spec: TableSpec, renames: Mapping[str, str] | None = None) -> list[Column]:
    """The stored values of the declared columns, in declared order."""
    return [
        rules.stored_value(c, t).cast(c.spark_type).alias(c.name) for c, t in value_texts(df, spec, renames)
    ]


def conform_to_schema(
    df: DataFrame,
    spec: TableSpec,
    on_invalid: str = "fail",
    renames: Mapping[str, str] | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Fit ``df`` to ``spec``: declared columns in order, declared types, values as stored.

    ``on_invalid`` decides what happens to a row holding a rejected value:
    ``"drop"`` removes it (exactly the rows ``rejected_rows`` reports),
    ``"fail"`` stops the job with an error naming table, column and reason
    (the value itself is not echoed, as it may hold secrets), and ``"keep"``
    keeps it with the rejected values set to NULL. ``keep`` names input
    columns carried through after the declared ones, e.g. ordering keys.
    Conforming the output again changes nothing.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    keep = list(keep)
    texts = value_texts(df, spec, renames)
    projected = conformed_columns(df, spec, renames) + [F.col(f"`{k}`") for k in keep]
    if on_invalid == "keep":
        fitting = [F.when(rules.value_ok(c, t), stored).alias(c.name) for (c, t), stored in zip(texts, projected)]
        return df.select(*fitting, *projected[len(texts) :])
    if on_invalid == "drop":
        return df.filter(~has_rejection(df, spec, renames)).select(*projected)
    # Fail mode: the first rejected column of the row, in declared order, names the error.
    first_bad = F.coalesce(
        *[
            F.when(~rules.value_ok(c, t), F.lit(f"table {spec.name}, column {c.name}: {rules.reason_of(c)}"))
            for c, t in texts
        ]
    )
    guard = F.when(first_bad.isNotNull(), F.raise_error(F.concat(F.lit("rejected value in "), first_bad)))
    return df.filter(F.coalesce(guard.cast("boolean"), F.lit(True))).select(*projected)


def rejected_rows(
    df: DataFrame,
    spec: TableSpec,
    id_cols: Iterable[str],
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per rejected value: (*id_cols, column_name, reason, raw_value).

    ``raw_value`` is the value as text, unchanged. An input row with several
    bad values gives several rows; a duplicated input row gives its rows again.
    """
    id_cols = list(id_cols)
    violations = F.filter(
        F.array(*[rules.violation(c, t) for c, t in value_texts(df, spec, renames)]),
        lambda v: v.isNotNull(),
    )
    return df.select(*[F.col(f"`{c}`") for c in id_cols], F.inline(violations))


def first_rejection(df: DataFrame, spec: TableSpec, renames: Mapping[str, str] | None = None) -> tuple[str, str] | None:
    """(column, reason) of some rejected value, or None; scans until the first hit.

    Rows are filtered with the plain rule expressions first, so only a row
    that breaks a rule is expanded into its violations.
    """
    bad = df.where(has_rejection(df, spec, renames)).limit(1)
    found = rejected_rows(bad, spec, [], renames).select("column_name", "reason").limit(1).collect()
    return (found[0].column_name, found[0].reason) if found else None


def check_source(df: DataFrame, spec: TableSpec, renames: Mapping[str, str] | None = None) -> None:
    """Raise :class:`RejectedValueError` naming table, column and reason if any value is rejected."""
    hit = first_rejection(df, spec, renames)
    if hit:
        raise RejectedValueError(f"source for table {spec.name} holds a rejected value: column {hit[0]}: {hit[1]}")
