"""What fetch batches change in a latest-state table, and how to follow those changes.

The state after a batch is decided by the greatest ``(fetched_at,
record_id)`` of all batches so far. Each batch is first reduced to one row
per key, so a key fetched a million times is as many rows as it has batches;
one running maximum over these gives every state before and after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.latest import GONE
from tablewright.specs import TableSpec

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def _record(spec: TableSpec) -> Column:
    """A candidate as a struct that sorts by age: its order, whether it is there, and its row."""
    live = F.col("http_status") != GONE
    row = F.struct(*[F.col(c) for c in spec.names])
    return F.struct("fetched_at", "record_id", F.when(live, row).alias("row"))


def _operation(before: Column, after: Column) -> Column:
    """The change from one row to another, where NULL is no row; NULL without a change."""
    return (
        F.when(before.isNull() & after.isNotNull(), INSERT)
        .when(before.isNotNull() & after.isNull(), DELETE)
        .when(before.isNotNull() & ~before.eqNullSafe(after), UPDATE)
    )


def _changed(df: DataFrame, spec: TableSpec, key: str, keep: list[str]) -> DataFrame:
    """The rows of (key, before, after) that differ: ``keep``, operation and the declared columns afterwards."""
    columns = [F.col(key) if c == key else F.col("after")[c].alias(c) for c in spec.names]
    return df.withColumn("operation", _operation(F.col("before"), F.col("after"))).where(F.col("operation").isNotNull()).select(*keep, "operation", *columns)


def batch_changes(candidates: DataFrame, spec: TableSpec, key: str) -> DataFrame:
    """Every insert, update and deletion that each batch causes: batch_id, operation and the row afterwards.

    Batches count in ascending batch_id. A batch that brings only older
    fetches or equal values changes nothing. Deletions hold only the key.
    """
    per_batch = candidates.groupBy(key, "batch_id").agg(F.max(_record(spec)).alias("newest"))
    order = Window.partitionBy(key).orderBy("batch_id")
    states = per_batch.select(
        key,
        "batch_id",
        F.max("newest").over(order.rowsBetween(Window.unboundedPreceding, -1))["row"].alias("before"),
        F.max("newest").over(order.rowsBetween(Window.unboundedPreceding, 0))["row"].alias("after"),
    )
    return _changed(states, spec, key, ["batch_id"])


def changes_since(candidates: DataFrame, spec: TableSpec, key: str, batch_id: int) -> DataFrame:
    """The net changes of all batches after ``batch_id``: operation and the row afterwards."""
    record = _record(spec)
    states = candidates.groupBy(key).agg(
        F.max(F.when(F.col("batch_id") <= batch_id, record))["row"].alias("before"), F.max(record)["row"].alias("after")
    )
    return _changed(states, spec, key, [])


def apply_changes(changes: DataFrame, spec: TableSpec, key: str) -> DataFrame:
    """The table that results when all changes are applied to an empty one in batch order."""
    last = F.max_by(F.struct("operation", *spec.names), "batch_id").alias("last")
    return changes.groupBy(F.col(key).alias("changed")).agg(last).where(F.col("last.operation") != DELETE).select("last.*").select(*spec.names)
