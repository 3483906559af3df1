"""Comparing and repairing copies of tables that have no key.

Without a key, lost and doubled rows can only be told by how often each row
value occurs. Values are counted on both sides at once by one aggregation,
so neither row order nor large groups of equal rows matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 10_000


def row_count_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Row values that the two hold a different number of times, with source_rows and copy_rows.

    Values are equal when all columns are; NULL equals NULL, case and spaces count.
    """
    both = source.withColumns({"source_rows": F.lit(1), "copy_rows": F.lit(0)}).unionByName(
        copy.select(*source.columns).withColumns({"source_rows": F.lit(0), "copy_rows": F.lit(1)})
    )
    counts = both.groupBy(*source.columns).agg(F.sum("source_rows").alias("source_rows"), F.sum("copy_rows").alias("copy_rows"))
    return counts.where("source_rows <> copy_rows")


def repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as many times as its column ``times`` says, dealt out to all tasks."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = rows.where(F.col(times) > 0).withColumn("_part", F.explode(F.sequence(F.lit(1), F.ceil(F.col(times) / ROWS_AT_ONCE))))
    size = F.least(F.lit(ROWS_AT_ONCE), F.col(times) - (F.col("_part") - 1) * ROWS_AT_ONCE)
    return parts.repartition(tasks).withColumn("_row", F.explode(F.sequence(F.lit(1), size.cast("int")))).drop("_part", "_row", times)


def repaired_copy(copy: DataFrame, differences: DataFrame) -> DataFrame:
    """The rows of ``copy`` with every differing value as often as the source holds it."""
    columns = copy.columns
    same = [copy[c].eqNullSafe(differences[c]) for c in columns]
    condition = same[0]
    for s in same[1:]:
        condition = condition & s
    untouched = copy.join(differences, condition, "left_anti")
    return untouched.unionByName(repeated(differences.select(*columns, "source_rows"), "source_rows"))
