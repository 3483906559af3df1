"""Plan shapes that keep hot keys from landing whole in one task."""

import re

from pyspark.sql import functions as F

from tablewright.operators import history
from tablewright.operators.latest import latest_by_key


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def skewed(spark):
    # One key holds a third of the rows; made-up rows for the test.
    return spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("ts"),
        (F.col("id") % 11).cast("string").alias("v"),
    )


def test_latest_by_key_combines_before_the_shuffle(spark):
    df = latest_by_key(skewed(spark), ["k"], ["ts"], ["v"])
    text = df._jdf.queryExecution().executedPlan().toString()
    partial = re.search(r"(Sort|Hash|ObjectHash)Aggregate\(keys?=\[k#\d+L?\], functions=\[partial_max_by", text)
    assert partial, text
    assert df.where(F.col("k") == 7).first().v == str(29_997 % 11)


def test_history_collapses_copies_then_orders_by_key_and_time_chunk(spark):
    rows = skewed(spark).select(
        F.col("k").alias("key"),
        F.timestamp_seconds(F.col("ts") * 60).alias("ts"),
        F.col("ts").alias("rid"),
        F.col("v").alias("vkey"),
        F.col("v").alias("vout"),
    )
    text = plan_of(history.value_runs(rows, 3600))
    # Raw rows are ordered per (key, chunk); only the few chunk runs are shuffled by key alone.
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert any("chunk" in e and "key" in e for e in exchanges), exchanges
    assert re.search(r"Aggregate\(keys?=\[key#\d+L?, ts#\d+, rid#\d+L?\], functions=\[partial_first", text), text
