"""Exactly-once sinks for ``foreachBatch``.

Spark replays a micro-batch with the same ``batch_id`` and the same rows
after a restart from the checkpoint, so a sink that *overwrites* a folder
named after the batch id is idempotent: a replay replaces, never doubles.

* :class:`BatchFolderSink` keeps every batch's rows (append semantics).
* :class:`KeyedLogSink` keeps every batch's *updated rows per key* (the
  output of an ``update``-mode aggregation); the table view is the row of
  the latest batch per key. :meth:`KeyedLogSink.compact` folds the log
  into a base snapshot ``compacted/upto=<batch id>``; reads then take the
  newest base plus only the log folders after it (partition pruning), so
  the cost of a read stops growing with the age of the stream. Nothing is
  deleted: older folders stay for the operator's retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

BATCH_COL = "_batch"
DAY_COL = "_day"


class BatchFolderSink:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def _log(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
        try:
            return spark.read.schema(full).option("basePath", self.path).parquet(f"{self.path}/{BATCH_COL}=*")
        except AnalysisException:
            return spark.createDataFrame([], full)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Every row written, each batch once."""
        return self._log(spark, schema).drop(BATCH_COL)


class OnceSink(BatchFolderSink):
    """Keeps the first copy of every event, however late further copies or older events arrive.

    Copies of an event share the time in ``time_col``, so rows are stored by
    its day and a batch is compared only with the days it touches, in earlier
    batches. A replayed batch does not meet its own output.
    """

    def __init__(self, path: str, key: str, time_col: str):
        super().__init__(path)
        self.key, self.time_col = key, time_col

    def write(self, df: DataFrame, batch_id: int) -> None:
        schema = df.schema
        once = df.dropDuplicates([self.key]).withColumn(DAY_COL, F.floor(F.unix_seconds(self.time_col) / 86400))
        days = [r[0] for r in once.select(DAY_COL).distinct().collect()]
        earlier = self._log(df.sparkSession, schema).where(F.col(BATCH_COL) < batch_id)
        if DAY_COL in earlier.columns:
            once = once.join(earlier.where(F.col(DAY_COL).isin(days)).select(self.key), self.key, "left_anti")
        once.select(*schema.names, DAY_COL).write.mode("overwrite").partitionBy(DAY_COL).parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return super().read(spark, schema).select(*schema.names)


class KeyedLogSink(BatchFolderSink):
    def __init__(self, path: str, keys: Sequence[str]):
        super().__init__(path)
        self.keys = list(keys)
        self.base_path = f"{self.path}_compacted"

    def _latest_base(self, spark: SparkSession) -> int | None:
        """The newest complete base snapshot (one whose write committed)."""
        try:
            jvm = spark.sparkContext._jvm
            conf = spark.sparkContext._jsc.hadoopConfiguration()
            root = jvm.org.apache.hadoop.fs.Path(self.base_path)
            fs = root.getFileSystem(conf)
            if not fs.exists(root):
                return None
            ids = []
            for st in fs.listStatus(root):
                name = st.getPath().getName()
                if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    ids.append(int(name.split("=", 1)[1]))
            return max(ids) if ids else None
        except Exception:
            return None

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """One row per key: the row of the latest batch that updated it."""
        values = [c for c in schema.names if c not in self.keys]
        log = self._log(spark, schema)
        upto = self._latest_base(spark)
        if upto is not None:
            base = spark.read.schema(schema).parquet(f"{self.base_path}/upto={upto}").withColumn(BATCH_COL, F.lit(upto).cast("long"))
            log = base.unionByName(log.where(F.col(BATCH_COL) > F.lit(upto)))
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
        return latest.select(*self.keys, *[F.col("_v")[v].alias(v) for v in values])

    def compact(self, spark: SparkSession, schema: T.StructType) -> int | None:
        """Write the current view as a base snapshot; returns the last batch id it covers."""
        top = self._log(spark, schema).agg(F.max(BATCH_COL)).first()[0]
        if top is None or top == self._latest_base(spark):
            return top
        self.read(spark, schema).write.mode("overwrite").parquet(f"{self.base_path}/upto={top}")
        return top
