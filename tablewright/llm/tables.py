"""Reading input tables and cutting lineage with tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.workspace import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of `folder`, read by Spark so that any store it knows will do."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def row_key(id_col: str, text_col: str) -> Column:
    """A SHA-256 digest of a row's id and text, equal only for rows that are equal in both."""
    name = F.col(id_col).cast("string")
    return F.unhex(F.sha2(F.concat_ws("|", F.coalesce(F.length(name), F.lit(-1)), name, text_col), 256))


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` written as Parquet to a new folder in the shared work root and read back.

    Work that several later steps need is done once, and a lost executor costs only a re-read.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
