"""Declared schemas of the raw feeds and how to read them.

Reading with a declared schema (instead of inferring one) keeps batch and
streaming reads identical, lets Spark prune columns at the Parquet scan and
makes a changed upstream file fail loudly instead of silently re-typing.

A feed folder holds one Parquet dataset per feed, named ``<feed>.parquet``;
each can be a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNT_SNAPSHOTS = "account_snapshots"
REPO_SNAPSHOTS = "repo_snapshots"
ACTIVITY_LOG = "activity_log"
FETCH_BATCHES = "fetch_batches"
COLUMN_SPECS = "column_specs"

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()

_ACCOUNT_TEXT = [
    "login", "id", "avatar_url", "gravatar_id", "url", "html_url", "followers_url", "following_url",
    "gists_url", "starred_url", "subscriptions_url", "organizations_url", "repos_url", "events_url",
    "received_events_url", "type", "site_admin",
]

FEED_SCHEMAS: dict[str, T.StructType] = {
    ACCOUNT_SNAPSHOTS: T.StructType(
        [
            T.StructField("record_id", _L),
            T.StructField("batch_id", _L),
            T.StructField("fetched_at", _TS),
            T.StructField("http_status", T.IntegerType()),
        ]
        + [T.StructField(c, _S) for c in _ACCOUNT_TEXT]
    ),
    REPO_SNAPSHOTS: T.StructType(
        [
            T.StructField("record_id", _L),
            T.StructField("batch_id", _L),
            T.StructField("fetched_at", _TS),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("id", _S),
            T.StructField("name", _S),
            T.StructField("url", _S),
        ]
    ),
    ACTIVITY_LOG: T.StructType(
        [
            T.StructField("event_id", _L),
            T.StructField("event_type", _S),
            T.StructField(
                "actor",
                T.StructType(
                    [
                        T.StructField("id", _L),
                        T.StructField("login", _S),
                        T.StructField("display_login", _S),
                        T.StructField("gravatar_id", _S),
                        T.StructField("url", _S),
                        T.StructField("avatar_url", _S),
                    ]
                ),
            ),
            T.StructField("repo", T.StructType([T.StructField("id", _L), T.StructField("name", _S), T.StructField("url", _S)])),
            T.StructField("org_login", _S),
            T.StructField("is_public", T.BooleanType()),
            T.StructField("created_at", _TS),
            T.StructField("received_at", _TS),
            T.StructField("payload", _S),
        ]
    ),
    FETCH_BATCHES: T.StructType(
        [
            T.StructField("batch_id", _L),
            T.StructField("kind", _S),
            T.StructField("endpoint", _S),
            T.StructField("started_at", _TS),
            T.StructField("finished_at", _TS),
            T.StructField("declared_rows", _L),
        ]
    ),
    COLUMN_SPECS: T.StructType(
        [
            T.StructField("table_name", _S),
            T.StructField("ordinal", T.IntegerType()),
            T.StructField("column_name", _S),
            T.StructField("declared_type", _S),
        ]
    ),
}

# Which target table each snapshot feed loads, and how its id column is named there.
FEED_TARGET = {ACCOUNT_SNAPSHOTS: "users", REPO_SNAPSHOTS: "repositories"}
ACCOUNT_RENAMES = {"id": "users_id"}
REPO_RENAMES = {"id": "repositories_id"}


def feed_path(source_dir: str, feed: str) -> str:
    return f"{source_dir.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Batch read of one feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(source_dir, feed))


def delivered_columns(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """A feed with the columns that its files hold, whatever is declared. Only the schema is read."""
    return spark.read.option("mergeSchema", "true").parquet(feed_path(source_dir, feed))


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file on the session's file system."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
    except Exception:
        # Sessions without JVM access (Spark Connect): a folder is assumed.
        return False


def stream_feed(spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one feed with its declared schema; files are taken oldest first.

    ``path`` is a folder that files arrive in, or a single file, which is
    then watched in its folder under its own name.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
