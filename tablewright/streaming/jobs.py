"""Structured Streaming jobs over the feeds.

Every job reads its feed as a file stream with the declared schema, keeps
its progress in a checkpoint under ``out_dir`` and writes through an
idempotent ``foreachBatch`` sink (:mod:`tablewright.streaming.sinks`), so
a job stopped at any point and started again with the same ``out_dir``
ends with the same table as one uninterrupted run.

Calling a job again with the same ``out_dir`` resumes it; new files in the
source folder are picked up. The default trigger processes everything
available and stops (``availableNow``); pass ``max_files_per_trigger`` to
split the backlog into several micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import rules
from tablewright.operators.conform import conform_to_schema, rejected_rows
from tablewright.operators.latest import GONE, snapshot_candidates
from tablewright.sources.feeds import (
    ACCOUNT_RENAMES,
    ACCOUNT_SNAPSHOTS,
    ACTIVITY_LOG,
    FEED_SCHEMAS,
    feed_path,
    stream_feed,
)
from tablewright.specs import USERS
from tablewright.streaming.sinks import BatchFolderSink, KeyedLogSink, OnceSink
from tablewright.workspace import run_dir

# Events reach the feed up to three days after they happen; the allowed
# lateness keeps a day of margin on top.
DEFAULT_LATENESS = "4 days"


def _run(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str,
    handle: Callable[[DataFrame, int], None],
) -> None:
    q = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming job stopped: {err}")


# ------------------------------------------------------------ activity feed

HOURLY_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("event_type", T.StringType()), T.StructField("events", T.LongType())]
)


def hourly_event_counts_stream(
    spark: SparkSession, source: str, out_dir: str, lateness: str = DEFAULT_LATENESS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Events per UTC hour of created_at and event_type, copies ignored, late events counted.

    The watermark on ``created_at`` bounds both states: event ids are
    remembered for ``lateness`` and hourly counts are final once the
    watermark passes their window. Updated counts are written per batch and
    the latest count per window wins.
    """
    events = (
        stream_feed(spark, source, ACTIVITY_LOG, max_files_per_trigger)
        .select("event_id", "event_type", "created_at")
        .withWatermark("created_at", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    counts = events.groupBy(F.window("created_at", "1 hour"), "event_type").agg(F.count("*").alias("events"))
    sink = KeyedLogSink(f"{out_dir}/hourly_counts", ["window_start", "event_type"])
    _run(
        counts,
        f"{out_dir}/checkpoint",
        "update",
        lambda df, bid: sink.write(df.select(F.col("window.start").alias("window_start"), "event_type", "events"), bid),
    )
    return sink.read(spark, HOURLY_SCHEMA)


def dedupe_activity_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Write each event once, dropping redelivered copies.

    Copies of an event carry the same ``received_at``. A batch is compared
    with what earlier ones wrote for its days, so files that arrive long
    after newer ones are kept in full and no event ids are held in memory.
    """
    events = stream_feed(spark, source, ACTIVITY_LOG, max_files_per_trigger)
    sink = OnceSink(f"{out_dir}/events", "event_id", "received_at")
    _run(events, f"{out_dir}/checkpoint", "append", sink.write)
    return sink.read(spark, FEED_SCHEMAS[ACTIVITY_LOG])


REPO_LOG_SCHEMA = T.StructType(
    [
        T.StructField("repositories_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
    ]
)


def repositories_from_activity_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """repositories rows kept current from the feed: name and url as at each repository's latest event.

    The state holds one winner per repository (``max_by`` on created_at,
    event_id), so a late, earlier-dated event never overwrites a newer name.
    Rows whose winning name or url is over 255 characters are left out.
    """
    latest = (
        stream_feed(spark, source, ACTIVITY_LOG, max_files_per_trigger)
        .where(F.col("repo.id").isNotNull())
        .groupBy(F.col("repo.id").alias("repositories_id"))
        .agg(F.max_by(F.struct("repo", "created_at", "event_id"), F.struct("created_at", "event_id")).alias("w"))
        .select(
            "repositories_id",
            F.col("w.repo.name").alias("name"),
            F.col("w.repo.url").alias("url"),
            F.col("w.created_at").alias("created_at"),
            F.col("w.event_id").alias("event_id"),
        )
    )
    sink = KeyedLogSink(f"{out_dir}/repositories", ["repositories_id"])
    _run(latest, f"{out_dir}/checkpoint", "update", sink.write)
    rows = sink.read(spark, REPO_LOG_SCHEMA)
    fits = rules.varchar_ok(F.col("name"), 255) & rules.varchar_ok(F.col("url"), 255)
    return rows.where(fits).select("repositories_id", "name", "url")


# ------------------------------------------------------------ account feed

REJECTION_COUNT_SCHEMA = T.StructType(
    [T.StructField("column_name", T.StringType()), T.StructField("reason", T.StringType()), T.StructField("violations", T.LongType())]
)


def rejection_counts_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of rejected values per column and reason; every copy of a row counts."""
    accounts = stream_feed(spark, source, ACCOUNT_SNAPSHOTS, max_files_per_trigger)
    counts = (
        rejected_rows(accounts, USERS, [], ACCOUNT_RENAMES)
        .groupBy("column_name", "reason")
        .agg(F.count("*").alias("violations"))
    )
    sink = KeyedLogSink(f"{out_dir}/rejection_counts", ["column_name", "reason"])
    _run(counts, f"{out_dir}/checkpoint", "update", sink.write)
    return sink.read(spark, REJECTION_COUNT_SCHEMA)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_value", T.StringType()),
    ]
)


def conform_accounts_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append accepted live rows to users and their rejected values to a quarantine, per micro-batch.

    Returns (users, quarantine) as read back.
    """
    accounts = stream_feed(spark, source, ACCOUNT_SNAPSHOTS, max_files_per_trigger).where(F.col("http_status") == 200)
    users = BatchFolderSink(f"{out_dir}/users")
    quarantine = BatchFolderSink(f"{out_dir}/users_rejected")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            users.write(conform_to_schema(batch, USERS, "drop", ACCOUNT_RENAMES), batch_id)
            quarantine.write(rejected_rows(batch, USERS, ["record_id"], ACCOUNT_RENAMES), batch_id)
        finally:
            batch.unpersist()

    _run(accounts, f"{out_dir}/checkpoint", "append", handle)
    return users.read(spark, USERS.schema), quarantine.read(spark, QUARANTINE_SCHEMA)


_STATE_SCHEMA = T.StructType(
    list(USERS.schema.fields)
    + [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
    ]
)


def upsert_latest_accounts_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The latest-state users table, merged by users_id every micro-batch.

    The streaming state keeps one winner per account (greatest fetched_at,
    record_id), 404 winners included as tombstones, so arrival order does
    not matter and a late old row never revives a deleted account.
    """
    cands = snapshot_candidates(stream_feed(spark, source, ACCOUNT_SNAPSHOTS, max_files_per_trigger), USERS, ACCOUNT_RENAMES, "users_id")
    values = [c for c in _STATE_SCHEMA.names if c != "users_id"]
    merged = (
        cands.groupBy("users_id")
        .agg(F.max_by(F.struct(*values), F.struct("fetched_at", "record_id")).alias("w"))
        .select("users_id", *[F.col("w")[v].alias(v) for v in values])
    )
    sink = KeyedLogSink(f"{out_dir}/users_state", ["users_id"])
    _run(merged, f"{out_dir}/checkpoint", "update", sink.write)
    state = sink.read(spark, _STATE_SCHEMA)
    return state.where(F.col("http_status") != GONE).select(*USERS.names)


# ------------------------------------------------------------ jobs over a feed folder


def stream_hourly_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly event counts per type from the activity feed read as a stream."""
    return hourly_event_counts_stream(spark, feed_path(source_dir, ACTIVITY_LOG), run_dir(spark, "stream_hourly_counts"))


def stream_dedupe_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each activity event written once from the feed read as a stream."""
    return dedupe_activity_stream(spark, feed_path(source_dir, ACTIVITY_LOG), run_dir(spark, "stream_dedupe"))


def stream_repositories_from_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """repositories rows kept current from the activity feed read as a stream."""
    return repositories_from_activity_stream(spark, feed_path(source_dir, ACTIVITY_LOG), run_dir(spark, "stream_repositories"))


def stream_rejection_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running rejected-value counts per column and reason from the account feed stream."""
    return rejection_counts_stream(spark, feed_path(source_dir, ACCOUNT_SNAPSHOTS), run_dir(spark, "stream_rejections"))


def stream_conform_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted live account rows appended to users from the feed stream; bad values quarantined."""
    users, _ = conform_accounts_stream(spark, feed_path(source_dir, ACCOUNT_SNAPSHOTS), run_dir(spark, "stream_conform"))
    return users


def stream_upsert_latest_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest-state users table merged by users_id from the account feed stream."""
    return upsert_latest_accounts_stream(spark, feed_path(source_dir, ACCOUNT_SNAPSHOTS), run_dir(spark, "stream_upsert"))
