"""Streaming jobs stopped and restarted from their checkpoint equal the batch results."""

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq

from tablewright.operators.activity import dedupe_events
from tablewright.operators.latest import latest_account_state
from tablewright.operators.activity import repositories_from_activity
from tablewright.plans.loads import accepted_live_rows
from tablewright.sources.feeds import ACCOUNT_RENAMES, read_feed
from tablewright.specs import USERS
from tablewright.streaming import jobs as sj

from compare import rows_of_spark


def split_feed(src_file: str, parts: int) -> list[str]:
    """Cut one feed file into ``parts`` files in file order, in a fresh folder."""
    table = pq.read_table(src_file)
    folder = tempfile.mkdtemp(prefix="feed-parts-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def landing_with(paths, landing):
    for p in paths:
        shutil.copy(p, landing)
        time.sleep(0.05)


def run_in_two_steps(spark, feed_file, job, **kw):
    parts = split_feed(feed_file, 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    landing_with(parts[:2], landing)
    job(spark, landing, out, max_files_per_trigger=1, **kw)
    landing_with(parts[2:], landing)
    return job(spark, landing, out, max_files_per_trigger=1, **kw)


def same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_upsert_stream_restarts_to_latest_state(spark, sf01):
    feed = os.path.join(sf01, "account_snapshots.parquet")
    got = run_in_two_steps(spark, feed, sj.upsert_latest_accounts_stream)
    same(got, latest_account_state(read_feed(spark, sf01, "account_snapshots")).select(*USERS.names))


def test_conform_stream_restarts_without_loss_or_doubling(spark, sf01):
    feed = os.path.join(sf01, "account_snapshots.parquet")
    users, quarantine = run_in_two_steps(spark, feed, sj.conform_accounts_stream)
    same(users, accepted_live_rows(read_feed(spark, sf01, "account_snapshots"), USERS, ACCOUNT_RENAMES))
    assert quarantine.count() > 0


def test_conform_stream_checks_each_value_once_for_users(spark, monkeypatch):
    # Made-up accounts: one comes twice, one has only NULLs, two hold values that do not fit, one is gone.
    rows = [(1, 200, "ann", "7"), (1, 200, "ann", "7"), (2, 200, None, None), (3, 200, "x" * 300, "8"), (4, 200, "bob", "none"), (5, 404, "eve", "9")]
    feed = spark.createDataFrame(rows, "record_id long, http_status int, login string, id string")
    landing = tempfile.mkdtemp(prefix="landing-")
    feed.write.mode("append").parquet(landing)
    plans, write = [], sj.BatchFolderSink.write

    def noted(sink, df, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(sink, df, batch_id)

    monkeypatch.setattr(sj.BatchFolderSink, "write", noted)
    users, quarantine = sj.conform_accounts_stream(spark, landing, tempfile.mkdtemp(prefix="stream-out-"))
    assert sorted(map(tuple, users.select("login", "users_id").collect()), key=str) == [("ann", 7), ("ann", 7), (None, None)]
    assert sorted(map(tuple, quarantine.select("record_id", "column_name", "reason").collect())) == [(3, "login", "too_long"), (4, "users_id", "not_bigint")]
    # Rows that passed the filter are not checked again for a value to stop at.
    assert len(plans) == 2 and "raise_error" not in plans[0]


def test_rejection_count_stream_restarts(spark, sf01):
    from tablewright.operators.conform import rejected_rows

    feed = os.path.join(sf01, "account_snapshots.parquet")
    got = run_in_two_steps(spark, feed, sj.rejection_counts_stream)
    raw = read_feed(spark, sf01, "account_snapshots")
    want = rejected_rows(raw, USERS, [], ACCOUNT_RENAMES).groupBy("column_name", "reason").count()
    same(got, want)


def test_activity_streams_restart(spark, sf01):
    from pyspark.sql import functions as F

    feed = os.path.join(sf01, "activity_log.parquet")
    batch = read_feed(spark, sf01, "activity_log")
    same(run_in_two_steps(spark, feed, sj.dedupe_activity_stream), dedupe_events(batch))
    same(run_in_two_steps(spark, feed, sj.repositories_from_activity_stream), repositories_from_activity(batch))
    hourly = (
        batch.groupBy(F.window("created_at", "1 hour").start.alias("window_start"), "event_type")
        .agg(F.countDistinct("event_id").alias("events"))
    )
    same(run_in_two_steps(spark, feed, sj.hourly_event_counts_stream), hourly)


def test_compacted_keyed_log_reads_the_same(spark, sf01):
    from tablewright.streaming.jobs import _STATE_SCHEMA
    from tablewright.streaming.sinks import KeyedLogSink

    feed = os.path.join(sf01, "account_snapshots.parquet")
    parts = split_feed(feed, 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    landing_with(parts[:2], landing)
    sj.upsert_latest_accounts_stream(spark, landing, out, max_files_per_trigger=1)
    sink = KeyedLogSink(f"{out}/users_state", ["users_id"])
    assert sink.compact(spark, _STATE_SCHEMA) is not None
    landing_with(parts[2:], landing)
    got = sj.upsert_latest_accounts_stream(spark, landing, out, max_files_per_trigger=1)
    same(got, latest_account_state(read_feed(spark, sf01, "account_snapshots")).select(*USERS.names))
