"""Inputs that are rare but valid, and faults that must not pass unseen."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tablewright.functions import rules
from tablewright.functions.json_check import not_an_object
from tablewright.operators.graph import linked_groups, repository_identity_components
from tablewright.operators.sketches import approx_heavy_actors
from tablewright.plans import jobs, tables
from tablewright.sources.feeds import ACTIVITY_LOG, feed_path, read_feed
from tablewright.streaming.jobs import dedupe_activity_stream
from tablewright.workspace import fresh_database_name


def test_ids_ending_in_a_line_break_are_no_integers(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12\r\n",), (" +7 ",)], "id string")
    assert [r[0] for r in df.select(rules.bigint_value(F.col("id"))).collect()] == [12, None, None, 7]


def test_json_objects_with_long_parts_and_trailing_brackets(spark):
    good = ['{"a":1}', '{"a":1,"a":2}', '{"a":%s}' % ("9" * 1500), json.dumps({"k" * 60_000: 1}), '{"a":' * 900 + "1" + "}" * 900]
    bad = ['{"a":1}]', '{"a":1}] junk', '{"a":1}}', "[1]", "{'a':1}", '{"a":NaN}', ""]
    df = spark.createDataFrame([(t,) for t in good + bad], "payload string")
    assert {r.payload for r in not_an_object(df, "payload").collect()} == set(bad)


def test_long_paths_and_separate_groups(spark):
    links = spark.range(1, 60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 90), (90, 95), (7, 7), (None, 3)], "a long, b long"))
    got = {r.node: r.member for r in linked_groups(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 90 for i in (90, 95, 100)}


def test_repositories_that_shared_a_name(spark):
    snaps = spark.createDataFrame([("1", "a/b", 200), ("2", " A/B ", 200), ("3", "c/d", 404), ("x", "a/b", 200), ("4", "  ", 200)], "id string, name string, http_status int")
    activity = spark.createDataFrame([((2, "c/d"),), ((5, "C/D"),), ((6, None),), ((7, "e"),)], "repo struct<id: long, name: string>")
    got = {tuple(r) for r in repository_identity_components(snaps, activity).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (5, 1, 3), (7, 7, 1)}


def test_copies_of_an_event_in_other_partitions_count_once(spark):
    rows = [(i, (i % 50,)) for i in range(1000)]
    df = spark.createDataFrame(rows + [r for r in rows if r[1] == (3,)] * 5, "event_id long, actor struct<id: long>").repartition(7)
    assert {(r.actor_id, round(r.approx_share, 6)) for r in approx_heavy_actors(df).collect()} == {(i, 0.02) for i in range(50)}


def test_a_failing_check_stops_the_script(spark):
    db = fresh_database_name("script")
    tables.create_database(spark, db, None)
    with pytest.raises(tables.ScriptError, match="statement 2"):
        tables.run_table_script(spark, db, ["SELECT 1", "SELECT raise_error('no')", "CREATE TABLE t (a INT) USING parquet"])
    assert not spark.catalog.tableExists(f"{db}.t")


def test_backfilled_files_are_kept_in_full(spark, sf001, tmp_path):
    """The oldest events arrive last, in a file with copies of newer ones."""
    log = read_feed(spark, sf001, ACTIVITY_LOG)
    cut = log.selectExpr("percentile_approx(received_at, 0.5) as t").first().t
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    log.where(F.col("received_at") > cut).coalesce(1).write.parquet(source)
    dedupe_activity_stream(spark, source, out)
    log.coalesce(1).write.mode("append").parquet(source)
    got = [r.event_id for r in dedupe_activity_stream(spark, source, out).select("event_id").collect()]
    assert len(got) == len(set(got)) == log.select("event_id").distinct().count()


def test_drift_is_read_from_the_files(spark, sf001, tmp_path):
    for name in ("account_snapshots", "repo_snapshots", "column_specs"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path)
    before = {tuple(r) for r in jobs.schema_drift_report(spark, str(tmp_path)).collect()}
    changed = str(tmp_path / "changed")
    for name in ("repo_snapshots", "column_specs"):
        spark.read.parquet(feed_path(str(tmp_path), name)).write.parquet(feed_path(changed, name))
    spark.read.parquet(feed_path(str(tmp_path), "account_snapshots")).drop("gists_url").withColumn("company", F.lit("x")).write.parquet(feed_path(changed, "account_snapshots"))
    after = {tuple(r) for r in jobs.schema_drift_report(spark, changed).collect()}
    assert after - before == {("users", "gists_url", "missing"), ("users", "company", "extra")}
