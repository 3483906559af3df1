"""As-of joins, change feeds, MySQL files and repaired copies on hand-made rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators import asof, changes
from tablewright.operators.copies import repeated, row_count_differences
from tablewright.operators.latest import latest_account_state, snapshot_candidates
from tablewright.plans import copies, jobs, tables
from tablewright.sources import mysql_files
from tablewright.sources.feeds import ACCOUNT_RENAMES
from tablewright.specs import REPOSITORIES, USERS, table_spec

T0 = dt.datetime(2026, 1, 1)
SNAPSHOT = "record_id long, batch_id long, fetched_at timestamp, http_status int, login string, id string, type string"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("chunk", [60, 3600, 10**9])
def test_as_of_join_equals_a_direct_search(spark, chunk):
    pick = random.Random(4)
    states = [(pick.choice([1, 1, 1, 2, None]), at(pick.randint(0, 900)), i) for i in range(120)]
    events = [(pick.choice([1, 1, 1, 2, 3, None]), at(pick.randint(0, 900)), i) for i in range(300)]
    got = asof.with_state_as_of(
        spark.createDataFrame(events, "key long, ts timestamp, n long").select("key", "ts", F.struct("n").alias("event")),
        spark.createDataFrame(states, "key long, ts timestamp, tie long").select("*", F.struct("tie").alias("state")),
        chunk,
    )
    want = {n: max(((ts, i) for k, ts, i in states if k is not None and k == key and ts <= when), default=(None, None))[1] for key, when, n in events}
    rows = got.select("event.n", "state.tie").collect()
    assert len(rows) == len(events) and {r.n: r.tie for r in rows} == want


def test_later_snapshots_never_change_an_event(spark):
    event = "event_id long, event_type string, created_at timestamp, actor struct<id: long>, repo struct<id: long>"
    events = spark.createDataFrame([(1, "push", at(10), (7,), (1,)), (1, "push", at(10), (7,), (1,)), (2, "push", at(30), (7,), (None,)), (3, "fork", at(5), (None,), (1,))], event)
    rows = [(1, 1, at(10), 200, "ann", "7", "User"), (2, 2, at(20), 404, None, "7", None)]
    later = [(3, 3, at(31), 200, "eve", "7", "Bot"), (4, 3, at(11), 200, "x" * 300, "7", "Bot")]
    want = {(1, "live", "ann", "User"), (2, "gone", None, None), (3, "unknown", None, None)}
    for snapshots in (rows, rows + later):
        got = asof.activity_with_account_state(events, spark.createDataFrame(snapshots, SNAPSHOT))
        assert got.count() == 3
        assert {(r.event_id, r.account_status, r.login, r.type) for r in got.collect()} == want


def test_changes_by_batch(spark):
    rows = [
        (1, 1, at(0), 200, "ann", "7", "User"),
        (1, 1, at(0), 200, "ann", "7", "User"),  # delivered twice
        (2, 2, at(9), 200, "ann", "7", "User"),  # fetched again with equal values
        (3, 3, at(5), 200, "old", "7", "User"),  # late
        (4, 3, at(20), 200, "Ann", "7", "User"),
        (5, 4, at(30), 404, None, "7", None),
        (6, 5, at(40), 200, "ann", "7", None),
        (7, 5, at(1), 404, None, "8", None),  # never there
        (8, 6, at(0), 200, "bob", "8", "Bot"),  # older than its deletion
        (9, 6, at(2), 200, "bob", "8", "Bot"),
    ]
    candidates = snapshot_candidates(spark.createDataFrame(rows, SNAPSHOT), USERS, ACCOUNT_RENAMES, "users_id")
    feed = changes.batch_changes(candidates, USERS, "users_id")
    assert sorted((r.batch_id, r.users_id, r.operation, r.login, r.type) for r in feed.collect()) == [
        (1, 7, "insert", "ann", "User"), (3, 7, "update", "Ann", "User"), (4, 7, "delete", None, None), (5, 7, "insert", "ann", None), (6, 8, "insert", "bob", "Bot"),
    ]
    assert {(r.users_id, r.operation) for r in changes.changes_since(candidates, USERS, "users_id", 2).collect()} == {(7, "update"), (8, "insert")}


def test_applied_changes_give_the_latest_state(spark, sf001):
    feed = changes.apply_changes(jobs.account_change_feed(spark, sf001), USERS, "users_id")
    latest = latest_account_state(spark.read.parquet(f"{sf001}/account_snapshots.parquet")).select(*USERS.names)
    assert feed.count() > 0 and row_count_differences(latest, feed).isEmpty()


def unescaped(line):
    marks = {"t": "\t", "n": "\n", "r": "\r", "0": "\0", "\\": "\\"}
    out = []
    for field in line.split("\t"):
        if field == "\\N":
            out.append(None)
            continue
        parts, i = [], 0
        while i < len(field):
            parts.append(marks[field[i + 1]] if field[i] == "\\" else field[i])
            i += 2 if field[i] == "\\" else 1
        out.append("".join(parts))
    return tuple(out)


def test_load_files_hold_exactly_the_rows(spark, scratch):
    users = table_spec("users", [("users_id", "BIGINT"), ("login", "VARCHAR(255)"), ("site_admin", "BIT(1)")])
    rows = [(1, "a\tb\nc\rd\0e\\f\\n", True), (2, "", False), (3, None, None), (None, " É 😀   ' ", True), (2, "", False), (4, "\\N", False)]
    repos = [(1, "ann/x", None)]
    frames = {"users": spark.createDataFrame(rows, users.schema), "repositories": spark.createDataFrame(repos, REPOSITORIES.schema)}
    folder = f"{scratch}/bulk-export"
    lines = mysql_files.write_bulk_export(spark, frames, [users, REPOSITORIES], "site`s", folder).collect()
    text = [tuple(None if v is None else str(int(v)) if isinstance(v, (bool, int)) else v for v in r) for r in rows]
    assert sorted(map(repr, (unescaped(r.line) for r in lines if r.table_name == "users"))) == sorted(map(repr, text))
    assert [r.line for r in lines if r.table_name == "repositories"] == ["1\tann/x\t\\N"]
    script = [r.value for r in spark.read.text(f"{folder}/script").collect()]
    assert script[:4] == ["DROP DATABASE IF EXISTS `site``s`;", "CREATE DATABASE `site``s`;", "USE `site``s`;", "CREATE TABLE `users` (`users_id` BIGINT, `login` VARCHAR(255), `site_admin` BIT(1));"]
    loads = [s for s in script if s.startswith("LOAD DATA LOCAL INFILE 'users/part-")]
    assert loads and all(s.endswith("(`users_id`, `login`, @`site_admin`) SET `site_admin` = CAST(@`site_admin` AS UNSIGNED);") for s in loads)


def test_statements_can_be_run_again(spark, scratch):
    spec = table_spec("users", [("login", "VARCHAR(255)"), ("users_id", "BIGINT"), ("site_admin", "BIT(1)")])
    found = spark.createDataFrame([("update", "o'neil \\", 7, True), ("delete", None, 8, None), ("insert", None, 9, False)], "operation string, login string, users_id long, site_admin boolean")
    statements = mysql_files.update_statements(found, spec, "users_id")
    mysql_files.write_update_script(statements, "users_id", f"{scratch}/update-script")
    written = spark.read.text(f"{scratch}/update-script").withColumn("file", F.input_file_name()).collect()
    assert [r.value for r in sorted(written, key=lambda r: r.file)] == [
        "DELETE FROM `users` WHERE `users_id` = 7;", "DELETE FROM `users` WHERE `users_id` = 8;", "DELETE FROM `users` WHERE `users_id` = 9;",
        "INSERT INTO `users` (`login`, `users_id`, `site_admin`) VALUES ('o''neil \\\\', 7, 1);",
        "INSERT INTO `users` (`login`, `users_id`, `site_admin`) VALUES (NULL, 9, 0);",
    ]


def test_a_copy_is_repaired(spark):
    row = lambda i, name: (i, name, None)
    source = spark.createDataFrame([row(1, "a"), row(1, "a"), row(2, "b"), row(3, None), row(None, "c")], REPOSITORIES.schema)
    damaged = spark.createDataFrame([row(1, "a"), row(2, "b"), row(2, "b"), row(2, "B"), row(3, None)], REPOSITORIES.schema)
    db = jobs.new_database(spark, "copy_test")
    tables.create_table_if_absent(spark, db, REPOSITORIES, damaged)
    found = {tuple(r) for r in copies.repair_table(spark, source, db, "repositories").collect()}
    assert found == {(1, "a", None, 2, 1), (2, "b", None, 1, 2), (2, "B", None, 0, 1), (None, "c", None, 1, 0)}
    assert row_count_differences(source, spark.table(f"{db}.repositories")).isEmpty()
    assert copies.repair_table(spark, source, db, "repositories").isEmpty()
    many = spark.createDataFrame([("x", 25_001), ("y", 0), ("z", 1)], "v string, times long")
    assert {tuple(r) for r in repeated(many, "times").groupBy("v").count().collect()} == {("x", 25_001), ("z", 1)}


def test_a_fresh_database_has_no_deviations(spark):
    db = jobs.new_database(spark, "validation_test")
    tables.declare_tables(spark, db, [USERS, REPOSITORIES])
    assert copies.schema_deviations(spark, db, [USERS, REPOSITORIES]).isEmpty()
    assert {tuple(r) for r in copies.schema_deviations(spark, db, [table_spec("USERS", [("LOGIN", "BIGINT")])]).collect() if r.problem != "extra_column"} == {
        ("USERS", "LOGIN", "wrong_type"), ("repositories", "", "extra_table"),
    }
