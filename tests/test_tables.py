"""Catalog table lifecycle: create-if-absent, rebuild, guarded rebuild, scripts, ledgers."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tablewright.plans import loads, tables
from tablewright.plans.jobs import new_database
from tablewright.sources.feeds import ACCOUNT_RENAMES, read_feed
from tablewright.specs import REPOSITORIES, USERS


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_rebuild_without_sources_leaves_two_empty_declared_tables(spark):
    db = new_database(spark, "t_parity")
    spark.sql(f"CREATE TABLE {tables.qualified(db, 'stale')} (x INT) USING parquet")
    spark.sql(f"INSERT INTO {tables.qualified(db, 'stale')} VALUES (1)")
    out = counts(tables.rebuild_database(spark, db, [USERS, REPOSITORIES]))
    assert out == {"users": 0, "repositories": 0}
    assert spark.table(tables.qualified(db, "users")).columns == USERS.names
    assert counts(tables.rebuild_database(spark, db, [USERS, REPOSITORIES])) == out


def test_create_if_absent_keeps_existing_rows_and_schema(spark):
    db = new_database(spark, "t_absent")
    first = spark.createDataFrame([("a", "1")], "login string, id string")
    tables.create_table_if_absent(spark, db, USERS, first, {"id": "users_id"})
    other = spark.createDataFrame([("b", 2, "x")], "login string, users_id long, extra string")
    out = tables.create_table_if_absent(spark, db, USERS, other)
    assert [(r.login, r.users_id) for r in out.collect()] == [("a", 1)]


def test_failed_first_load_removes_the_table(spark):
    db = new_database(spark, "t_failed")
    bad = spark.createDataFrame([("x" * 300, "1")], "login string, id string")
    with pytest.raises(Exception):
        tables.create_table_if_absent(spark, db, USERS, bad, {"id": "users_id"})
    assert not tables.table_exists(spark, db, "users")
    good = spark.createDataFrame([("x", "1")], "login string, id string")
    assert tables.create_table_if_absent(spark, db, USERS, good, {"id": "users_id"}).count() == 1


def test_guarded_rebuild_refuses_bad_source_and_keeps_database(spark, sf01):
    db = new_database(spark, "t_guard")
    accounts = read_feed(spark, sf01, "account_snapshots")
    repos = read_feed(spark, sf01, "repo_snapshots")
    before = counts(loads.full_refresh_load(spark, db, accounts, repos, f"{db}_q"))
    raw = accounts.where(F.col("http_status") == 200)
    with pytest.raises(tables.SourceError, match="table users.*(too_long|not_bigint|not_bit)"):
        tables.rebuild_database(spark, db, [USERS, REPOSITORIES], {"users": raw}, {"users": ACCOUNT_RENAMES})
    assert counts(tables.table_row_counts(spark, db)) == before
    assert spark.table(tables.qualified(f"{db}_q", "users_rejected")).count() > 0


def test_rebuild_refuses_a_source_reading_from_the_database(spark):
    db = new_database(spark, "t_self")
    tables.rebuild_database(spark, db, [USERS], {"users": spark.createDataFrame([("a", 1)], "login string, users_id long")})
    own = spark.table(tables.qualified(db, "users"))
    with pytest.raises(tables.SourceError, match="reads from database"):
        tables.rebuild_database(spark, db, [USERS], {"users": own})
    assert spark.table(tables.qualified(db, "users")).count() == 1


def test_script_stops_at_first_error_names_position_and_restores_database(spark):
    db = new_database(spark, "t_script")
    before = spark.catalog.currentDatabase()
    with pytest.raises(tables.ScriptError, match="statement 3") as e:
        tables.run_table_script(
            spark, db, ["CREATE TABLE a (x INT) USING parquet", "", "SELECT * FROM no_such_table", "DROP TABLE a"]
        )
    assert e.value.__cause__ is not None
    assert spark.catalog.currentDatabase() == before
    assert tables.table_exists(spark, db, "a")


def test_incremental_load_resumes_without_doubling(spark, sf01):
    accounts = read_feed(spark, sf01, "account_snapshots")
    stopped = new_database(spark, "t_incr_a")
    loads.incremental_batch_load(spark, stopped, accounts, max_batches=2)
    loads.incremental_batch_load(spark, stopped, accounts, max_batches=1)
    resumed = loads.incremental_batch_load(spark, stopped, accounts)
    whole = loads.incremental_batch_load(spark, new_database(spark, "t_incr_b"), accounts)
    assert sorted(resumed.collect()) == sorted(whole.collect())
    a = spark.table(tables.qualified(stopped, "users"))
    expected = loads.accepted_live_rows(accounts, USERS, ACCOUNT_RENAMES)
    assert a.count() == expected.count()
    assert a.exceptAll(expected).count() == 0
    assert loads.incremental_batch_load(spark, stopped, accounts).count() == whole.count()
    stepped = loads.incremental_batch_load(spark, new_database(spark, "t_incr_c"), accounts, batches_per_step=4)
    assert sorted(stepped.collect()) == sorted(whole.collect())


def test_merging_batches_one_by_one_equals_one_merge_and_remerge_changes_nothing(spark, sf01):
    from tablewright.operators.latest import snapshot_candidates

    cands = snapshot_candidates(read_feed(spark, sf01, "account_snapshots"), USERS, ACCOUNT_RENAMES, "users_id")
    ids = [r.batch_id for r in cands.select("batch_id").distinct().orderBy("batch_id").collect()][:5]
    a = loads.merge_batches(spark, new_database(spark, "t_m1"), USERS, "users_id", cands, ids, one_merge=False)
    db = new_database(spark, "t_m2")
    b = loads.merge_batches(spark, db, USERS, "users_id", cands, ids)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again = loads.merge_batches(spark, db, USERS, "users_id", cands, ids[2:3])
    assert again.exceptAll(a).count() == 0 and a.exceptAll(again).count() == 0


def test_script_returns_last_result_and_restores_database_on_success(spark):
    db = new_database(spark, "t_script_ok")
    before = spark.catalog.currentDatabase()
    out = tables.run_table_script(
        spark, db, ["CREATE TABLE a (x INT) USING parquet", "INSERT INTO a VALUES (1), (1)", "  ", None, "SELECT * FROM a"]
    )
    assert spark.catalog.currentDatabase() == before
    assert [r.x for r in out.collect()] == [1, 1]
    with pytest.raises(tables.ScriptError, match="no statement"):
        tables.run_table_script(spark, db, ["", "   "])
