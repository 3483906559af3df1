"""Tables that are replaced or upgraded while they are read, and merges that rewrite only some buckets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.operators.conform import conform_to_schema
from tablewright.plans import loads, switches, tables
from tablewright.plans.copies import schema_deviations
from tablewright.plans.jobs import new_database
from tablewright.specs import REPOSITORIES, table_spec

OWNERS = table_spec("owners", [("owners_id", "BIGINT"), ("login", "VARCHAR(5)"), ("admin", "BIT(1)")])


def test_readers_keep_the_old_rows_and_failures_keep_the_tables(spark):
    db = new_database(spark, "t_switch")
    row = lambda *ids: spark.createDataFrame([(i, f"r/{i}", None) for i in ids], REPOSITORIES.schema)
    tables.rebuild_database(spark, db, [REPOSITORIES], {"repositories": row(1, 2)})
    spark.sql(f"CREATE TABLE {db}.stale (x INT) USING parquet")
    reader = spark.table(f"{db}.repositories")
    reader.count()
    with pytest.raises(Exception):
        switches.rebuild_without_gap(spark, db, [OWNERS, REPOSITORIES], {"repositories": row(3).withColumn("name", F.lit("x" * 300))})
    assert spark.catalog.tableExists(f"{db}.stale") and not spark.catalog.tableExists(f"{db}.owners")
    assert {r.repositories_id for r in spark.table(f"{db}.repositories").collect()} == {1, 2}
    counts = switches.rebuild_without_gap(spark, db, [OWNERS, REPOSITORIES], {"repositories": row(3)})
    assert {tuple(r) for r in counts.collect()} == {("owners", 0), ("repositories", 1)}
    assert {r.repositories_id for r in spark.table(f"{db}.repositories").collect()} == {3}
    assert {r.repositories_id for r in reader.collect()} in ({1, 2}, {3})


def test_upgrade_keeps_rows_and_sets_bad_values_aside(spark):
    db = new_database(spark, "t_upgrade")
    rows = [("yes", " 7 ", "x"), ("1", "1.5", "x"), (None, None, "x"), (None, None, "x")]
    spark.createDataFrame(rows, "admin string, owners_id string, company string").write.saveAsTable(f"{db}.owners")
    found = switches.upgrade_database(spark, db, [OWNERS, REPOSITORIES], f"{db}_bad")
    assert ("repositories", "", "missing_table") in {tuple(r) for r in found.collect()}
    assert sorted(map(tuple, spark.table(f"{db}.owners").collect()), key=repr) == sorted([(7, None, None), (None, None, True), (None, None, None), (None, None, None)], key=repr)
    assert {tuple(r) for r in spark.table(f"{db}_bad.owners_rejected").collect()} == {("admin", "not_bit", "yes"), ("owners_id", "not_bigint", "1.5")}
    assert schema_deviations(spark, db, [OWNERS, REPOSITORIES]).isEmpty()
    assert switches.upgrade_database(spark, db, [OWNERS, REPOSITORIES], f"{db}_bad").isEmpty()
    long = spark.createDataFrame([("123456", "1")], "login string, owners_id string")
    assert tuple(conform_to_schema(long, OWNERS, "keep").first()) == (1, None, None)


def test_a_small_batch_rewrites_only_its_buckets(spark):
    db = new_database(spark, "t_buckets")
    schema = "repositories_id long, name string, url string, fetched_at timestamp, record_id long, http_status int, batch_id long"
    rows = [(i, f"r/{i}", None, dt.datetime(2026, 1, 1), i, 200, 0) for i in range(500)]
    loads.merge_batches(spark, db, REPOSITORIES, "repositories_id", spark.createDataFrame(rows, schema), buckets=16)
    files = lambda: set(spark.table(f"{db}._repositories_merge_state").inputFiles())
    before = files()
    batch = [(3, "r/new", None, dt.datetime(2026, 1, 2), 900, 200, 1), (3, None, None, dt.datetime(2025, 1, 1), 901, 404, 1)]
    after = loads.merge_batches(spark, db, REPOSITORIES, "repositories_id", spark.createDataFrame(batch, schema), buckets=99)
    assert len({f.rsplit("/", 1)[0] for f in before - files()}) == 1 and len(before & files()) >= 15
    assert after.count() == 500 and after.where("name = 'r/new'").count() == 1
