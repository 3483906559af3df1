"""Boundary values of the declared types, conform modes and the accept/reject law."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators.conform import conform_to_schema, rejected_rows
from tablewright.specs import SpecError, USERS, table_spec

SPEC = table_spec("t", [("k", "BIGINT"), ("s", "VARCHAR(255)"), ("b", "BIT(1)")])

VARCHAR_OK = [None, "", "a" * 255, "\U0001F600" * 255, "a" * 255 + "   ", "short  "]
VARCHAR_BAD = ["a" * 256, "a" * 255 + "\t"]
BIGINT_OK = [(None, None), ("0", 0), ("+7", 7), ("  42  ", 42), ("9223372036854775807", 9223372036854775807), ("-9223372036854775808", -9223372036854775808)]
BIGINT_BAD = ["", "abc", "1.5", "1e3", "0x10", "1_000", "9223372036854775808"]
BIT_OK = [(None, None), ("0", False), ("1", True), ("true", True), ("FALSE", False)]
BIT_BAD = ["", "2", "yes", "t"]


def frame(spark, rows):
    return spark.createDataFrame(rows, "rid long, k string, s string, b string")


def test_varchar_boundaries(spark):
    rows = [(i, None, v, None) for i, v in enumerate(VARCHAR_OK + VARCHAR_BAD)]
    out = {r.rid: r for r in conform_to_schema(frame(spark, rows), SPEC, "keep", keep=["rid"]).collect()}
    bad = {r.rid for r in rejected_rows(frame(spark, rows), SPEC, ["rid"]).collect()}
    assert bad == set(range(len(VARCHAR_OK), len(rows)))
    assert out[4].s == "a" * 255
    assert out[5].s == "short  "
    assert out[3].s == "\U0001F600" * 255


def test_bigint_boundaries(spark):
    rows = [(i, v, None, None) for i, (v, _) in enumerate(BIGINT_OK)] + [
        (100 + i, v, None, None) for i, v in enumerate(BIGINT_BAD)
    ]
    kept = {r.rid: r.k for r in conform_to_schema(frame(spark, rows), SPEC, "drop", keep=["rid"]).collect()}
    assert kept == {i: want for i, (_, want) in enumerate(BIGINT_OK)}
    reasons = {r.reason for r in rejected_rows(frame(spark, rows), SPEC, ["rid"]).collect()}
    assert reasons == {"not_bigint"}


def test_bit_boundaries(spark):
    rows = [(i, None, None, v) for i, (v, _) in enumerate(BIT_OK)] + [(100 + i, None, None, v) for i, v in enumerate(BIT_BAD)]
    kept = {r.rid: r.b for r in conform_to_schema(frame(spark, rows), SPEC, "drop", keep=["rid"]).collect()}
    assert kept == {i: want for i, (_, want) in enumerate(BIT_OK)}


def test_names_ignore_case_and_missing_columns_are_null(spark):
    df = spark.createDataFrame([("x", "5")], "LOGIN string, ID string")
    out = conform_to_schema(df, USERS, "drop", renames={"id": "users_id"})
    assert out.columns == USERS.names
    r = out.first()
    assert r.login == "x" and r.users_id == 5 and r.gists_url is None and r.site_admin is None


def test_empty_input_all_null_row_and_duplicates(spark):
    empty = spark.createDataFrame([], "k string, s string, b string")
    assert conform_to_schema(empty, SPEC, "drop").count() == 0
    df = spark.createDataFrame([(None, None, None), ("1", "a", "1"), ("1", "a", "1")], "k string, s string, b string")
    assert conform_to_schema(df, SPEC, "drop").count() == 3


def test_fail_mode_names_column_and_reason_not_value(spark):
    # Made-up secret-looking value for the test.
    secret = "sk_test_" + "x" * 300
    df = spark.createDataFrame([("1", secret, "1")], "k string, s string, b string")
    with pytest.raises(Exception) as e:
        conform_to_schema(df, SPEC, "fail").collect()
    msg = str(e.value)
    assert "column s: too_long" in msg
    assert secret not in msg


def test_accepted_plus_rejected_rows_equal_input(spark, sf01):
    from tablewright.sources.feeds import ACCOUNT_RENAMES, read_feed

    raw = read_feed(spark, sf01, "account_snapshots")
    kept = conform_to_schema(raw, USERS, "drop", ACCOUNT_RENAMES, keep=["record_id"]).select("record_id")
    bad_ids = rejected_rows(raw, USERS, ["record_id"], ACCOUNT_RENAMES).select("record_id").distinct()
    rejected = raw.join(bad_ids, "record_id", "left_semi").select("record_id")
    assert kept.count() + rejected.count() == raw.count()
    assert kept.join(bad_ids, "record_id", "left_semi").count() == 0


def test_conform_is_idempotent(spark, sf01):
    from tablewright.sources.feeds import ACCOUNT_RENAMES, read_feed

    once = conform_to_schema(read_feed(spark, sf01, "account_snapshots"), USERS, "drop", ACCOUNT_RENAMES)
    twice = conform_to_schema(once, USERS, "drop")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_unknown_declared_type_fails_naming_table_and_column():
    with pytest.raises(SpecError, match="table t, column c"):
        table_spec("t", [("c", "TEXT")])
    assert table_spec("t", [("c", " varchar ( 10 ) ")]).columns[0].length == 10


def test_conform_and_reject_plans_do_not_shuffle_or_call_python(spark, sf01):
    from tablewright.sources.feeds import ACCOUNT_RENAMES, read_feed

    raw = read_feed(spark, sf01, "account_snapshots")
    for df in (conform_to_schema(raw, USERS, "drop", ACCOUNT_RENAMES), rejected_rows(raw, USERS, ["record_id"], ACCOUNT_RENAMES)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan


def test_batch_filter_reaches_the_scan(spark, sf01):
    from tablewright.sources.feeds import read_feed

    df = read_feed(spark, sf01, "account_snapshots").where(F.col("batch_id") == 3).select("record_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,3)]" in plan
