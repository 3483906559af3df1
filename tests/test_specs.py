"""Specs from a column-spec table, declared tables in the catalog, and schema drift."""

import pytest

from tablewright.operators.quality import schema_drift
from tablewright.plans import tables
from tablewright.plans.jobs import new_database
from tablewright.specs import REPOSITORIES, USERS, SpecError, specs_from_frame


def spec_rows(spark, rows):
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, declared_type string")


def test_specs_from_table_ignore_case_spaces_and_copies(spark):
    rows = [("t", 2, "b", " bit( 1 ) "), ("t", 1, "a", "varchar(12)"), ("t", 1, "a", "varchar(12)"), ("u", 1, "id", "BigInt")]
    specs = {s.name: s for s in specs_from_frame(spec_rows(spark, rows))}
    assert [(c.name, c.declared_type) for c in specs["t"].columns] == [("a", "VARCHAR(12)"), ("b", "BIT(1)")]
    assert specs["u"].columns[0].kind == "bigint"


def test_unknown_type_names_table_and_column(spark):
    with pytest.raises(SpecError, match="table t, column c"):
        specs_from_frame(spec_rows(spark, [("t", 1, "c", "DECIMAL(10,2)")]))


def test_declared_tables_keep_an_existing_table(spark):
    db = new_database(spark, "t_declare")
    spark.sql(f"CREATE TABLE {tables.qualified(db, 'users')} (x INT) USING parquet")
    out = {(r.table_name, r.ordinal): (r.column_name, r.data_type) for r in tables.declare_tables(spark, db, [USERS, REPOSITORIES]).collect()}
    assert out[("users", 1)] == ("x", "int")
    assert out[("repositories", 1)] == ("repositories_id", "bigint")
    assert out[("repositories", 2)] == ("name", "string")


def test_schema_drift_reports_missing_and_extra(spark):
    feed = spark.createDataFrame([], "record_id long, ID string, Name string, stars int")
    got = {(r.table_name, r.column_name, r.status) for r in schema_drift(spark, [(feed, REPOSITORIES)]).collect()}
    assert got == {("repositories", "url", "missing"), ("repositories", "record_id", "extra"), ("repositories", "stars", "extra")}
