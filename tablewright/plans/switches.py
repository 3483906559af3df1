"""Replacing the tables of a database that is being read: new files are complete before a table points to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.conform import conform_to_schema, rejected_rows
from tablewright.plans.copies import schema_deviations
from tablewright.plans.tables import create_database, drop_table, has_declared_types, qualified, table_exists, table_row_counts
from tablewright.specs import TableSpec
from tablewright.workspace import run_dir, run_id


def _point_to(spark: SparkSession, db: str, spec: TableSpec, location: str, same_columns: bool) -> None:
    """Let the declared table read the files at ``location``.

    A table with the declared columns changes in one catalog operation. Any
    other is renamed first and dropped last, and gets its name back if the
    new one can't be created.
    """
    name = qualified(db, spec.name)
    if same_columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return
    aside = f"{spec.name}_{run_id()}" if table_exists(spark, db, spec.name) else None
    if aside:
        spark.sql(f"ALTER TABLE {name} RENAME TO {qualified(db, aside)}")
    try:
        spark.sql(f"CREATE TABLE {name} ({spec.ddl_columns()}) USING parquet LOCATION '{location}'")
    except Exception:
        if aside:
            spark.sql(f"ALTER TABLE {qualified(db, aside)} RENAME TO {name}")
        raise
    if aside:
        drop_table(spark, db, aside)


def rebuild_without_gap(
    spark: SparkSession, db: str, specs: Sequence[TableSpec], sources: Mapping[str, DataFrame], renames: Mapping[str, Mapping[str, str]] | None = None
) -> DataFrame:
    """Give ``db`` exactly the declared tables, loaded with ``sources``, while others read it.

    All rows of all tables are written outside the database first. If that
    fails, for instance on a value outside the declared types, the database
    is as before. Then each table is switched to its new files; queries
    under way go on reading the old ones, which stay where they are.
    Undeclared tables are dropped last. Returns (table_name, row_count).
    """
    folder = run_dir(spark, "rebuilt_tables")
    for spec in specs:
        rows = sources.get(spec.name, spark.createDataFrame([], spec.schema))
        conform_to_schema(rows, spec, "fail", (renames or {}).get(spec.name)).write.parquet(f"{folder}/{spec.name}")
    create_database(spark, db)
    for spec in specs:
        same = table_exists(spark, db, spec.name) and has_declared_types(spark.table(qualified(db, spec.name)), spec)
        _point_to(spark, db, spec, f"{folder}/{spec.name}", same)
    declared = {s.name.lower() for s in specs}
    for table in spark.catalog.listTables(db):
        if not table.isTemporary and table.name.lower() not in declared:
            spark.sql(f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {qualified(db, table.name)}")
    return table_row_counts(spark, db)


def upgrade_database(spark: SparkSession, db: str, specs: Sequence[TableSpec], quarantine_db: str) -> DataFrame:
    """Bring the tables of ``db`` to their declared columns without losing a row; return what deviated.

    Missing tables are created empty. In a table that deviates, values that
    fit are stored as declared, absent columns are NULL, and values that
    don't fit become NULL and go to ``<quarantine_db>.<table>_rejected``.
    Undeclared tables stay. A database without deviations isn't touched.
    """
    folder = run_dir(spark, "upgraded_tables")
    found = [r for r in schema_deviations(spark, db, specs).collect() if r.problem != "extra_table"]
    create_database(spark, quarantine_db)
    for spec in specs:
        if spec.name not in {r.table_name for r in found}:
            continue
        rows = spark.table(qualified(db, spec.name)) if table_exists(spark, db, spec.name) else spark.createDataFrame([], spec.schema)
        rejected_rows(rows, spec, []).write.mode("append").saveAsTable(qualified(quarantine_db, f"{spec.name}_rejected"))
        conform_to_schema(rows, spec, "keep").write.parquet(f"{folder}/{spec.name}")
        _point_to(spark, db, spec, f"{folder}/{spec.name}", same_columns=False)
    return spark.createDataFrame(found, "table_name string, column_name string, problem string")
