"""Keeping a copied table equal to its source, and finding databases that left their declaration."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.operators.copies import repaired_copy, row_count_differences
from tablewright.plans.tables import qualified
from tablewright.specs import BIGINT, BIT, ColumnSpec, TableSpec
from tablewright.workspace import run_dir


class RepairError(RuntimeError):
    """A repaired copy still differs from its source."""


def _stored(df: DataFrame, job: str) -> DataFrame:
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repair_table(spark: SparkSession, source: DataFrame, db: str, table: str) -> DataFrame:
    """Make ``db.table`` hold every row exactly as often as ``source``; return what differed before.

    The repaired rows are written aside before they replace the old ones, so
    a failed repair leaves the table as it was. The table is compared once
    more afterwards.
    """
    name = qualified(db, table)
    differences = _stored(row_count_differences(source, spark.table(name)), "repair_differences")
    if not differences.isEmpty():
        rows = _stored(repaired_copy(spark.table(name), differences), "repaired_rows")
        rows.write.insertInto(name, overwrite=True)
        spark.catalog.refreshTable(name)
        if not row_count_differences(source, spark.table(name)).isEmpty():
            raise RepairError(f"table {db}.{table} still differs from its source")
    return differences


_DEVIATIONS = T.StructType([T.StructField(c, T.StringType()) for c in ("table_name", "column_name", "problem")])


def _meets(declared: ColumnSpec, found: str) -> bool:
    """Whether a catalog type can hold exactly what the column declares."""
    if declared.kind == BIGINT:
        return found == "bigint"
    if declared.kind == BIT:
        return found == "boolean"
    length = re.fullmatch(r"varchar\((\d+)\)", found)
    return found == "string" or (length is not None and int(length.group(1)) == declared.length)


def _column_deviations(spec: TableSpec, found: dict[str, str]) -> list[tuple[str, str]]:
    declared = {c.name.lower(): c for c in spec.columns}
    problems = [(c.name, "missing_column") for k, c in declared.items() if k not in found]
    problems += [(k, "extra_column") for k in found if k not in declared]
    problems += [(c.name, "wrong_type") for k, c in declared.items() if k in found and not _meets(c, found[k])]
    places = zip([k for k in declared if k in found], [k for k in found if k in declared])
    return problems + [(declared[ours].name, "wrong_order") for ours, theirs in places if ours != theirs]


def schema_deviations(spark: SparkSession, db: str, specs: Sequence[TableSpec]) -> DataFrame:
    """Every deviation of a catalog database from its declared tables: table_name, column_name, problem.

    Problems are missing_table, extra_table (both with an empty column_name),
    missing_column, extra_column, wrong_type and wrong_order. Names match
    whatever their case. Only the catalog is read.
    """
    tables = {t.name.lower(): t.name for t in spark.catalog.listTables(db) if not t.isTemporary}
    rows = [(name, "", "extra_table") for name in tables if name not in {s.name.lower() for s in specs}]
    for spec in specs:
        if spec.name.lower() not in tables:
            rows.append((spec.name, "", "missing_table"))
            continue
        described = spark.sql(f"DESCRIBE TABLE {qualified(db, tables[spec.name.lower()])}").collect()
        columns = {}
        for r in described:
            if not r.col_name or r.col_name.startswith("#"):
                break
            columns[r.col_name.lower()] = r.data_type.lower()
        rows += [(spec.name, column, problem) for column, problem in _column_deviations(spec, columns)]
    return spark.createDataFrame(rows, _DEVIATIONS)
