"""Declared tables in the Spark catalog: create, load, rebuild, script.

DDL runs on the driver; rows are conformed, checked and written by the
executors, so table data never passes through the driver. Tables are
unpartitioned Parquet; inserts match columns by position, which is why
every write goes through :func:`conform_to_schema` first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.operators.conform import RejectedValueError, check_source, conform_to_schema
from tablewright.specs import REPOSITORIES, USERS, TableSpec


class ScriptError(RuntimeError):
    """A statement of a table script failed; earlier statements stay applied."""


class SourceError(RuntimeError):
    """A rebuild was refused before anything was dropped."""


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(db: str, table: str) -> str:
    return f"{_q(db)}.{_q(table)}"


def table_exists(spark: SparkSession, db: str, table: str) -> bool:
    return spark.catalog.tableExists(qualified(db, table))


def database_location(spark: SparkSession, db: str) -> str | None:
    if not spark.catalog.databaseExists(db):
        return None
    return spark.catalog.getDatabase(db).locationUri


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db)}{loc}")


def create_table(spark: SparkSession, db: str, spec: TableSpec) -> bool:
    """Create the declared table if absent. Returns True when this call created it."""
    if table_exists(spark, db, spec.name):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(db, spec.name)} ({spec.ddl_columns()}) USING parquet")
    return True


def drop_table(spark: SparkSession, db: str, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {qualified(db, table)}")


def has_declared_types(df: DataFrame, spec: TableSpec) -> bool:
    """True when ``df`` already holds the declared columns, in order, with their Spark types."""
    fields = df.schema.fields
    return len(fields) == len(spec.columns) and all(
        f.name.lower() == c.name.lower() and f.dataType == c.spark_type for f, c in zip(fields, spec.columns)
    )


def insert_rows(
    df: DataFrame, db: str, spec: TableSpec, renames: Mapping[str, str] | None = None, overwrite: bool = False
) -> None:
    """Append ``df`` to the table (or replace its rows) after fitting it to the spec (fail mode).

    Rows that already carry the declared types go in as they are: BIGINT and
    BIT(1) are then typed, and Spark's own VARCHAR write check applies the
    same length rule (trailing spaces beyond the limit are cut, longer
    values fail the write without echoing them).
    """
    rows = df if has_declared_types(df, spec) else conform_to_schema(df, spec, on_invalid="fail", renames=renames)
    rows.write.insertInto(qualified(db, spec.name), overwrite=overwrite)


def create_table_if_absent(
    spark: SparkSession,
    db: str,
    spec: TableSpec,
    df: DataFrame | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create ``db.<spec.name>`` and load ``df`` only if the table does not exist yet.

    An existing table keeps its schema and rows even if the spec or source
    differ. If the first load fails, the table just created is dropped again
    so that a retry loads it. Returns the table as read back from the catalog.
    """
    created = create_table(spark, db, spec)
    if created and df is not None:
        try:
            insert_rows(df, db, spec, renames)
        except Exception:
            drop_table(spark, db, spec.name)
            raise
    return spark.table(qualified(db, spec.name))


def users_table(spark: SparkSession, db: str, df: DataFrame | None = None) -> DataFrame:
    """The 17-column account table, created if absent and loaded with ``df``."""
    return create_table_if_absent(spark, db, USERS, df)


def repositories_table(spark: SparkSession, db: str, df: DataFrame | None = None) -> DataFrame:
    """The 3-column repository table, created if absent and loaded with ``df``."""
    return create_table_if_absent(spark, db, REPOSITORIES, df)


_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def table_row_counts(spark: SparkSession, db: str) -> DataFrame:
    """(table_name, row_count) for every table of ``db``, counted by reading each back."""
    names = sorted(t.name for t in spark.catalog.listTables(db) if not t.isTemporary)
    rows = [(n, spark.table(qualified(db, n)).count()) for n in names]
    return spark.createDataFrame(rows, _COUNT_SCHEMA)


def _reads_from(df: DataFrame, location: str | None) -> bool:
    if not location:
        return False
    prefix = location.rstrip("/")
    bare = prefix.split(":", 1)[-1].lstrip("/")
    for f in df.inputFiles():
        if f.startswith(prefix + "/") or f.split(":", 1)[-1].lstrip("/").startswith(bare + "/"):
            return True
    return False


def rebuild_database(
    spark: SparkSession,
    db: str,
    specs: Sequence[TableSpec],
    sources: Mapping[str, DataFrame] | None = None,
    renames: Mapping[str, Mapping[str, str]] | None = None,
    location: str | None = None,
    prechecked: Iterable[str] = (),
) -> DataFrame:
    """Drop ``db`` with every table in it, recreate it with the declared tables and load them.

    Every source is checked first: it must belong to a declared table, hold
    no value outside the declared types and not read from ``db`` itself
    (DataFrames are lazy, so it would read files the drop deletes). Only
    then is anything dropped. Sources named in ``prechecked`` are outputs
    of :func:`conform_to_schema` in drop mode, which hold no rejected value
    by construction, so their value scan is skipped. An existing database
    keeps its location. Repeatable, not atomic. Returns
    ``(table_name, row_count)`` read back.
    """
    prechecked = set(prechecked)
    if not db:
        raise ValueError("a database name is required")
    sources = dict(sources or {})
    renames = dict(renames or {})
    by_name = {s.name: s for s in specs}
    old_location = database_location(spark, db)
    for name, df in sources.items():
        if name not in by_name:
            raise SourceError(f"source for undeclared table {name}")
        if _reads_from(df, old_location):
            raise SourceError(f"source for table {name} reads from database {db}, which the rebuild drops")
        if name in prechecked:
            continue
        try:
            check_source(df, by_name[name], renames.get(name))
        except RejectedValueError as e:
            raise SourceError(str(e)) from None
    spark.sql(f"DROP DATABASE IF EXISTS {_q(db)} CASCADE")
    create_database(spark, db, location or old_location)
    for spec in specs:
        create_table_if_absent(spark, db, spec, sources.get(spec.name), renames.get(spec.name))
    return table_row_counts(spark, db)


def run_table_script(spark: SparkSession, db: str, statements: Iterable[str]) -> DataFrame:
    """Run SQL statements in order inside ``db`` and return the last one's result.

    Blank statements are skipped. A query before the last statement runs in full, so that a check
    between two steps takes effect, and its rows are dropped. The first failing statement stops the
    script with a :class:`ScriptError` naming its position (from 1) and
    keeping the cause; earlier statements stay applied. The caller's
    current database is restored in every case.
    """
    previous = spark.catalog.currentDatabase()
    result = None
    try:
        spark.catalog.setCurrentDatabase(db)
        numbered = [(i, s) for i, s in enumerate(statements, start=1) if s is not None and s.strip()]
        for position, stmt in numbered:
            try:
                result = spark.sql(stmt)
                if position != numbered[-1][0] and result.columns:
                    result.write.format("noop").mode("overwrite").save()
            except Exception as e:
                raise ScriptError(f"statement {position} failed: {type(e).__name__}") from e
    finally:
        spark.catalog.setCurrentDatabase(previous)
    if result is None:
        raise ScriptError("the script holds no statement")
    return result


_SCHEMA_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def declare_tables(spark: SparkSession, db: str, specs: Sequence[TableSpec]) -> DataFrame:
    """Create every declared table if absent; report the columns the catalog holds."""
    rows = []
    for spec in specs:
        create_table(spark, db, spec)
        for i, field in enumerate(spark.table(qualified(db, spec.name)).schema.fields, start=1):
            rows.append((spec.name, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, _SCHEMA_SCHEMA)
