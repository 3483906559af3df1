"""Files from which a MySQL server loads or updates the declared tables, without a live connection.

Executors write the rows: as lines for ``LOAD DATA``, or as SQL statements.
The driver only writes the short script that names the files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.changes import DELETE
from tablewright.specs import BIT, VARCHAR, ColumnSpec, TableSpec

# What LOAD DATA reads by default for these characters; the backslash comes first.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}


def _name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _plain(column: ColumnSpec) -> Column:
    """A value as text: integers in decimals, flags as 1 or 0."""
    value = F.col(f"`{column.name}`")
    return (value.cast("int") if column.kind == BIT else value).cast("string")


def load_line(spec: TableSpec) -> Column:
    """A row as LOAD DATA reads it: values separated by tabs, NULL as \\N."""
    values = []
    for column in spec.columns:
        text = _plain(column)
        if column.kind == VARCHAR:
            for character, escape in ESCAPES.items():
                text = F.replace(text, F.lit(character), F.lit(escape))
        values.append(F.coalesce(text, F.lit("\\N")))
    return F.concat_ws("\t", *values)


def create_script(db: str, specs: list[TableSpec], files: Mapping[str, list[str]]) -> list[str]:
    """Statements that recreate a database with its declared tables and load every file.

    A BIT column would take the text 1 for its character code, so it is read as a number.
    """
    out = [f"DROP DATABASE IF EXISTS {_name(db)};", f"CREATE DATABASE {_name(db)};", f"USE {_name(db)};"]
    for spec in specs:
        out.append(f"CREATE TABLE {_name(spec.name)} ({', '.join(f'{_name(c.name)} {c.declared_type}' for c in spec.columns)});")
        columns = ", ".join(f"@{_name(c.name)}" if c.kind == BIT else _name(c.name) for c in spec.columns)
        numbers = ", ".join(f"{_name(c.name)} = CAST(@{_name(c.name)} AS UNSIGNED)" for c in spec.columns if c.kind == BIT)
        for file in files.get(spec.name, []):
            out.append(f"LOAD DATA LOCAL INFILE '{file}' INTO TABLE {_name(spec.name)} CHARACTER SET utf8mb4 ({columns}){numbers and f' SET {numbers}'};")
    return out


def write_bulk_export(spark: SparkSession, tables: Mapping[str, DataFrame], specs: list[TableSpec], db: str, folder: str) -> DataFrame:
    """Write load files of all tables and the script beside them; return the lines read back.

    The script, one file in ``<folder>/script``, names the files relative to ``<folder>/rows``,
    where the client that runs it has to start.
    """
    for spec in specs:
        lines = tables[spec.name].select(load_line(spec).alias("line"))
        lines.write.option("lineSep", "\n").option("compression", "none").text(f"{folder}/rows/{spec.name}")
    written = {s.name: spark.read.option("lineSep", "\n").text(f"{folder}/rows/{s.name}") for s in specs}
    files = {name: sorted("/".join(f.split("/")[-2:]) for f in df.inputFiles()) for name, df in written.items()}
    script = spark.createDataFrame([("\n".join(create_script(db, specs, files)),)], "script string")
    script.coalesce(1).write.text(f"{folder}/script")
    parts = [df.select(F.lit(name).alias("table_name"), F.col("value").alias("line")) for name, df in written.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def literal(column: ColumnSpec) -> Column:
    """A value in a MySQL statement: quotes and backslashes in text are doubled."""
    text = _plain(column)
    if column.kind == VARCHAR:
        text = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def update_statements(changes: DataFrame, spec: TableSpec, key: str) -> DataFrame:
    """The statements that carry out row changes: key, step and statement.

    Step 1 deletes every changed row, step 2 inserts it anew unless it is gone. So all of them can be
    run again, and rows that a table without keys holds twice end up single.
    """
    table = _name(spec.name)
    removal = F.concat(F.lit(f"DELETE FROM {table} WHERE {_name(key)} = "), F.col(key).cast("string"), F.lit(";"))
    columns = ", ".join(_name(c) for c in spec.names)
    addition = F.concat(F.lit(f"INSERT INTO {table} ({columns}) VALUES ("), F.concat_ws(", ", *[literal(c) for c in spec.columns]), F.lit(");"))
    both = F.array(F.struct(F.lit(1).alias("step"), removal.alias("statement")), F.struct(F.lit(2).alias("step"), F.when(F.col("operation") != DELETE, addition).alias("statement")))
    return changes.select(key, F.inline(both)).where(F.col("statement").isNotNull())


def write_update_script(statements: DataFrame, key: str, folder: str) -> None:
    """Write statements to text files that are to be run in the order of their names: all deletions come first."""
    statements.orderBy("step", key).select("statement").write.option("compression", "none").text(folder)
