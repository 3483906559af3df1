"""Declared table specs: a table name and its ordered, typed columns.

A spec is the single source of truth for a target table. It drives the
value rules that conform and reject rows, the DDL that creates the table
in the Spark catalog, and the column types sent over JDBC.

Only three declared types exist: ``VARCHAR(n)``, ``BIGINT`` and ``BIT(1)``.
Every column is nullable; tables carry no keys or defaults.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

VARCHAR = "varchar"
BIGINT = "bigint"
BIT = "bit"

_VARCHAR_RE = re.compile(r"^VARCHAR\((\d+)\)$")


class SpecError(ValueError):
    """A declared type or column list cannot be turned into a table."""


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str
    length: int | None = None

    @property
    def declared_type(self) -> str:
        if self.kind == VARCHAR:
            return f"VARCHAR({self.length})"
        return "BIGINT" if self.kind == BIGINT else "BIT(1)"

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == VARCHAR:
            return T.StringType()
        return T.LongType() if self.kind == BIGINT else T.BooleanType()

    @property
    def ddl_type(self) -> str:
        """Type used in Spark DDL; Spark has no BIT, so BIT(1) is BOOLEAN."""
        if self.kind == VARCHAR:
            return f"VARCHAR({self.length})"
        return "BIGINT" if self.kind == BIGINT else "BOOLEAN"

    @property
    def catalog_type(self) -> str:
        """Type name the catalog reports when the table is read back."""
        return {VARCHAR: "string", BIGINT: "bigint", BIT: "boolean"}[self.kind]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c.name}` {c.ddl_type}" for c in self.columns)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def parse_declared_type(declared: str, table: str = "?", column: str = "?") -> tuple[str, int | None]:
    """Map a declared SQL type to (kind, length), ignoring case and spaces."""
    text = re.sub(r"\s+", "", declared or "").upper()
    m = _VARCHAR_RE.match(text)
    if m:
        n = int(m.group(1))
        if n < 1:
            raise SpecError(f"table {table}, column {column}: VARCHAR length must be positive")
        return VARCHAR, n
    if text == "BIGINT":
        return BIGINT, None
    if text == "BIT(1)":
        return BIT, None
    raise SpecError(f"table {table}, column {column}: unsupported declared type {declared!r}")


def table_spec(name: str, pairs: list[tuple[str, str]]) -> TableSpec:
    """Build a spec from ordered (column, declared type) pairs."""
    cols = []
    seen = set()
    for col, declared in pairs:
        if col.lower() in seen:
            raise SpecError(f"table {name}, column {col}: declared twice")
        seen.add(col.lower())
        kind, length = parse_declared_type(declared, name, col)
        cols.append(ColumnSpec(col, kind, length))
    if not cols:
        raise SpecError(f"table {name}: no columns declared")
    return TableSpec(name, tuple(cols))


# The account table: 17 columns in declared order. `login` precedes the id.
USERS = table_spec(
    "users",
    [
        ("login", "VARCHAR(255)"),
        ("users_id", "BIGINT"),
        ("avatar_url", "VARCHAR(255)"),
        ("gravatar_id", "VARCHAR(255)"),
        ("url", "VARCHAR(255)"),
        ("html_url", "VARCHAR(255)"),
        ("followers_url", "VARCHAR(255)"),
        ("following_url", "VARCHAR(255)"),
        ("gists_url", "VARCHAR(255)"),
        ("starred_url", "VARCHAR(255)"),
        ("subscriptions_url", "VARCHAR(255)"),
        ("organizations_url", "VARCHAR(255)"),
        ("repos_url", "VARCHAR(255)"),
        ("events_url", "VARCHAR(255)"),
        ("received_events_url", "VARCHAR(255)"),
        ("type", "VARCHAR(255)"),
        ("site_admin", "BIT(1)"),
    ],
)

# The repository table: 3 columns in declared order.
REPOSITORIES = table_spec(
    "repositories",
    [
        ("repositories_id", "BIGINT"),
        ("name", "VARCHAR(255)"),
        ("url", "VARCHAR(255)"),
    ],
)

BUILT_IN_SPECS = {USERS.name: USERS, REPOSITORIES.name: REPOSITORIES}


def specs_from_frame(column_specs: DataFrame) -> list[TableSpec]:
    """Turn a column-spec table (table_name, ordinal, column_name, declared_type) into specs.

    The spec table is schema metadata, one row per declared column, so it is
    collected to the driver where DDL runs; it does not grow with the data.
    Exact duplicate rows are the same declaration and count once.
    """
    rows = (
        column_specs.select("table_name", "ordinal", "column_name", "declared_type")
        .distinct()
        .orderBy("table_name", "ordinal")
        .collect()
    )
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    specs = []
    for name, cols in by_table.items():
        ordinals = [c.ordinal for c in cols]
        if len(set(ordinals)) != len(ordinals):
            raise SpecError(f"table {name}: two declarations share an ordinal")
        specs.append(table_spec(name, [(c.column_name, c.declared_type) for c in cols]))
    return specs
