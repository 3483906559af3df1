"""Histories over time: runs of equal values per key (renames) and deletions.

A run is a maximal sequence of consecutive snapshots of one key (ordered
by ``(fetched_at, record_id)``) whose compared value is equal. Computing
runs needs ordered rows per key, and a window partitioned only by the key
would put a hot key -- an account fetched a third of all times -- into one
task. So runs are found in two levels:

1. Rows are split into time chunks per key (``chunk_seconds`` of
   ``fetched_at``). Runs are found inside each (key, chunk) with
   ``lag``; each chunk collapses to its few runs.
2. Chunk runs of a key, ordered, are stitched: consecutive chunk runs with
   the same value join one run. A key now holds at most one row per chunk
   plus one per change, however many snapshots it has.

Copies of a record are collapsed first by a map-side partial aggregate, so
neither a hot key nor a hot group of copies lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import rules

def _order() -> F.Column:
    return F.struct(F.col("ts"), F.col("rid"))


def value_runs(rows: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Runs of equal ``vkey`` per ``key``.

    Input columns: key, ts, rid, vkey (compared value), vout (value to report).
    Output: key, vout (of the run's first row), first_ts, last_ts, rows (distinct rid),
    ordered within a key by ``seq``.
    """
    # Copies of a record are identical; collapsing them with a partial
    # aggregate first means no group of copies reaches one window task.
    once = rows.groupBy("key", "ts", "rid").agg(F.first("vkey").alias("vkey"), F.first("vout").alias("vout"))
    chunked = once.withColumn("chunk", F.floor(F.unix_micros("ts") / F.lit(chunk_seconds * 1_000_000)))
    w1 = Window.partitionBy("key", "chunk").orderBy("ts", "rid")
    starts = chunked.withColumn(
        "_start", F.coalesce((F.lag("vkey").over(w1) != F.col("vkey")).cast("int"), F.lit(1))
    ).withColumn("_run", F.sum("_start").over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chunk_runs = starts.groupBy("key", "chunk", "_run").agg(
        F.first("vkey").alias("vkey"),
        F.min_by("vout", _order()).alias("vout"),
        F.min(_order()).alias("first"),
        F.max(_order()).alias("last"),
        F.count("*").alias("_rows"),
    )
    w2 = Window.partitionBy("key").orderBy("first")
    stitched = chunk_runs.withColumn(
        "_start", F.coalesce((F.lag("vkey").over(w2) != F.col("vkey")).cast("int"), F.lit(1))
    ).withColumn("seq", F.sum("_start").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return stitched.groupBy("key", "seq").agg(
        F.min_by("vout", F.col("first")).alias("vout"),
        F.min("first").ts.alias("first_ts"),
        F.max("last").ts.alias("last_ts"),
        F.sum("_rows").cast("long").alias("rows"),
    )


def _login_rows(account_snapshots: DataFrame) -> DataFrame:
    return account_snapshots.where((F.col("http_status") == 200) & F.col("login").isNotNull()).select(
        rules.bigint_value(F.col("id")).alias("key"),
        F.col("fetched_at").alias("ts"),
        F.col("record_id").alias("rid"),
        F.lower(F.trim(F.col("login"))).alias("vkey"),
        F.trim(F.col("login")).alias("vout"),
    ).where(F.col("key").isNotNull())


def _name_rows(repo_snapshots: DataFrame) -> DataFrame:
    return repo_snapshots.where((F.col("http_status") == 200) & F.col("name").isNotNull()).select(
        rules.bigint_value(F.col("id")).alias("key"),
        F.col("fetched_at").alias("ts"),
        F.col("record_id").alias("rid"),
        F.lower(F.trim(F.col("name"))).alias("vkey"),
        F.trim(F.col("name")).alias("vout"),
    ).where(F.col("key").isNotNull())


def _type_rows(account_snapshots: DataFrame) -> DataFrame:
    return account_snapshots.where((F.col("http_status") == 200) & F.col("type").isNotNull()).select(
        rules.bigint_value(F.col("id")).alias("key"),
        F.col("fetched_at").alias("ts"),
        F.col("record_id").alias("rid"),
        F.lower(F.trim(F.col("type"))).alias("vkey"),
        F.trim(F.col("type")).alias("vout"),
    ).where(F.col("key").isNotNull())


def account_type_changes(account_snapshots: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Every change of an account's type (e.g. User to Organization): users_id, old_type, new_type, times."""
    return _changes(value_runs(_type_rows(account_snapshots), chunk_seconds), "users_id", "old_type", "new_type")


def login_history(account_snapshots: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Validity intervals of each account's login: users_id, login, valid_from, valid_to, snapshots."""
    runs = value_runs(_login_rows(account_snapshots), chunk_seconds)
    w = Window.partitionBy("key").orderBy("seq")
    return runs.select(
        F.col("key").alias("users_id"),
        F.col("vout").alias("login"),
        F.col("first_ts").alias("valid_from"),
        F.lead("first_ts").over(w).alias("valid_to"),
        F.col("rows").alias("snapshots"),
    )


def _changes(runs: DataFrame, key_name: str, old: str, new: str) -> DataFrame:
    w = Window.partitionBy("key").orderBy("seq")
    return (
        runs.select(
            "key",
            "seq",
            F.lag("vout").over(w).alias(old),
            F.col("vout").alias(new),
            F.lag("last_ts").over(w).alias("last_seen_old"),
            F.col("first_ts").alias("first_seen_new"),
        )
        .where(F.col("seq") > 1)
        .select(F.col("key").alias(key_name), old, new, "last_seen_old", "first_seen_new")
    )


def login_renames(account_snapshots: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Every login change: users_id, old_login, new_login, last_seen_old, first_seen_new."""
    return _changes(value_runs(_login_rows(account_snapshots), chunk_seconds), "users_id", "old_login", "new_login")


def repository_renames(repo_snapshots: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Every repository name change: repositories_id, old_name, new_name, last_seen_old, first_seen_new."""
    return _changes(value_runs(_name_rows(repo_snapshots), chunk_seconds), "repositories_id", "old_name", "new_name")


def deleted_accounts(account_snapshots: DataFrame) -> DataFrame:
    """Accounts whose latest fetch is 404: users_id, last_ok_at, first_gone_at."""
    rows = account_snapshots.select(
        rules.bigint_value(F.col("id")).alias("users_id"), "fetched_at", "record_id", "http_status"
    ).where(F.col("users_id").isNotNull())
    status = rows.groupBy("users_id").agg(
        F.max_by("http_status", F.struct("fetched_at", "record_id")).alias("last_status"),
        F.max(F.when(F.col("http_status") == 200, F.col("fetched_at"))).alias("last_ok_at"),
    )
    deleted = status.where(F.col("last_status") == 404).select("users_id", "last_ok_at")
    # 404 fetch times per account, copies collapsed map-side before the join;
    # a hot account's times still spread over tasks by AQE's skew-join split.
    gone_times = rows.where(F.col("http_status") == 404).select("users_id", "fetched_at").distinct()
    gone = (
        gone_times.join(deleted, "users_id")
        .where(F.col("last_ok_at").isNull() | (F.col("fetched_at") > F.col("last_ok_at")))
        .groupBy("users_id")
        .agg(F.min("fetched_at").alias("first_gone_at"))
    )
    return deleted.join(gone, "users_id", "left").select("users_id", "last_ok_at", "first_gone_at")
