"""Loads of the declared tables from the snapshot feeds.

* :func:`full_refresh_load` rebuilds a database from the accepted rows of
  both feeds and quarantines the rejected values outside it.
* :func:`merge_batches` keeps a latest-state table current batch by batch.
* :func:`incremental_batch_load` appends batches in order with a ledger, so
  a stopped run resumes without loading a batch twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.conform import conform_to_schema, has_rejection, rejected_rows
from tablewright.operators.latest import GONE, merge_state, snapshot_candidates
from tablewright.plans.tables import (
    create_database,
    create_table_if_absent,
    insert_rows,
    qualified,
    rebuild_database,
    table_exists,
)
from tablewright.sources.feeds import ACCOUNT_RENAMES, REPO_RENAMES
from tablewright.specs import REPOSITORIES, USERS, TableSpec

LIVE = 200


def accepted_live_rows(snapshots: DataFrame, spec: TableSpec, renames) -> DataFrame:
    """Conformed rows of 200-status records holding no rejected value, duplicates kept."""
    return conform_to_schema(snapshots.where(F.col("http_status") == LIVE), spec, on_invalid="drop", renames=renames)


def live_rejections(snapshots: DataFrame, spec: TableSpec, renames) -> DataFrame:
    """Rejected values of 200-status records: record_id, column_name, reason, raw_value."""
    return rejected_rows(snapshots.where(F.col("http_status") == LIVE), spec, ["record_id"], renames)


def write_quarantine(df: DataFrame, db: str, table: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).format("parquet").saveAsTable(qualified(db, table))


def full_refresh_load(
    spark: SparkSession,
    db: str,
    accounts: DataFrame,
    repos: DataFrame,
    quarantine_db: str,
    specs: Sequence[TableSpec] = (USERS, REPOSITORIES),
) -> DataFrame:
    """Rebuild ``db`` with users and repositories from the accepted live snapshot rows.

    Rejected values of the live rows go to ``quarantine_db`` (outside ``db``)
    first; the sources are then checked and only after that is ``db``
    dropped, recreated and loaded. Returns (table_name, row_count).
    """
    create_database(spark, quarantine_db)
    write_quarantine(live_rejections(accounts, USERS, ACCOUNT_RENAMES), quarantine_db, "users_rejected")
    write_quarantine(live_rejections(repos, REPOSITORIES, REPO_RENAMES), quarantine_db, "repositories_rejected")
    sources = {
        USERS.name: accepted_live_rows(accounts, USERS, ACCOUNT_RENAMES),
        REPOSITORIES.name: accepted_live_rows(repos, REPOSITORIES, REPO_RENAMES),
    }
    # Drop-mode conform output holds no rejected value, so the value check is already done.
    return rebuild_database(spark, db, list(specs), sources, prechecked=sources.keys())


# ---------------------------------------------------------------- merges


BUCKETS = 64


def _merge_state_table(spark: SparkSession, db: str, spec: TableSpec, key: str, buckets: int) -> tuple[str, Column]:
    """The state table, created if absent, and the bucket of a key. A table keeps its number of buckets."""
    name = f"_{spec.name}_merge_state"
    create_database(spark, db)
    if not table_exists(spark, db, name):
        spark.sql(
            f"CREATE TABLE {qualified(db, name)} ({spec.ddl_columns()}, fetched_at TIMESTAMP, record_id BIGINT, http_status INT, bucket INT) "
            f"USING parquet PARTITIONED BY (bucket) TBLPROPERTIES ('merge.buckets' = '{buckets}')"
        )
    held = spark.sql(f"SHOW TBLPROPERTIES {qualified(db, name)} ('merge.buckets')").first().value
    return name, F.pmod(F.xxhash64(key), F.lit(int(held))).cast("int").alias("bucket")


def merge_batches(
    spark: SparkSession,
    db: str,
    spec: TableSpec,
    key: str,
    candidates: DataFrame,
    batch_ids: Sequence[int] | None = None,
    one_merge: bool = True,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge candidate rows of the given fetch batches into ``db.<spec.name>``.

    The merge state (declared columns plus ordering columns and status, 404
    winners kept as tombstones) is a table partitioned by a hash of the key,
    and ``db.<spec.name>`` is the view of its live rows. A merge reads and
    rewrites only the buckets whose keys the batches hold, so choose
    ``buckets`` for a new state well above the keys of a usual batch.

    Because the winner per key is the greatest (fetched_at, record_id)
    whatever batch brings it, merging batches one by one in ascending order
    and merging them together give the same state; ``one_merge`` (default)
    merges all given batches in a single aggregation, otherwise one
    aggregation runs per batch. Re-merging a batch changes nothing, so a
    merge that was stopped is completed by running it again.
    """
    name, bucket = _merge_state_table(spark, db, spec, key, buckets)
    state = spark.table(qualified(db, name))
    if one_merge:
        groups = [None if batch_ids is None else list(batch_ids)]
    else:
        if batch_ids is None:
            batch_ids = [r.batch_id for r in candidates.select("batch_id").distinct().orderBy("batch_id").collect()]
        groups = [[b] for b in batch_ids]
    for group in groups:
        rows = candidates if group is None else candidates.where(F.col("batch_id").isin(group))
        held = None
        if not state.isEmpty():
            touched = [r.bucket for r in rows.select(bucket).distinct().collect()]
            held = state.where(F.col("bucket").isin(touched))
        merged = merge_state(held, rows, spec, key).select("*", bucket)
        _overwrite_partitions(spark, db, name, merged.hint("rebalance", "bucket"), "bucket")
        spark.catalog.refreshTable(qualified(db, name))
        state = spark.table(qualified(db, name))
    columns = ", ".join(f"`{c}`" for c in spec.names)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified(db, spec.name)} AS SELECT {columns} FROM {qualified(db, name)} WHERE http_status <> {GONE}")
    return spark.table(qualified(db, spec.name))


def upsert_accounts(spark: SparkSession, db: str, accounts: DataFrame) -> DataFrame:
    return merge_batches(spark, db, USERS, "users_id", snapshot_candidates(accounts, USERS, ACCOUNT_RENAMES, "users_id"))


def upsert_repositories(spark: SparkSession, db: str, repos: DataFrame) -> DataFrame:
    return merge_batches(
        spark, db, REPOSITORIES, "repositories_id", snapshot_candidates(repos, REPOSITORIES, REPO_RENAMES, "repositories_id")
    )


# ---------------------------------------------------------------- incremental load with ledger

_LEDGER = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
    ]
)


def _ensure_batch_tables(spark: SparkSession, db: str) -> None:
    create_database(spark, db)
    q = qualified
    if not table_exists(spark, db, "users_by_batch"):
        spark.sql(
            f"CREATE TABLE {q(db, 'users_by_batch')} ({USERS.ddl_columns()}, batch_id BIGINT) "
            "USING parquet PARTITIONED BY (batch_id)"
        )
    if not table_exists(spark, db, "users_rejected_by_batch"):
        spark.sql(
            f"CREATE TABLE {q(db, 'users_rejected_by_batch')} "
            "(record_id BIGINT, column_name STRING, reason STRING, raw_value STRING, batch_id BIGINT) "
            "USING parquet PARTITIONED BY (batch_id)"
        )
    if not table_exists(spark, db, "load_ledger"):
        spark.sql(
            f"CREATE TABLE {q(db, 'load_ledger')} "
            "(batch_id BIGINT, source_rows BIGINT, loaded_rows BIGINT, rejected_rows BIGINT) USING parquet"
        )
    spark.sql(f"CREATE VIEW IF NOT EXISTS {q(db, 'users')} AS SELECT {', '.join(f'`{c}`' for c in USERS.names)} FROM {q(db, 'users_by_batch')}")
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {q(db, 'users_rejected')} AS "
        f"SELECT record_id, column_name, reason, raw_value FROM {q(db, 'users_rejected_by_batch')}"
    )


def _overwrite_partitions(spark: SparkSession, db: str, table: str, rows: DataFrame, column: str = "batch_id") -> None:
    """Replace the partitions present in ``rows``, which end with the partition column.

    Other partitions stay as they are, so replaying a batch
    replaces its rows and never doubles them.
    """
    view = f"_batch_rows_{uuid.uuid4().hex[:12]}"
    rows.createOrReplaceTempView(view)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        cols = ", ".join(f"`{c}`" for c in rows.columns)
        spark.sql(f"INSERT OVERWRITE TABLE {qualified(db, table)} PARTITION ({column}) SELECT {cols} FROM {view}")
    finally:
        spark.conf.set(key, previous)
        spark.catalog.dropTempView(view)


def incremental_batch_load(
    spark: SparkSession,
    db: str,
    accounts: DataFrame,
    max_batches: int | None = None,
    batches_per_step: int | None = None,
) -> DataFrame:
    """Append account batches to ``db.users`` in ascending batch_id, recording each in a ledger.

    Each step loads the next ``batches_per_step`` unrecorded batches, by
    default all of them, so that a backlog costs one pass over the feed. It
    overwrites only their partitions of the load tables, then appends their
    ledger rows. A run stopped anywhere and started again skips the batches
    in the ledger and reloads at most the unfinished step, whose partition
    overwrite replaces any partial rows; so no batch is loaded twice.
    ``max_batches`` stops after that many new batches. Returns the ledger.
    """
    _ensure_batch_tables(spark, db)
    done = {r.batch_id for r in spark.table(qualified(db, "load_ledger")).select("batch_id").collect()}
    todo = [
        r.batch_id
        for r in accounts.select("batch_id").distinct().orderBy("batch_id").collect()
        if r.batch_id not in done
    ]
    if max_batches is not None:
        todo = todo[:max_batches]
    step = max(1, batches_per_step or len(todo))
    for start in range(0, len(todo), step):
        ids = todo[start : start + step]
        rows = accounts.where(F.col("batch_id").isin(ids))
        _overwrite_partitions(
            spark,
            db,
            "users_by_batch",
            conform_to_schema(rows.where(F.col("http_status") == LIVE), USERS, "drop", ACCOUNT_RENAMES, keep=["batch_id"]),
        )
        _overwrite_partitions(
            spark,
            db,
            "users_rejected_by_batch",
            rejected_rows(rows.where(F.col("http_status") == LIVE), USERS, ["record_id", "batch_id"], ACCOUNT_RENAMES).select(
                "record_id", "column_name", "reason", "raw_value", "batch_id"
            ),
        )
        loaded = (
            spark.table(qualified(db, "users_by_batch"))
            .where(F.col("batch_id").isin(ids))
            .groupBy("batch_id")
            .agg(F.count("*").alias("loaded_rows"))
        )
        source = rows.groupBy("batch_id").agg(
            F.count("*").alias("source_rows"),
            F.count_if((F.col("http_status") == LIVE) & has_rejection(rows, USERS, ACCOUNT_RENAMES)).alias("rejected_rows"),
        )
        ledger = source.join(loaded, "batch_id", "left").select(
            "batch_id", "source_rows", F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"), "rejected_rows"
        )
        ledger.write.insertInto(qualified(db, "load_ledger"))
    return spark.table(qualified(db, "load_ledger"))
