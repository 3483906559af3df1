"""Latest state per key from snapshot feeds, and merges that keep it current.

The winner per key is the row with the greatest ordering tuple (for
snapshots ``(fetched_at, record_id)``), whatever batch or file brought it.
It is computed with ``groupBy(key).agg(max_by(struct(values), struct(order)))``:
``max_by`` is an ordinary aggregate, so Spark combines it map-side before
the shuffle. A hot key (a bot fetched a million times) reaches the shuffle
as one partial row per map task instead of a million rows in one task,
which a ``row_number()`` window would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.conform import conform_to_schema
from tablewright.sources.feeds import ACCOUNT_RENAMES, REPO_RENAMES
from tablewright.specs import REPOSITORIES, USERS, TableSpec

GONE = 404


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order`` tuple.

    Copies of a row tie on everything and give the same winner.
    """
    win = F.max_by(
        F.struct(*[F.col(f"`{v}`") for v in values]),
        F.struct(*[F.col(f"`{o}`") for o in order]),
    ).alias("_w")
    return df.groupBy(*keys).agg(win).select(*keys, *[F.col("_w")[v].alias(v) for v in values])


def snapshot_candidates(df: DataFrame, spec: TableSpec, renames: dict, key: str) -> DataFrame:
    """Snapshot rows with no rejected value and an accepted key, conformed, with ordering columns."""
    return conform_to_schema(
        df, spec, on_invalid="drop", renames=renames, keep=["fetched_at", "record_id", "http_status", "batch_id"]
    ).filter(F.col(key).isNotNull())


def _latest_live(cands: DataFrame, spec: TableSpec, key: str) -> DataFrame:
    values = [c for c in spec.names if c != key] + ["fetched_at", "record_id", "http_status"]
    latest = latest_by_key(cands, [key], ["fetched_at", "record_id"], values)
    return latest.filter(F.col("http_status") != GONE).select(*spec.names, "fetched_at", "record_id")


def latest_account_state(account_snapshots: DataFrame) -> DataFrame:
    """Each account's winning snapshot, 404 winners left out: 17 users columns, fetched_at, record_id."""
    return _latest_live(snapshot_candidates(account_snapshots, USERS, ACCOUNT_RENAMES, "users_id"), USERS, "users_id")


def latest_repository_state(repo_snapshots: DataFrame) -> DataFrame:
    """Each repository's winning snapshot, 404 winners left out: id, name, url, fetched_at, record_id."""
    return _latest_live(
        snapshot_candidates(repo_snapshots, REPOSITORIES, REPO_RENAMES, "repositories_id"),
        REPOSITORIES,
        "repositories_id",
    )


def merge_state(state: DataFrame | None, batch: DataFrame, spec: TableSpec, key: str) -> DataFrame:
    """Merge candidate rows into a keyed state that keeps tombstones.

    Both inputs hold the spec's columns plus ``fetched_at``, ``record_id``
    and ``http_status``. The winner per key is the greatest
    ``(fetched_at, record_id)``, so merging is order-independent and
    re-merging a batch changes nothing. 404 winners stay in the state as
    tombstones so that an older late row cannot bring a deleted key back.
    """
    cols = spec.names + ["fetched_at", "record_id", "http_status"]
    both = batch.select(*cols) if state is None else state.select(*cols).unionByName(batch.select(*cols))
    values = [c for c in cols if c != key]
    return latest_by_key(both, [key], ["fetched_at", "record_id"], values).select(*cols)


def live_rows(state: DataFrame, spec: TableSpec) -> DataFrame:
    """The table view of a merge state: non-tombstone rows, declared columns only."""
    return state.filter(F.col("http_status") != GONE).select(*spec.names)


def latest_event_value(df: DataFrame, key: Column, value: Column, key_name: str, value_name: str) -> DataFrame:
    """Per key, ``value`` as at the key's latest event by (created_at, event_id)."""
    return (
        df.where(key.isNotNull())
        .groupBy(key.alias(key_name))
        .agg(F.max_by(value, F.struct("created_at", "event_id")).alias(value_name))
    )
