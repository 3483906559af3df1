"""Joining events with the state that held when they happened.

A plain as-of join puts all rows of a key into one ordered window, which an
account behind a third of all events would turn into one endless task. Here
a key's timeline is cut into chunks first. The state that holds when a chunk
begins is computed from one row per chunk and added to the chunk as its
first row, so that each chunk finds its own answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import rules
from tablewright.operators.activity import dedupe_events
from tablewright.operators.latest import GONE, latest_account_state, latest_repository_state, snapshot_candidates
from tablewright.operators.reconcile import repository_owner
from tablewright.sources.feeds import ACCOUNT_RENAMES
from tablewright.specs import USERS


def with_state_as_of(events: DataFrame, states: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Every event with the latest state of its key that is not younger, as column ``state``.

    ``events`` has the columns key, ts and event (a struct), ``states`` has
    key, ts, tie and state (a struct). Of states with the same ts the largest
    tie holds. Events without a key or an earlier state have a NULL state.
    """
    chunk = F.floor(F.unix_micros("ts") / F.lit(chunk_seconds * 1_000_000))
    # Events without a key meet no state, so they are spread by their content.
    spread = F.when(F.col("key").isNull(), F.pmod(F.xxhash64("event"), F.lit(1 << 20))).otherwise(chunk)
    happened = events.select("key", spread.alias("chunk"), "ts", "event")
    known = states.where(F.col("key").isNotNull()).select("key", chunk.alias("chunk"), "ts", "tie", "state")

    last = F.max_by(F.struct("ts", "tie", "state"), F.struct("ts", "tie")).alias("last")
    chunks = known.groupBy("key", "chunk").agg(last).unionByName(
        happened.where(F.col("key").isNotNull()).select("key", "chunk").distinct(), allowMissingColumns=True
    )
    chunks = chunks.groupBy("key", "chunk").agg(F.first("last", ignorenulls=True).alias("last"))
    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("key", "chunk", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    carried = carried.where(F.col("carried").isNotNull()).select("key", "chunk", "carried.*")

    rows = known.unionByName(carried).unionByName(happened, allowMissingColumns=True)
    so_far = Window.partitionBy("key", "chunk").orderBy("ts", F.col("event").isNotNull(), "tie").rowsBetween(Window.unboundedPreceding, 0)
    held = rows.withColumn("state", F.last("state", ignorenulls=True).over(so_far))
    return held.where(F.col("event").isNotNull()).select("key", "ts", "event", "state")


def activity_with_account_state(activity: DataFrame, account_snapshots: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Each event once, with its actor's account as last fetched before the event.

    An account is ``live`` or ``gone`` by that fetch, or ``unknown`` if there was none.
    """
    once = dedupe_events(activity.select("event_id", "event_type", "created_at", F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id")))
    events = once.select(F.col("actor_id").alias("key"), F.col("created_at").alias("ts"), F.struct(*once.columns).alias("event"))
    state = F.struct("http_status", "fetched_at", "login", "type", "site_admin").alias("state")
    states = snapshot_candidates(account_snapshots, USERS, ACCOUNT_RENAMES, "users_id").select(
        F.col("users_id").alias("key"), F.col("fetched_at").alias("ts"), F.col("record_id").alias("tie"), state
    )
    status = F.when(F.col("state").isNull(), "unknown").when(F.col("state.http_status") == GONE, "gone").otherwise("live")
    return with_state_as_of(events, states, chunk_seconds).select(
        "event.*", status.alias("account_status"), "state.fetched_at", "state.login", "state.type", "state.site_admin"
    )


def repository_owner_links(repo_snapshots: DataFrame, account_snapshots: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Each live repository with the account that held its owner's login when the repository was fetched.

    If no account was fetched under that login by then, the first one fetched
    later counts. ``claimants`` are all accounts ever fetched under the login.
    """
    owner = F.lower(repository_owner(F.col("name")))
    repos = latest_repository_state(repo_snapshots).select("repositories_id", "name", "fetched_at", F.when(owner != "", owner).alias("owner_key"))
    events = repos.select(F.col("owner_key").alias("key"), F.col("fetched_at").alias("ts"), F.struct("repositories_id", "name", "owner_key").alias("event"))
    claims = account_snapshots.where(F.col("http_status") == 200).select(
        F.lower(F.trim("login")).alias("key"), F.col("fetched_at").alias("ts"), F.col("record_id").alias("tie"), rules.bigint_value(F.col("id")).alias("claimant")
    ).where(F.col("key").isNotNull() & F.col("claimant").isNotNull())
    by_login = claims.groupBy(F.col("key").alias("owner_key")).agg(
        F.min_by("claimant", F.struct("ts", "tie")).alias("first_claimant"), F.countDistinct("claimant").alias("claimants")
    )
    held = with_state_as_of(events, claims.select("key", "ts", "tie", F.struct("claimant").alias("state")), chunk_seconds)
    links = held.select("event.*", "state.claimant").join(by_login, "owner_key", "left").select(
        "repositories_id", "name", "owner_key", F.coalesce("claimant", "first_claimant").alias("users_id"), F.coalesce("claimants", F.lit(0)).alias("claimants")
    )
    logins = latest_account_state(account_snapshots).select("users_id", F.col("login").alias("current_login"))
    return links.join(logins, "users_id", "left").select("repositories_id", "name", "owner_key", "users_id", "claimants", "current_login")
