"""Cross-feed reconciliation: activity against snapshots, repositories against accounts.

Each side is first aggregated to one row per key, and only then joined, so
the join sees no hot key however skewed the raw feeds are; the sizes of the
aggregated sides are left to the planner (AQE picks broadcast or
sort-merge from runtime statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import rules
from tablewright.operators.activity import event_order, accounts_from_activity, repository_event_counts
from tablewright.operators.latest import latest_account_state
from tablewright.specs import USERS


def accepted_ids(snapshots: DataFrame, name: str, live_only: bool = False) -> DataFrame:
    """Distinct ids accepted by the BIGINT rule, as column ``name``."""
    df = snapshots.where(F.col("http_status") == 200) if live_only else snapshots
    return df.select(rules.bigint_value(F.col("id")).alias(name)).where(F.col(name).isNotNull()).distinct()


def orphan_activity_repos(activity: DataFrame, repo_snapshots: DataFrame) -> DataFrame:
    """Repositories of the feed that no repository snapshot has: repo_id, events, latest_name."""
    fetched = accepted_ids(repo_snapshots, "repo_id")
    return repository_event_counts(activity).join(fetched, "repo_id", "left_anti")


def activity_actor_reconciliation(activity: DataFrame, account_snapshots: DataFrame) -> DataFrame:
    """Each actor against the account feed: events, logins on both sides, known, login_agrees."""
    actors = (
        activity.where(F.col("actor.id").isNotNull())
        .select(F.col("actor.id").alias("actor_id"), "event_id", "created_at", F.col("actor.login").alias("login"))
        .groupBy("actor_id")
        .agg(F.countDistinct("event_id").alias("events"), F.max_by("login", event_order()).alias("activity_login"))
    )
    snaps = (
        account_snapshots.where(F.col("http_status") == 200)
        .select(rules.bigint_value(F.col("id")).alias("actor_id"), "login", "fetched_at", "record_id")
        .where(F.col("actor_id").isNotNull())
        .groupBy("actor_id")
        .agg(F.max_by("login", F.struct("fetched_at", "record_id")).alias("snapshot_login"))
        .withColumn("known", F.lit(True))
    )
    j = actors.join(snaps, "actor_id", "left")
    agrees = F.coalesce(
        F.lower(F.trim(F.col("activity_login"))) == F.lower(F.trim(F.col("snapshot_login"))), F.lit(False)
    )
    return j.select(
        "actor_id",
        "events",
        "activity_login",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "snapshot_login",
        agrees.alias("login_agrees"),
    )


def complete_users(account_snapshots: DataFrame, activity: DataFrame) -> DataFrame:
    """Every known account once: latest fetched state, else the activity-derived row, with its source."""
    fetched = latest_account_state(account_snapshots).select(*USERS.names, F.lit("snapshot").alias("source"))
    seen = accepted_ids(account_snapshots, "users_id")
    only_active = (
        accounts_from_activity(activity).join(seen, "users_id", "left_anti").select(*USERS.names, F.lit("activity").alias("source"))
    )
    return fetched.unionByName(only_active)


def repository_owner(name) -> F.Column:
    """The part of a full name before the first '/', trimmed; NULL without a slash."""
    return F.when(F.instr(name, "/") > 0, F.trim(F.substring_index(name, "/", 1)))


def repository_owner_unknown(latest_repos: DataFrame, latest_accounts: DataFrame) -> DataFrame:
    """Live repositories whose owner is NULL or matches no live login (trimmed, case ignored)."""
    logins = latest_accounts.select(F.lower(F.trim(F.col("login"))).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    repos = latest_repos.select("repositories_id", "name", repository_owner(F.col("name")).alias("owner")).withColumn(
        "_k", F.lower(F.col("owner"))
    )
    return repos.join(logins, "_k", "left_anti").select("repositories_id", "name", "owner")


def account_type_breakdown(latest_accounts: DataFrame) -> DataFrame:
    """Live accounts per (type, site_admin) exactly as stored; NULLs form their own groups."""
    return latest_accounts.groupBy("type", "site_admin").agg(F.count("users_id").alias("accounts"))
