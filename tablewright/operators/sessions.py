"""Sessions of activity, and which accounts and repositories to fetch again because of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import rules
from tablewright.operators.activity import dedupe_events, event_order
from tablewright.operators.latest import GONE, latest_by_key


def actor_sessions(activity: DataFrame, pause_seconds: int = 1800, chunk_seconds: int = 21_600) -> DataFrame:
    """Each actor's events grouped into sessions that end before a longer pause than ``pause_seconds``.

    An actor behind a large part of all events must not be one task. So
    sessions are found within chunks of time first. Only those near an edge
    of their chunk can go on in another, and these are joined from one row
    per chunk and session.
    """
    events = dedupe_events(activity.where("actor.id IS NOT NULL").select("event_id", F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"), "created_at"))
    pause, chunk_length = pause_seconds * 1_000_000, chunk_seconds * 1_000_000
    at = F.unix_micros("created_at")

    def begins(previous_end: Column, start: Column) -> Column:
        return F.coalesce((start - previous_end > pause).cast("long"), F.lit(1).cast("long"))

    # A chunk is named by the time at which it starts. With NULL keys left out here and not by the join, all that follows shares one shuffle.
    timed = events.select("actor_id", "repo_id", at.alias("at"), (at - F.pmod(at, F.lit(chunk_length))).alias("chunk")).where("actor_id IS NOT NULL AND chunk IS NOT NULL")
    inside = Window.partitionBy("actor_id", "chunk").orderBy("at")
    so_far, throughout = (inside.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
    parts = timed.select("*", begins(F.lag("at").over(inside), F.col("at")).alias("begins"), F.min("at").over(throughout).alias("earliest"), F.max("at").over(throughout).alias("latest"))
    parts = parts.select("*", F.sum("begins").over(so_far).alias("part"), F.sum("begins").over(throughout).alias("parts"))
    from_before = (F.col("part") == 1) & (F.col("earliest") - F.col("chunk") < pause)
    into_next = (F.col("part") == F.col("parts")) & (F.col("chunk") + chunk_length - F.col("latest") <= pause)
    visits = parts.groupBy("actor_id", "chunk", "part", (from_before | into_next).alias("at_edge"), "repo_id").agg(
        F.count("*").alias("events"), F.min("at").alias("first"), F.max("at").alias("last")
    )

    def summed(visits: DataFrame, session: list[str], repos: Column) -> DataFrame:
        start, end = F.timestamp_micros(F.min("first")), F.timestamp_micros(F.max("last"))
        return visits.groupBy("actor_id", *session).agg(start.alias("session_start"), end.alias("session_end"), F.sum("events").alias("events"), repos.alias("repos")).drop(*session)

    at_edges = visits.where("at_edge")
    spans = at_edges.groupBy("actor_id", "chunk", "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    across = Window.partitionBy("actor_id").orderBy("first")
    sessions = spans.withColumn("begins", begins(F.lag("last").over(across), F.col("first")))
    sessions = sessions.select("actor_id", "chunk", "part", F.sum("begins").over(across.rowsBetween(Window.unboundedPreceding, 0)).alias("session"))
    joined = summed(at_edges.join(sessions, ["actor_id", "chunk", "part"]), ["session"], F.countDistinct("repo_id"))
    return summed(visits.where("NOT at_edge"), ["chunk", "part"], F.count("repo_id")).union(joined)


def refetch_reasons(activity: DataFrame, snapshots: DataFrame, kind: str, who: str, event_name: str, fetched_name: str) -> DataFrame:
    """Ids of the feed whose last fetch later activity shows to be missing or outdated.

    ``missing``: never fetched. ``returned``: gone at the last fetch, active
    since. ``renamed``: active since under another name (case and outer
    spaces ignored). Returns kind, id, reason, last_fetched_at, newer_events.
    """
    fetches = snapshots.select(rules.bigint_value(F.col("id")).alias("id"), "fetched_at", "record_id", "http_status", F.col(fetched_name).alias("fetched_name"))
    last = latest_by_key(fetches.where("id IS NOT NULL"), ["id"], ["fetched_at", "record_id"], ["fetched_at", "http_status", "fetched_name"])
    events = dedupe_events(activity.select("event_id", "created_at", F.col(f"{who}.id").alias("id"), F.col(f"{who}.{event_name}").alias("name")).where("id IS NOT NULL"))
    newer = F.col("fetched_at").isNull() | (F.col("created_at") > F.col("fetched_at"))
    seen = events.join(last, "id", "left").groupBy("id").agg(
        F.any_value("fetched_at").alias("last_fetched_at"),
        F.any_value("http_status").alias("http_status"),
        F.any_value("fetched_name").alias("fetched_name"),
        F.count_if(newer).alias("newer_events"),
        F.max_by("name", F.when(newer & F.col("name").isNotNull(), event_order())).alias("name"),
    )
    renamed = F.col("name").isNotNull() & ~F.lower(F.trim("name")).eqNullSafe(F.lower(F.trim("fetched_name")))
    reason = (
        F.when(F.col("last_fetched_at").isNull(), "missing")
        .when((F.col("http_status") == GONE) & (F.col("newer_events") > 0), "returned")
        .when((F.col("http_status") != GONE) & (F.col("newer_events") > 0) & renamed, "renamed")
    )
    return seen.select(F.lit(kind).alias("kind"), "id", reason.alias("reason"), "last_fetched_at", "newer_events").where("reason IS NOT NULL")


def refetch_plan(activity: DataFrame, account_snapshots: DataFrame, repo_snapshots: DataFrame) -> DataFrame:
    """The accounts and repositories to fetch next, with the reason."""
    return refetch_reasons(activity, account_snapshots, "accounts", "actor", "login", "login").unionByName(
        refetch_reasons(activity, repo_snapshots, "repositories", "repo", "name", "name")
    )
