"""Analytics over the public activity feed.

The feed is large and skewed: one bot produces about a tenth of all events
and one repository a few percent. Every operator here aggregates with
``groupBy`` (partial aggregation runs map-side, so a hot key arrives at the
shuffle pre-combined) and joins only tables already aggregated to one row
per key. Redelivered copies share ``event_id`` and are identical, so
filters run before de-duplication and the de-duplicating shuffle moves only
the rows that survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import rules
from tablewright.functions.json_check import not_an_object
from tablewright.operators.latest import latest_event_value
from tablewright.specs import USERS

def event_order() -> F.Column:
    """Ordering of events: created_at, ties to the larger event_id."""
    return F.struct("created_at", "event_id")


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later, earlier):
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def dedupe_events(activity: DataFrame) -> DataFrame:
    """Each event once: copies share event_id and are identical, so any copy will do."""
    return activity.dropDuplicates(["event_id"])


def daily_event_counts(activity: DataFrame) -> DataFrame:
    """(day, event_type, events, actors, repos) with distinct event, actor and repository counts."""
    return (
        activity.select(
            utc_day(F.col("created_at")).alias("day"),
            "event_type",
            "event_id",
            F.col("actor.id").alias("actor_id"),
            F.col("repo.id").alias("repo_id"),
        )
        .groupBy("day", "event_type")
        .agg(
            F.countDistinct("event_id").alias("events"),
            F.countDistinct("actor_id").alias("actors"),
            F.countDistinct("repo_id").alias("repos"),
        )
    )


def repository_event_counts(activity: DataFrame) -> DataFrame:
    """(repo_id, events, latest_name) for every repository of the feed."""
    events = (
        activity.where(F.col("repo.id").isNotNull())
        .select(F.col("repo.id").alias("repo_id"), "event_id", "created_at", F.col("repo.name").alias("name"))
        .groupBy("repo_id")
        .agg(
            F.countDistinct("event_id").alias("events"),
            F.max_by("name", event_order()).alias("latest_name"),
        )
    )
    return events


def top_repositories_by_events(activity: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` repositories with the most distinct events: rank, repo_id, events, latest_name."""
    top = repository_event_counts(activity).orderBy(F.desc("events"), F.asc("repo_id")).limit(n)
    # The window runs over at most n rows left by the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("repo_id")))
    return top.select(rank.cast("int").alias("rank"), "repo_id", "events", "latest_name")


def actor_event_counts(activity: DataFrame) -> DataFrame:
    return (
        activity.where(F.col("actor.id").isNotNull())
        .select(F.col("actor.id").alias("actor_id"), "event_id")
        .groupBy("actor_id")
        .agg(F.countDistinct("event_id").alias("events"))
    )


def heavy_actor_share(activity: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Actors with at least ``min_share`` of all distinct events: actor_id, events, share."""
    total = activity.agg(F.countDistinct("event_id").alias("n")).scalar()
    counts = actor_event_counts(activity)
    return counts.where(F.col("events") >= F.lit(min_share) * total).select(
        "actor_id", "events", (F.col("events") / total).cast("double").alias("share")
    )


def late_events(activity: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Events delivered more than ``threshold_seconds`` after they happened, each once."""
    lag = seconds_between(F.col("received_at"), F.col("created_at"))
    return (
        activity.select("event_id", "event_type", "created_at", "received_at")
        .where(F.col("received_at") > F.col("created_at") + F.make_interval(secs=F.lit(threshold_seconds)))
        .dropDuplicates(["event_id"])
        .select("event_id", "event_type", "created_at", "received_at", lag.alias("lag_seconds"))
    )


def payload_problems(activity: DataFrame) -> DataFrame:
    """Events whose payload is NULL ('missing') or not exactly one JSON object ('malformed')."""
    return (
        not_an_object(activity.select("event_id", "event_type", "payload"), "payload")
        .dropDuplicates(["event_id"])
        .select(
            "event_id",
            "event_type",
            F.when(F.col("payload").isNull(), F.lit("missing")).otherwise(F.lit("malformed")).alias("problem"),
            F.char_length("payload").cast("int").alias("payload_chars"),
        )
    )


def _fits(*cols) -> F.Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & rules.varchar_ok(c, 255)
    return ok


def accounts_from_activity(activity: DataFrame) -> DataFrame:
    """users rows for every actor, from its latest event; rows with an over-long value are left out."""
    latest = latest_event_value(activity, F.col("actor.id"), F.col("actor"), "users_id", "a")
    fields = {
        "login": F.col("a.login"),
        "users_id": F.col("users_id"),
        "avatar_url": F.col("a.avatar_url"),
        "gravatar_id": F.col("a.gravatar_id"),
        "url": F.col("a.url"),
    }
    cols = [fields.get(c.name, F.lit(None)).cast(c.spark_type).alias(c.name) for c in USERS.columns]
    return latest.where(_fits(F.col("a.login"), F.col("a.avatar_url"), F.col("a.gravatar_id"), F.col("a.url"))).select(
        *cols
    )


def repositories_from_activity(activity: DataFrame) -> DataFrame:
    """repositories rows for every repository, named as at its latest event."""
    latest = latest_event_value(activity, F.col("repo.id"), F.col("repo"), "repositories_id", "r")
    return latest.where(_fits(F.col("r.name"), F.col("r.url"))).select(
        "repositories_id", F.col("r.name").alias("name"), F.col("r.url").alias("url")
    )


def lag_quantiles(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event_type: events, approximate p50 and p99 delivery lag (rank error 1/accuracy), exact max."""
    lag = seconds_between(F.col("received_at"), F.col("created_at"))
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return (
        dedupe_events(activity.select("event_id", "event_type", "created_at", "received_at"))
        .select("event_type", lag.alias("lag"))
        .groupBy("event_type")
        .agg(F.count("*").alias("events"), q.alias("q"), F.max("lag").alias("max_lag"))
        .select("event_type", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), "max_lag")
    )


def approx_distinct_actors_per_day(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of distinct non-NULL actors (relative std. error ``rsd``)."""
    return (
        activity.select(utc_day(F.col("created_at")).alias("day"), F.col("actor.id").alias("actor_id"))
        .groupBy("day")
        .agg(F.approx_count_distinct("actor_id", rsd).cast("double").alias("approx_actors"))
    )
