"""Heavy hitters: the actors behind at least a given share of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import ensure_checkpoint_dir


def approx_heavy_actors(activity: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Actors with a share of at least ``min_share`` of all events: actor_id, approx_share.

    Copies of an event are removed across the whole feed, wherever they were
    delivered. Counting then sums up within each task before the shuffle, so
    an actor behind a third of all events costs no more than any other. The
    total, events without an actor included, comes from the same counts.
    """
    ensure_checkpoint_dir(activity.sparkSession)
    events = activity.groupBy("event_id").agg(F.first("actor.id").alias("actor_id"))
    counts = events.groupBy("actor_id").agg(F.count("*").alias("events")).checkpoint()
    total = counts.agg(F.sum("events")).scalar()
    share = F.col("events") / total
    return counts.where(F.col("actor_id").isNotNull() & (share >= min_share)).select("actor_id", share.cast("double").alias("approx_share"))
