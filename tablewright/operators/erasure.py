"""Removing the personal data of deleted accounts from the activity feed.

An account's logins appear in its events, but also in the names and links of repositories that other
people were active in. So every place in a text where a login could stand is cut out and joined with the
logins to erase, which costs the same however many accounts are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import rules
from tablewright.operators.activity import dedupe_events
from tablewright.operators.history import deleted_accounts
from tablewright.operators.latest import latest_account_state
from tablewright.workspace import ensure_checkpoint_dir

BOUNDARY = '[ /"]'  # what may stand right before a login
INSIDE = '[^ /"]'


def plain_login(login: Column) -> Column:
    return F.lower(F.trim(login))


def erased_logins(account_snapshots: DataFrame, activity: DataFrame, deleted: DataFrame) -> DataFrame:
    """Every `login` that a deleted account ever had, but for those that a live account has now."""
    held = account_snapshots.select(rules.bigint_value(F.col("id")).alias("users_id"), "login").union(activity.select("actor.id", "actor.login"))
    held = held.select("users_id", plain_login(F.col("login")).alias("login")).where("login <> ''").distinct()
    current = latest_account_state(account_snapshots).select(plain_login(F.col("login")).alias("login"))
    return held.join(deleted, "users_id", "left_semi").select("login").distinct().join(current, "login", "left_anti")


def owners_named(text: Column, inner: list[int]) -> Column:
    """What stands before a slash and after a boundary in a text, with so many boundary characters inside."""
    pattern = lambda n: F.lit(f"(?<!{INSIDE})(?=((?:{INSIDE}*+{BOUNDARY}){{{n}}}{INSIDE}*+)/)")
    found = [F.regexp_extract_all(F.lower(text), pattern(n), F.lit(1)) for n in inner]
    return F.array_distinct(F.concat(*found)) if found else F.array().cast("array<string>")


def erase_deleted_accounts(activity: DataFrame, account_snapshots: DataFrame) -> DataFrame:
    """Each event once, without the personal data of accounts whose latest fetch reports them gone.

    The fields of `actor` are NULL where it is such an account. `org_login` is NULL if it is one of their
    logins, and `repo.name`, `repo.url` and `payload` are where they hold one as the owner in a path. A login
    that a live account has taken over stays. No event is lost, and repository ids stay.
    """
    ensure_checkpoint_dir(activity.sparkSession)
    deleted = deleted_accounts(account_snapshots).select("users_id").checkpoint()
    logins = erased_logins(account_snapshots, activity, deleted).checkpoint()
    # Nearly always only 0. Logins have bounded length, and so has this list.
    inner = sorted(r.n for r in logins.select(F.length(F.regexp_replace("login", INSIDE, "")).alias("n")).distinct().collect())

    places = {
        "org_login": F.array(plain_login(F.col("org_login"))),
        "name": owners_named(F.col("repo.name"), inner),
        "url": owners_named(F.col("repo.url"), inner),
        "payload": owners_named(F.col("payload"), inner),
    }
    named = activity.select("event_id", F.explode(F.array(*(F.struct(F.lit(k).alias("place"), v.alias("logins")) for k, v in places.items()))).alias("at"))
    named = named.select("event_id", "at.place", F.explode("at.logins").alias("login")).join(logins, "login", "left_semi").select("event_id", "place")
    acted = activity.select("event_id", F.col("actor.id").alias("users_id")).join(deleted, "users_id", "left_semi").select("event_id", F.lit("actor"))
    marks = named.union(acted).groupBy("event_id").agg(F.collect_set("place").alias("erased"))

    erased = lambda place: F.coalesce(F.array_contains("erased", place), F.lit(False))
    nobody = F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in activity.schema["actor"].dataType))
    cleaned = {
        "actor": F.when(erased("actor"), nobody).otherwise(F.col("actor")),
        "repo": F.when(F.col("repo").isNotNull(), F.struct("repo.id", *(F.when(~erased(c), F.col(f"repo.{c}")).alias(c) for c in ("name", "url")))),
        "org_login": F.when(~erased("org_login"), F.col("org_login")),
        "payload": F.when(~erased("payload"), F.col("payload")),
    }
    events = dedupe_events(activity).join(marks, "event_id", "left")
    return events.select(*(cleaned.get(c, F.col(c)).alias(c) for c in activity.columns))
