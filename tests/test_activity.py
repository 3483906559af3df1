"""Activity operators on small hand-built feeds with odd rows (NULL actors, ties, copies, long values)."""

import datetime as dt

from pyspark.sql import functions as F

from tablewright.operators import activity as act
from tablewright.sources.feeds import ACTIVITY_LOG, FEED_SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def feed(spark, rows):
    """rows: (event_id, type, actor_id, login, repo_id, repo_name, created, received, payload); made up for the test."""
    data = [
        (
            e,
            t,
            None if a is None else (a, login, login, None, None, None),
            (r, name, None),
            None,
            True,
            c,
            rc,
            p,
        )
        for e, t, a, login, r, name, c, rc, p in rows
    ]
    return spark.createDataFrame(data, FEED_SCHEMAS[ACTIVITY_LOG])


def rows_basic():
    h = dt.timedelta(hours=1)
    s = dt.timedelta(seconds=1)
    return [
        (1, "push", 10, "bot", 100, "o/a", T0, T0 + h, "{}"),  # exactly one hour: not late
        (2, "push", 10, "bot", 100, "o/a", T0, T0 + h + s, "{}"),  # one second more: late
        (2, "push", 10, "bot", 100, "o/a", T0, T0 + h + s, "{}"),  # a redelivered copy
        (3, "watch", None, None, 200, "o/b", T0 + 2 * h, T0 + 2 * h, None),  # actor removed
        (4, "watch", 11, "x" * 256, 200, "o/b2", T0 + 3 * h, T0 + 3 * h, '{"a":'),  # long login, truncated payload
        (5, "fork", 12, "c", 300, "o/c", T0 - 13 * h, T0, '{"a":1} x'),  # previous UTC day, trailing text
    ]


def test_late_events_threshold_and_copies(spark):
    got = act.late_events(feed(spark, rows_basic())).orderBy("event_id").collect()
    assert [(r.event_id, r.lag_seconds) for r in got] == [(2, 3601.0), (5, 13 * 3600.0)]


def test_heavy_share_counts_null_actors_in_the_total(spark):
    got = {r.actor_id: (r.events, r.share) for r in act.heavy_actor_share(feed(spark, rows_basic()), 0.3).collect()}
    assert got == {10: (2, 2 / 5)}


def test_daily_counts_use_utc_days_and_distinct_ids(spark):
    got = {(str(r.day), r.event_type): (r.events, r.actors, r.repos) for r in act.daily_event_counts(feed(spark, rows_basic())).collect()}
    assert got[("2026-03-01", "push")] == (2, 1, 1)
    assert got[("2026-03-01", "watch")] == (2, 1, 1)
    assert got[("2026-02-28", "fork")] == (1, 1, 1)


def test_top_repositories_break_ties_by_id(spark):
    got = [(r.rank, r.repo_id, r.events, r.latest_name) for r in act.top_repositories_by_events(feed(spark, rows_basic()), 2).collect()]
    assert got == [(1, 100, 2, "o/a"), (2, 200, 2, "o/b2")]


def test_accounts_from_activity_leave_out_long_values(spark):
    got = {r.users_id: r.login for r in act.accounts_from_activity(feed(spark, rows_basic())).collect()}
    assert got == {10: "bot", 12: "c"}


def test_payload_problems(spark):
    got = {r.event_id: (r.problem, r.payload_chars) for r in act.payload_problems(feed(spark, rows_basic())).collect()}
    assert got == {3: ("missing", None), 4: ("malformed", 5), 5: ("malformed", 9)}


def test_dedupe_keeps_each_event_once(spark):
    out = act.dedupe_events(feed(spark, rows_basic()))
    assert out.count() == 5 and out.select("event_id").distinct().count() == 5
    assert out.where(F.col("event_id") == 2).first().received_at == T0 + dt.timedelta(hours=1, seconds=1)
