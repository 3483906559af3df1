"""Sessions equal a walk over each actor's events, however time is cut into chunks."""

import datetime as dt
import random

import pytest

from tablewright.operators import sessions


@pytest.mark.parametrize("chunk", [600, 3600, 10**7])
def test_sessions_equal_a_walk(spark, chunk):
    pick, t0 = random.Random(2), dt.datetime(2026, 3, 1)
    events = [(i, pick.choice([1, 1, 1, 2, None]), pick.choice([5, 6, 7, None]), t0 + dt.timedelta(minutes=pick.choice([10, 30, 31]) * pick.randint(0, 120))) for i in range(200)]
    want = []
    for actor in (1, 2):
        last = None
        for _, _, repo, when in sorted((e for e in events if e[1] == actor), key=lambda e: e[3]):
            if last is None or when - last > dt.timedelta(minutes=30):
                want.append([actor, when, when, 0, set()])
            want[-1][2], last = when, when
            want[-1][3] += 1
            want[-1][4] |= {repo} - {None}
    rows = [(i, (a,), (r,), t) for i, a, r, t in events + events[:50]]
    df = spark.createDataFrame(rows, "event_id long, actor struct<id: long>, repo struct<id: long>, created_at timestamp")
    got = sorted(map(tuple, sessions.actor_sessions(df, chunk_seconds=chunk).collect()))
    assert got == sorted((a, s, e, n, len(r)) for a, s, e, n, r in want)


def test_only_sessions_near_an_edge_of_their_chunk_are_shuffled_again(spark):
    at = lambda minutes: dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minutes)
    # Chunks of two hours: 100 and 130 are just close enough across an edge, 180 lies inside a chunk, 215 and 246 are too far apart.
    rows = [(i, (1,), (i % 2,), at(m)) for i, m in enumerate([130, 180, 246, 100, 215, 101])]
    odd = [(10, (1,), (1,), None), (11, None, (1,), at(5)), (12, (2,), None, at(0)), (12, (2,), None, at(0))]
    df = spark.createDataFrame(rows + odd, "event_id long, actor struct<id: long>, repo struct<id: long>, created_at timestamp")
    got = sessions.actor_sessions(df, chunk_seconds=7200)
    want = [(1, at(100), at(130), 3, 2), (1, at(180), at(180), 1, 1), (1, at(215), at(215), 1, 1), (1, at(246), at(246), 1, 1), (2, at(0), at(0), 1, 0)]
    assert sorted(map(tuple, got.collect())) == want
    assert "Join" not in got._jdf.queryExecution().sparkPlan().children().apply(0).toString()
    # Where the shuffle by chunk is used again, the plan does not repeat what lies below it.
    final = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning(event_id") == 1, final
