"""Approximate jobs meet their stated bounds; graph jobs match brute force."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tablewright.operators import graph, quality, sketches
from tablewright.operators.activity import approx_distinct_actors_per_day, lag_quantiles
from tablewright.sources.feeds import read_feed


def test_approx_distinct_actors_within_five_percent(spark, sf01):
    act = read_feed(spark, sf01, "activity_log")
    exact = {r.day: r.n for r in act.groupBy(F.to_date("created_at").alias("day")).agg(F.countDistinct("actor.id").alias("n")).collect()}
    got = {r.day: r.approx_actors for r in approx_distinct_actors_per_day(act).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def _rank_ok(values, q, v):
    n = len(values)
    return sum(x <= v for x in values) >= (q - 0.01) * n and sum(x < v for x in values) <= (q + 0.01) * n


def test_login_length_quantiles_within_rank_error(spark, sf01):
    acc = read_feed(spark, sf01, "account_snapshots")
    lengths = [r.n for r in acc.where(F.col("login").isNotNull()).select(F.char_length("login").alias("n")).collect()]
    r = quality.login_length_quantiles(acc).first()
    assert r.rows == len(lengths) and r.max_chars == max(lengths)
    for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert _rank_ok(lengths, q, v)


def test_lag_quantiles_within_rank_error(spark, sf01):
    act = read_feed(spark, sf01, "activity_log").dropDuplicates(["event_id"])
    lags = defaultdict(list)
    for r in act.select("event_type", ((F.unix_micros("received_at") - F.unix_micros("created_at")) / 1e6).alias("l")).collect():
        lags[r.event_type].append(r.l)
    for r in lag_quantiles(act).collect():
        vals = lags[r.event_type]
        assert r.events == len(vals) and math.isclose(r.max_lag, max(vals))
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.99, r.p99)


def test_approx_heavy_actors_bounds(spark, sf01):
    act = read_feed(spark, sf01, "activity_log").dropDuplicates(["event_id"])
    n = act.count()
    exact = {r.id: r.c / n for r in act.where(F.col("actor.id").isNotNull()).groupBy("actor.id").agg(F.count("*").alias("c")).collect()}
    got = {r.actor_id: r.approx_share for r in sketches.approx_heavy_actors(read_feed(spark, sf01, "activity_log")).collect()}
    for a, s in exact.items():
        if s >= 0.01:
            assert a in got
    for a, s in got.items():
        assert exact[a] >= 0.009 and abs(s - exact[a]) <= 0.001


def test_sampled_rejection_rate_bound_and_repeatable(spark, sf01):
    acc = read_feed(spark, sf01, "account_snapshots")
    a = quality.sampled_rejection_rate(acc, 0.5, 11).first()
    b = quality.sampled_rejection_rate(acc, 0.5, 11).first()
    assert a == b
    from tablewright.operators.conform import has_rejection
    from tablewright.sources.feeds import ACCOUNT_RENAMES
    from tablewright.specs import USERS

    total = acc.count()
    p = acc.where(has_rejection(acc, USERS, ACCOUNT_RENAMES)).count() / total
    fn = 0.5 * total
    assert abs(a.estimated_share - p) <= 4 * math.sqrt(p * (1 - p) / fn) + 2 / fn


def test_identity_components_match_union_find(spark, sf01):
    acc = read_feed(spark, sf01, "account_snapshots")
    act = read_feed(spark, sf01, "activity_log")
    edges = graph.identity_edges(acc, act).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a, b = find(("id", e.account_id)), find(("key", e.login_key))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for e in edges:
        members[find(("id", e.account_id))].append(e.account_id)
    want = {}
    for ids in members.values():
        ids = set(ids)
        for i in ids:
            want[i] = (min(ids), len(ids))
    got = {r.account_id: (r.cluster_id, r.cluster_size) for r in graph.account_identity_components(spark, acc, act).collect()}
    assert got == want


def test_rename_chains_match_a_direct_walk(spark):
    rows = [
        (1, "renamed", "2026-01-01 00:00:00", '{"old_name": "a", "new_name": "b"}'),
        (2, "renamed", "2026-01-02 00:00:00", '{"old_name": "b", "new_name": "c"}'),
        (3, "renamed", "2026-01-03 00:00:00", '{"old_name": "c", "new_name": "a"}'),
        (4, "renamed", "2026-01-01 00:00:00", '{"old_name": "x", "new_name": "y"}'),
        (5, "renamed", "2026-01-05 00:00:00", '{"old_name": "x", "new_name": "z"}'),
        (6, "renamed", "2026-01-06 00:00:00", '{"old_name": "q", "new_name": '),
        (7, "renamed", "2026-01-06 00:00:00", '{"old_name": "s", "new_name": 5}'),
        (7, "renamed", "2026-01-06 00:00:00", '{"old_name": "s", "new_name": 5}'),
    ]
    df = spark.createDataFrame(rows, "event_id long, event_type string, created_at string, payload string").withColumn(
        "created_at", F.to_timestamp("created_at")
    )
    got = {r.name: (r.final_name, r.hops) for r in graph.resolve_rename_chains(spark, df).collect()}
    assert got == {"a": ("c", 2), "b": ("a", 2), "c": ("b", 2), "x": ("z", 1)}


def test_long_chains_cycles_and_repeated_keys(spark):
    names = {f"n{i}": f"n{i + 1}" for i in range(1000)}
    names |= {"self": "self", "into": "self", "p": "q", "q": "r", "r": "p", "t2": "t1", "t1": "p", "u": "v", "v": "u"}
    rows = [(i, "renamed", f'{{"old_name": "{a}", "new_name": "{b}"}}') for i, (a, b) in enumerate(names.items())]
    rows.append((5000, "renamed", '{"old_name": "k", "x": 1, "x": 2, "new_name": "l"}'))
    df = spark.createDataFrame(rows, "event_id long, event_type string, payload string").withColumn("created_at", F.timestamp_seconds("event_id"))
    got = {r.name: (r.final_name, r.hops) for r in graph.resolve_rename_chains(spark, df).collect()}
    want = {f"n{i}": ("n1000", 1000 - i) for i in range(1000)}
    want |= {"self": ("self", 1), "into": ("self", 1), "p": ("r", 2), "q": ("p", 2), "r": ("q", 2), "t1": ("r", 3), "t2": ("r", 4)}
    assert got == want | {"u": ("v", 1), "v": ("u", 1), "k": ("l", 1)}


def _refuse(name):
    raise ValueError(name)


def test_rename_chains_on_the_feed_match_a_direct_walk(spark, sf01):
    import json

    act = read_feed(spark, sf01, "activity_log")
    latest = {}
    for r in act.where(F.col("event_type") == "renamed").select("event_id", "created_at", "payload").collect():
        try:
            o = json.loads(r.payload, parse_constant=_refuse)
        except (TypeError, ValueError):
            continue
        if isinstance(o, dict) and isinstance(o.get("old_name"), str) and isinstance(o.get("new_name"), str):
            key = (r.created_at, r.event_id)
            if o["old_name"] not in latest or key > latest[o["old_name"]][0]:
                latest[o["old_name"]] = (key, o["new_name"])
    nxt = {a: v[1] for a, v in latest.items()}
    want = {}
    for a, cur in nxt.items():
        seen, hops = {a, cur}, 1
        while cur in nxt and nxt[cur] not in seen:
            cur = nxt[cur]
            seen.add(cur)
            hops += 1
        want[a] = (cur, hops)
    got = {r.name: (r.final_name, r.hops) for r in graph.resolve_rename_chains(spark, act).collect()}
    assert got == want
