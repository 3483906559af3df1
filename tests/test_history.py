"""Login runs split into small time chunks still equal a straight walk over each account."""

import datetime as dt
import random

from tablewright.operators import history


def brute_runs(rows):
    """rows: (id, ts, rid, login) -> {id: [(login, first_ts, last_ts, n)]}"""
    out = {}
    for rid_, ts, rec, login in sorted(set(rows), key=lambda r: (r[0], r[1], r[2])):
        runs = out.setdefault(rid_, [])
        k = login.strip().lower()
        if runs and runs[-1][0] == k:
            r = runs[-1]
            runs[-1] = (k, r[1], r[2], ts, r[4] + 1)
        else:
            runs.append((k, login.strip(), ts, ts, 1))
    return out


def make_rows():
    rnd = random.Random(5)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    rec = 0
    for acct, n in ((1, 400), (2, 30), (3, 5)):
        names = ["alpha", " Alpha ", "beta", "gamma", "ALPHA"]
        cur = 0
        for i in range(n):
            if rnd.random() < 0.05:
                cur = (cur + 1) % len(names)
            rec += 1
            ts = t0 + dt.timedelta(minutes=7 * i + rnd.randint(0, 3))
            row = (acct, ts, rec, names[cur])
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)  # a redelivered copy
    return rows


def test_chunked_runs_equal_a_straight_walk(spark):
    rows = make_rows()
    df = spark.createDataFrame(
        [(str(a), ts, rec, 200, login) for a, ts, rec, login in rows],
        "id string, fetched_at timestamp, record_id long, http_status int, login string",
    )
    want = brute_runs(rows)
    for chunk in (60, 3600, 86400 * 30):
        got = {}
        for r in history.login_history(df, chunk_seconds=chunk).orderBy("users_id", "valid_from").collect():
            got.setdefault(r.users_id, []).append((r.login, r.valid_from, r.snapshots))
        assert got == {k: [(v[1], v[2], v[4]) for v in runs] for k, runs in want.items()}
        renames = history.login_renames(df, chunk_seconds=chunk).collect()
        assert len(renames) == sum(len(v) - 1 for v in want.values())
