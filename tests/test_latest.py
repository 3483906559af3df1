"""Winner rules of latest state and merges on hand-built snapshots (made up for the test)."""

import datetime as dt

from tablewright.operators.latest import latest_account_state
from tablewright.plans import loads
from tablewright.plans.jobs import new_database
from tablewright.sources.feeds import ACCOUNT_SNAPSHOTS, FEED_SCHEMAS

T = dt.datetime(2026, 2, 1)


def snaps(spark, rows):
    """rows: (record_id, batch_id, minutes after T, status, login, id)."""
    cols = FEED_SCHEMAS[ACCOUNT_SNAPSHOTS].names
    data = []
    for rec, batch, minutes, status, login, ident in rows:
        values = {c: None for c in cols}
        values.update(record_id=rec, batch_id=batch, fetched_at=T + dt.timedelta(minutes=minutes), http_status=status, login=login, id=ident)
        data.append(tuple(values[c] for c in cols))
    return spark.createDataFrame(data, FEED_SCHEMAS[ACCOUNT_SNAPSHOTS])


ROWS = [
    (1, 0, 10, 200, "new", "7"),
    (2, 1, 5, 200, "older-but-later-batch", " 7 "),  # arrives later, fetched earlier
    (3, 0, 10, 200, "tie-smaller-record", "+8"),
    (4, 0, 10, 200, "tie-larger-record", "8"),
    (5, 0, 1, 200, "alive", "9"),
    (6, 1, 2, 404, None, "9"),  # gone afterwards
    (7, 2, 0, 200, "stale-late-row", "9"),  # late and older than the 404
    (8, 0, 3, 200, "x" * 300, "10"),  # rejected login: not a candidate
    (9, 0, 1, 200, "kept", "10"),
    (9, 0, 1, 200, "kept", "10"),  # a copy
    (10, 0, 4, 200, "bad id", "1.5"),
]


def test_latest_state_winners(spark):
    got = {r.users_id: (r.login, r.record_id) for r in latest_account_state(snaps(spark, ROWS)).collect()}
    assert got == {7: ("new", 1), 8: ("tie-larger-record", 4), 10: ("kept", 9)}


def test_merge_by_batches_matches_latest_state_and_remerge_is_stable(spark):
    df = snaps(spark, ROWS)
    db = new_database(spark, "t_latest")
    a = {r.users_id: r.login for r in loads.upsert_accounts(spark, db, df).collect()}
    assert a == {7: "new", 8: "tie-larger-record", 10: "kept"}
    again = {r.users_id: r.login for r in loads.upsert_accounts(spark, db, df.where("batch_id = 1")).collect()}
    assert again == a
