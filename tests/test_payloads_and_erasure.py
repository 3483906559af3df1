"""Payload columns against Python's JSON reader, and the erasure of deleted accounts on invented events."""

import datetime as dt
import json
import os

import pytest
from tablewright.operators import erasure, payloads
from tablewright.plans import jobs

NOW = dt.datetime(2026, 3, 1)
EVENT = "event_id long, event_type string, actor struct<id: long, login: string>, repo struct<id: long, name: string, url: string>, org_login string, created_at timestamp, payload string"


def expected(text):
    def refuse(name):
        raise ValueError(name)

    try:
        value = json.loads(text or "", parse_constant=refuse, parse_float=lambda s: None)
    except ValueError:
        value = None
    ok = isinstance(value, dict)
    fits = {"string": lambda x: isinstance(x, str), "long": lambda x: type(x) is int and -(2**63) <= x < 2**63}
    return ok, *((value[m] if ok and m in value and fits[kind](value[m]) else None) for m, kind in payloads.MEMBERS.items())


def test_members_of_odd_payloads(spark):
    texts = [
        '{"number": 5, "action": " opened\\n\\u00e9 "}', '{"number": 5.0, "size": 1e2, "forkee_id": -0}', '{"number": "5", "action": 5, "ref": null}',
        '{"number": 9223372036854775807, "size": -9223372036854775808, "forkee_id": 9223372036854775808}', '{"ref": "a", "ref": "b", "tag": "x", "tag": null}',
        '{"head": {"a": 1, "a": 2}, "body": "kept"}', '{"Action": "other case", "x": {"action": "deeper"}}', '{"action": "a"} {}', '{"action": "a"', "[]", "", None, "{}", '{"size": NaN}', "{'tag': 'x'}",
        '{"size": true, "message": ["a"]}', '{"size": ' + "9" * 1200 + ', "message": "kept"}',
    ]
    rows = [(i, "t", (1, "a"), None, None, NOW, t) for i, t in enumerate(texts)]
    got = payloads.payload_columns(spark.createDataFrame(rows + rows[:3], EVENT)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r)[5:] == expected(texts[r.event_id]), texts[r.event_id]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_members_of_whole_feeds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    texts = dict(spark.read.parquet(os.path.join(path, "activity_log.parquet")).select("event_id", "payload").collect())
    got = jobs.activity_payload_columns(spark, path).collect()
    assert len(got) == len(texts)
    assert all(tuple(r)[5:] == expected(texts[r.event_id]) for r in got)


def test_only_logins_of_deleted_accounts_are_erased(spark):
    """Accounts 1 and 2 are gone; account 3 has taken over a login of account 2."""
    fetched = [("1", "Gone", 200, 1), ("1", None, 404, 2), ("2", "taken", 200, 1), ("2", "odd name/x", 200, 2), (" 2 ", None, 404, 3), ("3", "Taken", 200, 1)]
    nulls = {c: None for c in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "account_snapshots.parquet")).columns}
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "account_snapshots.parquet")).schema
    snapshots = [
        tuple((nulls | {"id": i, "login": login, "http_status": status, "fetched_at": NOW + dt.timedelta(days=day), "record_id": n, "batch_id": 1})[c] for c in nulls)
        for n, (i, login, status, day) in enumerate(fetched)
    ]
    events = [
        (1, (1, "Earlier"), (10, "gone/a", "http://x/repos/GONE/a"), " gone ", '{"a": "see gone/a"}'),
        (2, (3, "taken"), (11, "taken/b", "http://x/repos/begone/b"), "taken", '{"a": "gone"}'),
        (3, (3, "taken"), (12, "earlier/b", "http://x/odd name/x/b"), "other", '{"a": "(gone/a)"}'),
        (4, None, None, None, None),
    ]
    rows = [(i, "t", a, r, o, NOW, p) for i, a, r, o, p in events]
    out = erasure.erase_deleted_accounts(spark.createDataFrame(rows + rows[:2], EVENT), spark.createDataFrame(snapshots, schema))
    got = {r.event_id: (r.actor and tuple(r.actor), r.repo and tuple(r.repo), r.org_login, r.payload) for r in out.collect()}
    assert out.count() == 4
    assert got[1] == ((None, None), (10, None, None), None, None)
    assert got[2] == events[1][1:]
    assert got[3] == ((3, "taken"), (12, None, None), "other", '{"a": "(gone/a)"}')
    assert got[4] == (None, None, None, None)
