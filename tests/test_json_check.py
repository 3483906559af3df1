"""The JSON object check against Python's strict parser on hand-made edge cases."""

import json

import pytest

from tablewright.functions.json_check import not_an_object, with_object_flag

CASES = [
    '{"a":1}', '  {"b":[1,2,{"c":null}]}  ', '{}', '{"a":1,"a":2}', '{"a":"\\u00e9"}', '\n{"x":1}\r\n',
    '{"a":1}x', '{} {}', '{}, {}', "{'a':1}", '{"a":NaN}', '[1]', '"x"', '{"a":', '{"a":01}',
    '{"a":"\\q"}', '{"a":1,}', '{"a":"x\ty"}', '{"a":.5}', '{"a":tru}', '', ' ', 'null', '{"a":1e5}',
    '{"a":Infinity}', '{"a":{"b":{"c":{"d":[[]]}}}}',
]


def python_says(s):
    def refuse(name):
        raise ValueError(name)

    try:
        return isinstance(json.loads(s, parse_constant=refuse), dict)
    except ValueError:
        return False


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(CASES)] + [(len(CASES), None)], "i int, t string")


def test_flag_matches_python(texts):
    got = {r.i: r.ok for r in with_object_flag(texts, "t", "ok").collect()}
    for i, t in enumerate(CASES):
        assert got[i] == python_says(t), t
    assert got[len(CASES)] is None


def test_refused_rows_match_python(texts):
    got = {r.i for r in not_an_object(texts, "t").collect()}
    want = {i for i, t in enumerate(CASES) if not python_says(t)} | {len(CASES)}
    assert got == want
