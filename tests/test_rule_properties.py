"""The JVM value rules agree with a plain-Python statement of them on generated values."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators.conform import conform_to_schema, rejected_rows
from tablewright.specs import table_spec

SPEC = table_spec("t", [("k", "BIGINT"), ("s", "VARCHAR(8)"), ("b", "BIT(1)")])

ALPHABET = " +-0123456789aeftrulsETFRUé\t.x\U0001F600"
short = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24))
bits = st.one_of(
    st.none(),
    st.sampled_from(["0", "1", "true", "false", " TRUE ", "False", "yes", "2", "t", "", " 1", "1 ", "\t1"]),
    st.text(alphabet=ALPHABET, max_size=6),
)
digits = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.integers(min_value=-(2**64), max_value=2**64).map(lambda i: f"  +{abs(i)} "),
    short,
)


def py_bigint(v):
    if v is None:
        return True, None
    t = v.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
        return True, int(t)
    return False, None


def py_varchar(v, n=8):
    if v is None:
        return True, None
    return len(v.rstrip(" ")) <= n, v[:n]


def py_bit(v):
    if v is None:
        return True, None
    t = v.strip(" ").lower()
    if t in ("0", "1", "false", "true"):
        return True, t in ("1", "true")
    return False, None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(digits, short, bits), min_size=1, max_size=60))
def test_rules_match_python(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "rid int, k string, s string, b string")
    kept = {r.rid: (r.k, r.s, r.b) for r in conform_to_schema(df, SPEC, "drop", keep=["rid"]).collect()}
    rejected = {(r.rid, r.column_name) for r in rejected_rows(df, SPEC, ["rid"]).collect()}
    for i, (k, s, b) in enumerate(rows):
        checks = {"k": py_bigint(k), "s": py_varchar(s), "b": py_bit(b)}
        bad = {c for c, (ok, _) in checks.items() if not ok}
        assert {c for (rid, c) in rejected if rid == i} == bad, rows[i]
        if bad:
            assert i not in kept
        else:
            assert kept[i] == (checks["k"][1], checks["s"][1], checks["b"][1]), rows[i]
