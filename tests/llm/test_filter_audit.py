"""Filter audits against a plain walk through every order, on small rows with odd ones among them."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tablewright.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failing(rows):
    """The filters that each row fails, tested one by one."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {x for x, bad in zip("ABCD", (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text),
        )) if bad}
        if any(doc_id is not None and i is not None and i < doc_id and (t or "") == text for i, t, _ in rows):
            fails.add("E")
        out.append(fails)
    return out


def walked(rows, labels):
    """The expected report: each order is applied to the rows themselves."""
    fails, out = failing(rows), {}
    for part in {lang or "" for _, _, lang in rows}:
        inside = [(i, f) for (i, _, lang), f in zip(rows, fails) if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = inside
            for step, x in enumerate(order, 1):
                gone, left = [r for r in left if x in r[1]], [r for r in left if x not in r[1]]
                total[x] += len(gone)
                marks = [labels.get(i, (0, 0)) for i, _ in gone]
                everyone = sum(x in f for _, f in inside)
                out[part, order, step] = [len(left), len(gone), everyone - len(gone), sum(f == {x} for _, f in inside), sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def rows():
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long, long + " #", "few words", "few words", None, "", " \n", "SHOUTING " * 300, "the same " * 200, "Ä É 😀 |", long.upper(), "few words", long, "x\x00y"]
    out = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(texts)]
    return out + [(3, "few words", "en"), (14, "x\x00y", None), (None, "few words", "de"), (None, "few words", "de"), (None, None, None)]


def test_equals_a_walk_through_every_order(spark, rows):
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 8: (1, 0), 9: (None, 1), 13: (1, None), 99: (1, 1)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, failed int, part string")
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    failures = filter_audit.text_failures(F.col("text"))
    got = filter_audit.audit_filters(filter_audit.failure_counts(docs, marks, failures), "ABCDE")
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got.collect()} == walked(rows, labels)
    assert filter_audit.audit_filters(filter_audit.failure_counts(docs.where("false"), marks, failures), "ABCDE").count() == 0


def test_shares_are_exact_shapley_values():
    """Players worth their own square, with a bonus for one pair: the pair halves the bonus."""
    values = [sum((i + 1) ** 2 for i in range(4) if s >> i & 1) + 5 * (s & 3 == 3) for s in range(16)]
    shares = [sum(w * v for w, v in zip(row, values)) for row in filter_audit.shapley_weights(4)]
    assert shares == [1 + 2.5, 4 + 2.5, 9, 16]
