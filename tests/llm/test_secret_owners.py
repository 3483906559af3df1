"""How widely a secret is held, and masking in tables whose columns have the names that the scan uses."""

from tablewright.llm import secret_scan

# Invented credentials.
SHARED, OWN = "AKIA" + "Q7" * 9, "AKIA" + "Z3" * 9


def test_owners_and_repositories_are_counted_apart(spark):
    rows = [(1, f"x {SHARED}", "r1", "ann"), (2, SHARED, "r1", "bob"), (3, SHARED, "r1", None), (4, OWN, "r1", "ann"), (5, OWN, "r2", "ann"), (5, OWN, None, "ann")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repo string, source string")
    found = secret_scan.scan_secrets(docs, repo_col="repo").selectExpr("doc_id", "found[0].owners AS owners", "found[0].repos AS repos").distinct()
    assert {tuple(r) for r in found.collect()} == {(1, 3, 1), (2, 3, 1), (3, 3, 1), (4, 1, 3), (5, 1, 3)}


def test_masking_accepts_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, f"a {OWN} b", "ann", 7, "k"), (2, None, "ann", 8, "k")], "doc_id long, text string, source string, found int, secret_id_ string")
    assert sorted(map(tuple, secret_scan.mask_secrets(docs).collect())) == [(1, "a [SECRET] b", "ann", 7, "k"), (2, None, "ann", 8, "k")]
