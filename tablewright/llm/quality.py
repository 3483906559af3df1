"""Scoring text quality with a sparse ensemble of rules.

Shallow trees are grown on labelled documents over simple statistics of their texts. Every path from a
root is a rule: a few comparisons joined by "and". A logistic regression with an L1 penalty then weighs
all rules and drops most. What remains is one Spark expression over the statistics.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablewright.llm.hashing import LOWER_ASCII, NOT_BLANK, prefix_hashes, substring_hashes, text_chunks, words_of
from tablewright.llm.tables import read_table, written

#: Statistics of a text; all but the first are shares or means, so long texts count like short ones.
STATISTICS = ("log_words", "word_bytes", "letters", "capitals", "digits", "symbols", "line_ends", "distinct", "repeated", "bare_symbols")
LABELLED_ROWS = 40_000  # upper bound, on average, of the labelled rows that the rules are fitted on
TREES, DEPTH, PENALTY = 12, 3, 0.001
KEEP_FROM = 0.3

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = (_BYTES > 32) & ~_LETTER & ~_DIGIT & ~np.isin(_BYTES, [*b".,;:'\"?!()-"])


@F.arrow_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of whole texts; NULL and empty texts have zeros."""
    parts = []
    for _, _, data, bounds in text_chunks(texts):
        counted = lambda mask, at: np.diff(np.concatenate([[0], np.cumsum(mask)])[at])
        size = np.maximum(np.diff(bounds), 1)
        starts, stops, first = words_of(data, bounds, NOT_BLANK)
        n = np.diff(first)
        words = np.maximum(n, 1)
        hashes = substring_hashes(prefix_hashes(LOWER_ASCII[data]), starts, stops)
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        again[first[:-1][n > 0]] = False
        plain = np.concatenate([[0], np.cumsum((_LETTER | _DIGIT)[data])])
        kinds = [len(np.unique(hashes[a:b])) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        shares = [counted(mask[data], bounds) / size for mask in (_LETTER, _CAPITAL, _DIGIT, _SYMBOL, _BYTES == 10)]
        # The expected share of distinct words falls with the square root of the length.
        parts.append(np.array([
            np.log1p(n), counted(NOT_BLANK[data], bounds) / words, *shares, np.array(kinds) / np.sqrt(words),
            counted(again, first) / words, counted(plain[stops] == plain[starts], first) / words,
        ]))
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((len(STATISTICS), 0))
    return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], names=[*STATISTICS])


def tree_rules(printed: str) -> list[str]:
    """The conditions on the way to every node below the root of a printed tree, as SQL."""
    rules, path = [], {}
    for line in printed.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = {d: c for d, c in path.items() if d < depth} | {depth: f"{STATISTICS[int(found[2])]} {found[3]} {float(found[4])!r}D"}
            rules.append(" and ".join(path.values()))
    return rules


def fit_rules(examples: DataFrame, label_col: str = "label") -> dict[str, float]:
    """Weights of the rules that the penalty leaves, with the intercept under the rule `true`.

    `examples` has the statistics as columns and a label of 0 or 1, and should be a bounded sample.
    With fewer than two kinds of label there is nothing to tell apart: the intercept alone says how
    often the label is 1, within 1 and 99 %, or a half without any labels.
    """
    examples = examples.coalesce(4).persist()
    n, mean = examples.agg(F.count(label_col), F.avg(label_col)).first()
    if not n or mean in (0, 1):
        share = 0.5 if not n else min(max(mean, 0.01), 0.99)
        return {"true": float(np.log(share / (1 - share)))}
    vectors = VectorAssembler(inputCols=[*STATISTICS], outputCol="features").transform(examples)
    forest = RandomForestClassifier(labelCol=label_col, numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=7).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    held = examples.select(F.col(label_col).cast("double").alias("label"), *(F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(held.select("label", "features"))
    examples.unpersist()
    return {"true": fitted.intercept} | {rule: w for rule, w in zip(rules, fitted.coefficients.toArray().tolist()) if w}


def score_of(weights: dict[str, float]) -> Column:
    """The rules as one expression over the statistics: the chance of label 1."""
    total = reduce(Column.__add__, (F.when(F.expr(rule), F.lit(w)).otherwise(0.0) for rule, w in weights.items()))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Fit rules on the labelled documents and score every whole text.

    Returns `id_col` and `score`, from 0 to 1: how likely the label is 1. Only the text decides a
    score. At most about `labelled_rows` labels are used, chosen by a hash of the id. NULL and empty
    texts are scored like any other. Repeated rows each get their score.
    """
    rows = written(docs.select(F.col(id_col), text_statistics(text_col).alias("s")).select(id_col, "s.*"), "quality")
    labels = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("double").alias("label")).where("label is not null")
    share = min(1.0, labelled_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    weights = fit_rules(rows.join(chosen, rows[id_col] == chosen["labelled_id"]).select(*STATISTICS, "label"))
    return rows.select(id_col, score_of(weights).alias("score"))


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labels; the last fifth is held out."""
    labels = read_table(spark, folder, "labels").where(~in_fold("doc_id", 5, 0))
    scored = score_quality(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
