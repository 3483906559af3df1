"""How filters on documents interact: what each removes in every order, and its fair share of the whole.

Documents are counted by the set of filters that they fail. From these counts follows, for every
coalition of filters, how many documents it removes together. A filter's step in an order is then the
difference of two coalitions. Its Shapley value is the constrained weighted least-squares fit of
additive shares to all coalitions, solved once in fractions.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
COPY = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails the filters A to D. NULL is an empty text.

    A: under 200 words. B: under half of the words are distinct. C: over 3 % capital letters A-Z.
    D: holds one of # $ % & * |.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def solved(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    """The right-hand columns after the square left part was reduced to the identity."""
    n = len(matrix)
    for i in range(n):
        pivot = next(r for r in range(i, n) if matrix[r][i])
        matrix[i], matrix[pivot] = matrix[pivot], matrix[i]
        matrix[i] = [x / matrix[i][i] for x in matrix[i]]
        for r in range(n):
            if r != i and matrix[r][i]:
                matrix[r] = [x - matrix[r][i] * y for x, y in zip(matrix[r], matrix[i])]
    return [row[n:] for row in matrix]


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of `n` players the weight of every coalition's value (by bit mask) in its Shapley value.

    Additive shares are fitted to the values of all proper coalitions under the Shapley kernel, on
    condition that they add up to the value of the full one.
    """
    full = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, k) * k * (n - k)) for s in range(1, full) if (k := s.bit_count())}
    rows = []
    for i in range(n):
        left = [sum(w for s, w in kernel.items() if s >> i & s >> j & 1) for j in range(n)]
        rows.append([*map(Fraction, left), Fraction(1), *(kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(full + 1))])
    rows.append([*[Fraction(1)] * n, Fraction(0), *(Fraction(s == full) for s in range(full + 1))])
    return solved(rows)[:n]


def failure_counts(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents by part and failed filters: part, failed (one bit a filter, the copy filter last), docs, good, toxic.

    The copy filter fails a text that a smaller id has too. NULL ids are neither smaller nor larger
    than others, rows that repeat an id count each, and NULL parts are the empty string. Copies are
    counted by text digest before they meet, so a group of any size is one row for each part.
    """
    bits = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failures.values())), F.lit(0))
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), digest.alias("text"), bits.alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    each = rows.join(marks, "id", "left").groupBy("id", "part", "text", "failed").agg(
        F.count("*").alias("docs"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")
    )
    counts = ["docs", "good", "toxic"]
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", *counts))).alias("first")
    unnamed = [F.sum(F.when(F.col("id").isNull(), F.col(c)).otherwise(0)).alias(f"unnamed_{c}") for c in counts]
    groups = each.groupBy("text", "part", "failed").agg(first, *unnamed, *[F.sum(c).alias(c) for c in counts])
    groups = groups.withColumn("smallest", F.min("first.id").over(Window.partitionBy("text")))
    kept = {c: F.when(F.col("first.id") == F.col("smallest"), F.col(f"first.{c}")).otherwise(0) + F.col(f"unnamed_{c}") for c in counts}
    cells = F.explode(
        F.array(
            F.struct("failed", *[kept[c].alias(c) for c in counts]),
            F.struct((F.col("failed") + (1 << len(failures))).alias("failed"), *[(F.col(c) - kept[c]).alias(c) for c in counts]),
        )
    )
    return groups.select("part", cells.alias("cell")).groupBy("part", "cell.failed").agg(*[F.sum(f"cell.{c}").alias(c) for c in counts])


def audit_filters(counts: DataFrame, letters: str) -> DataFrame:
    """Every part, order of the filters and step: what the step's filter removes after those before it.

    `counts` are those of `failure_counts`, `letters` name the filters by bit. No rows give no parts.
    """
    n, full = len(letters), (1 << len(letters)) - 1
    removed = {c: F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(c)).otherwise(0)) for s in range(full + 1)]).alias(c) for c in ("docs", "good", "toxic")}
    weights = [[int(w * factorial(n)) for w in row] for row in shapley_weights(n)]
    shapley = F.array(*[sum((F.col("docs")[s] * w for s, w in enumerate(row) if w), F.lit(0)) for row in weights])
    parts = counts.groupBy("part").agg(F.sum("docs").alias("total"), *removed.values()).withColumn("shares", shapley)

    orders = F.explode(F.lit(["".join(p) for p in permutations(letters)]))
    steps = parts.select("*", orders.alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    here = F.substring("filter_order", F.col("step"), F.lit(1))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    own = sum((F.when(here == x, 1 << i).otherwise(0) for i, x in enumerate(letters)), F.lit(0))
    before = sum((F.when(F.contains(earlier, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(letters)), F.lit(0))
    steps = steps.withColumns({"own": own, "before": before, "place": F.instr(F.lit(letters), here) - 1})

    def by(column: str, coalition: Column) -> Column:
        return F.get(F.col(column), coalition)

    after = F.col("own") + F.col("before")
    gone = by("docs", after) - by("docs", F.col("before"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - by("docs", after)).alias("kept"),
        gone.alias("removed"),
        (by("docs", F.col("own")) - gone).alias("redundant"),
        (by("docs", F.lit(full)) - by("docs", full - F.col("own"))).alias("unique_fails"),
        (by("good", after) - by("good", F.col("before"))).alias("good_lost"),
        (by("toxic", after) - by("toxic", F.col("before"))).alias("toxic_lost"),
        by("shares", F.col("place")).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Five common filters over all documents, in all 120 orders for each language."""
    failures = text_failures(F.col("text"))
    counts = failure_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), failures)
    return audit_filters(counts, "".join(failures) + COPY)
