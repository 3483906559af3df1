"""Finding benchmark passages in documents with a prefix-filtered join.

A window is a run of consecutive words of a benchmark item. A document that contains it must contain
its rarest word, so that word is all that has to be joined. The word's place in the window then fixes
where the window would lie, and only there are all its words compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import read_table, row_key

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 13
BROADCAST_ROWS = 200_000  # windows or words of up to some hundred bytes: tens of MB


def cut_words(text: Column) -> Column:
    """The words of a text as written; the first and the last element may be empty."""
    return F.split(text, NOT_WORD)


def word_count(words: Column) -> Column:
    empty = lambda i: (F.element_at(words, i) == "").cast("int")
    return (F.size(words) - empty(1) - F.when(F.size(words) > 1, empty(-1)).otherwise(0)).cast("long")


def plain(words: Column) -> Column:
    """Words joined by spaces, A to Z in lower case."""
    return F.translate(F.concat_ws(" ", words), UPPER, LOWER)


def bounded(df: DataFrame, rows: int) -> DataFrame:
    """`df` with a broadcast hint if it has few rows; else Spark joins it by shuffling."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def benchmark_windows(items: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Each distinct window as plain text, with its size in words and the items that hold it."""
    words = items.select(F.col(item_col).cast("string").alias("item"), F.filter(cut_words(F.col(text_col)), lambda w: w != "").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = words.where(F.size("words") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.lit(window)))).alias("words"))
    return cut.groupBy(plain(F.col("words")).alias("window")).agg(F.max(F.size("words")).alias("size"), F.collect_set("item").alias("items"))


def find_contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """How much of every whole text repeats benchmark items, and which.

    A window is `window` consecutive words of an item; an item with fewer words, but not none, is one
    window. Returns `id_col`, `n_words`, `n_hit` (words inside any occurrence of a window) and `items`
    (sorted ids, as strings, of items with an occurring window). NULL and empty texts have no words.
    Repeated rows each get their own result; an item without words or text hits nothing.
    """
    windows = benchmark_windows(items, item_col, item_text_col, window).persist()
    places = windows.select("window", "size", "items", F.posexplode(F.split("window", " ")).alias("offset", "word")).withColumn("word", F.lower("word"))
    vocabulary = places.select("word").distinct()
    n_windows, n_words = windows.count(), vocabulary.count()
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), cut_words(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))

    # How common the benchmark's words are in all documents decides which word of a window is joined.
    # `lower` also changes letters beyond Z, which can only join more; the comparison below is exact.
    common = rows.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).join(bounded(vocabulary, n_words), "word").groupBy("word").count()
    rarest = (
        places.join(common, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset", "size", "items")).alias("rarest"))
        .select("window", "rarest.*")
        .where("count > 0")  # no document holds a window with a word that none holds
        .persist()
    )

    # Each occurrence of such a word, with the words around it.
    reach = 2 * window - 1
    met = (
        rows.select("row", "words", F.posexplode("words").alias("at", "word"))
        .withColumn("word", F.lower("word"))
        .join(bounded(rarest.select("word").distinct(), n_words), "word")
        .select("row", "word", "at", F.slice("words", F.greatest(F.col("at") - window + 2, F.lit(1)), F.lit(reach)).alias("around"))
        .withColumn("before", F.least("at", F.lit(window - 1)))
    )
    first = F.col("before") - F.col("offset")  # where the window would begin among the words around
    matches = (
        met.join(bounded(rarest, n_windows), "word")
        .where((first >= 0) & (first + F.col("size") <= F.size("around")))
        .where(plain(F.slice("around", first + 1, F.col("size"))) == F.col("window"))
        .select("row", (F.col("at") - F.col("offset")).alias("start"), F.col("size"), "items")
    )
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda acc, x: F.struct(
            (acc["hit"] + F.greatest(x["end"] - F.greatest(acc["reach"], x["start"]), F.lit(0))).alias("hit"), F.greatest(acc["reach"], x["end"]).alias("reach")
        ),
        lambda acc: acc["hit"].cast("long"),
    )
    hits = matches.groupBy("row").agg(covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return rows.select("row", "id", word_count(F.col("words")).alias("n_words")).join(hits, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def is_contaminated() -> Column:
    """At least one word in twenty lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside benchmark windows, with a digest of the items they come from."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
