"""Fingerprints of documents as multisets of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of these vectors,
lane by lane modulo a power of two. The order of paragraphs does not matter, and one paragraph is put
in or taken out by adding or subtracting its vector.

The vector has two parts. Eight lanes of 64 bits depend on the whole paragraph, so that two documents
share them only when their paragraphs are the same. In 128 lanes of 32 bits each pair of neighbouring
words adds or subtracts one, so that the difference of two fingerprints grows with what differs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from tablewright.llm.hashing import NOT_BLANK, mixed, prefix_hashes, substring_hashes, text_chunks, words_of
from tablewright.llm.tables import read_table

STRICT_LANES, LIKENESS_LANES = 8, 128


def paragraph_sums(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The summed vectors of each text's paragraphs, which line ends separate: strict lanes, likeness lanes."""
    n = len(bounds) - 1
    prefix = prefix_hashes(data)
    starts, stops, first = words_of(data, bounds, np.arange(256) != 10)
    paragraphs = substring_hashes(prefix, starts, stops)
    strict = np.zeros((n, STRICT_LANES), np.uint64)
    for lane in range(STRICT_LANES):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(paragraphs, lane + 1))])
        strict[:, lane] = sums[first[1:]] - sums[first[:-1]]

    starts, stops, first = words_of(data, bounds, NOT_BLANK)
    words = mixed(substring_hashes(prefix, starts, stops))
    before = np.zeros(len(words), np.uint64)
    before[1:] = words[:-1]
    line = np.concatenate([[0], np.cumsum(data == 10)])[starts]
    opens = np.ones(len(words), bool)
    opens[1:] = line[1:] != line[:-1]  # a paragraph's first word has no word before it
    opens[first[:-1][np.diff(first) > 0]] = True
    before[opens] = 0
    pairs = mixed(mixed(before, 11) + words, 12)
    text = np.repeat(np.arange(n), np.diff(first))
    lanes = text * LIKENESS_LANES + (pairs >> np.uint64(57)).astype(np.int64)
    signs = 1.0 - 2.0 * (pairs & np.uint64(1)).astype(np.float64)
    likeness = np.bincount(lanes, signs, n * LIKENESS_LANES).reshape(n, LIKENESS_LANES)
    return strict, likeness.astype(np.int64).astype(np.uint32)


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprints of whole texts; NULL and empty texts have no paragraph and all lanes at zero."""
    out = []
    for _, _, data, bounds in text_chunks(texts):
        strict, likeness = paragraph_sums(data, bounds)
        out += map(bytes, np.hstack([strict.view(np.uint8), likeness.view(np.uint8)]))
    return pa.array(out, pa.binary())


def _lanes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return raw[:, : 8 * STRICT_LANES].copy().view(np.uint64), raw[:, 8 * STRICT_LANES :].copy().view(np.uint32)


def _joined(strict: np.ndarray, likeness: np.ndarray) -> pa.Array:
    return pa.array(map(bytes, np.hstack([strict.view(np.uint8), likeness.view(np.uint8)])), pa.binary())


@F.arrow_udf(BinaryType())
def with_paragraphs(a: pa.Array, b: pa.Array) -> pa.Array:
    """The fingerprint of a document with the paragraphs of another one put in."""
    (s, l), (t, m) = _lanes(a), _lanes(b)
    return _joined(s + t, l + m)


@F.arrow_udf(BinaryType())
def without_paragraphs(a: pa.Array, b: pa.Array) -> pa.Array:
    """The fingerprint of a document with the paragraphs of another one taken out."""
    (s, l), (t, m) = _lanes(a), _lanes(b)
    return _joined(s - t, l - m)


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """About the share of word pairs that two documents have in common; 1 for equal fingerprints only.

    The squared length of a difference of lanes estimates how many pairs are in one document alone.
    """
    (s, l), (t, m) = _lanes(a), _lanes(b)
    length = lambda lanes: np.square(lanes.view(np.int32).astype(np.float64)).sum(axis=1)
    shared = 1 - length(l - m) / np.maximum(length(l) + length(m), 1)
    return pa.array(np.where((s == t).all(axis=1) & (l == m).all(axis=1), 1.0, np.clip(shared, 0, 0.999)))


def beside_next(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, WindowSpec]:
    """Rows (`id`, `text`, `extra`) and a window in which every row is followed by the next by id.

    Rows are dealt to four blocks of neighbouring ids for each shuffle partition. A block ends with a
    copy of the next block's first row, marked `extra`, and the last one with the very first row, so
    each row finds its next one without a task that sees them all. The driver holds an id for each block. NULL ids come first; rows that share an id follow by text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("place"))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(c) for c in rows.approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n)})
    block = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("place"))) if cuts else F.lit(0)
    firsts = [tuple(r) for r in rows.groupBy(block.alias("block")).agg(F.min("place")).orderBy("block").collect()]
    before = F.create_map(*(F.lit(x) for i, (_, place) in enumerate(firsts) for x in (place, firsts[i - 1][0]))) if firsts else F.expr("map(0L, 0)")
    copies = F.array_compact(F.array(
        F.struct(block.alias("block"), F.lit(False).alias("extra")),
        F.when(before[F.col("place")].isNotNull(), F.struct(before[F.col("place")].alias("block"), F.lit(True).alias("extra"))),
    ))
    dealt = rows.select("*", F.explode(copies).alias("copy")).select("id", "text", "place", "copy.*")
    return dealt, Window.partitionBy("block").orderBy("extra", "place", "text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited text and of the next document.

    The edit puts the beginning of the next document in place of the last quarter of the text.
    """
    rows, window = beside_next(read_table(spark, folder, "documents"), "doc_id", "text")
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("following", F.lit(1), quarter))
    # The next text is hashed here once more: moving fingerprints to their neighbours costs more than that.
    beside = rows.withColumn("following", F.lead("text", 1, "").over(window)).where(~F.col("extra")).withColumn("edited", edited).select(
        "id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text").alias("own"), fingerprint("edited").alias("changed"), fingerprint("following").alias("next"),
    )
    return beside.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
        F.lower(F.hex("own")).alias("fingerprint"), F.lower(F.hex("changed")).alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"),
    )
