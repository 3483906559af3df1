"""Groups of near-duplicate texts by HyperMinHash.

A text is the set of its word shingles. Its sketch has a fixed number of registers. A shingle's hash
picks a register and offers a value there, and the smallest value stays, stored as its count of leading
zeros and a few bits after them. Registers that no shingle picks take the smallest value of all shingles
under a hash of their own. Two texts then agree in a register with the probability of their similarity,
whatever their sizes.

Texts that agree in all registers of a band are candidates. The share of equal registers, corrected for
values that only look equal once compressed, estimates their similarity, and pairs that may reach the
threshold are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.hashing import LOWER_ASCII, NOT_BLANK, mixed, prefix_hashes, substring_hashes, text_chunks, words_of
from tablewright.llm.tables import read_table, written
from tablewright.operators.graph import linked_groups

REGISTERS = 256
MANTISSA_BITS = 10
MISSED = 1e-6  # the share of pairs right at the threshold that may agree in no band
FILLED = 1 << 15  # marks registers that no shingle picked
#: Share of registers that agree by chance, for two texts of about equal size.
CHANCE = 0.17 / (1 << MANTISSA_BITS)
SLACK = 0.15  # over six standard errors of the estimate near the threshold
BLOCK_TEXTS = 512  # texts that one block of a group holds
BLOCK_SHINGLES = 2_000_000
REGISTER_SEEDS = mixed(np.arange(REGISTERS, dtype=np.uint64)) | np.uint64(1)


def band_size(percent: int) -> int:
    """The most registers a band can have without missing more than MISSED; below 6 % even single ones miss more."""
    chance = lambda size: (1 - (percent / 100) ** size) ** (REGISTERS // size)
    return max((size for size in range(1, 17) if chance(size) <= MISSED), default=1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data = LOWER_ASCII[data]
    starts, stops, first = words_of(data, bounds, NOT_BLANK)
    words = mixed(substring_hashes(prefix_hashes(data), starts, stops))
    runs = np.zeros(len(words), np.uint64)
    for i in range(min(size, len(words))):
        runs[: len(words) - i] += mixed(words[i:], i + 1)
    runs = mixed(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            whole = sum((mixed(words[a + i : a + i + 1], i + 1) for i in range(b - a)), np.zeros(min(1, b - a), np.uint64))
            yield mixed(whole, 99)


def compressed(values: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after the first one, of 53-bit values."""
    fraction, exponent = np.frexp(values.astype(np.float64))
    zeros = np.minimum(53 - exponent, 31)
    bits = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64) * (values > 0)
    return (zeros << MANTISSA_BITS | bits).astype(np.uint16)


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set."""
    out = np.zeros(REGISTERS, np.uint16)
    picked = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    out[picked[first]] = compressed(shingles[first] << np.uint64(8) >> np.uint64(11))
    if len(first) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), picked[first], assume_unique=True)
        own = shingles[None, :] * REGISTER_SEEDS[empty, None]
        own = (own ^ (own >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        out[empty] = compressed(own.min(axis=1) >> np.uint64(11)) | FILLED
    return out


def sketches(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Each text's set size, a digest equal for equal sets, and its registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch.column(1)):
                sizes, digests, registers = [], [], []
                for s in shingle_sets(data, bounds, size):
                    sizes.append(len(s))
                    digests.append(np.array([s.sum(dtype=np.uint64), mixed(s, 7).sum(dtype=np.uint64)]).tobytes() if len(s) else None)
                    registers.append(registers_of(s).tobytes() if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary())],
                    ["id", "n_shingles", "digest", "registers"],
                )

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(sketch, "id long, n_shingles long, digest binary, registers binary")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """The sorted shingle hashes of each text of (`id`, `text`)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch.column(1)):
                sets = [s.tobytes() for s in shingle_sets(data, bounds, size)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(sets, pa.binary())], ["id", "data"])

    return docs.select("id", "text").mapInArrow(cut, "id long, data binary")


def similar_registers(a: bytes, b: bytes, threshold: float) -> bool:
    agree = np.count_nonzero(np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16)) / REGISTERS
    return (agree - CHANCE) / (1 - CHANCE) >= threshold - SLACK


def similar_sets(a: bytes, b: bytes, percent: int) -> bool:
    both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def pairs_that(holds: Callable[[bytes, bytes], bool], pairs: DataFrame, data: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) of ids whose data, from (`id`, `data`), pass a test."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [holds(a.as_buffer(), b.as_buffer()) for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(passed, pa.bool_()))

    left, right = (data.select(F.col("id").alias(c), F.col("data").alias(f"{c}_data")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_data", "b_data").mapInArrow(kept, "a long, b long")


def in_blocks(texts: DataFrame) -> DataFrame:
    """Texts of each `key` dealt out so that any two meet in some `block`, none of which is large.

    Keys with one `member` only are left out. A key of one block keeps its rows as they are. Of more, each
    pair of blocks meets as the two sides (`side`) of one.
    """
    sizes = texts.groupBy("key").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"), F.min("member").alias("least"), F.max("member").alias("most"))
    blocks = F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    dealt = texts.join(sizes.where("least < most").select("key", blocks.alias("blocks")), "key")
    own = F.expr("cast(pmod(xxhash64(id), blocks) as int)")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select(block.alias("block"), (F.col("own") > F.col("other")).cast("int").alias("side"), "id", "member")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches sorted by their first column."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if start == stop:
                continue
            if rest and rest[0].column(0)[0] != batch.column(0)[start]:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, stop - start))
    if rest:
        yield pa.Table.from_batches(rest)


def likely_partners(block: pa.Table, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of a block, the later rows of other members whose sketches may reach the threshold."""
    side, member = (block.column(c).to_numpy() for c in ("side", "member"))
    registers = np.frombuffer(b"".join(block.column("registers").to_pylist()), np.uint16).reshape(len(block), -1)
    across = side.any() and not side.all()
    least = (threshold - SLACK) * (1 - CHANCE) + CHANCE
    for a in range(len(block) - 1):
        others = a + 1 + np.flatnonzero((member[a + 1 :] != member[a]) & ((side[a + 1 :] != side[a]) | (not across)))
        if len(others):
            yield a, others[np.count_nonzero(registers[others] == registers[a], axis=1) >= least * REGISTERS]


def joined(labels: np.ndarray, a: int, others: np.ndarray) -> np.ndarray:
    """Give `a` and `others` one label; returns one of the others for each label that was new to `a`."""
    found, first = np.unique(labels[others], return_index=True)
    new = found != labels[a]
    labels[np.isin(labels, found[new])] = labels[a]
    return others[first[new]]


def likely_families(texts: DataFrame, percent: int) -> DataFrame:
    """Texts with a likely partner in their block, as pairs (`a`, `b`) with the smallest text that they lead to.

    Blocks that hold much the same texts then mostly repeat the same pairs, of which one is returned.
    """

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches):
            labels, partnered = np.arange(len(block)), np.zeros(len(block), bool)
            for a, others in likely_partners(block, percent / 100):
                if len(others):
                    partnered[a] = partnered[others] = True
                    joined(labels, a, others)
            if partnered.any():
                ids = block.column("id").to_numpy()[partnered]
                families, family = np.unique(labels[partnered], return_inverse=True)
                least = np.full(len(families), np.iinfo(np.int64).max)
                np.minimum.at(least, family, ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least[family])], ["a", "b"])

    return texts.repartition("block").sortWithinPartitions("block").mapInArrow(met, "a long, b long").where("a <> b").distinct()


def links_between(texts: DataFrame, percent: int) -> DataFrame:
    """Links (`a`, `b`) that full sets confirm, enough of them to join all members that are linked in a block."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches):
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("shingles").combine_chunks()]
            sizes = np.array([len(x) for x in sets])
            starts = np.cumsum(sizes) - sizes
            kinds, codes = np.unique(np.concatenate(sets), return_inverse=True)
            held = np.zeros(len(kinds), bool)
            labels = np.unique(block.column("member").to_numpy(), return_inverse=True)[1]
            left, right = [], []
            for a, others in likely_partners(block, percent / 100):
                others = others[labels[others] != labels[a]]
                if not len(others):
                    continue
                own = codes[starts[a] : starts[a] + sizes[a]]
                held[own] = True
                shared = np.array([np.count_nonzero(held[codes[starts[b] : starts[b] + sizes[b]]]) for b in others])
                held[own] = False
                new = joined(labels, a, others[100 * shared >= percent * (sizes[a] + sizes[others] - shared)])
                left += [a] * len(new)
                right += new.tolist()
            if left:
                ids = block.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], ["a", "b"])

    return texts.repartition("block").sortWithinPartitions("block").mapInArrow(confirmed, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose shingle sets have at least `percent` % in common, and group what is linked.

    Words are separated by ASCII white space and compared with A to Z in lower case. Returns `id_col`
    (long), `n_shingles` (size of the set) and `component_id`, the smallest id that links reach. Texts
    that are NULL or have no word have an empty set and stay alone. Ids should be unique: rows that
    share an id count as one document.

    Texts with equal sets are one from the start, and only one of them takes part in the search. Each
    band then links its texts to its smallest one, which settles groups of many copies with few pairs.
    After that, all texts of a band that are still in different groups are compared, so no link that the
    bands offer is lost. This happens in blocks of bounded size, which return links and never pairs: first
    by sketches, which finds families of texts that may be linked, then in each family on full sets.
    """
    rows = written(sketches(docs, id_col, text_col, shingle_size), "near_duplicates")
    sets = written(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles")), "near_duplicates")
    size = band_size(percent)
    width = 2 * size
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // size - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width)))
    )
    bands = sets.where("id is not null").select("id", F.explode(keys).alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("lowest"), F.count("*").alias("texts")).where("texts > 1").drop("texts")
    met = written(bands.join(shared, "band"), "near_duplicates")

    registers = sets.select("id", F.col("registers").alias("data"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(met.select("id").distinct(), "id", "left_semi")
    shingles = written(full_sets(texts, shingle_size), "near_duplicates")

    def linked(pairs: DataFrame) -> DataFrame:
        likely = pairs_that(lambda a, b: similar_registers(a, b, percent / 100), pairs.distinct(), registers)
        return written(pairs_that(lambda a, b: similar_sets(a, b, percent), likely, shingles), "near_duplicates")

    links = linked(met.where("id <> lowest").select(F.col("lowest").alias("a"), F.col("id").alias("b")))
    groups = linked_groups(links).withColumnRenamed("node", "id")

    known = sets.where("id is not null").join(groups, "id", "left").select("id", F.coalesce("member", "id").alias("member"), "n_shingles", "registers")
    offered = met.select(F.col("band").alias("key"), "id").join(known.select("id", "member", F.lit(0).alias("n_shingles")), "id")
    likely = written(likely_families(in_blocks(offered).join(known.select("id", "registers"), "id").select("block", "side", "id", "member", "registers"), percent), "near_duplicates")
    families = linked_groups(likely).select(F.col("member").alias("key"), F.col("node").alias("id"))
    open_ = in_blocks(families.join(known.drop("registers"), "id")).join(known.select("id", "registers"), "id").join(shingles.withColumnRenamed("data", "shingles"), "id")
    across = written(links_between(open_.select("block", "side", "id", "member", "registers", "shingles"), percent), "near_duplicates")
    groups = linked_groups(links.union(across)).withColumnRenamed("node", "id")

    reached = sets.join(groups, "id", "left").select("digest", F.coalesce("member", "id").alias("component_id"))
    return rows.join(reached, "digest", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: 85 % of three-word shingles in common."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
