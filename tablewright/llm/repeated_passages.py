"""Removing passages that occur more than once, wherever they are, by sorting suffixes.

A string of `length` bytes that starts at two places is found through an anchor inside it: the smallest
hash among its substrings of a quarter of that size. Equal strings have the same anchor at the same place, so
only anchors that occur twice need a closer look, each with the bytes of the strings it stands for.

These surroundings are sorted as suffixes. Two suffixes are compared by their common extension, which a
binary search over prefix hashes finds in a few steps, and by the next byte. Beginning at the anchor, a
sort by one further byte to the left gives the order of the suffixes that begin one byte earlier. In
each order, strings that occur twice are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.hashing import BYTE_VALUES, mixed, powers, prefix_hashes, substring_hashes, text_chunks
from tablewright.llm.tables import read_table, written

ANCHOR_SHARE = 4  # an anchor is a quarter as long as the strings
ROWS_AT_ONCE = 2_000
GROUP_ROWS = 20_000  # anchors in one group; larger groups are divided by more of their bytes
PLACES = "key long, row long, at int, low int, high int, around binary"


def anchors_of(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of `length` bytes that lie inside one text.

    Returns their places and hashes, and where the first and the last string of each begin.
    """
    gram, width = length // ANCHOR_SHARE, length - length // ANCHOR_SHARE + 1
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - gram + 1)
    hashes = mixed(substring_hashes(prefix, at, at + gram))
    bits = np.uint64(max(21, len(data).bit_length()))
    lowest = hashes >> bits << bits | at.astype(np.uint64)  # of equal hashes, the first
    span = 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[:n], lowest[width - span : width - span + n])
    inside = np.repeat(bounds[1:], np.diff(bounds))[:n] - np.arange(n) >= length
    places = (lowest[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.diff(places, prepend=-1))  # they never go back
    starts = np.flatnonzero(inside)
    return places[new], hashes[places[new]], starts[new], starts[np.append(new[1:], len(places))[: len(new)] - 1]


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, start: int, stop: int) -> np.ndarray:
    """For pairs of rows, how far they agree from column `start`, at most to `stop`."""
    low, high = np.full(len(a), start), np.full(len(a), stop)
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        same = prefix[a, middle] - prefix[a, start] == prefix[b, middle] - prefix[b, start]
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    return low - start


def suffix_order(data: np.ndarray, prefix: np.ndarray, start: int) -> np.ndarray:
    """Rows in the order of their suffixes from column `start`: merges of ever longer sorted runs."""
    n, stop = data.shape

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        column = start + common_extension(prefix, a, b, start, stop)
        end = column == stop
        column = np.minimum(column, stop - 1)
        return np.where(end, a < b, data[a, column] < data[b, column])

    order, size = np.arange(n), 1
    while size < n:
        place = np.arange(n)
        run = place // size
        other = np.minimum((run ^ 1) * size, n)  # the run to merge with
        low, high = other.copy(), np.minimum(other + size, n)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            smaller = before(order[middle], order[open_])
            low[open_[smaller]], high[open_[~smaller]] = middle[smaller] + 1, middle[~smaller]
        merged = np.empty_like(order)
        merged[np.minimum(run // 2 * 2 * size, n) + place - run * size + low - other] = order
        order, size = merged, 2 * size
    return order


def repeated_places(around: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """For rows of bytes around anchors, which strings of `length` bytes occur in two rows.

    Column j of the result is the string that begins j bytes before the anchor. Only those from `low`
    to `high` count.
    """
    n, centre = len(around), length - length // ANCHOR_SHARE
    prefix = np.zeros((n, around.shape[1] + 1), np.uint64)
    np.cumsum(BYTE_VALUES[around] * powers(around.shape[1]), axis=1, out=prefix[:, 1:])
    found = np.zeros((n, centre + 1), bool)
    order = suffix_order(around, prefix, centre)
    for j in range(centre + 1):
        start = centre - j
        if j:
            order = order[np.argsort(around[order, start], kind="stable")]
        rows = order[(j >= low[order]) & (j <= high[order])]
        hashes = prefix[rows, start + length] - prefix[rows, start]
        same = np.flatnonzero(hashes[1:] == hashes[:-1])
        same = same[(around[rows[same], start : start + length] == around[rows[same + 1], start : start + length]).all(axis=1)]
        found[rows[same], j] = found[rows[same + 1], j] = True
    return found


def joined_runs(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by intervals, which may overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    opens = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]])) if len(starts) else np.zeros(0, int)
    return starts[opens], reach[np.append(opens[1:], len(starts)) - 1] if len(starts) else reach


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """For each kind of text in (`digest`, `text`), its number of `copies` and the `spans` of repeated strings.

    Spans are runs of bytes covered by strings that occur twice, where a text and its exact copies count
    as one. Texts are known by their digests until their anchors are found, so none has to be stored.
    """
    centre = length - length // ANCHOR_SHARE

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch.column(1)):
                places, hashes, _, _ = anchors_of(data, bounds, length)
                text = np.searchsorted(bounds, places, "right") - 1
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])) if len(text) else np.zeros(0, int)
                times = np.diff(new, append=len(text))
                first = pa.array(np.searchsorted(text[new], np.arange(end - row + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(first, pa.array(x)) for x in (hashes[new].view(np.int64), times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *lists], ["digest", "gram", "times"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            for row, _, data, bounds in text_chunks(batch.column(1)):
                places, hashes, begins, ends = anchors_of(data, bounds, length)
                text = np.searchsorted(bounds, places, "right") - 1
                keep = np.zeros(len(places), bool)
                first = np.searchsorted(text, np.arange(len(bounds)))
                for i in range(len(bounds) - 1):
                    keep[first[i] : first[i + 1]] = np.isin(hashes[first[i] : first[i + 1]], wanted[row + i].values.to_numpy().view(np.uint64))
                places, hashes, text, begins, ends = (x[keep] for x in (places, hashes, text, begins, ends))
                padded = np.concatenate([np.zeros(length, np.uint8), data, np.zeros(length, np.uint8)])
                for i in range(0, len(places), 20_000):
                    p, t = places[i : i + 20_000], text[i : i + 20_000]
                    around = padded[p[:, None] + np.arange(length - centre, 2 * length)]
                    left, right = p - begins[i : i + 20_000], ends[i : i + 20_000] + length - p
                    column = np.arange(around.shape[1]) - centre
                    around[(column < -left[:, None]) | (column >= right[:, None])] = 0
                    packed = np.hstack([left.astype("<u2")[:, None].view(np.uint8), right.astype("<u2")[:, None].view(np.uint8), around])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[i : i + 20_000].view(np.int64)), batch.column(0).take(pa.array(row + t)), pa.array((p - bounds[t]).astype(np.int32)),
                         pa.array(np.zeros(len(p), np.int32)), pa.array(np.full(len(p), centre, np.int32)), pa.array(map(bytes, packed), pa.binary())],
                        ["key", "row", "at", "low", "high", "around"],
                    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            keys = table.column("key").to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # its group may go on
            rest = table.slice(last)
            if last:
                yield covered(table.slice(0, last))
        if rest is not None and len(rest):
            yield covered(rest)

    def covered(table: pa.Table) -> pa.RecordBatch:
        """Runs covered by repeated strings, from whole groups of anchors."""
        packed = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(len(table), -1)
        left, right = (packed[:, i : i + 2].copy().view("<u2")[:, 0].astype(int) for i in (0, 2))
        key, row, at, low, high = (table.column(c).to_numpy() for c in ("key", "row", "at", "low", "high"))
        low, high = np.maximum(low, length - right), np.minimum(high, left)  # strings inside the text
        whole = (BYTE_VALUES[packed] * powers(packed.shape[1])).sum(axis=1, dtype=np.uint64)

        # Where two rows agree in all bytes, so do all their strings. Others are compared, one row of each kind.
        order = np.lexsort((whole, key))
        new = np.concatenate([[True], (key[order][1:] != key[order][:-1]) | (whole[order][1:] != whole[order][:-1])])
        kinds = np.flatnonzero(new)
        times = np.diff(kinds, append=len(order))
        alike = order[np.repeat(times > 1, times)]
        starts, stops, rows = [at[alike] - high[alike]], [at[alike] - low[alike] + length], [row[alike]]

        first = order[kinds]
        group = np.flatnonzero(np.diff(key[first], prepend=key[first[0]] - 1))
        several = np.repeat(np.diff(group, append=len(first)) > 1, np.diff(group, append=len(first)))
        first, single = first[several], (times == 1)[several]
        group = np.flatnonzero(np.diff(key[first], prepend=key[first[0]] - 1)) if len(first) else group[:0]
        cuts = group[np.unique(np.searchsorted(group, np.arange(0, len(first), ROWS_AT_ONCE)).clip(max=len(group) - 1))] if len(first) else group
        for a, b in zip(cuts, np.append(cuts[1:], len(first))):
            part = first[a:b]
            found = repeated_places(packed[part, 4:], low[part], high[part], length) & single[a:b, None]
            anchor, back = np.nonzero(found)
            rows.append(row[part][anchor])
            starts.append(at[part][anchor] - back)
            stops.append(starts[-1] + length)
        rows, starts, stops = map(np.concatenate, (rows, starts, stops))
        order = np.lexsort((starts, rows))
        order = order[stops[order] - starts[order] >= length]  # shorter: no string fits into the text
        rows, starts, stops = rows[order], starts[order], stops[order]
        new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (starts[1:] > stops[:-1])])) if len(rows) else order
        reach = np.maximum.reduceat(stops, new) if len(rows) else stops
        return pa.RecordBatch.from_arrays([pa.array(rows[new]), pa.array(starts[new].astype(np.int32)), pa.array(reach.astype(np.int32))], ["row", "start", "stop"])

    docs = docs.where(F.octet_length("text") >= length)
    anchors = docs.mapInArrow(grams, "digest binary, gram array<long>, times array<int>").groupBy("digest")
    anchors = anchors.agg(F.first("gram").alias("gram"), F.first("times").alias("times"), F.count("*").alias("copies"))
    texts = written(anchors.select(F.monotonically_increasing_id().alias("row"), "*"), "repeated_passages")
    found = texts.select("row", F.inline(F.arrays_zip("gram", "times")))
    twice = found.groupBy("gram").agg(F.sum("times").alias("times")).where("times > 1").select("gram")
    wanted = found.join(twice, "gram").groupBy("row").agg(F.collect_list("gram").alias("grams")).join(texts.select("row", "digest"), "row")
    once = docs.groupBy("digest").agg(F.first("text").alias("text"))
    places = written(once.join(wanted, "digest").select("row", "text", "grams").mapInArrow(surroundings, PLACES), "repeated_passages")

    group = ["key", "low", "high"]
    runs = []
    while True:
        large = written(places.groupBy(*group).agg(F.count("*").alias("rows")).where(F.col("rows") > GROUP_ROWS).drop("rows"), "repeated_passages")
        settled = large.isEmpty()
        few = places if settled else places.join(large, group, "left_anti")
        runs.append(few.select(*places.columns).repartition("key").sortWithinPartitions("key").mapInArrow(compared, "row long, start int, stop int"))
        if settled:
            break
        # Where places agree in all bytes, so do all their strings. One of each kind stays, of no row, for the others.
        many = places.join(large, group, "left_semi")
        times = F.count("*")
        kinds = many.groupBy(*group, "around").agg(times.alias("times"), F.when(times > 1, -1).otherwise(F.min("row")).alias("row"), F.min("at").alias("at"))
        kinds = written(kinds, "repeated_passages")
        first, last = F.greatest("low", length - F.col("right")), F.least("high", "left")
        alike = many.join(kinds.where("times > 1").select(*group, "around"), [*group, "around"]).withColumns(reach_of("around"))
        runs.append(alike.where(first <= last).select("row", (F.col("at") - last).alias("start"), (F.col("at") - first + length).alias("stop")))
        places = written(divided(kinds.where("low < high"), length), "repeated_passages")
    spans = reduce(DataFrame.union, runs).where("row >= 0").groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    return texts.select("row", "digest", "copies").join(spans, "row", "left").select("digest", "copies", "spans")


def reach_of(around: str) -> dict[str, Column]:
    """How many bytes the strings of an anchor reach to its `left` and `right`, from the head of its surroundings."""
    byte = [F.conv(F.hex(F.substring(around, i, 1)), 16, 10).cast("int") for i in range(1, 5)]
    return {"left": byte[0] + 256 * byte[1], "right": byte[2] + 256 * byte[3]}


def divided(places: DataFrame, length: int) -> DataFrame:
    """Groups of places split in two by where their strings begin, then by the bytes that all those strings hold.

    Surroundings keep only the bytes that some string of the half may hold, so that more of them are equal.
    """
    centre = length - length // ANCHOR_SHARE
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct(F.col("low").alias("l"), middle.alias("h")), F.struct((middle + 1).alias("l"), F.col("high").alias("h")))
    low, high = F.col("half.l"), F.col("half.h")
    split = places.select("row", "at", "around", F.explode(halves).alias("half")).withColumns(reach_of("around"))
    split = split.where((F.col("left") >= low) & (F.col("right") >= length - high))

    def two_bytes(n: Column) -> Column:
        return F.concat(*(F.unhex(F.lpad(F.hex(x), 2, "0")) for x in (n % 256, F.floor(n / 256))))

    blank = F.lit(bytes(length))
    head = F.concat(two_bytes(F.least("left", high)), two_bytes(F.least("right", length - low)))
    held = F.substring("around", 5 + centre - high, length + high - low)
    shared = F.substring("around", 5 + centre - low, length + low - high)
    around = F.concat(head, F.substring(blank, F.lit(1), centre - high), held, F.substring(blank, F.lit(1), low))
    return split.select(F.xxhash64(low, high, shared).alias("key"), "row", "at", low.alias("low"), high.alias("high"), around.alias("around"))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Take out every byte inside a string of `length` bytes that also starts anywhere else.

    Texts are their UTF-8 bytes, and strings never cross from one text to the next. They may repeat in
    the same text and overlap. All are judged on the texts as given. Returns `id_col`, `n_bytes`,
    `n_removed`, `spans` (maximal removed runs, as structs of `start` and `stop`) and `kept` (binary:
    the remaining bytes). NULL counts as empty; repeated rows repeat each other. `docs` is read three
    times and should give the same texts each time.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans, removed, sizes = [], [], [], []
            for text, found in zip(batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2).to_pylist()):
                text = text or b""
                runs = np.array([(s["start"], s["stop"]) for s in found or ()], int).reshape(-1, 2)
                starts, stops = joined_runs(runs[:, 0], runs[:, 1])
                edges = [0, *np.stack([starts, stops], axis=1).ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "stop": b} for a, b in zip(starts.tolist(), stops.tolist())])
                removed.append(int((stops - starts).sum()))
                sizes.append(len(text))
            span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "n_removed", "spans", "kept"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.unhex(F.sha2(text_col, 256)).alias("digest"))
    runs = written(repeated_runs(rows.select("digest", "text"), length).where("copies > 1 or spans is not null"), "repeated_passages")
    # A text with an exact copy goes whole.
    whole = F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("stop")))
    spans = F.when(F.col("copies") > 1, whole).otherwise(F.col("spans"))
    return rows.join(runs, "digest", "left").select("id", "text", spans.alias("spans")).mapInArrow(
        cut, f"`{id_col}` {kind}, n_bytes long, n_removed long, spans array<struct<start: int, stop: int>>, kept binary"
    )


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what repeated passages of 200 bytes take out of it, and a digest of the rest."""
    found = remove_repeated(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
