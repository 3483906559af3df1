"""Hashes of words and substrings of many texts at once, as array operations.

A text's prefix hashes are sums of a random value for each byte times a power of an odd base, modulo
2**64. The hash of any substring is then one difference and one product, wherever it starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

SPAN_BITS = 12  # a long text takes its powers from two short tables: of a span of places, and of whole spans


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """The first `n` powers of the base, from its power 0."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def span_powers(n: int, base: np.uint64) -> np.ndarray:
    """The powers at which the spans of `n` places begin."""
    return powers((n >> SPAN_BITS) + 1, np.uint64(pow(int(base), 1 << SPAN_BITS, 1 << 64)))


IN_SPAN, INVERSE_IN_SPAN = powers(1 << SPAN_BITS), powers(1 << SPAN_BITS, INVERSE)


def mixed(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    h = h + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & (1 << 64) - 1)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about `size` bytes of text: first row, end row, the bytes, each text's bounds.

    NULL counts as empty. A longer text comes alone.
    """
    text = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """One hash more than bytes: the i-th covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    values = out[1:]
    values[:] = BYTE_VALUES[data]
    for i, power in enumerate(span_powers(len(data), BASE)):
        span = values[i << SPAN_BITS : (i + 1) << SPAN_BITS]
        span *= IN_SPAN[: len(span)] * power
    np.cumsum(values, out=values)
    return out


def substring_hashes(prefix: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, stop), equal for equal bytes."""
    hashes = prefix[stop] - prefix[start]
    hashes *= span_powers(len(prefix), INVERSE)[start >> SPAN_BITS]
    hashes *= INVERSE_IN_SPAN[start & (1 << SPAN_BITS) - 1]
    return hashes


def words_of(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes in the class `in_word`: their starts, stops, and each text's first run."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = False
    edge[1:] = inside[:-1]
    starts, stops = inside & ~edge, edge & ~inside
    cut = bounds[1:-1]
    cut = cut[inside[cut] & edge[cut]]  # two texts meet inside what looks like one word
    starts[cut] = stops[cut] = True
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops)
    return starts, stops, np.searchsorted(starts, bounds)


def word_values(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, in_word: np.ndarray) -> pa.LargeBinaryArray:
    """The words that `words_of` found, as an array of their bytes."""
    ends = np.concatenate(([0], np.cumsum(stops - starts)))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[in_word[data]])])
