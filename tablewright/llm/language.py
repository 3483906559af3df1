"""Identifying languages by unigram piece models, summed over all segmentations.

A fixed public vocabulary holds the pieces. Each language has a probability for every piece, and a
word's probability is the sum over all ways to cut it into pieces, which a forward pass adds up without
listing them. Each task scores a word once, together with many others.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.hashing import BYTE_VALUES, LOWER_ASCII, powers, prefix_hashes, substring_hashes, text_chunks, words_of
from tablewright.llm.tables import read_table

LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
LONGEST_PIECE, LONGEST_WORD = 12, 24  # in bytes; longer runs of letters are scored in parts
WORDS_AT_ONCE = 8192
WORDS_GATHERED, WORDS_CACHED = 1_500_000, 500_000
SMOOTHING = 0.1


def piece_hashes(vocabulary_file: str) -> np.ndarray:
    """Sorted hashes of the vocabulary's pieces of letters, in lower case, and of every single byte."""
    with open(vocabulary_file, "rb") as f:
        pieces = {base64.b64decode(line.split()[0]).strip().lower() for line in f if line.strip()}
    pieces = {p for p in pieces if 0 < len(p) <= LONGEST_PIECE and LETTERS[[*p]].all()} | {bytes([b]) for b in np.flatnonzero(LETTERS)}
    factors = powers(LONGEST_PIECE)
    return np.unique([np.sum(BYTE_VALUES[[*p]] * factors[: len(p)], dtype=np.uint64) for p in pieces])


class Lattice:
    """The pieces inside a set of words, and sums over the paths that they form."""

    def __init__(self, prefix: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pieces: np.ndarray):
        """Words are substrings of hashed data, the longest first."""
        self.n, self.reach = len(sizes), int(sizes[0])
        self.sizes = sizes
        self.steps: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        may_be = np.zeros(1 << 20, bool)  # leaves out most substrings before the search
        low = np.uint64(len(may_be) - 1)
        may_be[pieces & low] = True
        for stop in range(1, self.reach + 1):
            long_enough = int(np.searchsorted(-sizes, -stop, "right"))
            for start in range(max(0, stop - LONGEST_PIECE), stop):
                at = starts[:long_enough]
                hashes = substring_hashes(prefix, at + start, at + stop)
                words = np.flatnonzero(may_be[hashes & low])
                found = np.minimum(np.searchsorted(pieces, hashes[words]), len(pieces) - 1)
                right = pieces[found] == hashes[words]
                self.steps.append((start, stop, words[right], found[right]))

    def forward(self, chances: np.ndarray, scale: float = 1.0) -> np.ndarray:
        """Sums over all cuts of each word's first bytes, times `scale` for each byte: by bytes, word and language."""
        sums = np.zeros((self.reach + 1, self.n, chances.shape[1]))
        sums[0] = 1
        for start, stop, words, found in self.steps:
            sums[stop, words] += sums[start, words] * (chances[found] * scale ** (stop - start))
        return sums

    def word_logs(self, chances: np.ndarray) -> np.ndarray:
        """Log probabilities of the words by language.

        A long word of rare pieces can be less likely than the smallest number. So each byte counts for
        about the root of the rarest piece's odds, which is taken out again after the logarithm.
        """
        scale = 2.0 ** np.round(-np.log2(chances.min()) / 2)
        return np.log(self.forward(chances, scale)[self.sizes, np.arange(self.n)]) - self.sizes[:, None] * np.log(scale)

    def piece_counts(self, n_pieces: int, weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece when all pieces are alike: by column of the words' weights."""
        chance = 1 / n_pieces
        ahead = self.forward(np.full((n_pieces, 1), chance))[:, :, 0]
        behind = np.zeros((self.reach + 1, self.n))
        behind[self.sizes, np.arange(self.n)] = 1
        counts = np.zeros((n_pieces, weights.shape[1]))
        total = ahead[self.sizes, np.arange(self.n)]
        for start, stop, words, found in reversed(self.steps):
            behind[start, words] += chance * behind[stop, words]
        for start, stop, words, found in self.steps:
            uses = ahead[start, words] * chance * behind[stop, words] / total[words]
            for k in range(weights.shape[1]):
                counts[:, k] += np.bincount(found, uses * weights[words, k], n_pieces)
        return counts


def lattices(prefix: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pieces: np.ndarray) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Lattices of all words, with the places of their words."""
    order = np.argsort(-sizes, kind="stable")
    for i in range(0, len(order), WORDS_AT_ONCE):
        part = order[i : i + WORDS_AT_ONCE]
        yield part, Lattice(prefix, starts[part], sizes[part], pieces)


class ChunkWords:
    """The words of some texts: distinct ones by hash, each word's kind, and each text's first word."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = LOWER_ASCII[data]
        starts, stops, _ = words_of(data, bounds, LETTERS)
        parts = (stops - starts + LONGEST_WORD - 1) // LONGEST_WORD
        if len(parts) and parts.max() > 1:
            begin = np.repeat(starts, parts) + LONGEST_WORD * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
            starts, stops = begin, np.minimum(begin + LONGEST_WORD, np.repeat(stops, parts))
        self.prefix = prefix_hashes(self.data)
        self.hashes, example, self.kind = np.unique(substring_hashes(self.prefix, starts, stops), return_index=True, return_inverse=True)
        self.starts, self.sizes = starts[example], (stops - starts)[example]
        self.first = np.searchsorted(starts, bounds)

    def letters(self) -> np.ndarray:
        """The distinct words as rows of bytes, filled up with whatever follows."""
        return self.data[np.minimum(self.starts[:, None] + np.arange(LONGEST_WORD), len(self.data) - 1)]


def counted_pieces(gathered: list[tuple], n_langs: int, pieces: np.ndarray) -> np.ndarray:
    """Expected piece uses by language, from (hashes, letters, sizes, uses by language) of several chunks."""
    hashes, letters, sizes = (np.concatenate([g[i] for g in gathered]) for i in range(3))
    uses = np.concatenate([np.pad(g[3], ((0, 0), (0, n_langs - g[3].shape[1]))) for g in gathered])
    _, example, kind = np.unique(hashes, return_index=True, return_inverse=True)
    weights = np.stack([np.bincount(kind, uses[:, k], len(example)) for k in range(n_langs)], axis=1)
    prefix = prefix_hashes(letters[example].ravel())
    counts = np.zeros((len(pieces), n_langs))
    for part, lattice in lattices(prefix, LONGEST_WORD * np.arange(len(example)), sizes[example], pieces):
        counts += lattice.piece_counts(len(pieces), weights[part])
    return counts


def learn_pieces(examples: DataFrame, pieces: np.ndarray) -> dict[str, np.ndarray]:
    """Piece probabilities for each language of (`lang`, `text`), from all its texts.

    Every partition adds up its own counts, so what is gathered is bounded by vocabulary and languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[str, int] = {}
        gathered: list[tuple] = []

        def summed() -> pa.RecordBatch:
            piece, lang = np.nonzero(counts := counted_pieces(gathered, len(codes), pieces))
            gathered.clear()
            return pa.RecordBatch.from_arrays([pa.array(np.array([*codes], object)[lang], pa.string()), pa.array(piece), pa.array(counts[piece, lang])], ["lang", "piece", "uses"])

        for batch in batches:
            lang = np.array([codes.setdefault(x, len(codes)) for x in batch.column(0).to_pylist()])
            for row, end, data, bounds in text_chunks(batch.column(1)):
                words = ChunkWords(data, bounds)
                each = words.kind * len(codes) + np.repeat(lang[row:end], np.diff(words.first))
                uses = np.bincount(each, minlength=len(words.sizes) * len(codes)).reshape(-1, len(codes))
                gathered.append((words.hashes, words.letters(), words.sizes, uses))
                if sum(len(g[0]) for g in gathered) > WORDS_GATHERED:
                    yield summed()
        if gathered:
            yield summed()

    model: dict[str, np.ndarray] = defaultdict(lambda: np.full(len(pieces), SMOOTHING))
    totals = examples.select("lang", "text").mapInArrow(count, "lang string, piece long, uses double").groupBy("lang", "piece").agg(F.sum("uses").alias("uses"))
    for lang, piece, uses in totals.toArrow().to_pandas().itertuples(index=False):
        model[lang][piece] += uses
    return {lang: c / c.sum() for lang, c in sorted(model.items())}


class WordLogs:
    """Log probabilities of words by language, remembered for the words met first."""

    def __init__(self, pieces: np.ndarray, chances: np.ndarray):
        self.pieces, self.chances = pieces, chances
        self.hashes, self.logs = np.zeros(0, np.uint64), np.zeros((0, chances.shape[1]))

    def of(self, words: ChunkWords) -> np.ndarray:
        out = np.empty((len(words.hashes), self.chances.shape[1]))
        at = np.searchsorted(self.hashes, words.hashes)
        known = np.zeros(len(at), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == words.hashes[inside]
        out[known] = self.logs[at[known]]
        new = np.flatnonzero(~known)
        for part, lattice in lattices(words.prefix, words.starts[new], words.sizes[new], self.pieces):
            out[new[part]] = lattice.word_logs(self.chances)
        if len(self.hashes) < WORDS_CACHED:
            self.hashes, self.logs = np.insert(self.hashes, at[new], words.hashes[new]), np.insert(self.logs, at[new], out[new], axis=0)
        return out


def identify_languages(docs: DataFrame, model: dict[str, np.ndarray], pieces: np.ndarray, text_col: str = "text") -> Column:
    """A struct of the likeliest language of each whole text and its chance among those known.

    NULL texts, texts without a letter and all texts under an empty model are `und` with score 0. Ties
    go to the language that comes first in order.
    """
    langs, shared = [*model], docs.sparkSession.sparkContext.broadcast((pieces, np.array([*model.values()]).T))
    logs: list[WordLogs] = []  # filled once in each task

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def likeliest(texts: pa.Array) -> pa.Array:
        if not logs:
            logs.append(WordLogs(*shared.value))
        best, score = [], []
        for _, _, data, bounds in text_chunks(texts):
            words = ChunkWords(data, bounds)
            known, text = logs[0].of(words), np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
            totals = np.stack([np.bincount(text, known[words.kind, k], len(bounds) - 1) for k in range(len(langs))], axis=1)
            best.append(totals.argmax(axis=1))
            score.append(1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1))
        best, score = (np.concatenate(x) if x else np.zeros(0, int) for x in (best, score))
        return pa.StructArray.from_arrays([pa.array(np.array(langs, object)[best], pa.string()), pa.array(score, pa.float64())], names=["lang_pred", "score"])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.col(text_col).rlike(r"\p{L}"), likeliest(text_col)).otherwise(unknown) if langs else unknown


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labelled documents of three quarters of the ids."""
    docs, pieces = read_table(spark, folder, "documents"), piece_hashes(default_vocabulary())
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_pieces(docs.where(~held_out & F.col("lang").isNotNull()), pieces)
    return docs.select("doc_id", held_out.alias("held_out"), identify_languages(docs, model, pieces).alias("found")).select("doc_id", "held_out", "found.*")
