"""Scoring texts by a language model whose words are sums over all their cuts into subword pieces.

The pieces and the scores by which words are first cut come from an existing vocabulary. Their uses in the
training words then weight the pieces, and a forward pass in log space adds up every cut of a word. This
lets the model spell words that it has never seen. Words that it has seen count as further pieces, in
proportion to their uses, and a word becomes likelier once its document has used it.

Word counts stay in tables. Only words that make up a millionth of all text are sent to every task, and
there can't be more than a million of those. All others meet their counts in a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablewright.llm.hashing import LOWER_ASCII, NOT_BLANK, prefix_hashes, substring_hashes, text_chunks, word_values, words_of
from tablewright.llm.tables import read_table, written

WORD_START = "▁"
LONGEST_PIECE, LONGEST_PART = 16, 64  # in bytes; longer words are scored in parts
WORDS_AT_ONCE = 8192
COMMON_SHARE = 1_000_000
LOW_BITS = (1 << 20) - 1
ROUNDS = 2
STICKINESS = 2000  # so many words of a document weigh as much as the whole corpus
SMOOTHING = 0.1


class Pieces:
    """The pieces of a vocabulary, found by hash, with a log probability each.

    Pieces that open a word are apart from those that follow; number 0 opens a word without any text.
    """

    def __init__(self, vocabulary: bytes):
        self.cutter = SentencePieceProcessor(model_proto=vocabulary)
        found: dict[tuple[bool, bytes], int] = {(True, b""): 0}
        self.number = np.zeros(self.cutter.vocab_size(), np.int64)
        for i in range(len(self.number)):
            piece = self.cutter.id_to_piece(i)
            if self.cutter.is_byte(i):
                self.number[i] = found.setdefault((False, bytes([int(piece[3:-1], 16)])), len(found))
            elif not (self.cutter.is_control(i) or self.cutter.is_unknown(i)) and WORD_START not in piece[1:] and len(piece.encode()) <= LONGEST_PIECE:
                opens = piece[0] == WORD_START
                self.number[i] = found.setdefault((opens, piece[opens:].encode()), len(found))
        self.n = len(found)
        self.opening, self.inner = (self.table({p: i for (o, p), i in found.items() if p and o is opens}) for opens in (True, False))
        self.logs = np.zeros(self.n)

    @staticmethod
    def table(numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes, the pieces' numbers, and which low bits occur in a hash at all."""
        hashes = np.array([prefix_hashes(np.frombuffer(p, np.uint8))[-1] for p in numbers], np.uint64)
        order, may_be = np.argsort(hashes), np.zeros(LOW_BITS + 1, bool)
        may_be[hashes & np.uint64(LOW_BITS)] = True
        return hashes[order], np.array([*numbers.values()])[order], may_be

    def weighted(self, counts: np.ndarray) -> Pieces:
        """These pieces with probabilities in proportion to `counts`."""
        self.logs = np.log((counts + SMOOTHING) / (counts + SMOOTHING).sum())
        return self

    def own_cuts(self, words: pa.Array) -> np.ndarray:
        """How often the vocabulary's own scores use each piece to cut the words."""
        cuts = self.cutter.encode(words.to_pylist(), num_threads=1)
        return np.bincount(self.number[np.concatenate([*cuts, []]).astype(int)], minlength=self.n).astype(float)

    def lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, Lattice]]:
        """The cuts of all words, with the word of each part. Pieces don't cross the parts of a long word."""
        bounds = np.concatenate(([0], np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False)))).astype(np.int64)
        prefix = prefix_hashes(np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8))
        parts = np.maximum(1, -(-np.diff(bounds) // LONGEST_PART))
        word = np.repeat(np.arange(len(words)), parts)
        number = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = bounds[word] + LONGEST_PART * number
        sizes = np.minimum(bounds[word + 1] - starts, LONGEST_PART)
        order = np.argsort(-sizes, kind="stable")
        for i in range(0, len(order), WORDS_AT_ONCE):
            at = order[i : i + WORDS_AT_ONCE]
            yield word[at], Lattice(self, prefix, starts[at], sizes[at], number[at] == 0)

    def word_logs(self, words: pa.Array) -> np.ndarray:
        """The log probability of each word, all its cuts together."""
        logs = np.zeros(len(words))
        for word, lattice in self.lattices(words):
            np.add.at(logs, word, lattice.totals(lattice.forward()))
        return logs

    def expected_uses(self, words: pa.Array) -> np.ndarray:
        """How often each piece is used by the words, each cut counting by its probability."""
        return sum((lattice.expected_uses() for _, lattice in self.lattices(words)), np.zeros(self.n))


class Lattice:
    """Where pieces lie in some substrings, the longest first, of which some open a word."""

    def __init__(self, pieces: Pieces, prefix: np.ndarray, starts: np.ndarray, sizes: np.ndarray, opens: np.ndarray):
        self.pieces, self.sizes, self.opens = pieces, sizes, opens
        self.steps: list[tuple[int, int, np.ndarray, np.ndarray]] = []  # from, to, words, pieces; -1 is before a word
        for stop in range(1, int(sizes[0]) + 1):
            at = starts[: int(np.searchsorted(-sizes, -stop, "right"))]
            for start in range(max(0, stop - LONGEST_PIECE), stop):
                hashes = substring_hashes(prefix, at + start, at + stop)
                low = hashes & np.uint64(LOW_BITS)
                for (known, numbers, may_be), source in ((pieces.inner, start), (pieces.opening, -1))[: 2 if start == 0 else 1]:
                    words = np.flatnonzero(may_be[low] & opens[: len(at)] if source < 0 else may_be[low])
                    place = np.minimum(np.searchsorted(known, hashes[words]), len(known) - 1)
                    right = known[place] == hashes[words]
                    self.steps.append((source, stop, words[right], numbers[place[right]]))

    def forward(self) -> np.ndarray:
        """Logs of the sums over all cuts of the first bytes: by bytes and word. The last row is before a word."""
        ahead = np.full((int(self.sizes[0]) + 2, len(self.sizes)), -np.inf)
        ahead[0], ahead[-1] = np.where(self.opens, self.pieces.logs[0], 0.0), 0.0
        for start, stop, words, pieces in self.steps:
            ahead[stop, words] = np.logaddexp(ahead[stop, words], ahead[start, words] + self.pieces.logs[pieces])
        return ahead

    def totals(self, ahead: np.ndarray) -> np.ndarray:
        return ahead[self.sizes, np.arange(len(self.sizes))]

    def expected_uses(self) -> np.ndarray:
        ahead, behind = self.forward(), np.full((int(self.sizes[0]) + 2, len(self.sizes)), -np.inf)
        behind[self.sizes, np.arange(len(self.sizes))] = -self.totals(ahead)
        uses = np.zeros(self.pieces.n)
        for start, stop, words, pieces in reversed(self.steps):
            after = self.pieces.logs[pieces] + behind[stop, words]
            uses += np.bincount(pieces, np.exp(ahead[start, words] + after), self.pieces.n)
            behind[start, words] = np.logaddexp(behind[start, words], after)
        uses[0] += np.exp(ahead[0] + behind[0])[self.opens].sum()
        return uses


def learn_pieces(words: DataFrame, vocabulary: bytes) -> np.ndarray:
    """How often the distinct words (`word`) use each piece: first as the vocabulary's scores cut them, then over all cuts.

    What each round gathers is bounded by the vocabulary.
    """
    counts = None
    for _ in range(1 + ROUNDS):
        shared = words.sparkSession.sparkContext.broadcast((vocabulary, counts))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, counts = shared.value
            pieces = Pieces(vocabulary)
            uses = pieces.own_cuts if counts is None else pieces.weighted(counts).expected_uses
            total = sum((uses(batch.column(0)) for batch in batches), np.zeros(pieces.n))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "uses"])

        found = words.select("word").mapInArrow(count, "piece long, uses double").groupBy("piece").agg(F.sum("uses")).collect()
        counts = np.zeros(Pieces(vocabulary).n)
        for piece, uses in found:
            counts[piece] = uses
    return counts


def text_words(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of some texts in lower case, and each text's first word."""
    data = LOWER_ASCII[data]
    starts, stops, first = words_of(data, bounds, NOT_BLANK)
    return word_values(data, starts, stops, NOT_BLANK).dictionary_encode(), first


def count_words(docs: DataFrame, training: Column, text_col: str) -> DataFrame:
    """Every word of the texts with its uses in the training texts: word, uses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for row, end, data, bounds in text_chunks(batch.column(0)):
                words, first = text_words(data, bounds)
                uses = np.bincount(words.indices.to_numpy(), np.repeat(learn[row:end], np.diff(first)), len(words.dictionary)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([words.dictionary.cast(pa.string()), pa.array(uses)], ["word", "uses"])

    return docs.select(text_col, training).mapInArrow(count, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))


@dataclass
class LanguageModel:
    """Words with their uses and probabilities (`word`, `uses`, and as log10 `log_chance`), and the sizes of the training text."""

    words: DataFrame
    tokens: int
    types: int
    texts: int

    def base_log(self, uses: Column | np.ndarray | int) -> Column | np.ndarray:
        """Log10 probability of a token under plain add-one counts."""
        log10 = F.log10 if isinstance(uses, Column) else np.log10
        return log10((uses + 1) / float(self.tokens + self.types + 1))


def learn_model(docs: DataFrame, training: Column, vocabulary: bytes, text_col: str = "text") -> LanguageModel:
    """A model of all words in the texts, learned from those for which `training` holds.

    Each known word passes one use on to spelling, so new words are as likely as words were new in training.
    """
    counts = written(count_words(docs, training, text_col), "language_model")
    texts = docs.where(training).count()
    known = counts.where("uses > 0")
    uses, types = known.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, learn_pieces(known, vocabulary)))
    tokens, types = uses + texts, types + (texts > 0)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, counts = shared.value
        pieces = Pieces(vocabulary).weighted(counts)
        for batch in batches:
            uses = batch.column(1).to_numpy()
            copied = np.log(uses, where=uses > 0, out=np.full(len(uses), -np.inf))
            logs = np.logaddexp(copied, np.log(types + 1) + pieces.word_logs(batch.column(0))) - np.log(tokens + types + 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs / np.log(10))], ["word", "uses", "log_chance"])

    return LanguageModel(written(counts.mapInArrow(spell, "word string, uses long, log_chance double"), "language_model"), tokens, types, texts)


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of `docs` but the text, with n_tokens, n_known, base_score and score of each whole text.

    `docs` must be texts that the model has counted. Every text ends with a token of its own; NULL and
    empty texts hold nothing else.
    """
    common = model.words.where(F.col("uses") * COMMON_SHARE >= max(1, model.tokens)).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((common["word"].combine_chunks().cast(pa.large_binary()), common["uses"].to_numpy(), common["log_chance"].to_numpy() + np.log10(STICKINESS)))
    end_chance = (model.texts + 1) / (model.tokens + model.types + 2)
    base_log = LanguageModel(None, model.tokens, model.types, model.texts).base_log
    end = (int(model.texts > 0), float(base_log(model.texts)), float(np.log10(STICKINESS * end_chance)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, uses, first_use = shared.value
        for batch in batches:
            for row, stop, data, bounds in text_chunks(batch.column(0)):
                words, first = text_words(data, bounds)
                n, kinds = stop - row, max(1, len(words.dictionary))
                text = np.repeat(np.arange(n), np.diff(first))
                both, times = np.unique(text * kinds + words.indices.to_numpy(), return_counts=True)
                text, word = np.divmod(both, kinds)
                place = pc.index_in(words.dictionary, value_set=listed).fill_null(-1).to_numpy()[word]
                here = place >= 0
                where, used, entry = text[here], times[here], place[here]
                again = np.arange(used.sum()) - np.repeat(np.cumsum(used) - used, used)
                logs = first_use[np.repeat(entry, used)]
                logs[again > 0] = np.log10(10 ** logs[again > 0] + again[again > 0])
                tokens = np.diff(first) + 1
                ahead = np.concatenate(([0], np.cumsum(np.log10(STICKINESS + np.arange(tokens.max())))))
                sums = [
                    tokens,
                    np.bincount(where, used, n).astype(np.int64) + end[0],
                    np.bincount(where, used * base_log(uses[entry]), n) + end[1],
                    np.bincount(np.repeat(where, used), logs, n) + end[2] - ahead[tokens],
                ]
                rare = pa.StructArray.from_arrays([words.dictionary.take(pa.array(word[~here])).cast(pa.string()), pa.array(times[~here])], ["word", "times"])
                rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[~here], np.arange(n + 1)), pa.int32()), rare)
                rest = batch.slice(row, n).columns[1:]
                yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, sums), rare], [*batch.schema.names[1:], *names, "rare"])

    names = ["n_tokens", "n_known", "base_score", "score"]
    others = [c for c in docs.columns if c != text_col]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    schema = f"{fields}, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: string, times: long>>"
    scored = written(docs.select(text_col, *others).mapInArrow(score, schema).withColumn("text_row", F.monotonically_increasing_id()), "language_model")

    rare = scored.select("text_row", F.inline("rare")).join(model.words, "word")
    first_use = F.col("log_chance") + float(np.log10(STICKINESS))
    repeats = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("times") - 1), first_use, lambda total, i: total + F.log10(F.pow(F.lit(10.0), first_use) + i))
    more = rare.groupBy("text_row").agg(
        F.sum(F.when(F.col("uses") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * model.base_log(F.col("uses"))).alias("more_base"),
        F.sum(F.when(F.col("times") > 1, repeats).otherwise(first_use)).alias("more_score"),
    )
    added = [(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in zip(names[1:], ("more_known", "more_base", "more_score"))]
    return scored.join(more, "text_row", "left").select(*others, "n_tokens", *added)


def default_vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents under a model learned from six sevenths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    model = learn_model(docs, ~F.col("held_out"), default_vocabulary())
    scored = score_texts(docs, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
