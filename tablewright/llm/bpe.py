"""Byte-pair encoding by speculation: propose tokens greedily, verify all pairs, merge only what fails.

Words are first cut by greedy longest match over the vocabulary. Such a cut equals the result of
byte-pair merging exactly when every token comes out of merging its own text and every two
neighbours come out of merging their joined text. Those answers are kept in tables, so whole batches
of words are checked with array look-ups. Words that fail are merged pair by pair.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from tablewright.llm.tables import read_table

END = "\u0100"  # stands for the end-of-word suffix in strings that hold one character for each byte
NEVER = 1 << 31  # above every merge's rank
CACHED_WORDS = 250_000

RARE = regex.compile(r"[^\x00-\u0557]")


def byte_symbols() -> dict[str, str]:
    """The character of byte-level vocabularies for each byte, mapped to the character of that code."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return {chr(b) if b in plain else chr(next(others)): chr(b) for b in range(256)}


def listed(pattern: str) -> str:
    """The class of characters below U+0558 that match `pattern`, character by character."""
    return "".join(f"\\u{ord(c):04x}" for c in regex.findall(pattern, "".join(map(chr, range(0x558)))))


def newer_letters() -> list[str]:
    """Letters and digits of the regex module that are too new for Python's own tables."""
    return [c for c in regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x558, 0x110000)))) if unicodedata.category(c) == "Cn"]


def split_patterns(pattern: str) -> tuple[re.Pattern, regex.Pattern]:
    """A file's split pattern in two forms: for texts below U+0558, in the faster module, and for others.

    The tokenizers library knows fewer letters and digits than the regex module, whose tables are
    newer. To the library the others are symbols, so the second pattern treats them as such.
    """
    common = pattern
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        common = common.replace(kind, listed(kind))
    known = Split(Regex(r"[\p{L}\p{N}\s]"), "removed")
    newer = "".join(c for c, _ in known.pre_tokenize_str(" ".join(newer_letters())))
    rare = pattern
    if newer:
        for old, new in ((r"[^\s\p{L}\p{N}]", r"[[^\s\p{L}\p{N}]||[%s]]"), (r"[\p{L}]", r"[\p{L}--[%s]]"), (r"[\p{N}]", r"[\p{N}--[%s]]")):
            rare = rare.replace(old, new % newer)
    return re.compile(common), regex.compile(rare, regex.V1)


class WordEncoder:
    """Encodes and decodes texts with a tokenizer file of kind BPE with an end-of-word suffix.

    The file must normalize by NFC and lower case, split by one pattern and have no decoder.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix, symbols = model["end_of_word_suffix"], str.maketrans(byte_symbols())
        plain = lambda s: s[: -len(suffix)].translate(symbols) + END if s.endswith(suffix) else s.translate(symbols)
        self.ids = {plain(s): i for s, i in model["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: s for s, i in (model["vocab"] | self.specials).items()}
        self.pattern, self.rare_pattern = split_patterns(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.lower_newer = {ord(c): low for c in newer_letters() if (low := Lowercase().normalize_str(c)) != c}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")

        # How each token is made: its two parts and the rank of their merge; single bytes have none.
        self.inner_byte = np.array([self.ids[chr(b)] for b in range(256)])
        self.last_byte = np.array([self.ids[chr(b) + END] for b in range(256)])
        size = max(self.names) + 1
        self.first_part, self.second_part, self.made_at = (np.full(size, x, np.int64) for x in (-1, -1, NEVER))
        merges = [tuple(map(plain, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        keys = np.array([self.ids[a] << 32 | self.ids[b] for a, b in merges])
        made = np.array([self.ids[a + b] for a, b in merges])
        self.first_part[made], self.second_part[made], self.made_at[made] = keys >> 32, keys & 0xFFFFFFFF, np.arange(len(made))
        self.made, self.rank_order = made, np.argsort(keys)
        self.sorted_keys = keys[self.rank_order]

        self.longest = ahocorasick.Automaton()
        for s, i in (self.ids | {END: -1}).items():
            self.longest.add_word(s, i)
        self.longest.make_automaton()
        tokens, starts = self.merged([s.removesuffix(END).encode("latin-1") for s in self.ids], [s.endswith(END) for s in self.ids])
        self.holds_alone = np.zeros(size + 1, bool)  # one more, for a suffix cut from its word: -1
        self.holds_alone[list(self.ids.values())] = (np.diff(starts, append=len(tokens)) == 1) & (tokens[starts] == list(self.ids.values()))
        self.packed: dict[str, bytes] = {}

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1)
        return np.where(self.sorted_keys[at] == keys, self.rank_order[at], NEVER)

    def merged(self, words: list[bytes], whole: list[bool] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The exact merges of many words at once: in each word the lowest rank first, equals from the left.

        Returns all tokens and where each word's begin. `whole` tells which words end in the suffix.
        """
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        data = np.frombuffer(b"".join(words), np.uint8)
        tokens, ends = self.inner_byte[data], np.cumsum(sizes) - 1
        suffixed = ends if whole is None else ends[np.array(whole)]
        tokens[suffixed] = self.last_byte[data[suffixed]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(tokens), NEVER)
        rank[:-1] = np.where(word[:-1] == word[1:], self.merge_rank(tokens[:-1], tokens[1:]), NEVER)
        while len(tokens):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            if (over := lowest == NEVER).any():
                done.append((word[over], tokens[over]))
                word, tokens, rank, lowest = word[~over], tokens[~over], rank[~over], lowest[~over]
                if not len(tokens):
                    break
            at = np.flatnonzero(rank == lowest)
            # In a row of equal symbols, pairs overlap: take every other one, from the left.
            row = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(row, np.diff(row, append=len(at)))) % 2 == 0]
            tokens[at] = self.made[rank[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            word, tokens, rank = word[keep], tokens[keep], rank[keep]
            at -= np.arange(len(at))
            for i in (at, at[at > 0] - 1):
                i, last = i[i < len(tokens) - 1], i[i == len(tokens) - 1]
                rank[i] = np.where(word[i] == word[i + 1], self.merge_rank(tokens[i], tokens[i + 1]), NEVER)
                rank[last] = NEVER
        word, tokens = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return tokens[order], np.searchsorted(word[order], np.arange(len(words)))

    def pairs_hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two tokens gives these two tokens, for arrays of pairs.

        It does not when some part at the end of the left token and some part at the start of the
        right one would merge while both still stand, that is before each goes into its own token.
        """
        holds = np.ones(len(left), bool)
        i, a, a_until = np.arange(len(left)), left, np.full(len(left), NEVER)
        while i.size:
            j, x, x_until, b, b_until = i, a, a_until, right[i], np.full(len(i), NEVER)
            while j.size:
                rank = self.merge_rank(x, b)
                holds[j[(rank < x_until) & (rank <= b_until) & (rank < NEVER)]] = False
                more = np.flatnonzero(self.first_part[b] >= 0)
                j, x, x_until, b_until, b = j[more], x[more], x_until[more], self.made_at[b[more]], self.first_part[b[more]]
            more = np.flatnonzero((self.second_part[a] >= 0) & holds[i])
            i, a_until, a = i[more], self.made_at[a[more]], self.second_part[a[more]]
        return holds

    def learn(self, words: list[str]) -> None:
        """Add words to the tables of encoded words: cut greedily, verify, merge those that fail."""
        coded = [w.encode() for w in words]
        stops_at = np.cumsum([len(w) + 1 for w in coded]) - 1
        text = b"\n".join(coded).decode("latin-1").replace("\n", END) + END
        found = np.fromiter(chain.from_iterable(self.longest.iter_long(text)), np.int64).reshape(-1, 2)
        last = np.searchsorted(found[:, 0], stops_at)  # each word's last token; none crosses a word's end
        first = np.concatenate([[0], last[:-1] + 1])
        tokens = found[:, 1]
        good = self.holds_alone[tokens]
        inner = np.ones(len(tokens), bool)
        inner[last] = False  # a word's last token has no right neighbour
        at = np.flatnonzero(inner)
        at = at[good[at] & good[at + 1]]
        pairs, which = np.unique(tokens[at] << 32 | tokens[at + 1], return_inverse=True)
        good[at] = self.pairs_hold(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        holds = np.logical_and.reduceat(good, first)

        self.keep([words[i] for i in np.flatnonzero(holds)], tokens, first[holds], last[holds] + 1)
        if len(failed := np.flatnonzero(~holds)):
            tokens, first = self.merged([coded[i] for i in failed])
            self.keep([words[i] for i in failed], tokens, first, np.append(first[1:], len(tokens)))

    def keep(self, words: list[str], tokens: np.ndarray, first: np.ndarray, stop: np.ndarray) -> None:
        packed = tokens.astype("<u4").tobytes()
        for word, a, b in zip(words, first.tolist(), stop.tolist()):
            self.packed[word] = packed[4 * a : 4 * b]

    def words(self, text: str) -> list[str]:
        """The words of a text after normalizing it, special tokens by their own strings."""
        if len(parts := self.special_pattern.split(text)) > 1:
            return [w for p in parts for w in ([p] if p in self.specials else self.words(p))]
        if text.isascii():
            return self.pattern.findall(text.lower())
        # Lower case goes character by character: a final sigma is no exception.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.rare_pattern.findall(text.translate(self.lower_newer)) if RARE.search(text) else self.pattern.findall(text)

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, packed as little-endian unsigned 32-bit integers, and their decoding."""
        split = [self.words(t or "") for t in texts]
        for s, i in self.specials.items():
            self.packed[s] = i.to_bytes(4, "little")
        if new := list(set().union(*split) - self.packed.keys()):
            self.learn(new)
        for words in split:
            packed = b"".join(map(self.packed.__getitem__, words))
            yield packed, " ".join(map(self.names.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        if len(self.packed) > CACHED_WORDS:  # frequent words come early and stay
            for word in new:
                del self.packed[word]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, so that its tables serve all tasks that run there."""
    return WordEncoder(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", rows_at_once: int = 500) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns `id_col`, `token_ids` (binary: ids as little-endian unsigned 32-bit integers) and
    `decoded` (string), one row for each input row. NULL and empty texts give no ids and an empty
    decoding. The tokenizer file is read where the job is planned; its size is that of the vocabulary.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                packed, decoded = zip(*encoder.encode(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary()), pa.array(decoded, pa.string())], [id_col, "token_ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(encode, f"`{id_col}` {kind}, token_ids binary, decoded string")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    encoded = encode_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return encoded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
