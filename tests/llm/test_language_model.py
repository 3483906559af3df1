"""The language model against plain sums over all cuts and plain counts, with odd texts among them."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import language_model

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
END = None


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), END]


@pytest.fixture(scope="module")
def vocabulary():
    return language_model.default_vocabulary()


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    syllables = "ri ver st one li ght gar den win ter let mar ket ß é".split()
    made = [" ".join("".join(pick.choice(syllables) for _ in range(pick.randint(1, 3))) for _ in range(pick.randint(5, 80))) for _ in range(60)]
    return [*made, None, "", " \n\v", "One ONE one", "a" * 300, "x\x00y \x1f 😀", "de " * 500, made[0], "unseenword 12345"]


def test_a_word_is_the_sum_of_all_its_cuts(vocabulary):
    pieces = language_model.Pieces(vocabulary)
    pieces.weighted(np.arange(pieces.n) % 97.0)

    def chance(word: bytes, table):
        hashes, numbers, _ = table
        at = np.flatnonzero(hashes == language_model.prefix_hashes(np.frombuffer(word, np.uint8))[-1])
        return math.exp(pieces.logs[numbers[at[0]]]) if len(at) else 0.0

    def cuts(word: bytes, opens: bool):
        """By recursion over the first piece."""
        if not word and not opens:
            return 1.0
        found = math.exp(pieces.logs[0]) * cuts(word, False) if opens else 0.0
        return found + sum(chance(word[:k], pieces.opening if opens else pieces.inner) * cuts(word[k:], False) for k in range(1, len(word) + 1))

    words = ["the", "winter", "ß", "😀", "qzx", "lights"]
    got = np.exp(pieces.word_logs(pa.array(words)))
    assert got == pytest.approx([cuts(w.encode(), True) for w in words], rel=1e-9)
    uses, step = pieces.expected_uses(pa.array(["winter"])), 1e-6
    for piece in np.flatnonzero(uses):
        before = pieces.word_logs(pa.array(["winter"]))[0]
        pieces.logs[piece] += step
        assert (pieces.word_logs(pa.array(["winter"]))[0] - before) / step == pytest.approx(uses[piece], abs=1e-4)
        pieces.logs[piece] -= step
    assert np.isfinite(pieces.word_logs(pa.array(["a" * 5000, "b"]))).all() and len(pieces.word_logs(pa.array([], pa.string()))) == 0


@pytest.mark.parametrize("common_share", [1_000_000, 10])
def test_scores_equal_plain_counting(spark, texts, vocabulary, monkeypatch, common_share):
    """With nearly all words sent to every task, and with nearly none."""
    monkeypatch.setattr(language_model, "COMMON_SHARE", common_share)
    docs = spark.createDataFrame([(i, i % 4 > 0, t, 1) for i, t in enumerate(texts)], "doc_id long, learn boolean, text string, uses int")
    model = language_model.learn_model(docs, F.col("learn"), vocabulary)
    got = {r.doc_id: r for r in language_model.score_texts(docs.select("doc_id", "text"), model).collect()}
    count = Counter(w for i, t in enumerate(texts) if i % 4 for w in tokens(t))
    n, v = count.total(), len(count)
    assert (model.tokens, model.types) == (n, v)
    chance = {r.word: 10**r.log_chance for r in model.words.collect()} | {END: (count[END] + 1) / (n + v + 2)}
    for i, text in enumerate(texts):
        words, row, seen, score = tokens(text), got[i], Counter(), 0.0
        for k, w in enumerate(words):
            score += math.log10((language_model.STICKINESS * chance[w] + seen[w]) / (language_model.STICKINESS + k))
            seen[w] += 1
        assert (row.n_tokens, row.n_known) == (len(words), sum(count[w] > 0 for w in words))
        assert row.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words))
        assert row.score == pytest.approx(score)


def test_no_texts_and_nothing_to_learn_from(spark, texts, vocabulary):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    model = language_model.learn_model(docs, F.lit(False), vocabulary)
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in language_model.score_texts(docs, model).collect())
    assert language_model.score_texts(docs.where("false"), language_model.learn_model(docs.where("false"), F.lit(True), vocabulary)).count() == 0


def test_unseen_text_is_likelier_than_its_words_spelled_backwards(spark, data_root, vocabulary):
    """On documents that the model has not learned from."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("length(text) > 100")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    backwards = F.array_join(F.transform(F.split(F.lower("text"), " "), F.reverse), " ")
    rows = docs.select("doc_id", "text", held_out.alias("held_out"), F.lit(True).alias("real"))
    rows = rows.unionByName(docs.where(held_out).select("doc_id", backwards.alias("text"), F.lit(True).alias("held_out"), F.lit(False).alias("real")))
    scored = language_model.score_texts(rows, language_model.learn_model(rows, ~F.col("held_out"), vocabulary))
    pairs = scored.where("held_out").groupBy("doc_id").agg((F.max_by("real", "score")).alias("right"))
    assert pairs.agg(F.avg(F.col("right").cast("int"))).first()[0] > 0.95
