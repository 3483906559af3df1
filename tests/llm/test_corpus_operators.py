"""Each operator on small rows against a plain version of the same rule, with odd rows among them."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import bpe, decontamination, hashing, language, multiset_fingerprint, near_duplicates, quality, repeated_passages, secret_scan, surrogates, url_filter

WORDS = "river stone light garden winter letter market bridge silver morning window paper forest music harbour kitchen".split()
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ly", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages and odd texts; all made up for the test."""
    base, shared = prose(1, 120), prose(2, 60)
    return [
        base, base, base + " end", base.replace("river", "River", 1), prose(3, 90) + " " + shared, shared + "\n" + prose(4, 80), shared.upper(),
        None, "", " \n\t", "one", "One", "two words", "ÄÖÜ ß İstanbul ΣΑΣ 😀", "a" * 3000, "ab " * 900, prose(5, 4000), "x\x00y \x1f z", prose(6, 30),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With further columns whose names operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "taken", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, id long")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_secrets(spark, docs, nothing):
    # Invented credentials. The last token is held by one owner, the one before it by five.
    texts = ['password = "abc123" token: short secret=x', "AKIA" + "B7" * 9, "0123456789abcdef" * 2, None, "", "key Zx9kQ2mW7pL4vB8nR3tY"]
    copied = [(10 + i, "example q1w2e3r4t5y6u7i8o9p0", f"o{i}") for i in range(5)]
    df = spark.createDataFrame([(i, t, "o") for i, t in enumerate(texts)] + copied, "doc_id long, text string, source string")
    got = {i: [(secret_scan.KINDS[s.kind], s.start, s.end, s.live) for s in r.found] for i, r in by_id(secret_scan.scan_secrets(df)).items()}
    assert got[0] == [("assign", 0, 18, True)]
    assert got[1] == [("access", 0, 22, True)] and got[2] == [("hex", 0, 32, True)]
    assert got[3] == got[4] == got[10] == []
    assert got[5] == [("rare", 4, 24, True)]
    assert by_id(secret_scan.mask_secrets(df))[0].text == '[SECRET]" token: short secret=x'
    assert secret_scan.scan_secrets(nothing).count() == 0 and secret_scan.scan_secrets(docs).count() == docs.count()


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_all_pairs(texts, size, percent):
    """Each text's set size and the smallest index of its group."""
    sets, group = [shingles(t, size) for t in texts], [*range(len(texts))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, texts, nothing, size, percent):
    got = by_id(near_duplicates.near_duplicate_groups(docs, shingle_size=size, percent=percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == groups_by_all_pairs(texts, size, percent)
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_pairs_at_a_low_threshold_are_found(spark):
    """Two hundred pairs with just over half of their words in common, each pair with words of its own."""
    texts = [" ".join(f"p{i}w{j}" for j in range(at, at + 150)) for i in range(200) for at in (0, 48)]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(df, shingle_size=1, percent=50)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i // 2 * 2 for i in range(400)}
    assert [near_duplicates.band_size(p) for p in (85, 80, 50, 1)] == [7, 5, 2, 1]


def test_copies_around_the_threshold_in_many_blocks(spark, monkeypatch):
    """Sixty copies of one text, each with a few words of its own: some are linked, many are just too different."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    texts = []
    for i in range(60):
        r, words = random.Random(i), prose(1, 200).split()
        for at in r.sample(range(0, 200, 5), r.randrange(2, 9)):
            words[at] = f"own{i}"
        texts.append(" ".join(words))
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = by_id(near_duplicates.near_duplicate_groups(df, shingle_size=3, percent=85))
    expected = groups_by_all_pairs(texts, 3, 85)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected
    assert 5 < len({g for _, g in expected.values()}) < 60


def test_fingerprints_ignore_order_and_take_changes(spark):
    rows = [("a\nb c\nd", "d\na\nb c"), ("a\nb c", "a\nb d"), (None, "")]
    df = spark.createDataFrame(rows, "x string, y string").select(multiset_fingerprint.fingerprint("x").alias("x"), multiset_fingerprint.fingerprint("y").alias("y"))
    first, second, third = df.select("x", "y", multiset_fingerprint.likeness("x", "y").alias("near")).collect()
    assert first.x == first.y and first.near == 1.0
    assert second.x != second.y and 0 < second.near < 1
    assert third.x == third.y == bytes(len(third.x))
    parts = spark.createDataFrame([("a\nb c\nd", "b c", "a\nd")], "whole string, part string, rest string")
    whole, part, rest = map(multiset_fingerprint.fingerprint, ("whole", "part", "rest"))
    hashed = parts.select(whole.alias("w"), part.alias("p"), rest.alias("r"))
    out = hashed.select("w", "r", multiset_fingerprint.without_paragraphs("w", "p").alias("less"), multiset_fingerprint.with_paragraphs("r", "p").alias("more")).first()
    assert out.less == out.r and out.more == out.w


def test_likeness_of_one_line_repeated_many_times(spark):
    line = F.lit("one line\n")
    long, short = (multiset_fingerprint.fingerprint(F.repeat(line, F.lit(n))) for n in (100_000, 75_000))
    both = spark.range(1).select(long.alias("x"), short.alias("y"))
    assert both.select(multiset_fingerprint.likeness("x", "y").alias("near")).first().near == pytest.approx(0.96, abs=0.001)


def test_next_document_is_found_across_blocks(docs, texts, nothing):
    rows, window = multiset_fingerprint.beside_next(docs, "doc_id", "text")
    got = {r.id: r.next for r in rows.withColumn("next", F.lead("text").over(window)).where("not extra").collect()}
    assert got == {i: texts[(i + 1) % len(texts)] or "" for i in range(len(texts))}
    assert multiset_fingerprint.beside_next(nothing, "doc_id", "text")[0].count() == 0


def test_neighbours_are_fingerprinted_where_their_texts_meet(spark, docs, tmp_path):
    """Texts move once, and fingerprints don't."""
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = multiset_fingerprint.document_fingerprints(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(block", plan)) == 1
    rows = found.orderBy("doc_id").collect()
    same = [a.near_next == 1 for a in rows]
    assert same == [a.fingerprint == b.fingerprint for a, b in zip(rows, rows[1:] + rows[:1])]


def test_languages_from_all_segmentations():
    """The forward sum equals an enumeration of all cuts."""
    data = np.frombuffer(b"abab", np.uint8)
    prefix = language.prefix_hashes(data)
    known = {b"a": 0.3, b"b": 0.2, b"ab": 0.4, b"bab": 0.1}
    hashes = {p: int(language.prefix_hashes(np.frombuffer(p, np.uint8))[-1]) for p in known}
    pieces = np.sort(np.array([*hashes.values()], np.uint64))
    chances = np.array([[next(known[p] for p, h in hashes.items() if h == int(x))] for x in pieces])
    cuts = lambda w: 1.0 if not w else sum(c * cuts(w[len(p) :]) for p, c in known.items() if w.startswith(p))
    lattice = language.Lattice(prefix, np.array([0]), np.array([4]), pieces)
    assert np.exp(lattice.word_logs(chances))[0, 0] == pytest.approx(cuts(b"abab"))


def test_unlikely_words_leave_other_texts_alone(spark):
    """Piece counts as large as those of a huge corpus make rare words all but impossible."""
    pieces = language.piece_hashes(language.default_vocabulary())
    examples = spark.createDataFrame([("en", "the language of the house and the garden"), ("de", "die Sprache des Hauses und der Garten")], "lang string, text string")
    counted = language.learn_pieces(examples, pieces)
    model = {lang: (c - c.min()) * 1e15 + language.SMOOTHING for lang, c in counted.items()}
    model = {lang: c / c.sum() for lang, c in model.items()}
    texts = ["the garden of the house", "𐌲𐌿𐍄𐌹𐍃𐌺𐌰𐍂𐌰𐌶𐌳𐌰", "the garden of the house", "der Garten des Hauses"]
    found = lambda some: [r.f for r in spark.createDataFrame([(t,) for t in some], "text string").coalesce(1).select(language.identify_languages(examples, model, pieces).alias("f")).collect()]
    together = found(texts)
    assert [f.lang_pred for f in together[::2]] == ["en", "en"] and together[3].lang_pred == "de"
    assert all(0.5 <= f.score <= 1 for f in together) and together == [found([t])[0] for t in texts]


def test_languages_on_odd_texts(docs, nothing):
    pieces = language.piece_hashes(language.default_vocabulary())
    examples = docs.where("text is not null").select(F.when(F.col("doc_id") < 5, "xx").otherwise("yy").alias("lang"), "text")
    model = language.learn_pieces(examples, pieces)
    assert [*model] == ["xx", "yy"] and all(abs(c.sum() - 1) < 1e-9 for c in model.values())
    got = by_id(docs.select("doc_id", language.identify_languages(docs, model, pieces).alias("f")).select("doc_id", "f.*"))
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (7, 8, 9))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.learn_pieces(nothing.select(F.lit("xx").alias("lang"), "text"), pieces) == {}


def without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    for b in data:
        gone = {j for i in range(len(b) - length + 1) if count[b[i : i + length]] > 1 for j in range(i, i + length)}
        yield len(gone), bytes(x for j, x in enumerate(b) if j not in gone)


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_repeated_passages(docs, texts, nothing, monkeypatch, group_rows):
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", group_rows)
    got = by_id(repeated_passages.remove_repeated(docs, length=60))
    assert [(got[i].n_removed, bytes(got[i].kept)) for i in range(len(texts))] == [*without_repeats(texts, 60)]
    assert repeated_passages.remove_repeated(nothing).count() == 0


def test_lines_common_to_many_texts(spark, monkeypatch):
    """Groups far over their size, whose places differ in the bytes around them."""
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", 4)
    line = prose(7, 30)
    texts = [prose(100 + i, 12) + line[i % 3 * 20 : 90 + i * 5] + prose(200 + i // 4, 12) for i in range(24)]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = by_id(repeated_passages.remove_repeated(df, length=60))
    assert [(got[i].n_removed, bytes(got[i].kept)) for i in range(len(texts))] == [*without_repeats(texts, 60)]


def test_repeated_passages_store_no_texts(spark, scratch):
    stored = lambda: sum(p.stat().st_size for p in Path(scratch).rglob("repeated_passages/*/*.parquet"))
    r = random.Random(8)
    texts = ["".join(r.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=40_000)) for _ in range(20)]
    before = stored()
    got = by_id(repeated_passages.remove_repeated(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    assert all(bytes(got[i].kept).decode() == t for i, t in enumerate(texts))
    assert 0 < stored() - before < 0.4 * sum(map(len, texts))


def test_hashes_of_a_long_text_leave_no_tables():
    data = np.random.default_rng(9).integers(0, 256, 6_000_000).astype(np.uint8)
    tracemalloc.start()
    try:
        data[5_999_000:5_999_050] = data[4_090:4_140]
        prefix, at = hashing.prefix_hashes(data), np.array([4_090, 5_999_000, 7])
        same, again, other = hashing.substring_hashes(prefix, at, at + 50)
        assert same == again != other
        del prefix
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_surrogates(spark, nothing):
    # Invented people and numbers.
    rows = [(1, "Mail Ann.B@site.org or ann.b@site.org, call (212) 555-0100 or 212-555-0100."), (2, "Frau Weber, 10.1.2.3; Г-н Петров"), (3, None), (4, "ann.b@site.org"), (5, "")]
    got = by_id(surrogates.replace_personal(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    assert [got[i].n_replaced for i in range(1, 6)] == [4, 3, 0, 1, 0]
    first, second = re.findall(r"\S+@\w+\.example\.net", got[1].text)
    assert first == second == got[4].text and "555" not in got[1].text
    a, b = re.search(r"call \((\d{3})\) (\d{3}-\d{4}) or (\d{3}-\d{3}-\d{4})\.", got[1].text).expand(r"\1-\2 \3").split()
    assert a == b
    assert re.fullmatch(r"Frau (\w+) \w+, (?:\d+\.){3}\d+; Г-н [А-Яа-я]+ [А-Яа-я]+", got[2].text)[1] in surrogates.GIVEN["latin her"].split()
    assert surrogates.replace_personal(nothing, "key").count() == 0


def test_texts_without_personal_data_are_not_shuffled(spark):
    # Invented people and numbers; rows come twice, and one text has two ids.
    rows = [(1, "Nothing to see"), (2, None), (3, ""), (None, "Nothing to see"), (None, "Mail ann.b@site.org"), (4, "Mail ann.b@site.org"), (None, None)] * 2
    got = surrogates.replace_personal(spark.createDataFrame(rows, "doc_id long, text string"), "key")
    found = Counter((r.doc_id, r.text, r.n_replaced) for r in got.collect())
    mail = next(text for i, text, _ in found if i == 4)
    assert mail.endswith(".example.net")
    assert found == Counter([(i, mail if text and "@" in text else text, int("@" in (text or ""))) for i, text in rows])
    others, personal = (got._jdf.queryExecution().optimizedPlan().children().apply(i).toString() for i in (0, 1))
    assert not re.search("Join|Aggregate", others) and re.search("Join", personal)


def test_telephone_numbers_of_many_countries(spark):
    # Invented numbers.
    numbers = [
        "+33 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "+33 (0)6 12 34 56 78", "+49 30 1234567", "+49 (0)30 / 123 45-67", "030 1234567", "(030) 12 34 56", "0151 23 45 67 89", "0301234567",
        "+34 612 345 678", "612 345 678", "912 34 56 78", "91 234 56 78", "+14155550132", "+1 (415) 555-0132", "415-555-0132", "0033612345678", "+44 20 7946 0958", "+7 912 345-67-89", "8 (912) 345-67-89",
    ]
    plain = ["on 01.02.2023 10:30", "01/02/2023-05/02/2023", "open 09.30-18.00", "0.12345678", "1,234,567", "1 612 345 678", "in 2023 2024 2025", "0-306-40615-2", "v1.02.3"]
    texts = [f"Call {n}, or write." for n in numbers] + plain + ["030 1234567 / 0151 2345678", "+14155550132 24 hours"]
    got = by_id(surrogates.replace_personal(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), "key"))
    for i, number in enumerate(numbers):
        shape = re.sub("[0-9]", "[0-9]", re.escape(number))
        assert got[i].n_replaced == 1 and re.fullmatch(f"Call {shape}, or write[.]", got[i].text) and number not in got[i].text, number
    assert [got[len(numbers) + i].text for i in range(len(plain))] == plain
    assert got[len(texts) - 2].n_replaced == 2 and got[len(texts) - 1].text.endswith(" 24 hours")


def test_all_mentions_of_a_person_get_one_surrogate(spark):
    # Invented people.
    texts = [
        "Frau Anna Weber kam. Frau Weber sprach. Anna Weber ging, Webers Hut blieb.",
        "Mr. McDonald met Mr. O'Brien. McDonald left O'Brien's house with Mrs. Smith-Jones.",
        "Frau Weber kam, und dann ging Anna Weber. Weber lachte.",
        "Mr. Tom Brown and Mrs. Eva Brown came. Mrs. Brown spoke to Mr. Brown.",
        "Herr Dr. Karl-Heinz von Stein. Dr. Stein, Dr. Faust",
        "John Smith Sr. The house. The end.",
        "Г-н Петров пришёл. Петров ушёл, Петрову звонят.",
    ]
    got = by_id(surrogates.replace_personal(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), "key"))
    name = r"(\w+ \w+)"
    assert re.fullmatch(rf"Frau {name} kam\. Frau \1 sprach\. \1 ging, \1s Hut blieb\.", got[0].text)
    irish = re.fullmatch(rf"Mr\. {name} met Mr\. {name}\. \1 left \2's house with Mrs\. {name}\.", got[1].text)
    assert irish and len({*irish.groups()}) == 3
    again = re.fullmatch(rf"Frau {name} kam, und dann ging \1\. \1 lachte\.", got[2].text)
    assert again and again[1] == re.match(f"Frau {name}", got[0].text)[1]
    assert re.fullmatch(r"Mr\. (\w+) (\w+) and Mrs\. (\w+) \2 came\. Mrs\. \3 \2 spoke to Mr\. \1 \2\.", got[3].text)
    assert re.fullmatch(rf"Herr Dr\. {name}\. Dr\. \1, Dr\. Faust", got[4].text)
    assert got[5].text == texts[5]
    assert re.fullmatch(rf"Г-н {name} пришёл\. \1 ушёл, \1у звонят\.", got[6].text)


def test_more_names_than_short_surrogates(spark, monkeypatch):
    """With one syllable and two given names there are two surrogates of the shortest form, for forty people."""
    monkeypatch.setattr(surrogates, "GIVEN", {"latin his": "Adam Boris"})
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": "bel"})
    found = spark.createDataFrame([("latin his", f"Name{i}") for i in range(40)], "kind string, core string")
    assert len({r.surrogate for r in surrogates.distinct_surrogates(found, "key").collect()}) == 40


def test_surrogates_stay_distinct(spark):
    rows = [(i, f"card {i:013d}") for i in range(50)]
    found = spark.createDataFrame([("address", f"1.1.1.{i}") for i in range(200)] + [("number", f"{i:010d}") for i in range(8)], "kind string, core string")
    given = surrogates.distinct_surrogates(found, "key").where("kind = 'address'").collect()
    assert len({r.surrogate for r in given}) == 200 and not {r.surrogate for r in given} & {r.core for r in given}
    assert len({r.text for r in surrogates.replace_personal(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}) == 50


def test_encoding_equals_the_tokenizers_library(docs, texts, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(bpe.default_tokenizer())
    got = by_id(bpe.encode_documents(docs, bpe.default_tokenizer(), rows_at_once=4))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(nothing, bpe.default_tokenizer()).count() == 0


def test_encoding_of_random_words():
    tokenizers = pytest.importorskip("tokenizers")
    library, own = tokenizers.Tokenizer.from_file(bpe.default_tokenizer()), bpe.WordEncoder(open(bpe.default_tokenizer(), encoding="utf-8").read())
    r = random.Random(3)
    words = ["".join(r.choices("aeinorstlhé'1", k=r.randrange(1, 14))) for _ in range(5000)] + ["<|endoftext|>x", "aaaaaaa"]
    for word, (packed, _) in zip(words, own.encode(words)):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_contamination(spark, docs, texts, nothing):
    items = [(1, prose(2, 60)), (2, "one"), (3, None), (4, ""), (5, "İSTANBUL σας"), (2, "one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {(tuple(w[i : i + 13]), str(k)) for k, t in items if (w := cut(t)) for i in range(max(1, len(w) - 12))}
    got = by_id(decontamination.find_contamination(docs, bench))
    for i, text in enumerate(texts):
        words, hit, held = cut(text), set(), set()
        for window, item in windows:
            for j in range(len(words) - len(window) + 1):
                if tuple(words[j : j + len(window)]) == window:
                    hit |= {*range(j, j + len(window))}
                    held.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(held)), i
    again = spark.createDataFrame([(None, texts[0]), (None, prose(2, 60)), (None, None), (7, None), (7, prose(2, 60))], "doc_id long, text string")
    assert sorted(r.n_hit for r in decontamination.find_contamination(again, bench.where("item_id = 1")).collect())[-2:] == [60, 60]
    assert decontamination.find_contamination(nothing, bench).count() == 0
    assert {r.n_hit for r in decontamination.find_contamination(docs, bench.where("false")).collect()} == {0}


def test_pipeline_stages_with_missing_and_repeated_ids(spark, tmp_path):
    # Invented texts and credentials.
    item, copied, secret = prose(2, 40), prose(8, 90), "password = hunter2hunter2 " + prose(9, 50)
    rows = [(None, item), (None, copied), (7, copied), (7, copied), (9, copied + " end"), (None, secret), (5, secret), (5, secret), (5, secret), (1, prose(10, 60)), (None, None)]
    docs = spark.createDataFrame([(i, t, "s", len(t or "")) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = lambda stage, folder=tmp_path: sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(folder)).collect()), key=str)

    for label, n in ((0, 0), (1, len(rows))):
        spark.createDataFrame([(1, label), (7, label)], "doc_id long, quality int").write.parquet(f"{tmp_path}/{label}/labels.parquet")
        assert len(left(corpus_pipeline.keep_good, tmp_path / str(label))) == n
    assert left(corpus_pipeline.keep_one_of_each) == sorted([(None, item), (7, copied), (5, secret), (1, prose(10, 60)), (None, None)], key=str)
    assert left(corpus_pipeline.drop_benchmark_copies) == sorted(rows[1:], key=str)
    masked = left(corpus_pipeline.mask_secrets)
    assert len(masked) == len(rows) and sum("[SECRET]" in (t or "") for _, t in masked) == 4 and "hunter2" not in str(masked)


def test_url_rules(spark):
    urls = ["http://a.example.org/es/x", "https://EXAMPLE.org/en/12?q", "http://x.org", "http://x.org/", "ftp://notexample.org/es/", "http://b.com/de/#f", "b.com/de/", None, "", "http://b.com/de"]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    rows = url_filter.judge_urls(pages, spark.sql(url_filter.SECTION_RULES)).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == len(urls) + 1
    assert got[0] == ("a.example.org", "/es/x", "example.org/es/", "block") and got[1][2:] == ("example.org/en/1", "block")
    assert got[2] == ("x.org", "", None, "allow") and got[3][2:] == ("org/", "allow") and got[4][2:] == ("org/", "allow")
    assert got[5] == ("b.com", "/de/", "com/de/", "block") and got[6] == got[7] == got[8] == ("", "", None, "allow") and got[9][2] is None
    assert {r.verdict for r in url_filter.judge_urls(pages, spark.sql(url_filter.SECTION_RULES).where("false")).collect()} == {"allow"}


def test_long_url_lists_of_many_shapes(spark):
    chance = random.Random(3)
    path = lambda n: "/" + "".join(chance.choice("ab") for _ in range(n))
    rules = sorted({(chance.choice(["com", "a.com", "b.a.com", "org"]), path(n % 300), "block") for n in range(3000)})
    urls = [f"http://{chance.choice(['b.a.com', 'x.org', 'a.com', 'net'])}{chance.choice(rules)[1]}{path(2)}" for _ in range(300)]
    got = url_filter.judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    for r in got.collect():
        fits = [(len(h + p), len(h), h + p) for h, p, _ in rules if f".{r.host}".endswith(f".{h}") and r.path.startswith(p)]
        assert r.rule == (max(fits)[2] if fits else None), urls[r.page_id]


def test_quality_on_held_out_labels(spark, sf01, docs, nothing):
    scored = quality.document_quality(spark, sf01).join(spark.read.parquet(os.path.join(sf01, "labels.parquet")), "doc_id").where("held_out")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.95
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int")
    assert {round(r.score, 6) for r in quality.score_quality(docs, labels).collect()} == {0.99}
    assert {r.score for r in quality.score_quality(docs, labels.where("false")).collect()} == {0.5}
    assert quality.score_quality(nothing, labels).count() == 0


def test_jobs_on_a_whole_folder(spark, sf001):
    """Digests of one job recomputed from its table."""
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    for r in multiset_fingerprint.document_fingerprints(spark, sf001).collect():
        following = text[(r.doc_id + 1) % len(text)]
        quarter = len(text[r.doc_id]) // 4
        assert r.edited_sha256 == hashlib.sha256((text[r.doc_id][: r.n_chars - quarter] + following[:quarter]).encode()).hexdigest()
