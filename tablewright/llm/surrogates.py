"""Replacing personal data with surrogates that keep texts readable.

Email addresses, telephone and card numbers, IPv4 addresses and names are found in every text. A name
counts as one where it follows a title, and from there everywhere in the same text, whole or in part.
People who are never given a title in a text keep their names there. Each distinct one gets a replacement derived from a secret key: of the same kind, in the same
format, for names of the same gender and script. All mentions of one get the same replacement. Those
of the whole corpus are compared, and where two would be the same, or one equals an original, it is
derived anew until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import read_table, row_key, written

HIS, HER = r"Mr\.?|Herrn?|Monsieur|Señor|Sr\.|Г-н", r"Mrs\.?|Ms\.?|Frau|Madame|Mme|Señora|Sra\.|Г-жа"
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
GAP = r"[ \u00A0\u202F]"
#: What may stand between two digits of a telephone number; a spaced slash before a zero or plus begins another number.
BETWEEN = rf"(?!{GAP}[-–/]{GAP}?[0+(]){GAP}?+[-‐‑–./()]{{0,2}}+{GAP}?+"
DATE_OR_HOURS = r"[0-9]{2}[./-][0-9]{1,2}[./-](?:[0-9]{4}(?![0-9])|[0-9]{2}(?![./-]?[0-9]))|[0-9]{2}[.][0-9]{2} ?[-–] ?[0-9]{2}[.][0-9]{2}(?![0-9])"
#: Telephone numbers, those of a known length first. Others begin with a plus or a zero and have at least
#: seven digits in any grouping; up to thirty, so that of two in a row nothing is left.
PHONE = r"(?<![0-9A-Za-z])(?<![0-9][.,:/-])(?:" + "|".join((
    rf"\+{GAP}?(?:[17](?:{BETWEEN}[0-9]){{10}}|3[34](?:{GAP}?\(0\))?(?:{BETWEEN}[0-9]){{9}})(?![0-9])",
    rf"\+{GAP}?\(?[1-9](?:{BETWEEN}[0-9]){{6,29}}",
    rf"0[1-9](?:[ .\u00A0\u202F-][0-9]{{2}}){{4}}(?![0-9])",
    rf"(?!{DATE_OR_HOURS})\(?00?{GAP}?[1-9](?:{BETWEEN}[0-9]){{5,28}}",
    r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
    r"[78][ -]?\(?[3-9][0-9]{2}\)?[ -]?[0-9]{3}(?:[ -]?[0-9]{2}){2}",
    rf"(?<![0-9]{GAP})(?:[6-9][0-9]{{2}}(?:[ -][0-9]{{3}}){{2}}|[6-9][0-9]{{2}}(?:[ .-][0-9]{{2}}){{3}}|[89][0-9][ .-][0-9]{{3}}(?:[ .-][0-9]{{2}}){{2}})(?!{GAP}?[0-9€$£%])",
)) + ")(?![0-9])"
CARD = r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
LETTER = r"[\p{L}\p{M}]"
#: A part of a name, with inner capitals, hyphens and apostrophes, but without the 's of a genitive.
WORD = rf"\p{{Lu}}{LETTER}*+(?:[-‐]{LETTER}++|['’](?:\p{{Lu}}{LETTER}*+|\p{{Ll}}{{3}}{LETTER}*+))*+"
INITIALS = r"(?:\p{Lu}\. ?){0,3}"
PARTICLES = r"(?:(?:von|van|vom|zu|zur|de|der|den|del|della|di|da|du|la|las|los|le|ten|ter) ){0,3}"
#: Academic titles between another title and the name.
ACADEMIC = r"(?:(?:Dr|Prof)\.? )?(?:(?:Dr|Prof)\.? )?"
#: What follows "Sr." where it ends a name and a sentence.
OPENING = r"(?!(?:He|She|It|The|They|We|I|You|In|On|At|A|An|As|And|But|His|Her|This|That|When|After)(?!\p{L}))"


def titled(titles: str) -> str:
    """The pattern of a name after one of the titles, which academic ones may follow."""
    after = rf"(?<=(?<![\p{{L}}\p{{M}}])(?:{titles}) {ACADEMIC})(?!(?:Dr|Prof)(?!\p{{L}}))"
    return rf"(?=[\p{{Lu}}a-z]){after}{OPENING}{INITIALS}{PARTICLES}{WORD}(?: {INITIALS}{PARTICLES}{WORD}){{0,2}}"


NAME = titled(f"{HIS}|{HER}")
PERSONAL = "|".join((EMAIL, ADDRESS, PHONE, CARD, NAME))

#: Given names and syllables of surnames, for each script and gender.
GIVEN = {
    "latin his": "Adam Boris Carlo Daniel Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Nils Oskar Paul",
    "latin her": "Anna Berta Clara Diana Emma Flora Greta Helena Irene Julia Karla Lena Maria Nora Olga Paula",
    "cyrillic his": "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Максим Никита Олег Павел Роман Сергей",
    "cyrillic her": "Алла Белла Вера Галина Дарья Елена Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Раиса",
}
SYLLABLES = {"latin": "bel dor fan gar hol kem lin mar nor pel ras sol tam ver wen zor", "cyrillic": "бел вор гар дем зор кам лин мар нор пел рас сол там фин хол чер"}


def at_digest(digest: Column, i: int | Column) -> Column:
    """A number from 0 to 255 from a hexadecimal digest, taken as endless."""
    return F.conv(F.substring(digest, (F.lit(i) * 2) % 64 + 1, F.lit(2)), 16, 10).cast("int")


def chosen(words: str, number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, words.split())), number % len(words.split()) + 1)


def surrogate(kind: Column, core: Column, attempt: Column, key: str) -> Column:
    """The replacement of an entity's core: letters for letters and digits for digits.

    People with the same surname get the same one. Every further attempt gives a name one more given
    name, so there are always more replacements than names.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, core, attempt), 256)
    letter = lambda i, first: F.char(at_digest(digest, i) % 26 + ord(first))
    reshaped = F.array_join(
        F.transform(F.split(core, ""), lambda c, i: F.when(c.rlike("[0-9]"), (at_digest(digest, i) % 10).cast("string")).when(c.rlike("[a-z]"), letter(i, "a")).otherwise(c)), ""
    )
    octets = F.concat_ws(".", *(at_digest(digest, i).cast("string") for i in range(4)))
    name = F.lit(None).cast("string")
    surname = F.sha2(F.concat_ws("|", F.lit(key), F.lit("surname"), F.substring_index(core, " ", -1)), 256)
    for group, names in GIVEN.items():
        parts = [chosen(SYLLABLES[group.split()[0]], at_digest(surname, i)) for i in (1, 2, 3, 4)]
        given = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: chosen(names, at_digest(digest, i))), " ")
        name = F.when(kind == group, F.concat(given, F.lit(" "), F.initcap(F.concat(*parts)))).otherwise(name)
    # Addresses lie in a reserved domain, each at a host of its own, so that short ones stay distinct too.
    email = F.concat(F.substring_index(reshaped, "@", 1), F.lit("@m"), F.substring(digest, 49, 8), F.lit(".example.net"))
    return F.when(kind == "address", octets).when(kind == "email", email).when(kind == "number", reshaped).otherwise(name)


def holds(name: Column, part: Column) -> Column:
    """Whether a name has these words in a row."""
    return F.concat(F.lit(" "), name, F.lit(" ")).contains(F.concat(F.lit(" "), part, F.lit(" ")))


def any_of(words: Column) -> Column:
    """A pattern for one of the words, the longest first, alone or with the ending of a genitive or another case."""
    longest = F.transform(F.array_sort(F.transform(F.array_distinct(words), lambda w: F.struct((-F.length(w)).alias("n"), w.alias("w")))), lambda x: F.regexp_replace(x["w"], r"\.", r"\\."))
    return F.concat(F.lit(rf"(?=[\p{{Lu}}a-z])(?<!{LETTER})(?:"), F.array_join(longest, "|"), F.lit(rf")(?=(?:s|а|у|ым|ом|е)?(?!{LETTER}))"))


def with_people(texts: DataFrame) -> DataFrame:
    """Adds `people`, the fullest names in each `text` as (`name`, `her`), and `pattern`, which finds all personal data.

    Where a surname only follows titles, a capitalized word before it elsewhere inside a sentence is its given name.
    """
    text, none = F.col("text"), F.array().cast("array<struct<name:string, her:boolean>>")
    people = lambda names, her: F.transform(names, lambda n: F.struct(n.alias("name"), her(n).alias("her")))
    after = lambda titles, her: people(F.regexp_extract_all(text, F.lit(titled(titles)), F.lit(0)), lambda n: F.lit(her))
    found = texts.withColumn("titled", F.when(text.rlike(NAME), F.array_distinct(F.concat(after(HIS, False), after(HER, True)))).otherwise(none))

    longer = lambda p, others: F.exists(others, lambda q: (q["her"] == p["her"]) & (q["name"] != p["name"]) & holds(q["name"], p["name"]))
    alone = F.filter("titled", lambda p: ~p["name"].contains(" ") & ~longer(p, F.col("titled")))
    found = found.withColumn("alone", alone)
    given = F.concat(F.lit(rf"(?<=[\p{{L}}\p{{M}},;] )(?!(?:{HIS}|{HER}|Dr|Prof)(?!\p{{L}})){WORD} "), any_of(F.transform("alone", lambda p: p["name"])))
    is_her = lambda n: F.exists("alone", lambda p: p["her"] & holds(n, p["name"]))
    fuller = F.when(F.size("alone") > 0, people(F.regexp_extract_all(text, given, F.lit(0)), is_her)).otherwise(none)
    found = found.withColumn("named", F.array_distinct(F.concat("titled", fuller)))

    parts = F.filter(F.flatten(F.transform("named", lambda p: F.split(p["name"], " "))), lambda w: w.rlike(rf"^\p{{Lu}}{LETTER}"))
    pattern = F.when(F.size("named") > 0, F.concat(F.lit(PERSONAL + "|"), any_of(F.concat(F.transform("named", lambda p: p["name"]), parts)))).otherwise(F.lit(PERSONAL))
    return found.select(*texts.columns, F.filter("named", lambda p: ~longer(p, F.col("named"))).alias("people"), pattern.alias("pattern"))


def entities(text: Column, pattern: Column, people: Column) -> Column:
    """Each mention in order: what stands before it, itself, its kind and its core, equal for all mentions of one.

    A part of a name stands for the only person in the text who has it, or else for itself. The last
    element holds what follows the last mention.
    """
    gaps, found = F.split(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0))

    def described(x: Column) -> Column:
        mention, before = x["mention"], x["before"]
        title = lambda titles: before.rlike(rf"(?:^|[^\p{{L}}])(?:{titles}) {ACADEMIC}$")
        her = F.when(title(HER), True).when(title(HIS), False)
        bearers = F.filter(people, lambda p: holds(p["name"], mention) & F.coalesce(p["her"] == her, F.lit(True)))
        person = F.when(F.size(bearers) == 1, F.get(bearers, F.lit(0))["name"]).otherwise(mention)
        script = F.when(mention.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
        name = F.concat(script, F.when(F.coalesce(her, F.get(bearers, F.lit(0))["her"], F.lit(False)), " her").otherwise(" his"))
        kind = F.when(mention.contains("@"), "email").when(mention.rlike(rf"^{ADDRESS}$"), "address").when(mention.rlike("^[0-9+(]"), "number").otherwise(name)
        core = F.when(kind == "email", F.lower(mention)).when(kind == "number", F.regexp_replace(mention, "[^0-9]", "")).when(kind == "address", mention).otherwise(person)
        return F.struct(before.alias("before"), mention.alias("mention"), F.when(mention.isNotNull(), kind).alias("kind"), core.alias("core"))

    return F.transform(F.arrays_zip(gaps.alias("before"), found.alias("mention")), described)


def distinct_surrogates(found: DataFrame, key: str) -> DataFrame:
    """A replacement for every distinct (`kind`, `core`), no two alike and none equal to an original."""
    known = found.select("kind", "core").distinct()
    given = written(known.select("kind", "core", surrogate(F.col("kind"), F.col("core"), F.lit(0), key).alias("surrogate")), "surrogates")
    attempt = 0
    while True:
        # The first of those that share a surrogate keeps it, unless it belongs to an original.
        owners = given.groupBy("kind", "surrogate").agg(F.min("core").alias("owner"), F.count("*").alias("n"))
        originals = given.select("kind", F.col("core").alias("surrogate"), F.lit(True).alias("original"))
        judged = owners.join(originals, ["kind", "surrogate"], "left").where("n > 1 or original")
        losers = given.join(judged, ["kind", "surrogate"]).where("original or core <> owner").select("kind", "core", F.lit(True).alias("again"))
        if losers.isEmpty():
            return given
        attempt += 1
        anew = surrogate(F.col("kind"), F.col("core"), F.lit(attempt), key)
        given = written(given.join(losers, ["kind", "core"], "left").select("kind", "core", F.when(F.col("again"), anew).otherwise(F.col("surrogate")).alias("surrogate")), "surrogates")


def in_format(mention: Column, kind: Column, replacement: Column) -> Column:
    """A replacement written like the mention, with a number's digits in the same places."""
    placed = F.aggregate(
        F.split(mention, ""),
        F.struct(F.lit(0).alias("used"), F.lit("").alias("text")),
        lambda acc, c: F.when(c.rlike("[0-9]"), F.struct((acc["used"] + 1).alias("used"), F.concat(acc["text"], F.substring(replacement, acc["used"] + 1, F.lit(1))).alias("text")))
        .otherwise(F.struct(acc["used"].alias("used"), F.concat(acc["text"], c).alias("text"))),
        lambda acc: acc["text"],
    )
    return F.when(kind == "number", placed).otherwise(replacement)


def replace_personal(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text with its personal data replaced: `id_col`, `text_col` and `n_replaced`.

    The same key gives the same replacements for the same corpus. NULL and empty texts stay as they
    are, and repeated rows get equal results. An address keeps its local part's format only.
    """
    searched = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(text_col).rlike(PERSONAL).alias("found"))
    # In columns of their own, texts without personal data are read once more at the end and never shuffled.
    split = written(searched.select("id", F.when(F.col("found"), F.col("text")).alias("personal"), F.when(F.col("found"), None).otherwise(F.col("text")).alias("other")), "surrogates")
    rows = split.where("personal is not null").select(row_key("id", "personal").alias("row"), "id", F.col("personal").alias("text"))
    people = with_people(rows.dropDuplicates(["row"]))
    cut = people.select("row", F.posexplode(entities(F.col("text"), F.col("pattern"), F.col("people"))).alias("at", "part"))
    parts = written(cut.select("row", "at", "part.*"), "surrogates")
    given = distinct_surrogates(parts.where("kind is not null"), key)
    filled = parts.join(given, ["kind", "core"], "left")
    piece = F.concat("before", F.coalesce(in_format(F.col("mention"), F.col("kind"), F.col("surrogate")), F.lit("")))
    rebuilt = filled.groupBy("row").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", piece.alias("piece")))), lambda p: p["piece"]), "").alias("replaced"),
        F.count("mention").alias("n_replaced"),
    )
    others = split.where("personal is null").select("id", "other", F.lit(0).cast("long"))
    # Every text with personal data has parts, so the join loses none.
    return others.union(rows.join(rebuilt, "row").select("id", "replaced", "n_replaced")).toDF(id_col, text_col, "n_replaced")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data; the key comes from `tablewright.surrogate.key`."""
    key = spark.conf.get("tablewright.surrogate.key", "set a secret key of your own")
    return replace_personal(read_table(spark, folder, "documents"), key)
