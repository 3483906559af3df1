"""Finding credentials in texts, weighed by who else holds the same value.

Three known shapes are always reported: assignments to names like `password`, access key ids and long
hexadecimal runs. Other long tokens that mix letters and digits are only candidates. For every value
the corpus tells in how many repositories and for how many owners it appears. A value that few owners
hold looks live, while one that many hold is an example that was copied around. Candidates are reported
when they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import read_table, written

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
#: Twenty or more characters of a key's alphabet, standing alone, with a letter and a digit among them.
MIXED_TOKEN = r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9@])"
KINDS = ("assign", "access", "hex", "rare")
FEW_OWNERS = 3

SPAN = "array<struct<start:int, kind:int, end:int, value:string>>"


def located(text: Column, kind: int, pattern: str, value_group: int = 0, least: int = 1) -> Column:
    """All leftmost, non-overlapping matches as spans in code points, with the text of one group.

    What lies between the matches gives their positions. Only texts with a match are taken apart.
    """
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, value_group))
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), value.alias("value"))
    start = lambda acc, x: acc["end"] + F.length(x["gap"])
    spans = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("end"), F.array().cast(SPAN).alias("spans")),
        lambda acc, x: F.struct(
            (start(acc, x) + F.coalesce(F.length(x["whole"]), F.lit(0))).alias("end"),
            F.when(
                F.length(x["value"]) >= least,
                F.concat(acc["spans"], F.array(F.struct(start(acc, x).alias("start"), F.lit(kind).alias("kind"), (start(acc, x) + F.length(x["whole"])).alias("end"), x["value"].alias("value")))),
            ).otherwise(acc["spans"]).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def written_out(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", repo_col: str = "doc_id", owner_col: str = "source", few_owners: int = FEW_OWNERS) -> DataFrame:
    """Secrets of every whole text, and how widely their values are held.

    Returns `id_col` and `found`: an array, ordered by start and kind, of structs with `start`, `end`
    (code points, end exclusive), `kind` (a position in KINDS), `owners` and `repos`, the numbers of
    distinct owners and repositories with that value, and `live` (at most `few_owners` owners). NULL
    texts are empty and find nothing. A NULL owner or repository counts as one of its own. Repeated
    rows each get their own result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(located(text, 0, ASSIGNMENT, 2, 6), located(text, 1, ACCESS_KEY), located(text, 2, HEX_RUN))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(repo_col).cast("string").alias("repo"), F.col(owner_col).cast("string").alias("owner"),
        known.alias("known"), located(text, 3, MIXED_TOKEN).alias("tokens"),
    )
    # A token that overlaps a known shape adds nothing to it.
    clear = lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
    spans = F.transform(F.concat("known", F.filter("tokens", clear)), lambda s: s.withField("value", F.sha2(s["value"], 256)))
    found = written(rows.select(F.monotonically_increasing_id().alias("row"), "id", "repo", "owner", spans.alias("spans")), "secret_scan")

    values = found.select("row", "repo", "owner", F.explode("spans").alias("span")).select("*", "span.value")
    # Every step sums up before it shuffles, so a value copied into a third of all rows stays small.
    held = values.groupBy("value").agg(*[F.countDistinct(F.struct(c)).alias(f"{c}s") for c in ("owner", "repo")])
    judged = values.join(held, "value").select(
        "row", F.struct("span.start", "span.kind", "span.end", "owners", "repos", (F.col("owners") <= few_owners).alias("live")).alias("span")
    )
    by_row = judged.where("span.live or span.kind < 3").groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("found"))
    return found.select("row", "id").join(by_row, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("found", F.array().cast(by_row.schema["found"].dataType)).alias("found")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its secrets by kind, a digest of the known shapes and all spans."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    of_kind = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(written_out(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written_out(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def mask_secrets(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", owner_col: str = "source", mask: str = "[SECRET]") -> DataFrame:
    """The same rows with every reported span replaced by `mask`; ids must be unique and not NULL."""
    spans, key = "found", "secret_id"
    while {spans, key} & {*docs.columns}:
        spans, key = f"{spans}_", f"{key}_"
    found = scan_secrets(docs, text_col, id_col, id_col, owner_col).where(F.size("found") > 0).select(F.col(id_col).alias(key), F.col("found").alias(spans))
    cut = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["text"])
            .otherwise(F.concat(acc["text"], F.substring(F.col(text_col), acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).alias("text"),
        ),
        lambda acc: F.concat(acc["text"], F.substring(F.col(text_col), acc["at"] + 1, F.length(text_col))),
    )
    masked = docs.join(found, docs[id_col] == found[key], "left").withColumn(text_col, F.when(F.col(spans).isNull(), F.col(text_col)).otherwise(cut))
    return masked.select(*docs.columns)
