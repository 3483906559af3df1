"""URL rules: a blocked Bloom filter over the listed URLs, then an exact join.

A rule lists a canonical URL prefix: a host, which stands for its subdomains too, and the start of a
path. Each distinct page URL proposes the host suffixes and path prefixes that rules of some shape
could match. The filter drops nearly all of them at the cost of one small join, and the exact join
with the list removes its false positives.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_SET = 8
RULES_PER_BLOCK = 4
BROADCAST_BLOCKS = 1_000_000  # 16 MB at 16 bytes a block

#: Path sections by language: what the crawl may keep, and what it must leave out.
SECTION_RULES = """
    SELECT * FROM VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
                         ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, verdict)
"""


def url_part(url: Column, part: int) -> Column:
    """Part 1: the host as written; part 2: the path. Empty for NULL and for text without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def block_and_bits(key: Column, blocks: int) -> tuple[Column, Column]:
    """A key's 64-bit block in the filter, and the bits it sets there."""
    bits = F.xxhash64(F.lit(1), key)
    one = F.lit(1).cast("long")
    masks = [F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(BITS_SET)]
    return F.pmod(F.xxhash64(key), F.lit(blocks)), reduce(Column.bitwiseOR, masks)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Each page's host, path, the longest rule that fits, and its verdict; `default` where none fits.

    `rules` has `host`, `path` and `verdict`. A rule fits its host and all subdomains when the page's
    path starts with the rule's. Of rules of equal length the one with the longer host wins, then the
    later in order of text and verdict. A NULL URL, or one without `://`, has an empty host and path.
    Repeated pages each get their row; an empty rule table fits nothing.
    """
    rules = rules.where("host is not null and path is not null").select(
        "host", "path", "verdict", F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("reach")
    )
    # Distinct shapes are at most the label counts times the path lengths that rules have. They enter the
    # plan as one constant, so its size doesn't depend on the list.
    found = json.dumps([[*r] for r in rules.select("labels", "reach").distinct().collect()])
    shapes = F.from_json(F.lit(found), "array<array<int>>")
    blocks = max(1, rules.count() // RULES_PER_BLOCK)

    host = F.translate(url_part(F.col(url_col), 1), UPPER, LOWER)
    judged = pages.select(F.col(id_col), host.alias("host"), url_part(F.col(url_col), 2).alias("path"))
    fitting = F.filter(shapes, lambda s: (F.col("labels") >= s[0]) & (F.col("size") >= s[1]))
    proposed = F.transform(fitting, lambda s: F.concat(F.call_function("substring_index", "host", F.lit("."), -s[0]), F.substring("path", F.lit(1), s[1])))
    urls = judged.select("host", "path").distinct().select("*", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("size"))
    keys = urls.select("host", "path", F.explode(proposed).alias("rule"))

    block, bits = block_and_bits(F.col("rule"), blocks)
    listed = rules.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("filter"))
    if blocks <= BROADCAST_BLOCKS:
        listed = F.broadcast(listed)
    possible = keys.select("*", block.alias("block"), bits.alias("bits")).join(listed, "block").where(F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits"))
    fits = (
        possible.select("host", "path", "rule")
        .join(rules.select(F.col("host").alias("rule_host"), "rule", "verdict"), "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("size"), F.length("rule_host").alias("host_size"), "rule", "verdict")).alias("best"))
    )
    return judged.join(fits, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def section_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of `pages` with its verdict under the section rules; pages that no rule fits are allowed."""
    return judge_urls(read_table(spark, folder, "pages"), spark.sql(SECTION_RULES))
