"""From raw documents to token ids: the stages of the corpus pipeline, each written before the next reads it.

Document ids may be NULL or repeated. The first stage gives every row a key of its own, by which all
stages decide, and which the others pass on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe, decontamination, near_duplicates, quality, secret_scan
from tablewright.llm.tables import read_table, written


ROW = "pipeline_row"


def with_keys(docs: DataFrame) -> DataFrame:
    """Rows with a key in the column ROW, written so that it stays the same whenever they are read."""
    return docs if ROW in docs.columns else written(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus_pipeline")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    docs = with_keys(docs)
    labels = docs.select(ROW, "doc_id").join(read_table(spark, folder, "labels"), "doc_id").select(ROW, "quality")
    scored = quality.score_quality(docs, labels, id_col=ROW)
    rejected = scored.where(F.col("score") < quality.KEEP_FROM).select(ROW)
    return docs.join(rejected, ROW, "left_anti").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; NULL comes last."""
    docs = with_keys(docs)
    groups = near_duplicates.near_duplicate_groups(docs, id_col=ROW).join(docs.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")
    kept = groups.groupBy("component_id").agg(first).select(f"first.{ROW}")
    copies = docs.select(ROW).join(kept, ROW, "left_anti")
    return docs.join(written(copies, "corpus_pipeline"), ROW, "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    docs = with_keys(docs)
    found = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"), id_col=ROW)
    return docs.join(found.where(decontamination.is_contaminated()).select(ROW), ROW, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked and `n_chars` brought up to date."""
    docs = with_keys(docs)
    return secret_scan.mask_secrets(docs, id_col=ROW).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs, bpe.default_tokenizer()).select("doc_id", "token_ids", F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("MinHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", mask_secrets),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus_pipeline")
    return docs
