"""Data-quality reports over the snapshot feeds: profiles, rejections, copies, links.

All reports are single scans followed by one aggregation, so they cost a
scan plus a shuffle of partial aggregates. Column-wise reports unpivot the
text columns with ``stack`` (a narrow projection) instead of running one
job per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import rules
from tablewright.operators.conform import has_rejection, rejected_rows, rejection_count, source_columns
from tablewright.sources.feeds import ACCOUNT_RENAMES, ACCOUNT_SNAPSHOTS, REPO_RENAMES, REPO_SNAPSHOTS
from tablewright.specs import REPOSITORIES, USERS, TableSpec

# feed name -> (target spec, renames onto the spec, fetch kind)
FEEDS = {
    ACCOUNT_SNAPSHOTS: (USERS, ACCOUNT_RENAMES, "accounts"),
    REPO_SNAPSHOTS: (REPOSITORIES, REPO_RENAMES, "repositories"),
}


def unpivot(df: DataFrame, columns: Mapping[str, str], keep: list[str]) -> DataFrame:
    """(keep..., column_name, value) with one row per input row and listed column.

    ``columns`` maps the name to report to the input column name.
    """
    pairs = ", ".join(f"'{label}', `{src}`" for label, src in columns.items())
    return df.select(*keep, F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))


def rejections_by_feed(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, record_id, column_name, reason, raw_value) over both snapshot feeds."""
    parts = []
    for feed, df in feeds.items():
        spec, renames, _ = FEEDS[feed]
        parts.append(rejected_rows(df, spec, ["record_id"], renames).select(F.lit(spec.name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejection_summary(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table_name, column_name, reason): violations and distinct_records."""
    return (
        rejections_by_feed(feeds)
        .groupBy("table_name", "column_name", "reason")
        .agg(F.count("*").alias("violations"), F.countDistinct("record_id").alias("distinct_records"))
    )


def batch_rejection_rates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per batch: kind, distinct records, distinct records with a rejected value, their share."""
    parts = []
    for feed, df in feeds.items():
        spec, renames, kind = FEEDS[feed]
        parts.append(
            df.select(
                "batch_id", F.lit(kind).alias("kind"), "record_id", has_rejection(df, spec, renames).alias("rejected")
            )
        )
    rows = parts[0].unionByName(parts[1]).distinct()
    return (
        rows.groupBy("batch_id", "kind")
        .agg(F.count("*").alias("records"), F.sum(F.col("rejected").cast("long")).alias("rejected_records"))
        .select(
            "batch_id",
            "kind",
            "records",
            "rejected_records",
            (F.col("rejected_records") / F.col("records")).cast("double").alias("rejected_share"),
        )
    )


def batch_count_reconciliation(fetch_batches: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Each fetch batch against what its feed delivered: declared vs distinct records, copies, status."""
    parts = []
    for feed, df in feeds.items():
        _, _, kind = FEEDS[feed]
        parts.append(
            df.groupBy("batch_id")
            .agg(F.count("*").alias("rows"), F.countDistinct("record_id").alias("delivered_records"))
            .withColumn("kind", F.lit(kind))
        )
    delivered = parts[0].unionByName(parts[1])
    b = fetch_batches.select("batch_id", "kind", "declared_rows", "finished_at")
    j = b.join(delivered, ["batch_id", "kind"], "left")
    d = F.coalesce(F.col("delivered_records"), F.lit(0)).cast("long")
    return j.select(
        "batch_id",
        "kind",
        "declared_rows",
        d.alias("delivered_records"),
        (F.coalesce(F.col("rows"), F.lit(0)) - d).cast("long").alias("copies"),
        F.col("finished_at").isNotNull().alias("finished"),
        F.when(F.col("declared_rows").isNull(), F.lit("unreported"))
        .when(F.col("declared_rows") == d, F.lit("match"))
        .otherwise(F.lit("mismatch"))
        .alias("status"),
    )


def batch_latencies(fetch_batches: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Each fetch batch's distinct records and how many seconds after its start they were fetched.

    A percentile is the smallest latency that at least this share of the records does not exceed. Records
    are counted by whole second first and ranked only within their second, so no batch is sorted in one task.
    """
    parts = [df.select("batch_id", F.lit(FEEDS[feed][2]).alias("kind"), "record_id", "fetched_at") for feed, df in feeds.items()]
    records = parts[0].unionByName(parts[1]).distinct()
    micros = F.unix_micros("fetched_at") - F.unix_micros("started_at")
    latencies = (
        records.join(fetch_batches.select("batch_id", "kind", "started_at"), ["batch_id", "kind"])
        .select("batch_id", micros.alias("latency"), F.floor(micros / 1_000_000).alias("second"))
        .groupBy("batch_id", "second", "latency")
        .agg(F.count("*").alias("n"))
    )
    batch = Window.partitionBy("batch_id")
    seconds = (
        latencies.groupBy("batch_id", "second")
        .agg(F.sum("n").alias("n"))
        .select("batch_id", "second", (F.sum("n").over(batch.orderBy("second")) - F.col("n")).alias("earlier"), F.sum("n").over(batch).alias("records"))
    )
    up_to = F.sum("n").over(Window.partitionBy("batch_id", "second").orderBy("latency"))
    ranked = latencies.withColumn("up_to", up_to).join(seconds, ["batch_id", "second"]).withColumn("rank", F.col("earlier") + F.col("up_to"))
    percentile = lambda q: F.min(F.when(100 * F.col("rank") >= q * F.col("records"), F.col("latency")))
    report = ranked.groupBy("batch_id").agg(
        F.sum("n").alias("records"),
        *((x / 1_000_000).alias(name) for name, x in (
            ("min_latency", F.min("latency")), ("p50", percentile(50)), ("p90", percentile(90)), ("p99", percentile(99)), ("max_latency", F.max("latency")),
        )),
    )
    return fetch_batches.select("batch_id", "kind").join(report, "batch_id", "left").fillna(0, ["records"])


def load_accounting(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per target table: input, accepted and rejected rows, rejected values, and whether they balance."""
    parts = []
    for feed, df in feeds.items():
        spec, renames, _ = FEEDS[feed]
        n = rejection_count(df, spec, renames)
        parts.append(
            df.select(n.alias("n"))
            .agg(
                F.count("*").alias("input_rows"),
                F.sum(F.when(F.col("n") == 0, 1).otherwise(0)).cast("long").alias("accepted_rows"),
                F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).cast("long").alias("rejected_rows"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rejected_values"),
            )
            .select(F.lit(spec.name).alias("table_name"), "*")
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumn(
        "balanced", F.col("input_rows") == F.coalesce(F.col("accepted_rows"), F.lit(0)) + F.coalesce(F.col("rejected_rows"), F.lit(0))
    ).fillna(0, ["accepted_rows", "rejected_rows"])


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def column_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and text column: rows, nulls, empties, padded, max_chars, over_255, distinct_values."""
    parts = []
    for feed, df in feeds.items():
        cols = {c: c for c in string_columns(df)}
        v = F.col("value")
        parts.append(
            unpivot(df, cols, [])
            .groupBy("column_name")
            .agg(
                F.count("*").alias("rows"),
                F.count_if(v.isNull()).alias("nulls"),
                F.count_if(F.char_length(v) == 0).alias("empties"),
                F.count_if(v.startswith(" ") | v.endswith(" ")).alias("padded"),
                F.max(F.char_length(v)).cast("int").alias("max_chars"),
                F.count_if(F.char_length(F.rtrim(v)) > 255).alias("over_255"),
                F.countDistinct(v).alias("distinct_values"),
            )
            .select(F.lit(feed).alias("feed"), "*")
        )
    return parts[0].unionByName(parts[1])


def _varchar_sources(df: DataFrame, spec: TableSpec, renames) -> dict[str, str]:
    src = source_columns(df, spec, renames)
    return {c.name: src[c.name] for c in spec.columns if c.kind == "varchar" and src[c.name]}


def truncated_values(feeds: Mapping[str, DataFrame], limit: int = 255) -> DataFrame:
    """Values over ``limit`` characters that fit once trailing spaces are cut: their stored form."""
    parts = []
    for feed, df in feeds.items():
        spec, renames, _ = FEEDS[feed]
        v = F.col("value")
        parts.append(
            unpivot(df, _varchar_sources(df, spec, renames), ["record_id"])
            .where((F.char_length(v) > limit) & (F.char_length(F.rtrim(v)) <= limit))
            .select(
                F.lit(spec.name).alias("table_name"),
                "record_id",
                "column_name",
                F.char_length(v).cast("int").alias("raw_chars"),
                rules.varchar_store(v, limit).alias("stored_value"),
            )
        )
    return parts[0].unionByName(parts[1])


def redelivered_records(keyed: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per feed and key occurring more than once: copies (occurrences minus one)."""
    parts = []
    for feed, (df, key) in keyed.items():
        parts.append(
            df.groupBy(F.col(key).alias("record_key"))
            .count()
            .where(F.col("count") > 1)
            .select(F.lit(feed).alias("feed"), "record_key", (F.col("count") - 1).alias("copies"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_USER_LINKS_CONTAIN = [
    "followers_url", "following_url", "gists_url", "starred_url", "subscriptions_url",
    "organizations_url", "repos_url", "events_url", "received_events_url",
]


def url_login_mismatch(accounts: DataFrame) -> DataFrame:
    """Profile links of live records that do not point at the record's own login."""
    base = accounts.where((F.col("http_status") == 200) & F.col("login").isNotNull())
    key = F.lower(F.trim(F.col("login")))
    links = {"url": "url", "html_url": "html_url", **{c: c for c in _USER_LINKS_CONTAIN}}
    long = unpivot(base.withColumn("_key", key), links, ["record_id", "login", "_key"])
    v = F.lower(F.col("value"))
    name = F.col("column_name")
    ok = (
        F.when(name == "url", v.endswith(F.concat(F.lit("/users/"), F.col("_key"))))
        .when(name == "html_url", v.endswith(F.concat(F.lit("/"), F.col("_key"))))
        .otherwise(v.contains(F.concat(F.lit("/users/"), F.col("_key"), F.lit("/"))))
    )
    return long.where(F.col("value").isNotNull() & ~ok).select("record_id", "column_name", "login", "value")


def repo_url_name_mismatch(repos: DataFrame) -> DataFrame:
    """Live repository records whose API url does not end with /repos/<full name>."""
    n = F.lower(F.trim(F.col("name")))
    return repos.where(
        (F.col("http_status") == 200)
        & F.col("name").isNotNull()
        & F.col("url").isNotNull()
        & ~F.lower(F.col("url")).endswith(F.concat(F.lit("/repos/"), n))
    ).select("record_id", "id", "name", "url", "fetched_at")


def login_key(c) -> F.Column:
    return F.lower(F.trim(c))


def login_collisions(accounts: DataFrame) -> DataFrame:
    """Login keys held by two or more account ids: login_key, account_ids ascending, id_count."""
    pairs = (
        accounts.where((F.col("http_status") == 200) & F.col("login").isNotNull())
        .select(login_key(F.col("login")).alias("login_key"), rules.bigint_value(F.col("id")).alias("account_id"))
        .where(F.col("account_id").isNotNull())
        .distinct()
    )
    multi = pairs.groupBy("login_key").agg(F.count("*").alias("id_count")).where(F.col("id_count") > 1)
    return (
        pairs.join(multi, "login_key", "left_semi")
        .groupBy("login_key")
        .agg(F.array_sort(F.collect_list("account_id")).alias("account_ids"))
        .join(multi, "login_key")
        .select("login_key", "account_ids", "id_count")
    )


_DRIFT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()), T.StructField("status", T.StringType())]
)


def schema_drift(spark: SparkSession, pairs: list[tuple[DataFrame, TableSpec]]) -> DataFrame:
    """Declared columns missing from each feed and feed columns not declared.

    A feed column ``id`` stands for the declared ``<table>_id`` column.
    Only schemas are compared, so this reads no rows.
    """
    rows = []
    for df, spec in pairs:
        renames = {"id": f"{spec.name}_id"}
        matched = source_columns(df, spec, renames)
        used = {v.lower() for v in matched.values() if v}
        for c in spec.columns:
            if matched[c.name] is None:
                rows.append((spec.name, c.name, "missing"))
        for c in df.columns:
            if c.lower() not in used:
                rows.append((spec.name, c, "extra"))
    return spark.createDataFrame(rows, _DRIFT_SCHEMA)


def late_snapshot_rows(fetch_batches: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Snapshot records fetched before their batch started, each record once."""
    from tablewright.operators.activity import seconds_between

    parts = [df.select(F.lit(feed).alias("feed"), "record_id", "batch_id", "fetched_at") for feed, df in feeds.items()]
    rows = parts[0].unionByName(parts[1])
    batches = fetch_batches.select("batch_id", "started_at")
    return (
        rows.join(batches, "batch_id")
        .where(F.col("fetched_at") < F.col("started_at"))
        .dropDuplicates(["feed", "record_id"])
        .select(
            "feed",
            "record_id",
            "batch_id",
            "fetched_at",
            "started_at",
            seconds_between(F.col("started_at"), F.col("fetched_at")).alias("lag_seconds"),
        )
    )


def most_fetched_accounts(accounts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` account ids with the most distinct records: rank, users_id, records, share."""
    ids = accounts.select(rules.bigint_value(F.col("id")).alias("users_id"), "record_id").where(
        F.col("users_id").isNotNull()
    )
    total = ids.agg(F.countDistinct("record_id")).scalar()
    counts = ids.groupBy("users_id").agg(F.countDistinct("record_id").alias("records"))
    top = counts.orderBy(F.desc("records"), F.asc("users_id")).limit(n)
    # The window runs over at most n rows left by the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("records"), F.asc("users_id")))
    return top.select(
        rank.cast("int").alias("rank"), "users_id", "records", (F.col("records") / total).cast("double").alias("share")
    )


def sampled_rejection_rate(accounts: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Share of records holding a rejected value, estimated from a Bernoulli sample of rows."""
    sample = accounts.sample(withReplacement=False, fraction=fraction, seed=seed)
    flagged = sample.select(has_rejection(sample, USERS, ACCOUNT_RENAMES).alias("r"))
    return flagged.agg(
        F.count("*").alias("sampled_rows"),
        F.count_if(F.col("r")).alias("rejected_sampled"),
    ).select(
        "sampled_rows",
        "rejected_sampled",
        F.when(F.col("sampled_rows") > 0, F.col("rejected_sampled") / F.col("sampled_rows")).cast("double").alias("estimated_share"),
    )


def login_length_quantiles(accounts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Login length in code points: exact rows and max, approximate p50, p90, p99."""
    n = F.char_length("login")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return (
        accounts.where(F.col("login").isNotNull())
        .agg(F.count("*").alias("rows"), q.alias("q"), F.max(n).alias("max_chars"))
        .select(
            "rows",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
            F.col("max_chars").cast("int").alias("max_chars"),
        )
    )


def fetch_run_durations(fetch_batches: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per fetch run: duration, distinct records delivered and their rate; NULL duration if unfinished."""
    from tablewright.operators.activity import seconds_between

    parts = [
        df.groupBy("batch_id").agg(F.countDistinct("record_id").alias("records")).withColumn("kind", F.lit(FEEDS[f][2]))
        for f, df in feeds.items()
    ]
    delivered = parts[0].unionByName(parts[1])
    secs = seconds_between(F.col("finished_at"), F.col("started_at"))
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return (
        fetch_batches.select("batch_id", "kind", "started_at", "finished_at")
        .join(delivered, ["batch_id", "kind"], "left")
        .select(
            "batch_id",
            "kind",
            secs.alias("run_seconds"),
            records.alias("records"),
            F.when(secs > 0, records / secs).alias("records_per_second"),
        )
    )
