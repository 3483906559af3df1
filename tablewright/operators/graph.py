"""Graph jobs: identity clusters of accounts, and chains of repository renames.

Both are iterative DataFrame jobs whose rounds grow with the logarithm of the
longest path. The state is checkpointed to the session's reliable checkpoint
folder after every round, so the lineage stays one round long and a lost
executor costs at most one round of recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import rules
from tablewright.functions.json_check import with_object_flag
from tablewright.workspace import ensure_checkpoint_dir


def identity_edges(account_snapshots: DataFrame, activity: DataFrame) -> DataFrame:
    """Distinct (account_id, login_key) edges from live snapshots and from activity actors."""
    snaps = account_snapshots.where((F.col("http_status") == 200) & F.col("login").isNotNull()).select(
        rules.bigint_value(F.col("id")).alias("account_id"), F.lower(F.trim(F.col("login"))).alias("login_key")
    )
    acts = activity.where(F.col("actor.id").isNotNull() & F.col("actor.login").isNotNull()).select(
        F.col("actor.id").alias("account_id"), F.lower(F.trim(F.col("actor.login"))).alias("login_key")
    )
    return snaps.where(F.col("account_id").isNotNull()).unionByName(acts).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected groups of a graph given as pairs (`a`, `b`): each node's `node` and smallest `member`.

    Alternates two steps until every node points straight at the smallest member of its group. First
    each node passes its smallest neighbour to the larger ones, then to the smaller ones and itself.
    The number of rounds grows with the logarithm of the longest path, and each round's pairs are no
    more than the links. Nodes with no link to another node are left out; NULLs link nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    pairs = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct().checkpoint()
    while not _is_settled(pairs):
        both = pairs.union(pairs.select("parent", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("lowest"))
        up = both.join(lowest, "node").where("parent > node").select(F.col("parent").alias("node"), F.col("lowest").alias("parent")).distinct()
        lowest = up.groupBy("node").agg(F.min("parent").alias("lowest"))
        down = up.join(lowest, "node")
        moved = down.where("parent <> lowest").select(F.col("parent").alias("node"), "lowest")
        pairs = moved.union(lowest).distinct().toDF("node", "parent").checkpoint()
    return pairs.select("node", F.col("parent").alias("member")).union(pairs.select("parent", "parent").distinct())


def _is_settled(pairs: DataFrame) -> bool:
    """Whether every node has one parent and no parent has a parent."""
    ends = pairs.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(pairs.select("parent", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Clusters of ids that share keys, through any number of steps, from edges (`id`, `key`).

    Output: id, cluster_id (the smallest id of the cluster), cluster_size.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.distinct().checkpoint()
    lowest = edges.groupBy("key").agg(F.min("id").alias("b"))
    groups = linked_groups(edges.join(lowest, "key").select(F.col("id").alias("a"), "b")).withColumnRenamed("node", "id")
    labels = edges.select("id").distinct().join(groups, "id", "left").select("id", F.coalesce("member", "id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")


def account_identity_components(spark: SparkSession, account_snapshots: DataFrame, activity: DataFrame) -> DataFrame:
    edges = identity_edges(account_snapshots, activity).toDF("id", "key")
    return connected_components(edges).withColumnRenamed("id", "account_id")


def repository_identity_components(repo_snapshots: DataFrame, activity: DataFrame) -> DataFrame:
    """Clusters of repository ids linked through full names they held, case and padding aside."""
    snaps = repo_snapshots.where(F.col("http_status") == 200).select(rules.bigint_value(F.col("id")).alias("id"), "name")
    named = snaps.union(activity.select("repo.id", "repo.name")).select("id", F.lower(F.trim("name")).alias("key"))
    edges = named.where(F.col("id").isNotNull() & (F.col("key") != ""))
    return connected_components(edges).withColumnRenamed("id", "repository_id")


def rename_edges(activity: DataFrame) -> DataFrame:
    """old_name -> new_name per name: the latest rename event leaving it (ties larger event_id).

    A payload may repeat a key; its last value counts.
    """
    renamed = activity.where(F.col("event_type") == "renamed").select("event_id", "created_at", "payload")
    names = with_object_flag(renamed, "payload", "_obj").where(F.col("_obj")).select(
        "event_id", "created_at", F.from_json("payload", "old_name variant, new_name variant").alias("v")
    )
    is_text = lambda c: F.schema_of_variant(c) == "STRING"
    texts = names.where(is_text(F.col("v.old_name")) & is_text(F.col("v.new_name"))).select(
        "event_id", "created_at", *(F.variant_get(f"v.{c}", "$", "string").alias(c) for c in ("old_name", "new_name"))
    )
    return texts.groupBy("old_name").agg(F.max_by("new_name", F.struct("created_at", "event_id")).alias("next_name"))


def _twice_as_far(walks: DataFrame) -> DataFrame:
    """Walks (`name`, `cur`, `hops`) continued by the walk that starts where they stand, if there is one."""
    further = walks.select(F.col("name").alias("cur"), F.col("cur").alias("next"), F.col("hops").alias("more"))
    return walks.join(further, "cur", "left").select(
        "name", F.coalesce("next", "cur").alias("cur"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"), F.col("next").isNull().alias("ended")
    )


def walks_to_ends(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Walks along edges (`name`, `next_name`), one per name: those that end, and those that run into a cycle.

    Every round doubles the distance. A walk that ends after more steps has a later part that ends after
    one step more than the distance covered so far, so once a round ends no further walk, the rest never end.
    """
    walks = edges.select("name", F.col("next_name").alias("cur"), F.lit(1).cast("long").alias("hops"))
    ended = 0
    while True:
        walks = _twice_as_far(walks.select("name", "cur", "hops")).checkpoint()
        before, ended = ended, walks.where("ended").count()
        if ended == before:
            return walks.where("ended").drop("ended"), walks.where("not ended").drop("ended")


def resolve_rename_chains(spark: SparkSession, activity: DataFrame) -> DataFrame:
    """Follow renames from every old name to the last name reached: name, final_name, hops.

    The first edge is always followed. A walk stops at a name with no leaving edge, or before a name that
    it already visited. One that runs into a cycle thus goes around it once and stops one name short.
    """
    ensure_checkpoint_dir(spark)
    edges = rename_edges(activity).toDF("name", "next_name").checkpoint()
    to_itself = edges.where("name = next_name").select("name", F.col("name").alias("final_name"), F.lit(1).alias("hops"))
    edges = edges.where("name <> next_name")
    ended, endless = walks_to_ends(edges)

    # Far enough along, endless walks stand on cycles only, and then on as many names as a round before.
    names = endless.select("cur").distinct().count()
    while True:
        endless = _twice_as_far(endless).drop("ended").withColumn("hops", F.lit(0).cast("long")).checkpoint()
        before, names = names, endless.select("cur").distinct().count()
        if names == before:
            break
    on_cycle = endless.select(F.col("cur").alias("name")).distinct()
    around = edges.join(on_cycle, "name", "left_semi").checkpoint()
    groups = linked_groups(around.toDF("a", "b"))
    sizes = groups.groupBy("member").agg((F.count("*") - 1).alias("once_around"))
    cycles = around.select(F.col("next_name").alias("node"), F.col("name").alias("final_name")).join(groups, "node").join(sizes, "member")
    cycles = cycles.select(F.col("node").alias("cur"), "final_name", "once_around")

    leading, _ = walks_to_ends(edges.join(endless, "name", "left_semi").join(on_cycle, "name", "left_anti"))
    entered = leading.union(on_cycle.select("name", F.col("name").alias("cur"), F.lit(0).cast("long").alias("hops"))).join(cycles, "cur")
    walked = ended.select("name", F.col("cur").alias("final_name"), "hops").union(entered.select("name", "final_name", F.col("hops") + F.col("once_around")))
    return walked.union(to_itself).select("name", "final_name", F.col("hops").cast("int").alias("hops"))
