"""Where jobs keep durable working state: databases, checkpoints, ledgers.

On a cluster this must be shared storage that survives executor loss, so it
comes from the session: ``spark.checkpoint.dir`` first, else the SQL
warehouse directory (which a cluster points at shared storage). Nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's durable job state."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tablewright"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; keep one already set.

    Sessions without a local SparkContext (Spark Connect) take the folder
    from the server's own ``spark.checkpoint.dir``.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return None
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")
    return sc.getCheckpointDir()


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def run_dir(spark: SparkSession, job: str, rid: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{rid or run_id()}"


def fresh_database_name(prefix: str) -> str:
    """A catalog database name unique to one run."""
    clean = re.sub(r"[^a-z0-9_]", "_", prefix.lower())
    return f"{clean}_{run_id()}"
