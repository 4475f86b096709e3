"""Session-level helpers: shared working folders and bounded lookups.

Jobs that write tables or keep streaming checkpoints need a folder that
every executor can reach.  It is taken from ``spark.checkpoint.dir``, the
cluster's shared checkpoint location.  Only a local-mode session without
that setting (a laptop or a test) gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_SUBDIR = "feedweave"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder,
    which is also registered as its checkpoint directory.  On a cluster the
    setting is required, because a machine-local folder would not be seen
    by the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="feedweave-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/{WORKSPACE_SUBDIR}/{name}/{uuid.uuid4().hex}"


def prepare(spark: SparkSession) -> None:
    """Settings that all jobs on the feed need: times are UTC, and of a JSON
    key that occurs twice in an object the last value counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bounded_rows(df: DataFrame, limit: int) -> list | None:
    """Collect ``df`` only if it has at most ``limit`` rows, else None.

    Watch lists and the gazetteer are small configuration tables.  When they
    are within the bound they are embedded in the plan and evaluated inside
    each row, with no join and no shuffle.  Beyond the bound the caller
    falls back to a join, so the driver never holds more than ``limit + 1``
    rows.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return rows


def run_together(tasks: dict) -> dict:
    """Run independent Spark actions (name -> callable) from several driver
    threads so their jobs share the cluster, and return their results.

    Writes of different tables from one staged batch do not depend on each
    other; submitting them together lets the scheduler overlap their
    stages instead of leaving cores idle between small jobs.  The first
    error is raised after all tasks finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
