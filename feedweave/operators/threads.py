"""Reply threads: which post each chain of replies goes back to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.operators.users import latest_by
from feedweave.session import shared_root


def replies(accepted: DataFrame, archive: DataFrame) -> DataFrame:
    """``id`` and ``parent_id`` of new and archived posts; of several rows with
    one id the last delivery counts, and an archived row only without any."""
    new = accepted.select(
        F.col("msg.id").alias("id"), "seq", F.col("msg.in_reply_to_status_id_str").try_cast("bigint").alias("parent_id"))
    old = archive.select("id", F.lit(-1).cast("bigint"), F.col("in_reply_to_status_id").try_cast("bigint"))
    return latest_by(new.unionAll(old).where("id IS NOT NULL"), ["id"], ["seq", "parent_id"], ["id", "parent_id"])


def reply_threads(posts: DataFrame) -> DataFrame:
    """Add each post's ``thread_id`` and ``depth`` to ``id`` and ``parent_id``.

    A thread is named by the first id that has no parent or is not among the
    posts.  Every round doubles the distance that a post has looked back, so
    even a long chain takes few rounds, and only posts that have not reached
    the end take part.  Posts whose chain runs in a circle get NULLs.
    """
    shared_root(posts.sparkSession)
    posts = posts.checkpoint()
    answers = posts.where("parent_id IS NOT NULL")
    seen = posts.select(F.col("id").alias("parent_id"), F.lit(True).alias("seen"))
    rows = answers.join(seen, "parent_id", "left").select(
        "id", "parent_id", F.col("parent_id").alias("thread_id"), F.lit(1).cast("bigint").alias("depth"),
        F.col("seen").isNotNull().alias("open"))
    rows = rows.unionAll(posts.where("parent_id IS NULL").select(
        "id", "parent_id", "id", F.lit(0).cast("bigint"), F.lit(False))).checkpoint()
    before, left = None, rows.where("open").count()
    while left and left != before:  # once no post gets on, all that are left lead into circles
        further = rows.select(
            F.col("id").alias("thread_id"), F.col("thread_id").alias("next"), F.col("depth").alias("more"), F.col("open").alias("still"))
        moved = rows.where("open").join(further, "thread_id").select(
            "id", "parent_id", "next", F.col("depth") + F.col("more"), "still")
        rows = rows.where("NOT open").unionAll(moved).checkpoint()
        before, left = left, rows.where("open").count()
    return rows.select("id", "parent_id", F.when(~F.col("open"), F.col("thread_id")).alias("thread_id"),
                       F.when(~F.col("open"), F.col("depth")).cast("int").alias("depth"))
