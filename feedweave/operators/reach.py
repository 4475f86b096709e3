"""How many accounts used a hashtag, from small summaries by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.functions.entities import hashtags
from feedweave.functions.times import utc_wall
from feedweave.operators.flatten import created_at
from feedweave.operators.users import latest_by

#: 2^14 registers: a standard error of 0.8 %, at most 16 KB a summary.
SKETCH_SIZE = 14


def tagged_posts(accepted: DataFrame, archive: DataFrame) -> DataFrame:
    """``hashtag``, ``day`` and ``author`` of new and archived posts; a new post replaces an archived one."""
    msg = F.col("msg")
    new = accepted.select(msg["id"].alias("id"), "seq", created_at(msg).alias("created_at"),
                          msg["user"]["id"].alias("author"), hashtags(msg).alias("tags")).where("id IS NOT NULL")
    new = latest_by(new, ["id"], ["seq"], ["id", "created_at", "author", "tags"])
    old = archive.join(new.select("id"), "id", "left_anti").select(
        "id", "created_at", F.col("user_id").alias("author"), F.col("hashtags").alias("tags"))
    posts = new.unionByName(old).select(F.explode("tags").alias("tag"), utc_wall(F.col("created_at")).cast("date").alias("day"), "author")
    return posts.select(F.lower("tag").alias("hashtag"), "day", "author").dropna()


def daily_reach(posts: DataFrame) -> DataFrame:
    """One summary of the authors of each hashtag and day; its size is bounded."""
    return posts.groupBy("hashtag", "day").agg(F.hll_sketch_agg("author", F.lit(SKETCH_SIZE)).alias("authors"))


def reach(daily: DataFrame, days: int = 7) -> DataFrame:
    """Authors of each hashtag in the ``days`` up to each day that used it, and in all days so far."""
    later = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    recent = daily.select("hashtag", later.alias("day"), "authors", (F.col("day")).alias("used")).groupBy("hashtag", "day").agg(
        F.hll_union_agg("authors").alias("recent"), F.max("used").alias("used")).where("used = day")
    so_far = Window.partitionBy("hashtag").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = daily.select("hashtag", "day", F.hll_union_agg("authors").over(so_far).alias("total"))
    return recent.join(total, ["hashtag", "day"]).select(
        "hashtag", "day", F.hll_sketch_estimate("recent").cast("double").alias("week_authors"),
        F.hll_sketch_estimate("total").cast("double").alias("total_authors"))
