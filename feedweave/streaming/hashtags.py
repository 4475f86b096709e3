"""The most used hashtags of each day, kept up to date from the live feed.

The stream remembers each post's last delivery.  When a later one replaces it,
its hashtags are taken back from their day and the new ones are counted, so posts
may arrive late, out of order and several times.  Micro-batches write only
these changes, summed up by day and hashtag.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedweave.functions.entities import hashtags
from feedweave.functions.times import utc_wall
from feedweave.operators.flatten import created_at
from feedweave.sources.messages import accepted, parse_messages
from feedweave.streaming.parts import write_parts

CHANGES = "day STRING, hashtag STRING, posts BIGINT"
REMEMBERED = "seq BIGINT, day STRING, tags ARRAY<STRING>"


def tagged(feed: DataFrame) -> DataFrame:
    """``id``, ``seq``, ``day`` and distinct lower-case ``tags`` of each delivery of a post."""
    msg = F.col("msg")
    tags = F.array_distinct(F.transform(F.array_compact(F.coalesce(hashtags(msg), F.array())), F.lower))
    return accepted(parse_messages(feed)).select(
        msg["id"].alias("id"), "seq", utc_wall(created_at(msg)).cast("date").cast("string").alias("day"),
        tags.alias("tags")).where("id IS NOT NULL")


def replace_delivery(key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes that a post's new deliveries make to the counts."""
    before = state.get if state.exists else None
    last = before
    for rows in deliveries:
        newest = rows.loc[rows["seq"].idxmax()]
        if last is None or newest["seq"] > last[0]:
            last = (int(newest["seq"]), newest["day"], [str(t) for t in newest["tags"]])
    if last is before:
        return
    state.update(last)
    changes = [(delivery[1], tag, n) for delivery, n in ((before, -1), (last, 1))
               if delivery is not None and delivery[1] is not None for tag in delivery[2]]
    if changes:
        yield pd.DataFrame(changes, columns=["day", "hashtag", "posts"])


def summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("day", "hashtag").agg(F.sum("posts").alias("posts"))


def start_hashtag_counts(feed: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Write the changes of the counts of a streaming feed to ``folder``."""
    changes = tagged(feed).groupBy("id").applyInPandasWithState(
        replace_delivery, CHANGES, REMEMBERED, "update", GroupStateTimeout.NoTimeout)
    return write_parts(changes, summed, folder, checkpoint, mode="update")


def trending(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``day``, ``rank``, ``hashtag`` and ``posts`` of the ``k`` most used hashtags of each day so far."""
    counts = summed(spark.read.parquet(folder)).where("posts > 0")
    order = Window.partitionBy("day").orderBy(F.desc("posts"), "hashtag")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("day").cast("date").alias("day"), "rank", "hashtag", "posts")
