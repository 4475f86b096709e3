"""Sessions of steady posting of each account in the live feed.

Micro-batches write the last delivery of each of their posts; sessions are cut from the
last delivery of all, so late and repeated ones count as if they had come in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweave.operators.flatten import created_at
from feedweave.operators.users import latest_by
from feedweave.sources.messages import accepted, parse_messages
from feedweave.streaming.parts import write_parts

GAP_SECONDS = 1800
POST_COLUMNS = ["id", "seq", "user_id", "created_at"]


def last_deliveries(posts: DataFrame) -> DataFrame:
    return latest_by(posts, ["id"], ["seq"], POST_COLUMNS)


def start_posts(feed: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Write author and time of the posts of a streaming feed to ``folder``."""
    msg = F.col("msg")
    posts = accepted(parse_messages(feed)).select(
        msg["id"].alias("id"), "seq", msg["user"]["id"].alias("user_id"), created_at(msg).alias("created_at"))
    return write_parts(posts.where("id IS NOT NULL"), last_deliveries, folder, checkpoint)


def posting_sessions(spark: SparkSession, folder: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``user_id``, ``started_at``, ``ended_at`` and ``posts`` of all sessions so
    far.  A longer pause than ``gap_seconds`` ends a session."""
    posts = last_deliveries(spark.read.parquet(folder)).where("user_id IS NOT NULL AND created_at IS NOT NULL")
    single = posts.select("user_id", F.col("created_at").alias("started_at"), F.col("created_at").alias("ended_at"),
                          F.lit(1).cast("long").alias("posts"))
    return sessions(single, gap_seconds)


def sessions(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """Join pieces of sessions that at most ``gap_seconds`` lie between.

    They are joined within each day first, so a very active account is spread
    over many tasks; only its sessions go on to the comparison over all days."""
    day = F.floor(F.unix_timestamp("started_at") / 86400)
    for keys in (["user_id", "day"], ["user_id"]):
        order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
        pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
        begins = F.coalesce((pause > gap_seconds * 1_000_000).cast("int"), F.lit(0))
        numbered = pieces.withColumn("day", day).withColumn("begins", begins).withColumn("session", F.sum("begins").over(order))
        pieces = numbered.groupBy(*keys, "session").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("posts").alias("posts"))
    return pieces.select("user_id", "started_at", "ended_at", "posts")
