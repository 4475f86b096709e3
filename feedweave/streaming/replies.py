"""Replies in the live feed, matched to the posts that they answer.

A delivery is remembered for ``span`` and the time by which the feed may be out of order, then forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweave.functions.times import parse_created_at
from feedweave.sources.messages import accepted, parse_messages

SPAN = "7 days"
OUT_OF_ORDER = "2 days"


def deliveries(feed: DataFrame) -> DataFrame:
    """What matching needs of each accepted message with an id."""
    msg = F.col("msg")
    return accepted(parse_messages(feed)).where("msg.id IS NOT NULL").select(
        "seq", "received_at", msg["id"].alias("id"), msg["user"]["id"].alias("user_id"),
        msg["in_reply_to_status_id_str"].try_cast("bigint").alias("answers"),
        F.unix_timestamp(parse_created_at(msg["created_at"])).alias("created_second"))


def new_pairs(rows: DataFrame, batch_id: int, span: str) -> DataFrame:
    """All pairs of a reply and the post it answers of which one came with this micro-batch."""
    reply = rows.where("answers IS NOT NULL").select([F.col(c).alias(f"reply_{c}") for c in rows.columns])
    post = rows.drop("answers").select([F.col(c).alias(f"post_{c}") for c in rows.columns if c != "answers"])
    near = F.expr(f"post_received_at BETWEEN reply_received_at - INTERVAL {span} AND reply_received_at + INTERVAL {span}")
    new = F.greatest("reply_batch", "post_batch") == batch_id
    pairs = reply.join(post, (F.col("reply_answers") == F.col("post_id")) & (F.col("reply_seq") != F.col("post_seq")) & near & new)
    return pairs.select("reply_seq", "post_seq", "reply_id", "post_id", "reply_user_id", "post_user_id",
                        (F.col("reply_created_second") - F.col("post_created_second")).alias("answer_seconds"))


def start_matching(feed: DataFrame, folder: str, checkpoint: str, span: str = SPAN, out_of_order: str = OUT_OF_ORDER,
                   available_now: bool = True) -> StreamingQuery:
    """Append all pairs of a reply and the post it answers that arrive at most
    ``span`` apart, whichever comes first, to ``folder``.

    What is remembered lies there too, in two folders that take turns: a micro-batch
    reads one and writes the other, so it can run again after a restart.
    """
    def match(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = deliveries(batch).withColumn("batch", F.lit(batch_id).cast("bigint"))
        if batch_id:
            before = spark.read.schema(rows.schema).parquet(f"{folder}/remembered/{(batch_id - 1) % 2}")
            latest = before.agg(F.max("received_at").alias("latest"))
            reach = F.expr(f"received_at >= latest - INTERVAL {span} - INTERVAL {out_of_order}")
            rows = rows.unionByName(before.join(F.broadcast(latest), reach).drop("latest"))
        remembered = f"{folder}/remembered/{batch_id % 2}"
        rows.write.mode("overwrite").parquet(remembered)
        pairs = new_pairs(spark.read.schema(rows.schema).parquet(remembered), batch_id, span)
        pairs.write.mode("overwrite").parquet(f"{folder}/pairs/batch_id={batch_id}")

    writer = feed.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def matched_replies(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs so far; those of repeated rows once."""
    return spark.read.parquet(f"{folder}/pairs").drop("batch_id").dropDuplicates(["reply_seq", "post_seq"])
