"""The user table kept up to date from the feed, one arrival day per batch.

Each UTC calendar day of ``received_at`` is one batch, applied in date order:
whether a user is inserted or updated depends on the days it was seen on.
A micro-batch only writes the states of its users by day, in a folder
named by its number.  States merge, so a day may be spread over several micro-batches and
days may arrive in any order; a repeated micro-batch replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweave.functions.times import utc_wall
from feedweave.operators.locations import LocationNormalizer
from feedweave.plans.serving import kept_messages
from feedweave.plans.users import replace_rows, upsert_changes, user_states
from feedweave.sources.messages import parse_messages


def arrival_day(ts_col: str = "received_at") -> Column:
    return F.to_date(utc_wall(F.col(ts_col))).cast("string")


def start_daily_upsert(feed: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the daily states of the users in a streaming feed to ``folder``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        kept = kept_messages(parse_messages(batch.withColumn("_day", arrival_day())))
        user_states(kept, "_day").write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    writer = feed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_users(spark: SparkSession, folder: str, stored: DataFrame, normalizer: LocationNormalizer) -> DataFrame:
    """The user table after all days in ``folder``, starting from ``stored``."""
    return replace_rows(stored, upsert_changes(spark.read.parquet(folder), stored, normalizer), "id")
