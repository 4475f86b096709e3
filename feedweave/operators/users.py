"""User rows of accepted messages: projections, latest snapshots, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.schema import USER_COLUMNS

#: Profile fields whose change starts a new version of a user's profile.
TRACKED_COLUMNS = ["name", "screen_name", "location", "description", "profile_image_url_https"]
#: Arrival numbers in one stretch of the feed.
STRETCH = 1 << 16


def user_profiles(accepted: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``keep..`` then the eight user columns exactly as in the message."""
    return accepted.select(*keep, *[F.col("msg.user").getField(c).alias(c) for c in USER_COLUMNS])


def latest_by(rows: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Implemented as an aggregation with ``max_by`` so that each partition
    sends at most one row per key to the shuffle: a key that holds a large
    share of the rows (a very active account) costs no more than any other.
    """
    order_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    payload = F.struct(*[F.col(c) for c in columns])
    agg = rows.groupBy(*keys).agg(F.max_by(payload, order_key).alias("_latest"))
    return agg.select(*[F.col(f"_latest.{c}").alias(c) for c in columns])


def latest_per_key(accepted: DataFrame) -> DataFrame:
    """The last-arriving user snapshot per user id: ``seq`` + 8 user columns."""
    users = user_profiles(accepted).where("id IS NOT NULL")
    return latest_by(users, ["id"], ["seq"], ["seq", *USER_COLUMNS])


def profile_history(accepted: DataFrame) -> DataFrame:
    """One row per version of each user's profile, with its time of validity.

    Rows are first compared within a stretch of the feed, so the messages of a
    very active account are spread over many tasks.  Only the first row of a
    stretch and rows with a change go on to the comparison over the whole
    feed.  A repeated delivery equals the row before it and starts nothing.
    """
    rows = user_profiles(accepted, ("seq", "received_at")).where("id IS NOT NULL")
    rows = rows.select("id", F.col("seq").alias("from_seq"), *TRACKED_COLUMNS, F.col("received_at").alias("valid_from"),
                       F.floor(F.col("seq") / STRETCH).alias("stretch"), F.struct(*TRACKED_COLUMNS).alias("profile"))
    for keys in (["id", "stretch"], ["id"]):
        before = F.lag("profile").over(Window.partitionBy(*keys).orderBy("from_seq"))
        rows = rows.withColumn("before", before).where("before IS NULL OR NOT profile <=> before")
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("from_seq"))
    return rows.select("id", "from_seq", *TRACKED_COLUMNS, "valid_from", until.alias("valid_to"))


def _author_rows(accepted: DataFrame) -> DataFrame:
    return accepted.select("seq", F.col("msg.user.id").alias("user_id")).where("user_id IS NOT NULL")


def known_users(accepted: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """``seq, user_id`` of messages whose author is in the stored table."""
    ids = stored.select(F.col(key).alias("user_id"))
    return _author_rows(accepted).join(ids, "user_id", "left_semi").select("seq", "user_id")


def new_users(accepted: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """``seq, user_id`` of messages whose author is not yet stored."""
    ids = stored.select(F.col(key).alias("user_id")).where("user_id IS NOT NULL")
    return _author_rows(accepted).join(ids, "user_id", "left_anti").select("seq", "user_id")
