"""Joining posts with the profile that their author had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.operators.users import TRACKED_COLUMNS

#: Seconds of history that one task looks at for an account.
STRETCH_SECONDS = 3600


def with_profiles(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Each post with the last version (highest ``from_seq``) of its author's profile that was
    valid from its ``created_at`` or earlier; NULLs if there is none.

    Posts and versions are put in one order of time, so no post is paired with
    every version of its author.  Time is cut into stretches: the last version
    before each stretch comes from a summary with one row an account and
    stretch, so a very active account is spread over many tasks.
    """
    profile = F.struct(F.col("from_seq").alias("profile_seq"), *TRACKED_COLUMNS).alias("profile")
    versions = history.select(F.col("id").alias("user_id"), F.col("valid_from").alias("at"), profile).where("at IS NOT NULL")
    can_have = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    dated = posts.where(can_have).select("user_id", F.col("created_at").alias("at"), F.struct(*posts.columns).alias("post"))
    events = dated.unionByName(versions, allowMissingColumns=True).withColumn(
        "stretch", F.floor(F.unix_timestamp("at") / STRETCH_SECONDS))
    own = Window.partitionBy("user_id", "stretch").orderBy("at")  # versions from the same instant count
    earlier = Window.partitionBy("user_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("user_id", "stretch").agg(F.max("profile").alias("last")).select(
        "user_id", "stretch", F.max("last").over(earlier).alias("before"))
    known = events.withColumn("profile", F.max("profile").over(own)).where("post IS NOT NULL").join(
        before, ["user_id", "stretch"], "left").select("post.*", F.greatest("profile", "before").alias("profile"))
    undated = posts.where(~can_have).withColumn("profile", F.lit(None).cast(known.schema["profile"].dataType))
    return known.unionByName(undated).select(*posts.columns, "profile.*")
