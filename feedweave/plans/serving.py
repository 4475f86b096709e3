"""The keyed serving tables of one batch of messages.

From one batch of accepted messages on the kept routes, the flat post rows
are built once, each carrying its message's ``seq``, ring position and the
author's profile *as of that message* (projected from the same row, so an
author with many posts never multiplies rows).  Each serving table keeps,
per key, the row from the highest ``seq`` and then the last ring, and is
written partitioned for its access path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions.times import DEFAULT_SHIFT_ZONE
from feedweave.operators.flatten import flat_batch
from feedweave.operators.locations import LocationNormalizer
from feedweave.operators.posts import add_year_month
from feedweave.operators.routing import KEPT_ROUTES, route_by_country
from feedweave.operators.users import latest_by
from feedweave.schema import FLAT_COLUMNS, JOINED_COLUMNS, USER_COLUMNS
from feedweave.sinks.files import with_partition_copy, write_partitioned
from feedweave.sources.messages import accepted

ORDER = ["seq", "pos"]
USER_PREFIX = "u_"
MONTH_COLUMNS = JOINED_COLUMNS + ["created_year", "created_month"]
#: What identifies a row of each serving table, and its columns.
KEYS = {
    "serve_posts_by_id": ["id"],
    "serve_users_by_id": ["id"],
    "serve_posts_by_lang": ["lang", "id"],
    "serve_posts_users_by_month": ["created_year", "created_month", "id"],
    "serve_posts_users_by_country": ["country", "created_at", "id"],
}
#: The keys of all post tables together; creation times give the months.
POST_VERSION = ["id", "lang", "country", "created_at"]
COLUMNS = {
    "serve_posts_by_id": FLAT_COLUMNS,
    "serve_users_by_id": USER_COLUMNS,
    "serve_posts_by_lang": FLAT_COLUMNS,
    "serve_posts_users_by_month": MONTH_COLUMNS,
    "serve_posts_users_by_country": JOINED_COLUMNS,
}


def kept_messages(parsed: DataFrame) -> DataFrame:
    """Accepted messages on the home, secondary and placeless routes."""
    return route_by_country(accepted(parsed)).where(F.col("route").isin(*KEPT_ROUTES))


def with_clean_user(messages: DataFrame, normalizer: LocationNormalizer) -> DataFrame:
    """Add the message's user fields as ``u_*`` columns, location normalised."""
    users = messages.select("*", *[F.col("msg.user").getField(c).alias(USER_PREFIX + c) for c in USER_COLUMNS])
    return normalizer.normalize(users, USER_PREFIX + "location")


def batch_rows(parsed: DataFrame, normalizer: LocationNormalizer, zone: str | None = DEFAULT_SHIFT_ZONE) -> DataFrame:
    """Flat rows of the batch with ``seq, pos``, the same message's user
    fields (``u_*``) and the 15 flat columns, key defaults filled."""
    return rows_from(with_clean_user(kept_messages(parsed), normalizer), zone)


def rows_from(messages_with_users: DataFrame, zone: str | None = DEFAULT_SHIFT_ZONE) -> DataFrame:
    """Flat rows of kept messages that already carry ``u_*`` user columns."""
    keep = ("seq", *[USER_PREFIX + c for c in USER_COLUMNS])
    return flat_batch(messages_with_users, zone, keep=keep)


def _joined(rows: DataFrame) -> DataFrame:
    user_cols = [F.col(USER_PREFIX + c).alias(c) for c in USER_COLUMNS if c != "id"]
    return rows.select(*ORDER, *user_cols, *FLAT_COLUMNS)


def posts_by_id(rows: DataFrame) -> DataFrame:
    return latest_by(rows.where("id IS NOT NULL"), KEYS["serve_posts_by_id"], ORDER, FLAT_COLUMNS)


def posts_by_lang(rows: DataFrame) -> DataFrame:
    return latest_by(rows.where("id IS NOT NULL"), KEYS["serve_posts_by_lang"], ORDER, FLAT_COLUMNS)


def posts_by_country(rows: DataFrame) -> DataFrame:
    return latest_by(rows.where("id IS NOT NULL"), ["country", "id"], ORDER, FLAT_COLUMNS)


def posts_users_by_month(rows: DataFrame) -> DataFrame:
    joined = add_year_month(_joined(rows.where("id IS NOT NULL AND created_at IS NOT NULL")))
    return latest_by(joined, KEYS["serve_posts_users_by_month"], ORDER, MONTH_COLUMNS)


def posts_users_by_country(rows: DataFrame) -> DataFrame:
    joined = _joined(rows.where("id IS NOT NULL AND created_at IS NOT NULL"))
    return latest_by(joined, KEYS["serve_posts_users_by_country"], ORDER, JOINED_COLUMNS)


def users_by_id(messages_with_users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per user id, the user fields of the highest-seq message."""
    users = messages_with_users.select("seq", F.lit(0).alias("pos"),
                                       *[F.col(USER_PREFIX + c).alias(c) for c in USER_COLUMNS])
    return latest_by(users.where("id IS NOT NULL"), KEYS["serve_users_by_id"], ORDER, [*keep, *USER_COLUMNS])


def tables_of(messages_with_users: DataFrame, rows: DataFrame) -> dict[str, DataFrame]:
    """The five serving tables of one batch."""
    return {
        "serve_posts_by_id": posts_by_id(rows),
        "serve_users_by_id": users_by_id(messages_with_users),
        "serve_posts_by_lang": posts_by_lang(rows),
        "serve_posts_users_by_month": posts_users_by_month(rows),
        "serve_posts_users_by_country": posts_users_by_country(rows),
    }


def post_versions(rows: DataFrame) -> DataFrame:
    """The last row of each post in each language, country and creation time:
    all that the four post tables need of a batch, for ``merged``."""
    return latest_by(_joined(rows.where("id IS NOT NULL")), POST_VERSION, ORDER, [*ORDER, *JOINED_COLUMNS])


def merged(name: str, parts: DataFrame) -> DataFrame:
    """A serving table from what any number of batches gave: ``users_by_id``
    with ``keep=ORDER`` for the user table, ``post_versions`` for the others."""
    if "created_at" in KEYS[name] or "created_year" in KEYS[name]:
        parts = add_year_month(parts.where("created_at IS NOT NULL"))
    return latest_by(parts, KEYS[name], ORDER, COLUMNS[name])


def posts_in_range(rows: DataFrame, country: str, start, end) -> DataFrame:
    """One country's joined posts in ``[start, end)``, newest first.

    The country and time tests are on grouping keys of the serving table,
    so Spark applies them before the per-key aggregation.
    """
    table = posts_users_by_country(rows)
    picked = table.where((F.col("country") == country) & (F.col("created_at") >= start) & (F.col("created_at") < end))
    return picked.orderBy(F.col("created_at").desc(), F.col("id").desc())


@dataclass
class ServingLayout:
    """How a serving table is stored: partition columns, key and bucketing."""

    name: str
    partition_by: tuple[str, ...]
    bucket_key: str | None = None
    text_partition: str | None = None


LAYOUTS = {
    "serve_posts_by_id": ServingLayout("serve_posts_by_id", ("id_bucket",), bucket_key="id"),
    "serve_users_by_id": ServingLayout("serve_users_by_id", ("id_bucket",), bucket_key="id"),
    "serve_posts_by_lang": ServingLayout("serve_posts_by_lang", (), text_partition="lang"),
    "serve_posts_users_by_month": ServingLayout("serve_posts_users_by_month", ("created_year", "created_month")),
    "serve_posts_users_by_country": ServingLayout("serve_posts_users_by_country", (), text_partition="country"),
    "serve_posts_by_country": ServingLayout("serve_posts_by_country", (), text_partition="country"),
}
ID_BUCKETS = 16


def write_serving_table(df: DataFrame, path: str, layout: ServingLayout, buckets: int = ID_BUCKETS) -> list[str]:
    """Write a serving table partitioned for its access path.

    Id-keyed tables are partitioned by a hash bucket of the id; language and
    country tables by a text copy of the value (so '' and case survive the
    folder names); the monthly table by year and month.  Returns the helper
    partition columns a reader should drop.
    """
    parts = list(layout.partition_by)
    helpers: list[str] = []
    if layout.bucket_key:
        df = df.withColumn("id_bucket", F.pmod(F.xxhash64(layout.bucket_key), F.lit(buckets)).cast("int"))
        helpers.append("id_bucket")
    if layout.text_partition:
        df, part = with_partition_copy(df, layout.text_partition)
        parts.append(part)
        helpers.append(part)
    write_partitioned(df, path, parts)
    return helpers
