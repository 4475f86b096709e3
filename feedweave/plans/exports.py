"""Exports and backfills of stored and freshly flattened posts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from feedweave.functions.times import DEFAULT_SHIFT_ZONE
from feedweave.operators.filters import filter_since_lang
from feedweave.operators.flatten import flat_batch
from feedweave.operators.posts import add_year_month_from_text, stringify_lists
from feedweave.operators.routing import route_by_country
from feedweave.schema import FLAT_COLUMNS
from feedweave.sinks.files import ddl_of, export_csv, write_partitioned
from feedweave.sources.messages import accepted


def posts_for_export(posts: DataFrame, since: str | datetime, lang: str) -> DataFrame:
    """Stored posts since a date in one language, lists rendered as text."""
    return stringify_lists(filter_since_lang(posts, since, lang))


def export_posts(posts: DataFrame, path: str, since: str | datetime, lang: str) -> DataFrame:
    """Write the export as one headed CSV file; returns the rows read back."""
    rows = posts_for_export(posts, since, lang)
    return export_csv(rows, path, ddl_of(rows))


def flat_export_rows(parsed: DataFrame, since: str | datetime, lang: str,
                     zone: str | None = DEFAULT_SHIFT_ZONE) -> DataFrame:
    """From raw messages: routed, flattened, defaults filled, filtered by
    date and language, lists as text; ``seq`` first."""
    flat = flat_batch(route_by_country(accepted(parsed)), zone)
    return stringify_lists(filter_since_lang(flat, since, lang)).select("seq", *FLAT_COLUMNS)


def backfill_by_month(table: DataFrame, path: str, text_col: str = "createdat") -> DataFrame:
    """Copy a table into a ``created_year/created_month`` layout, reading its
    strict text timestamps; unreadable ones form the NULL partition.
    Returns the rows read back."""
    rows = add_year_month_from_text(table, text_col)
    write_partitioned(rows, path, ["created_year", "created_month"])
    return rows.sparkSession.read.schema(ddl_of(rows)).parquet(path).select(*rows.columns)
