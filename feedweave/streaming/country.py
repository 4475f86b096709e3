"""Copying one country's messages from topic to topic.

A stateless streaming query: each record whose value parses as a message
with ``place.country_code`` exactly equal to the code is re-published with
a NULL key and its value untouched.  Unreadable values are dropped, never
stopping the stream.  No shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.operators.filters import country_code_is
from feedweave.sources.messages import parse_messages


def country_records(records: DataFrame, code: str) -> DataFrame:
    """``key, value`` records whose message is from ``code``."""
    parsed = parse_messages(records)
    kept = parsed.where(country_code_is(parsed, code))
    return kept.select(F.lit(None).cast("string").alias("key"), "value")
