"""Time column functions for the feed's text timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed writes creation times like 'Tue Jan 16 03:00:00 +0000 2024'.
# The weekday is not checked; the rest is month abbreviation, day,
# hh:mm:ss, numeric offset and a four-digit year.
CREATED_AT_SHAPE = r"^\S+ [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
CREATED_AT_PATTERN = "MMM d HH:mm:ss Z yyyy"

# Relational exports write 'yyyy-MM-dd HH:mm:ss', strictly two digits each.
STRICT_DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
STRICT_DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# The zone the ingest treats parsed instants as wall time of.
DEFAULT_SHIFT_ZONE = "Asia/Kathmandu"


def parse_created_at(text: Column) -> Column:
    """Read a feed creation time as an instant; NULL for any other form.

    A zone name instead of a numeric offset, ISO text, an impossible date,
    '' and NULL all give NULL.
    """
    body = F.regexp_replace(text, r"^\S+ ", "")
    parsed = F.try_to_timestamp(body, F.lit(CREATED_AT_PATTERN))
    return F.when(text.rlike(CREATED_AT_SHAPE), parsed)


def shift_to_utc(ts: Column, zone: str | None = DEFAULT_SHIFT_ZONE) -> Column:
    """Treat the instant's UTC wall time as wall time in ``zone`` and return
    the matching UTC instant (Kathmandu: 5 h 45 min earlier).  ``zone=None``
    leaves the value alone."""
    if zone is None:
        return ts
    return F.to_utc_timestamp(ts, zone)


def utc_wall(ts: Column) -> Column:
    """A timestamp whose session-zone fields equal the UTC fields of ``ts``,
    so calendar functions give UTC values whatever the session zone."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_wall(ts))


def parse_strict_datetime(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text as a zone-less local date-time.

    Anything else (another layout, milliseconds, an impossible date, '' or
    NULL) gives NULL.  The result is a TIMESTAMP_NTZ, so its fields are the
    text's fields with no time-zone shift.
    """
    parsed = F.try_to_timestamp(text, F.lit(STRICT_DATETIME_PATTERN)).cast("timestamp_ntz")
    return F.when(text.rlike(STRICT_DATETIME_SHAPE), parsed)
