"""Parsing the message feed and splitting off rejects.

A feed row is ``(seq, value)``, optionally with ``received_at``: ``value``
is one JSON post message.  Every message is parsed once against the
declared schema; all typed operators read the resulting ``msg`` struct.

A row is *rejected* with a reason when it cannot be processed:

* ``empty``: the value is NULL or only white space;
* ``malformed``: not valid JSON, JSON that is not an object, or an object
  with a declared field of a JSON type that cannot be read as declared;
* ``no_user``: an object without a user (rate-limit or delete notices).

Every other row is *accepted*.  Rejects never stop a job: they are routed
to a reject table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedweave.schema import CORRUPT_COLUMN, MESSAGE_SCHEMA

PARSE_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}

# Reasons, in the order they are tested.
EMPTY, MALFORMED, NO_USER = "empty", "malformed", "no_user"


def _blank(value: Column) -> Column:
    return value.isNull() | value.rlike(r"^\s*$")


def parse_messages(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``msg`` (the declared struct) and ``reason`` (NULL when accepted).

    A value that fails to parse gets NULL in every field of ``msg`` (Spark
    may otherwise keep the fields it read before the failure), so a
    malformed row never leaks partial data.  The result has one row per
    input row.
    """
    value = F.col(value_col)
    raw = F.from_json(value, PARSE_SCHEMA, PARSE_OPTIONS)
    # The parse is a generator step (one element in, one row out).  Filters
    # on the parsed fields cannot be pushed below a generator, so the JSON
    # text is parsed exactly once per row; a plain projection would let
    # filter pushdown substitute the parser into every predicate that reads
    # a field, parsing the same text many times.
    parsed = feed.select("*", F.explode(F.array(raw)).alias("_raw"))
    corrupt = F.col("_raw").getField(CORRUPT_COLUMN)
    ok = F.col("_raw").isNotNull() & corrupt.isNull()
    msg = F.when(ok, F.col("_raw").dropFields(CORRUPT_COLUMN))
    reason = (
        F.when(_blank(value), F.lit(EMPTY))
        .when(~ok, F.lit(MALFORMED))
        .when(F.col("_raw.user").isNull(), F.lit(NO_USER))
    )
    return parsed.withColumn("msg", msg).withColumn("reason", reason).drop("_raw")


def is_object(parsed: DataFrame) -> Column:
    """True for rows whose value parsed as a JSON object (users optional)."""
    return parsed["reason"].isNull() | (parsed["reason"] == NO_USER)


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed feed that are accepted for processing."""
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected rows: ``seq, value, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
