"""Text column functions: location cleaning and list/ring rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a location keeps: Unicode letters, ASCII digits, '_', '^' and
# the space.  Everything else (punctuation, tabs, emoji, combining marks such
# as Devanagari vowel signs) is deleted without leaving a space behind.
LOCATION_STRIP_PATTERN = r"[^\p{L}0-9_^ ]"


def squeeze_location(location: Column) -> Column:
    """Strip, squeeze runs of spaces and lower-case; nothing is trimmed."""
    stripped = F.regexp_replace(location, LOCATION_STRIP_PATTERN, "")
    return F.lower(F.regexp_replace(stripped, " +", " "))


def location_words(location: Column) -> Column:
    """The words of a cleaned location; '' gives [''], NULL gives NULL."""
    return F.split(squeeze_location(location), " ", -1)


def first_upper(text: Column) -> Column:
    """Upper-case only the first character (unlike ``initcap``)."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 2147483647))


def format_point(point: Column) -> Column:
    """``(x,y)`` with each number in the shortest round-trip decimal form."""
    return F.concat(F.lit("("), F.array_join(F.transform(point, lambda v: v.cast("string")), ","), F.lit(")"))


def format_ring(ring: Column, style: str = "parens") -> Column:
    """Render a ring of ``[lon, lat]`` points as text.

    ``parens`` (the default) gives ``((x,y),(x,y),..)``; ``quoted`` gives
    ``"x,y","x,y"``.
    """
    if style == "quoted":
        def quoted(point: Column) -> Column:
            return F.concat(F.lit('"'), F.array_join(F.transform(point, lambda v: v.cast("string")), ","), F.lit('"'))

        return F.array_join(F.transform(ring, quoted), ",")
    return F.concat(F.lit("("), F.array_join(F.transform(ring, format_point), ","), F.lit(")"))


def stringify_list(values: Column) -> Column:
    """Render a list as ``[a,b]``: no quoting, NULL elements as ``null``,
    ``[]`` for an empty list and NULL for a NULL list."""
    return F.concat(F.lit("["), F.array_join(values.cast("array<string>"), ",", "null"), F.lit("]"))
