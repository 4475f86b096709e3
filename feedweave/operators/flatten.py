"""Flattening parsed messages into 15-column post rows.

A placed post gives one row per ring of its place's bounding box (two
rings give two rows, none give none); a placeless post gives one row.
Every flat row carries the message's ``seq`` and, for placed posts, the
ring position ``pos`` so that "latest" choices can order rings of one
message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.functions.entities import fullest_text, hashtags, mention_ids, mention_names, place_rings
from feedweave.functions.text import format_ring
from feedweave.functions.times import DEFAULT_SHIFT_ZONE, parse_created_at, shift_to_utc

# Localised country names recoded on the way into flat rows.
COUNTRY_RECODES = {"日本": "Japan"}
DEFAULT_KEY_VALUE = "N/A"


def created_at(msg: Column, zone: str | None = DEFAULT_SHIFT_ZONE) -> Column:
    """The creation instant as every flat row carries it (parsed, shifted)."""
    return shift_to_utc(parse_created_at(msg["created_at"]), zone)


def recode_country(country: Column, recodes: dict[str, str] | None = None) -> Column:
    """Replace exact localised names; every other value, NULL included, stays."""
    out = country
    for src, dst in (recodes if recodes is not None else COUNTRY_RECODES).items():
        out = F.when(country == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def _flat(msg: Column, text: Column, coordinates: Column, country: Column, zone: str | None) -> list[Column]:
    return [
        created_at(msg, zone).alias("created_at"),
        msg["id"].alias("id"),
        text.alias("text"),
        msg["source"].alias("source"),
        msg["user"]["id"].alias("user_id"),
        msg["in_reply_to_status_id_str"].alias("in_reply_to_status_id"),
        msg["in_reply_to_user_id_str"].alias("in_reply_to_user_id"),
        msg["lang"].alias("lang"),
        msg["retweet_count"].alias("retweet_count"),
        msg["reply_count"].alias("reply_count"),
        coordinates.alias("coordinates"),
        hashtags(msg).alias("hashtags"),
        mention_ids(msg).alias("user_mentions_id"),
        mention_names(msg).alias("user_mentions_name"),
        country.alias("country"),
    ]


def explode_rings(messages: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per ring of each message's place box: ``keep.., pos, ring``."""
    return messages.select(*keep, F.posexplode(place_rings(F.col("msg"))).alias("pos", "ring"))


def format_rings(messages: DataFrame) -> DataFrame:
    """Rows of :func:`explode_rings` with the ring rendered as text."""
    return explode_rings(messages).select("seq", "pos", format_ring(F.col("ring")).alias("coordinates"))


def flatten_placed(messages: DataFrame, text: str = "short", recode: bool = False,
                   zone: str | None = DEFAULT_SHIFT_ZONE, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Flatten placed posts, one row per ring: ``keep.., pos, <15 columns>``.

    ``text`` picks the post text: ``short`` (the top-level text), ``full``
    (the extended form's full text) or ``fullest`` (the full text whenever
    an extended form exists).  ``recode`` recodes localised country names.
    """
    msg = F.col("msg")
    text_col = {"short": msg["text"], "full": msg["extended_tweet"]["full_text"], "fullest": fullest_text(msg)}[text]
    country = msg["place"]["country"]
    if recode:
        country = recode_country(country)
    rings = messages.select(*keep, "msg", F.posexplode(place_rings(msg)).alias("pos", "ring"))
    return rings.select(*keep, "pos", *_flat(msg, text_col, format_ring(F.col("ring")), country, zone))


def flatten_placeless(messages: DataFrame, zone: str | None = DEFAULT_SHIFT_ZONE,
                      keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Flatten posts as placeless, one row per message, short text, with NULL
    coordinates and country; a point is ignored."""
    msg = F.col("msg")
    none = F.lit(None).cast("string")
    return messages.select(*keep, F.lit(0).alias("pos"), *_flat(msg, msg["text"], none, none, zone))


def fill_key_defaults(flat: DataFrame, value: str = DEFAULT_KEY_VALUE) -> DataFrame:
    """NULL country and lang become 'N/A' so keyed tables get a key; '' stays."""
    return flat.withColumn("country", F.coalesce("country", F.lit(value))).withColumn(
        "lang", F.coalesce("lang", F.lit(value))
    )


def flat_batch(routed: DataFrame, zone: str | None = DEFAULT_SHIFT_ZONE, keep: tuple[str, ...] = ("seq",),
               defaults: bool = True) -> DataFrame:
    """The flat rows of a routed batch, in one pass over the messages.

    Home and secondary messages give fullest-text, recoded rows, one per
    ring; placeless messages give one short-text row without coordinates or
    country; dropped messages give none.  Key defaults are filled when
    ``defaults``.
    """
    msg = F.col("msg")
    route = F.col("route")
    placeless = route == "placeless"
    rings = place_rings(msg)
    # A placeless message explodes one NULL ring, so it yields exactly one row.
    exploded = F.when(placeless, F.array(F.lit(None).cast("array<array<double>>")))
    exploded = exploded.when(route.isin("home", "secondary"), rings)
    rows = routed.select(*keep, "msg", "route", F.posexplode(exploded).alias("pos", "ring"))
    text = F.when(F.col("route") == "placeless", msg["text"]).otherwise(fullest_text(msg))
    country = F.when(F.col("route") == "placeless", F.lit(None).cast("string")).otherwise(
        recode_country(msg["place"]["country"])
    )
    flat = rows.select(*keep, "pos", *_flat(msg, text, format_ring(F.col("ring")), country, zone))
    return fill_key_defaults(flat) if defaults else flat
