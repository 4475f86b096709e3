"""Finding places: by a point, and by a misspelled name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.functions.cells import holding
from feedweave.functions.records import text_at, variant_object
from feedweave.functions.text import location_words
from feedweave.operators.filters import extent, point
from feedweave.operators.locations import LocationNormalizer
from feedweave.operators.users import latest_by


def place_boxes(accepted: DataFrame) -> DataFrame:
    """The boxes ``x0``, ``x1``, ``y0``, ``y1`` of all places in a feed, equal
    ones once, with the first ``place_id`` that has them."""
    rings = accepted.where("msg.place IS NOT NULL").select(
        text_at(variant_object(F.col("value")), "$.place.id").alias("place_id"),
        F.explode("msg.place.bounding_box.coordinates").alias("ring"))
    boxes = rings.where("place_id IS NOT NULL").select("place_id", extent(F.col("ring")).alias("box"))
    boxes = boxes.groupBy("box").agg(F.min("place_id").alias("place_id"))
    return boxes.select("box.*", "place_id").where("x0 IS NOT NULL AND y0 IS NOT NULL")


def locate_points(accepted: DataFrame) -> DataFrame:
    """``id``, ``longitude``, ``latitude`` and ``place_id`` of each post with a
    point: the smallest known place around it, of equal ones the first id.

    Each distinct point is looked up once, in grid cells that fit the boxes' sizes."""
    lon, lat = point(F.col("msg"))
    rows = accepted.select(F.col("msg.id").alias("id"), "seq", lon.alias("longitude"), lat.alias("latitude"))
    posts = latest_by(rows.where("id IS NOT NULL"), ["id"], ["seq"], ["id", "longitude", "latitude"]).where(
        "longitude IS NOT NULL AND latitude IS NOT NULL")
    spots = posts.select(F.col("longitude").alias("x"), F.col("latitude").alias("y")).distinct()
    size = (F.col("box.x1") - F.col("box.x0")) * (F.col("box.y1") - F.col("box.y0"))
    best = holding(spots, place_boxes(accepted)).groupBy(F.col("x").alias("longitude"), F.col("y").alias("latitude")).agg(
        F.min(F.struct(size.alias("size"), F.col("box.place_id").alias("place_id"))).alias("best"))
    return posts.join(best, ["longitude", "latitude"], "left").select("id", "longitude", "latitude", "best.place_id")


def deletions(word: Column) -> Column:
    """A word as it is and with each of its characters left out."""
    places = F.sequence(F.lit(1), F.char_length(word))
    return F.array_distinct(F.concat(F.array(word), F.transform(
        places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))))


def suggest_places(users: DataFrame, normalizer: LocationNormalizer) -> DataFrame:
    """The terms one typing error away from a word of each location that matches no term.

    Two words that one inserted, deleted or replaced character sets apart
    share a form with a character left out, so they meet in an equi-join."""
    terms = normalizer.terms_df.where("term <> ''")
    longest = terms.agg(F.max(F.char_length("term"))).first()[0] or 0
    unknown = normalizer.match(users).where("term IS NULL").select("location")
    words = unknown.select("location", F.explode(F.array_distinct(location_words(F.col("location")))).alias("word"))
    words = words.where((F.col("word") != "") & (F.char_length("word") <= longest + 1))
    forms = words.select("word").distinct().select("word", F.explode(deletions(F.col("word"))).alias("form"))
    listed = terms.select("term", "tier", F.explode(deletions(F.col("term"))).alias("form"))
    close = forms.join(listed, "form").select("word", "term", "tier").distinct().where(F.levenshtein("word", "term") == 1)
    found = words.join(close, "word").select("location", "term", "tier").distinct()
    counts = users.groupBy("location").agg(F.count("*").alias("users"))
    return found.join(counts, "location").select("location", "term", "tier", "users")
