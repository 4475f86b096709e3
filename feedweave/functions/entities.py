"""Entity lists of a parsed message: hashtags, mentions and place rings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashtags(msg: Column) -> Column:
    """Hashtag texts in order; [] for an empty list, NULL when absent."""
    return msg["entities"]["hashtags"]["text"]


def mention_ids(msg: Column) -> Column:
    """Mentioned account ids in order; NULL (never []) when there are none."""
    mentions = msg["entities"]["user_mentions"]
    return F.when(F.size(mentions) > 0, mentions["id"])


def mention_names(msg: Column) -> Column:
    """Mentioned account names, parallel to :func:`mention_ids`."""
    mentions = msg["entities"]["user_mentions"]
    return F.when(F.size(mentions) > 0, mentions["name"])


def place_rings(msg: Column) -> Column:
    """The rings of the place's bounding box."""
    return msg["place"]["bounding_box"]["coordinates"]


def fullest_text(msg: Column) -> Column:
    """The extended text whenever an extended form exists, else the text."""
    return F.when(msg["extended_tweet"].isNotNull(), msg["extended_tweet"]["full_text"]).otherwise(msg["text"])
