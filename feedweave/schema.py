"""Declared schemas and column orders shared by every operator."""

from pyspark.sql import types as T

USER_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("profile_image_url_https", T.StringType()),
])

PLACE_TYPE = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("bounding_box", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
    ])),
])

ENTITIES_TYPE = T.StructType([
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    T.StructField("user_mentions", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
    ]))),
])

# One post message as read from the feed.  Every field is nullable; keys
# outside this schema are ignored by the typed operators and preserved by
# the JSON-preserving ones.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("in_reply_to_status_id_str", T.StringType()),
    T.StructField("in_reply_to_user_id_str", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("user", USER_TYPE),
    T.StructField("place", PLACE_TYPE),
    T.StructField("entities", ENTITIES_TYPE),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("coordinates", T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    ])),
])

CORRUPT_COLUMN = "_corrupt_record"

# The eight user columns of the relational user table, in order.
USER_COLUMNS = [
    "id", "name", "screen_name", "location", "description",
    "followers_count", "friends_count", "profile_image_url_https",
]
USER_TEXT_COLUMNS = ["name", "screen_name", "location", "description", "profile_image_url_https"]

# The fifteen columns of a flat post row, in order.
FLAT_COLUMNS = [
    "created_at", "id", "text", "source", "user_id",
    "in_reply_to_status_id", "in_reply_to_user_id", "lang",
    "retweet_count", "reply_count", "coordinates", "hashtags",
    "user_mentions_id", "user_mentions_name", "country",
]
LIST_COLUMNS = ["hashtags", "user_mentions_id", "user_mentions_name"]

# Joined rows: the user columns without id, then the flat post columns.
JOINED_COLUMNS = [c for c in USER_COLUMNS if c != "id"] + FLAT_COLUMNS

FLAT_DDL = (
    "created_at TIMESTAMP, id BIGINT, text STRING, source STRING, user_id BIGINT, "
    "in_reply_to_status_id STRING, in_reply_to_user_id STRING, lang STRING, "
    "retweet_count BIGINT, reply_count BIGINT, coordinates STRING, hashtags ARRAY<STRING>, "
    "user_mentions_id ARRAY<BIGINT>, user_mentions_name ARRAY<STRING>, country STRING"
)
USER_DDL = (
    "id BIGINT, name STRING, screen_name STRING, location STRING, description STRING, "
    "followers_count BIGINT, friends_count BIGINT, profile_image_url_https STRING"
)
