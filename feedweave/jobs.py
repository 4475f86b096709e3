"""Jobs over a folder of tables: one ``(spark, tables_dir)`` function each.

Each job reads the Parquet tables it needs from ``tables_dir`` (``messages``,
``stored_users``, ``user_docs``, ``post_archive``, ``analytic_posts``,
``gazetteer``, ``country_names`` and the ``watch_*`` lists), runs on Spark
and returns a DataFrame.  Jobs that write tables do so in a fresh folder
under the session's shared checkpoint location and return what they
wrote, read back.  Default parameters are the feed's usual ones: home
country NP, secondary country JP, exports of English posts since
2024-01-16.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.functions import entities, records, text, times
from feedweave.operators import (
    filters,
    flatten,
    history,
    locations,
    network,
    places,
    posts,
    reach,
    reconcile,
    routing,
    threads,
    users,
)
from feedweave.plans import exports, serving, topics
from feedweave.plans import users as user_plans
from feedweave.schema import FLAT_COLUMNS, USER_COLUMNS
from feedweave.session import new_run_dir, run_together, prepare
from feedweave.sinks import files
from feedweave.sinks.relational import RelationalTable
from feedweave.sinks.topics import publish, read_topics, topic_records
from feedweave.sources.messages import accepted, parse_messages, rejected
from feedweave.sources.tables import read_table, spread_over_cores

EXPORT_SINCE = "2024-01-16"
EXPORT_LANG = "en"
HOME_CODE = "NP"
SECONDARY_CODE = "JP"
RANGE_COUNTRY = "Nepal"
RANGE_START = datetime(2024, 1, 10, tzinfo=timezone.utc)
RANGE_END = datetime(2024, 1, 20, tzinfo=timezone.utc)
FEED_COLUMNS = ("seq", "received_at", "value")
ARCHIVE_COLUMNS = ["id", "created_at"] + [c for c in FLAT_COLUMNS if c not in ("id", "created_at")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def parsed_feed(spark: SparkSession, root: str) -> DataFrame:
    """The message feed parsed once against the declared schema."""
    return parse_messages(spread_over_cores(_table(spark, root, "messages")))


def accepted_feed(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of the parsed feed."""
    return accepted(parsed_feed(spark, root))


def normalizer(spark: SparkSession, root: str) -> locations.LocationNormalizer:
    """The location normaliser built from the gazetteer and country names."""
    return locations.LocationNormalizer.from_tables(_table(spark, root, "gazetteer"), _table(spark, root, "country_names"))


def subscription(spark: SparkSession, root: str, terms=True, accounts=True, boxes=True) -> filters.Subscription:
    """The watch lists as one subscription (each list optional)."""
    return filters.Subscription(
        terms=_table(spark, root, "watch_terms") if terms else None,
        accounts=_table(spark, root, "watch_accounts") if accounts else None,
        boxes=_table(spark, root, "watch_boxes") if boxes else None,
    )


# -- selection ----------------------------------------------------------------

def filter_terms(spark: SparkSession, root: str) -> DataFrame:
    """Messages matching any watched phrase."""
    return subscription(spark, root, accounts=False, boxes=False).matches(parsed_feed(spark, root)).select(*FEED_COLUMNS)


def filter_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Messages by, replying to or retweeting a watched account."""
    return subscription(spark, root, terms=False, boxes=False).matches(parsed_feed(spark, root)).select(*FEED_COLUMNS)


def filter_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Messages located in a watched box, by point or else by place."""
    return subscription(spark, root, terms=False, accounts=False).matches(parsed_feed(spark, root)).select(*FEED_COLUMNS)


def filter_subscription(spark: SparkSession, root: str) -> DataFrame:
    """Messages selected by phrases, accounts or boxes, each at most once."""
    return subscription(spark, root).matches(parsed_feed(spark, root)).select(*FEED_COLUMNS)


def filter_country(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose place has the home country code, compared exactly."""
    return filters.filter_country(parsed_feed(spark, root), HOME_CODE).select(*FEED_COLUMNS)


def route_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The route of every accepted message."""
    return routing.route_by_country(accepted_feed(spark, root), HOME_CODE, SECONDARY_CODE).select("seq", "route")


def filter_since_lang(spark: SparkSession, root: str) -> DataFrame:
    """Stored English posts created since the export date."""
    return filters.filter_since_lang(_table(spark, root, "post_archive"), EXPORT_SINCE, EXPORT_LANG)


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows with their reason, written to a reject table."""
    path = new_run_dir(spark, "rejects")
    rejected(parsed_feed(spark, root)).write.mode("append").parquet(path)
    return spark.read.parquet(path).select("seq", "value", "reason")


def first_matching(spark: SparkSession, root: str) -> DataFrame:
    """The first-arriving message from the secondary country."""
    return filters.first_matching(parsed_feed(spark, root), SECONDARY_CODE, 1)


# -- projections --------------------------------------------------------------

def user_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each message's whole user object and its id_str."""
    msgs = _table(spark, root, "messages").select("seq", records.variant_object(F.col("value")).alias("v"))
    user = F.try_variant_get(F.col("v"), "$.user", "variant")
    # Only an object is a user document: a missing, null or scalar user
    # gives NULL for both columns.
    docs = msgs.select("seq", user.alias("user"), F.to_json(user).alias("doc"))
    is_doc = F.col("doc").startswith("{")
    return docs.select(
        "seq",
        F.when(is_doc, F.try_variant_get(F.col("user"), "$.id_str", "string")).alias("id_str"),
        F.when(is_doc, F.col("doc")).alias("doc"),
    )


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The eight user columns of every accepted message."""
    return users.user_profiles(accepted_feed(spark, root))


def clean_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """User columns with the location normalised against the gazetteer."""
    return normalizer(spark, root).normalize(users.user_profiles(accepted_feed(spark, root)), "location")


def detach_user(spark: SparkSession, root: str) -> DataFrame:
    """Messages re-emitted without their user object."""
    return topics.detach_user(accepted_feed(spark, root))


def _placed(spark: SparkSession, root: str) -> DataFrame:
    return accepted_feed(spark, root).where("msg.place IS NOT NULL")


def flatten_placed(spark: SparkSession, root: str) -> DataFrame:
    """Placed posts, one row per ring, short text."""
    return flatten.flatten_placed(_placed(spark, root), "short").drop("pos")


def flatten_extended(spark: SparkSession, root: str) -> DataFrame:
    """Placed posts with an extended form, full text, one row per ring."""
    msgs = _placed(spark, root).where("msg.extended_tweet IS NOT NULL")
    return flatten.flatten_placed(msgs, "full").drop("pos")


def flatten_placeless(spark: SparkSession, root: str) -> DataFrame:
    """Posts without a place, one row each."""
    return flatten.flatten_placeless(accepted_feed(spark, root).where("msg.place IS NULL")).drop("pos")


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    """Placed posts with their fullest text and recoded country, per ring."""
    return flatten.flatten_placed(_placed(spark, root), "fullest", recode=True).drop("pos")


def fill_key_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Flat rows of the kept routes with NULL country and lang set to N/A."""
    routed = routing.route_by_country(accepted_feed(spark, root), HOME_CODE, SECONDARY_CODE)
    return flatten.flat_batch(routed).drop("pos")


# -- joins, keys and lookups --------------------------------------------------

def join_users_posts(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts joined with their stored authors."""
    return posts.join_users_posts(_table(spark, root, "stored_users"), _table(spark, root, "post_archive"))


def known_users(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose author is already stored."""
    return users.known_users(accepted_feed(spark, root), _table(spark, root, "stored_users"))


def new_users(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose author is not stored yet."""
    return users.new_users(accepted_feed(spark, root), _table(spark, root, "stored_users"))


def gazetteer_terms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct place terms with their tier."""
    return locations.gazetteer_terms(_table(spark, root, "gazetteer"), _table(spark, root, "country_names"))


def match_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """Best gazetteer word of each distinct stored user location."""
    return normalizer(spark, root).match(_table(spark, root, "stored_users"))


def normalize_location(spark: SparkSession, root: str) -> DataFrame:
    """Each stored user's location resolved against the gazetteer."""
    stored = _table(spark, root, "stored_users").select("id", "location")
    return normalizer(spark, root).normalize(stored, "location", "normalized")


def clean_location_text(spark: SparkSession, root: str) -> DataFrame:
    """Each stored user location cleaned and split into words."""
    stored = _table(spark, root, "stored_users")
    return stored.select("id", "location", text.location_words(F.col("location")).alias("words"))


def read_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """The gazetteer with every column lower-cased."""
    return locations.read_gazetteer_columns(_table(spark, root, "gazetteer").select("name", "district", "province"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The last-arriving user snapshot per user id."""
    return users.latest_per_key(accepted_feed(spark, root))


def user_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each author's profile, with its time of validity."""
    return users.profile_history(accepted_feed(spark, root))


def dedupe_posts(spark: SparkSession, root: str) -> DataFrame:
    """The last delivery of each post id."""
    return posts.dedupe_posts(accepted_feed(spark, root))


def watched_phrase_report(spark: SparkSession, root: str) -> DataFrame:
    """Posts and authors of each watched phrase by day."""
    return posts.phrase_report(accepted_feed(spark, root), _table(spark, root, "watch_terms"))


def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """Thread and depth of all posts, new and archived."""
    return threads.reply_threads(threads.replies(accepted_feed(spark, root), _table(spark, root, "post_archive")))


def rank_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by their influence in the network of mentions, replies and retweets."""
    return network.rank_accounts(accepted_feed(spark, root))


def mention_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of accounts that mention each other."""
    return network.mention_communities(accepted_feed(spark, root))


def archive_with_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Archived posts with their author's profile at the time of writing."""
    return history.with_profiles(_table(spark, root, "post_archive"), user_profile_history(spark, root))


def suggest_places(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer terms that misspelled user locations probably mean."""
    return places.suggest_places(_table(spark, root, "stored_users"), normalizer(spark, root))


def locate_points(spark: SparkSession, root: str) -> DataFrame:
    """The smallest known place around the point of each geotagged post."""
    return places.locate_points(accepted_feed(spark, root))


def hashtag_reach(spark: SparkSession, root: str) -> DataFrame:
    """Authors of each hashtag by week and so far, from stored summaries by day."""
    posts_by_tag = reach.tagged_posts(accepted_feed(spark, root), _table(spark, root, "post_archive"))
    return reach.reach(files.stage(reach.daily_reach(posts_by_tag), new_run_dir(spark, "hashtag_authors")))


def reconcile_user_stores(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and fields on which the user table and the document store disagree."""
    return reconcile.disagreements(_table(spark, root, "stored_users"), _table(spark, root, "user_docs"), normalizer(spark, root))


# -- column transforms --------------------------------------------------------

def parse_created_at(spark: SparkSession, root: str) -> DataFrame:
    """Creation time text read as an instant."""
    raw = F.col("msg.created_at")
    return accepted_feed(spark, root).select("seq", raw.alias("created_at_text"), times.parse_created_at(raw).alias("created_at"))


def shift_to_utc(spark: SparkSession, root: str) -> DataFrame:
    """Creation instants treated as Kathmandu wall time, in UTC."""
    return accepted_feed(spark, root).select("seq", flatten.created_at(F.col("msg")).alias("created_at"))


def add_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts with integer UTC creation year and month."""
    stored = _table(spark, root, "post_archive").select("id", "created_at")
    return posts.add_year_month(stored)


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag texts of each accepted message, in order."""
    return accepted_feed(spark, root).select("seq", entities.hashtags(F.col("msg")).alias("hashtags"))


def extract_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentioned account ids and names of each accepted message, as parallel lists."""
    msg = F.col("msg")
    return accepted_feed(spark, root).select(
        "seq", entities.mention_ids(msg).alias("user_mentions_id"), entities.mention_names(msg).alias("user_mentions_name")
    )


def explode_rings(spark: SparkSession, root: str) -> DataFrame:
    """One row per ring of each accepted message's place box."""
    return flatten.explode_rings(_placed(spark, root))


def format_rings(spark: SparkSession, root: str) -> DataFrame:
    """Each place ring rendered as ((x,y),(x,y)) text."""
    return flatten.format_rings(_placed(spark, root))


def stringify_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The list columns of stored posts as bracketed text for CSV."""
    stored = _table(spark, root, "post_archive").select("id", "hashtags", "user_mentions_id", "user_mentions_name")
    return posts.stringify_lists(stored)


def recode_country(spark: SparkSession, root: str) -> DataFrame:
    """Stored post countries with the localised Japanese name recoded."""
    stored = _table(spark, root, "post_archive")
    return stored.select("id", flatten.recode_country(F.col("country")).alias("country"))


def to_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Each stored user as a JSON record; NULL text becomes ""."""
    stored = _table(spark, root, "stored_users")
    return stored.select("id", records.json_record(stored, USER_COLUMNS).alias("json"))


# -- serving tables -----------------------------------------------------------

def _batch(spark: SparkSession, root: str) -> DataFrame:
    return serving.batch_rows(parsed_feed(spark, root), normalizer(spark, root))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    path = path or new_run_dir(spark, name)
    helpers = serving.write_serving_table(df, path, serving.LAYOUTS[name])
    return spark.read.schema(files.ddl_of(df)).parquet(path).select(*df.columns).drop(*helpers)


def serve_posts_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every post id, partitioned by id bucket."""
    return _write_and_read(spark, serving.posts_by_id(_batch(spark, root)), "serve_posts_by_id")


def serve_posts_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Latest post per (language, id), partitioned by language."""
    return _write_and_read(spark, serving.posts_by_lang(_batch(spark, root)), "serve_posts_by_lang")


def serve_posts_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Latest post per (country, id), partitioned by country."""
    return _write_and_read(spark, serving.posts_by_country(_batch(spark, root)), "serve_posts_by_country")


def serve_posts_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Posts with their author as of the post, per (year, month, id), partitioned by month."""
    return _write_and_read(spark, serving.posts_users_by_month(_batch(spark, root)), "serve_posts_users_by_month")


def serve_posts_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Posts with their author as of the post, per (country, time, id), partitioned by country."""
    return _write_and_read(spark, serving.posts_users_by_country(_batch(spark, root)), "serve_posts_users_by_country")


def serve_users_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Each author's profile from their latest message, partitioned by id bucket."""
    kept = serving.with_clean_user(serving.kept_messages(parsed_feed(spark, root)), normalizer(spark, root))
    return _write_and_read(spark, serving.users_by_id(kept), "serve_users_by_id")


def country_posts_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Home-country posts with authors in a time range, newest first."""
    return serving.posts_in_range(_batch(spark, root), RANGE_COUNTRY, RANGE_START, RANGE_END)


def serving_tables(spark: SparkSession, root: str) -> DataFrame:
    """Fan one batch out into the five serving tables; row counts."""
    run = new_run_dir(spark, "serving_tables")
    # The batch is parsed, routed and its users cleaned once; the staged
    # messages feed all five tables.
    kept = serving.with_clean_user(serving.kept_messages(parsed_feed(spark, root)), normalizer(spark, root))
    staged = files.stage(kept.drop("value"), f"{run}/_stage_messages")
    tables = serving.tables_of(staged, serving.rows_from(staged))

    def write(name: str, df: DataFrame):
        return lambda: _write_and_read(spark, df, name, f"{run}/{name}").count()

    counts = run_together({name: write(name, df) for name, df in tables.items()})
    return spark.createDataFrame(list(counts.items()), "table_name STRING, row_count BIGINT")


# -- user stores --------------------------------------------------------------

def _kept(spark: SparkSession, root: str) -> DataFrame:
    return serving.kept_messages(parsed_feed(spark, root))


def upsert_users(spark: SparkSession, root: str) -> DataFrame:
    """The stored user table after one batch of messages, written as a new table."""
    stored = _table(spark, root, "stored_users").select(*USER_COLUMNS)
    merged = user_plans.upsert_users(_kept(spark, root), stored, normalizer(spark, root))
    return files.stage(merged, new_run_dir(spark, "users"))


def replace_or_publish_users(spark: SparkSession, root: str) -> DataFrame:
    """Replace known users' documents; publish every unknown-user row."""
    run = new_run_dir(spark, "user_docs")
    current = _table(spark, root, "user_docs").select("id_str", "doc")
    replacements, unknown = user_plans.replace_or_publish(_kept(spark, root), current)
    records = topic_records(unknown.select(F.col("doc").alias("value")), topics.USERS_RAW)
    written = run_together({
        "stored": lambda: files.stage(user_plans.replace_rows(current, replacements, "id_str"), f"{run}/store"),
        "publish": lambda: publish(records, f"{run}/topics"),
    })
    published = unknown.select(F.lit("published").alias("action"), "id_str", "doc")
    return written["stored"].select(F.lit("stored").alias("action"), "id_str", "doc").unionByName(published)


def merge_posts_into_archive(spark: SparkSession, root: str) -> DataFrame:
    """The post archive after the batch: its latest flat posts replace stored ones.

    Only the batch is written, beside the archive, whose files stay as they
    are.  Readers leave out the archive's rows that the batch replaces; the ids for that are few
    beside the archive, so Spark can broadcast them."""
    archive = _table(spark, root, "post_archive").select(*ARCHIVE_COLUMNS)
    batch = serving.posts_by_id(_batch(spark, root)).select(*ARCHIVE_COLUMNS)
    batch = files.stage(batch, new_run_dir(spark, "archive_changes"))
    return user_plans.replace_rows(archive, batch, "id")


# -- exports and appends ------------------------------------------------------

def export_posts(spark: SparkSession, root: str) -> DataFrame:
    """Stored English posts since the export date, to one headed CSV file."""
    path = new_run_dir(spark, "export_posts")
    return exports.export_posts(_table(spark, root, "post_archive"), path, EXPORT_SINCE, EXPORT_LANG)


def export_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """From raw messages, English flat posts since the export date."""
    return exports.flat_export_rows(parsed_feed(spark, root), EXPORT_SINCE, EXPORT_LANG)


def backfill_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The analytic post table copied into a year/month layout."""
    return exports.backfill_by_month(_table(spark, root, "analytic_posts"), new_run_dir(spark, "backfill"))


def _routed(spark: SparkSession, root: str) -> DataFrame:
    return routing.route_by_country(accepted_feed(spark, root), HOME_CODE, SECONDARY_CODE)


def append_csv(spark: SparkSession, root: str) -> DataFrame:
    """Flat placed posts of the batch appended to a header-less CSV folder."""
    routed = _routed(spark, root).where(F.col("route").isin(*routing.PLACED_ROUTES))
    rows = posts.stringify_lists(flatten.flatten_placed(routed, "fullest", recode=True)).select(*FLAT_COLUMNS)
    return files.append_csv(rows, new_run_dir(spark, "posts_csv"), "batch", files.ddl_of(rows))


def append_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Placeless posts of the batch appended to the relational post table
    (a Parquet-backed table here; a JDBC URL selects a real database)."""
    routed = _routed(spark, root).where(F.col("route") == routing.PLACELESS)
    rows = flatten.flatten_placeless(routed).select(*FLAT_COLUMNS)
    run = new_run_dir(spark, "posts_table")
    RelationalTable("posts", path=f"{run}/batch=batch").append(rows)
    return spark.read.schema(files.ddl_of(rows)).parquet(f"{run}/batch=batch")


def write_topic(spark: SparkSession, root: str) -> DataFrame:
    """Flat users, raw posts and flat posts of the batch, published."""
    target = new_run_dir(spark, "topics")
    publish(topics.batch_records(_routed(spark, root), normalizer(spark, root)), target)
    return read_topics(spark, target)
