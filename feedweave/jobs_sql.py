"""DuckDB SQL stating what the table jobs return.

Each constant is one self-contained query over the job's input tables,
registered as views under their table names.  The queries are written
independently of the Spark code (JSON paths instead of a declared
schema, window functions instead of aggregations) so that comparing the
two catches mistakes in either.  Jobs whose result depends on file layouts
or on JSON text formatting have no entry here and are tested in Python.
"""

from __future__ import annotations

def _is(path: str, kinds: str) -> str:
    return f"coalesce(json_type(j, '{path}'), 'NULL') IN ('NULL', {kinds})"


_INT = "'UBIGINT', 'BIGINT'"
_OBJ = "'OBJECT'"
_ARR = "'ARRAY'"
# Declared struct, list and integer fields must hold JSON of that kind (or
# null); text fields accept any JSON.
TYPES_OK = " AND ".join([
    _is("$.id", _INT), _is("$.retweet_count", _INT), _is("$.reply_count", _INT),
    _is("$.user", _OBJ), _is("$.user.id", _INT), _is("$.user.followers_count", _INT),
    _is("$.user.friends_count", _INT), _is("$.place", _OBJ), _is("$.place.bounding_box", _OBJ),
    _is("$.place.bounding_box.coordinates", _ARR), _is("$.entities", _OBJ), _is("$.entities.hashtags", _ARR),
    _is("$.entities.user_mentions", _ARR), _is("$.extended_tweet", _OBJ), _is("$.coordinates", _OBJ),
    _is("$.coordinates.coordinates", _ARR), _is("$.retweeted_status", _OBJ), _is("$.retweeted_status.user", _OBJ),
    _is("$.retweeted_status.user.id", _INT),
])


# Parsed feed: every row with its reject reason; ``obj`` holds rows that
# are JSON objects, ``acc`` accepted rows with their route.
FEED_CTES = r"""
raw AS (
  SELECT seq, received_at, value, CASE WHEN json_valid(value) THEN value END AS j FROM messages
), feed AS (
  SELECT seq, received_at, value, j,
    CASE WHEN value IS NULL OR regexp_matches(value, '^\s*$') THEN 'empty'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR NOT ({TYPES_OK}) THEN 'malformed'
         WHEN coalesce(json_type(j, '$.user'), 'NULL') = 'NULL' THEN 'no_user' END AS reason
  FROM raw
), obj AS (
  SELECT *, json_extract_string(j, '$.place.country_code') AS code,
    coalesce(json_type(j, '$.place'), 'NULL') = 'NULL' AS no_place
  FROM feed WHERE reason IS NULL OR reason = 'no_user'
), acc AS (
  SELECT *, CASE WHEN no_place OR code IS NULL THEN 'placeless' WHEN code = 'NP' THEN 'home'
                 WHEN code = 'JP' THEN 'secondary' ELSE 'dropped' END AS route
  FROM obj WHERE reason IS NULL
)""".replace("{TYPES_OK}", TYPES_OK)

# Typed fields of accepted messages.
FIELDS_CTE = r"""
fields AS (
  SELECT seq, value, route, no_place, j,
    CASE WHEN regexp_matches(json_extract_string(j, '$.created_at'),
                             '^\S+ [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
         THEN try_strptime(regexp_replace(json_extract_string(j, '$.created_at'), '^\S+ ', ''),
                           '%b %d %H:%M:%S %z %Y') END AS parsed_at,
    TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) AS id,
    json_extract_string(j, '$.text') AS short_text,
    json_extract_string(j, '$.extended_tweet.full_text') AS full_text,
    coalesce(json_type(j, '$.extended_tweet'), 'NULL') <> 'NULL' AS has_extended,
    json_extract_string(j, '$.source') AS source,
    TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) AS user_id,
    json_extract_string(j, '$.in_reply_to_status_id_str') AS in_reply_to_status_id,
    json_extract_string(j, '$.in_reply_to_user_id_str') AS in_reply_to_user_id,
    json_extract_string(j, '$.lang') AS lang,
    TRY_CAST(json_extract_string(j, '$.retweet_count') AS BIGINT) AS retweet_count,
    TRY_CAST(json_extract_string(j, '$.reply_count') AS BIGINT) AS reply_count,
    list_transform(CAST(json_extract(j, '$.entities.hashtags') AS JSON[]),
                   lambda h: json_extract_string(h, '$.text')) AS hashtags,
    CASE WHEN json_array_length(j, '$.entities.user_mentions') > 0 THEN
      list_transform(CAST(json_extract(j, '$.entities.user_mentions') AS JSON[]),
                     lambda m: TRY_CAST(json_extract_string(m, '$.id') AS BIGINT)) END AS user_mentions_id,
    CASE WHEN json_array_length(j, '$.entities.user_mentions') > 0 THEN
      list_transform(CAST(json_extract(j, '$.entities.user_mentions') AS JSON[]),
                     lambda m: json_extract_string(m, '$.name')) END AS user_mentions_name,
    json_extract_string(j, '$.place.country') AS place_country,
    CAST(json_extract(j, '$.place.bounding_box.coordinates') AS DOUBLE[][][]) AS rings,
    TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) AS u_id,
    json_extract_string(j, '$.user.name') AS u_name,
    json_extract_string(j, '$.user.screen_name') AS u_screen_name,
    json_extract_string(j, '$.user.location') AS u_location,
    json_extract_string(j, '$.user.description') AS u_description,
    TRY_CAST(json_extract_string(j, '$.user.followers_count') AS BIGINT) AS u_followers_count,
    TRY_CAST(json_extract_string(j, '$.user.friends_count') AS BIGINT) AS u_friends_count,
    json_extract_string(j, '$.user.profile_image_url_https') AS u_profile_image_url_https
  FROM acc
), rings AS (
  SELECT *, unnest(rings) AS ring, generate_subscripts(rings, 1) - 1 AS pos FROM fields WHERE NOT no_place
)"""

RING_TEXT = (
    "'(' || array_to_string(list_transform(ring, lambda p: '(' || array_to_string("
    "list_transform(p, lambda v: CAST(v AS VARCHAR)), ',') || ')'), ',') || ')'"
)
SHIFTED = "parsed_at - INTERVAL 345 MINUTE"
RECODED = "CASE WHEN place_country = '日本' THEN 'Japan' ELSE place_country END"


def _flat_select(text: str, coordinates: str, country: str) -> str:
    return (
        f"{SHIFTED} AS created_at, id, {text} AS text, source, user_id, in_reply_to_status_id, "
        f"in_reply_to_user_id, lang, retweet_count, reply_count, {coordinates} AS coordinates, hashtags, "
        f"user_mentions_id, user_mentions_name, {country} AS country"
    )


FULLEST = "CASE WHEN has_extended THEN full_text ELSE short_text END"
BASE = "WITH " + FEED_CTES + "," + FIELDS_CTE

SPLIT_REJECTS = "WITH " + FEED_CTES + "\nSELECT seq, value, reason FROM feed WHERE reason IS NOT NULL"
ROUTES = "WITH " + FEED_CTES + "\nSELECT seq, route FROM acc"
COUNTRY_NP_MESSAGES = "WITH " + FEED_CTES + "\nSELECT seq, received_at, value FROM obj WHERE code = 'NP'"
FIRST_JP_MESSAGE = (
    "WITH " + FEED_CTES + "\nSELECT DISTINCT seq, received_at, value FROM obj WHERE code = 'JP' "
    "AND seq = (SELECT min(seq) FROM obj WHERE code = 'JP')"
)
USER_PROFILES = BASE + (
    "\nSELECT seq, u_id AS id, u_name AS name, u_screen_name AS screen_name, u_location AS location, "
    "u_description AS description, u_followers_count AS followers_count, u_friends_count AS friends_count, "
    "u_profile_image_url_https AS profile_image_url_https FROM fields"
)
KNOWN_AUTHORS = BASE + "\nSELECT seq, u_id AS user_id FROM fields WHERE u_id IN (SELECT id FROM stored_users)"
NEW_AUTHORS = BASE + (
    "\nSELECT seq, u_id AS user_id FROM fields WHERE u_id IS NOT NULL "
    "AND u_id NOT IN (SELECT id FROM stored_users WHERE id IS NOT NULL)"
)
LATEST_USER_SNAPSHOTS = (
    "WITH p AS (" + USER_PROFILES + ")\nSELECT * FROM p WHERE id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"
)
PROFILE_VERSIONS = (
    "WITH p AS (" + USER_PROFILES + "),\n"
    "u AS (SELECT DISTINCT id, seq, received_at, {'a': name, 'b': screen_name, 'c': location, 'd': description, "
    "'e': profile_image_url_https} AS f FROM p JOIN (SELECT DISTINCT seq, received_at FROM messages) USING (seq) "
    "WHERE id IS NOT NULL),\n"
    "v AS (SELECT *, lag(seq) OVER w AS earlier, lag(f) OVER w AS g FROM u WINDOW w AS (PARTITION BY id ORDER BY seq))\n"
    "SELECT id, seq AS from_seq, f.a AS name, f.b AS screen_name, f.c AS location, f.d AS description, "
    "f.e AS profile_image_url_https, received_at AS valid_from, "
    "lead(received_at) OVER (PARTITION BY id ORDER BY seq) AS valid_to "
    "FROM v WHERE earlier IS NULL OR f IS DISTINCT FROM g"
)
LAST_DELIVERY_PER_POST = BASE + (
    "\nSELECT id, seq, value FROM fields "
    "WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"
)
HASHTAG_LISTS = BASE + "\nSELECT seq, hashtags FROM fields"
MENTION_LISTS = BASE + "\nSELECT seq, user_mentions_id, user_mentions_name FROM fields"
CREATED_AT_INSTANTS = BASE + (
    "\nSELECT seq, json_extract_string(j, '$.created_at') AS created_at_text, parsed_at AS created_at FROM fields"
)
SHIFTED_CREATED_AT = BASE + f"\nSELECT seq, {SHIFTED} AS created_at FROM fields"
PLACE_RINGS = BASE + "\nSELECT seq, CAST(pos AS INTEGER) AS pos, ring FROM rings"
RING_TEXTS = BASE + f"\nSELECT seq, CAST(pos AS INTEGER) AS pos, {RING_TEXT} AS coordinates FROM rings"
FLAT_PLACED = BASE + "\nSELECT seq, " + _flat_select("short_text", RING_TEXT, "place_country") + " FROM rings"
FLAT_EXTENDED = BASE + (
    "\nSELECT seq, " + _flat_select("full_text", RING_TEXT, "place_country") + " FROM rings WHERE has_extended"
)
FLAT_PLACELESS = BASE + (
    "\nSELECT seq, " + _flat_select("short_text", "CAST(NULL AS VARCHAR)", "CAST(NULL AS VARCHAR)")
    + " FROM fields WHERE no_place"
)
FLAT_POSTS = BASE + "\nSELECT seq, " + _flat_select(FULLEST, RING_TEXT, RECODED) + " FROM rings"

# Flat rows of the kept routes with key defaults; ``pos`` orders rings.
FLAT_BATCH_CTE = (
    ", batch AS (\n  SELECT seq, pos, u_id, u_name, u_screen_name, u_location, u_description, u_followers_count, "
    "u_friends_count, u_profile_image_url_https, "
    + _flat_select(FULLEST, RING_TEXT, RECODED).replace("lang,", "coalesce(lang, 'N/A') AS lang,").replace(
        f"{RECODED} AS country", f"coalesce({RECODED}, 'N/A') AS country")
    + " FROM rings WHERE route IN ('home', 'secondary')\n  UNION ALL\n  SELECT seq, 0 AS pos, u_id, u_name, "
    "u_screen_name, u_location, u_description, u_followers_count, u_friends_count, u_profile_image_url_https, "
    + _flat_select("short_text", "CAST(NULL AS VARCHAR)", "'N/A'").replace("lang,", "coalesce(lang, 'N/A') AS lang,")
    + " FROM fields WHERE route = 'placeless'\n)"
)
FLAT_COLUMNS_SQL = (
    "created_at, id, text, source, user_id, in_reply_to_status_id, in_reply_to_user_id, lang, retweet_count, "
    "reply_count, coordinates, hashtags, user_mentions_id, user_mentions_name, country"
)
FLAT_WITH_DEFAULTS = BASE + FLAT_BATCH_CTE + f"\nSELECT seq, {FLAT_COLUMNS_SQL} FROM batch"

# Phrase, account and box selection.
TOKENS_CTE = r"""
tok AS (
  SELECT seq, unnest(list_transform(list_concat(
      coalesce(regexp_extract_all(coalesce(json_extract_string(j, '$.extended_tweet.full_text'),
                                           json_extract_string(j, '$.text')), '[#@$]?[\p{L}\p{M}\p{N}_]+'), []),
      coalesce(list_transform(CAST(json_extract(j, '$.entities.hashtags') AS JSON[]),
                              lambda h: '#' || json_extract_string(h, '$.text')), []),
      coalesce(list_transform(CAST(json_extract(j, '$.entities.user_mentions') AS JSON[]),
                              lambda m: '@' || json_extract_string(m, '$.screen_name')), [])), lambda t: lower(t))) AS token
  FROM obj
), phr AS (
  SELECT DISTINCT list_distinct(list_filter(regexp_split_to_array(lower(phrase), '\s+'), lambda w: w <> '')) AS words
  FROM watch_terms
), pw AS (
  SELECT words, unnest(words) AS w FROM phr WHERE len(words) > 0
), hits AS (
  SELECT t.seq, pw.words, count(DISTINCT pw.w) AS n FROM tok t JOIN pw ON t.token = pw.w
     OR (NOT regexp_matches(pw.w, '^[#@$]') AND t.token IN ('#' || pw.w, '@' || pw.w, '$' || pw.w))
  GROUP BY ALL
), term_seqs AS (
  SELECT DISTINCT seq FROM hits WHERE n = len(words)
)"""
PHRASE_DAYS = BASE + "," + TOKENS_CTE + (
    r""", last AS (
  SELECT *, CAST({SHIFTED} AS DATE) AS day FROM fields WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), split AS (
  SELECT list_filter(regexp_split_to_array(lower(phrase), '\s+'), lambda w: w <> '') AS ws FROM watch_terms
), named AS (
  SELECT DISTINCT array_to_string(ws, ' ') AS phrase, list_sort(list_distinct(ws)) AS ws FROM split
)
SELECT phrase, day, count(DISTINCT id) AS posts, count(DISTINCT user_id) AS authors
FROM hits JOIN named ON list_sort(words) = ws JOIN last USING (seq)
WHERE n = len(words) AND day IS NOT NULL GROUP BY ALL""".replace("{SHIFTED}", SHIFTED)
)
REPLY_THREADS = BASE.replace("WITH", "WITH RECURSIVE", 1) + """, posts AS (
  SELECT id, TRY_CAST(parent AS BIGINT) AS parent_id FROM (
    SELECT id, seq, in_reply_to_status_id AS parent FROM fields
    UNION ALL SELECT id, -1, in_reply_to_status_id FROM post_archive)
  WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, parent_id DESC NULLS LAST) = 1
), walk AS (
  SELECT id, id AS reached, [id] AS path FROM posts
  UNION ALL
  SELECT w.id, p.parent_id, list_append(path, p.parent_id) FROM walk w JOIN posts p ON w.reached = p.id
  WHERE p.parent_id IS NOT NULL AND NOT list_contains(path, p.parent_id)
), ends AS (
  SELECT w.id, reached AS thread_id, CAST(len(path) - 1 AS INTEGER) AS depth
  FROM walk w LEFT JOIN posts p ON w.reached = p.id WHERE p.parent_id IS NULL
)
SELECT id, parent_id, thread_id, depth FROM posts LEFT JOIN ends USING (id)"""
ACCOUNT_SEQS_CTE = r"""
account_seqs AS (
  SELECT DISTINCT seq FROM obj, watch_accounts w
  WHERE w.account_id IN (TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT),
                         TRY_CAST(json_extract_string(j, '$.in_reply_to_user_id_str') AS BIGINT),
                         TRY_CAST(json_extract_string(j, '$.retweeted_status.user.id') AS BIGINT))
)"""
BOX_SEQS_CTE = r"""
pts AS (
  SELECT seq, j, TRY_CAST(json_extract_string(j, '$.coordinates.coordinates[0]') AS DOUBLE) AS lon,
         TRY_CAST(json_extract_string(j, '$.coordinates.coordinates[1]') AS DOUBLE) AS lat FROM obj
), point_seqs AS (
  SELECT DISTINCT seq FROM pts, watch_boxes b
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN b.west AND b.east AND lat BETWEEN b.south AND b.north
), ring_ext AS (
  SELECT seq, list_min(list_transform(ring, lambda p: p[1])) AS x0, list_max(list_transform(ring, lambda p: p[1])) AS x1,
         list_min(list_transform(ring, lambda p: p[2])) AS y0, list_max(list_transform(ring, lambda p: p[2])) AS y1
  FROM (SELECT seq, unnest(CAST(json_extract(j, '$.place.bounding_box.coordinates') AS DOUBLE[][][])) AS ring
        FROM pts WHERE lon IS NULL OR lat IS NULL)
), box_seqs AS (
  SELECT seq FROM point_seqs
  UNION SELECT DISTINCT seq FROM ring_ext, watch_boxes b
  WHERE x0 <= b.east AND x1 >= b.west AND y0 <= b.north AND y1 >= b.south
)"""
TERM_MATCHES = (
    "WITH " + FEED_CTES + "," + TOKENS_CTE
    + "\nSELECT seq, received_at, value FROM obj WHERE seq IN (SELECT seq FROM term_seqs)"
)
ACCOUNT_MATCHES = (
    "WITH " + FEED_CTES + "," + ACCOUNT_SEQS_CTE
    + "\nSELECT seq, received_at, value FROM obj WHERE seq IN (SELECT seq FROM account_seqs)"
)
BOX_MATCHES = (
    "WITH " + FEED_CTES + "," + BOX_SEQS_CTE
    + "\nSELECT seq, received_at, value FROM obj WHERE seq IN (SELECT seq FROM box_seqs)"
)
SUBSCRIPTION_MATCHES = (
    "WITH " + FEED_CTES + "," + TOKENS_CTE + "," + ACCOUNT_SEQS_CTE + "," + BOX_SEQS_CTE
    + "\nSELECT seq, received_at, value FROM obj WHERE seq IN (SELECT seq FROM term_seqs UNION "
    "SELECT seq FROM account_seqs UNION SELECT seq FROM box_seqs)"
)

# Stored tables.
POSTS_SINCE_LANG = (
    "SELECT * FROM post_archive WHERE created_at >= TIMESTAMPTZ '2024-01-16 00:00:00+00' AND lang = 'en'"
)


def _bracketed(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE '[' || array_to_string(list_transform({col}, "
        f"lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ',') || ']' END"
    )


BRACKETED_LISTS = (
    f"SELECT id, {_bracketed('hashtags')} AS hashtags, {_bracketed('user_mentions_id')} AS user_mentions_id, "
    f"{_bracketed('user_mentions_name')} AS user_mentions_name FROM post_archive"
)
RECODED_COUNTRIES = "SELECT id, CASE WHEN country = '日本' THEN 'Japan' ELSE country END AS country FROM post_archive"
POST_YEAR_MONTH = (
    "SELECT id, created_at, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS created_year, "
    "CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS created_month FROM post_archive"
)
USERS_WITH_POSTS = (
    "SELECT u.name, u.screen_name, u.location, u.description, u.followers_count, u.friends_count, "
    "u.profile_image_url_https, p.created_at, p.id, p.text, p.source, p.user_id, p.in_reply_to_status_id, "
    "p.in_reply_to_user_id, p.lang, p.retweet_count, p.reply_count, p.coordinates, p.hashtags, "
    "p.user_mentions_id, p.user_mentions_name, p.country FROM post_archive p JOIN stored_users u ON p.user_id = u.id"
)
LOWERED_GAZETTEER = "SELECT lower(name) AS name, lower(district) AS district, lower(province) AS province FROM gazetteer"
TERMS_CTE = """
terms AS (
  SELECT term, CAST(min(tier) AS INTEGER) AS tier FROM (
    SELECT lower(name) AS term, 1 AS tier FROM gazetteer UNION ALL
    SELECT lower(district), 2 FROM gazetteer UNION ALL
    SELECT lower(province), 2 FROM gazetteer UNION ALL
    SELECT lower(name), 2 FROM country_names) WHERE term IS NOT NULL GROUP BY term
)"""
PLACE_TERMS = "WITH " + TERMS_CTE + "\nSELECT term, tier FROM terms"
CLEANED = r"lower(regexp_replace(regexp_replace({c}, '[^\p{{L}}0-9_^ ]', '', 'g'), ' +', ' ', 'g'))"
LOCATION_WORDS = (
    "SELECT id, location, string_split(" + CLEANED.format(c="location") + ", ' ') AS words FROM stored_users"
)


def _resolve_cte(source: str) -> str:
    """Distinct locations of ``source`` (a query with a ``location`` column)
    and their best term and normalised text."""
    return (
        TERMS_CTE + ",\nlocs AS (SELECT DISTINCT location FROM (" + source + ") WHERE location IS NOT NULL),"
        "\nwords AS (SELECT location, unnest(string_split(" + CLEANED.format(c="location") + ", ' ')) AS word, "
        "generate_subscripts(string_split(" + CLEANED.format(c="location") + ", ' '), 1) AS pos FROM locs),"
        "\nbest AS (SELECT location, arg_min(word, tier * 1000000 + pos) AS term, CAST(min(tier) AS INTEGER) AS tier "
        "FROM words JOIN terms ON word = term GROUP BY location),"
        "\nresolved AS (SELECT l.location, b.term, b.tier, CASE WHEN l.location = 'null' THEN 'Nepal' "
        "WHEN b.term IS NOT NULL THEN upper(left(b.term, 1)) || substr(b.term, 2) "
        "WHEN " + CLEANED.format(c="l.location") + " = '' THEN 'Nepal' "
        "ELSE upper(left(" + CLEANED.format(c="l.location") + ", 1)) || substr(" + CLEANED.format(c="l.location")
        + ", 2) END AS normalized FROM locs l LEFT JOIN best b USING (location))"
    )


BEST_PLACE_WORDS = "WITH " + _resolve_cte("SELECT location FROM stored_users") + "\nSELECT location, term, tier FROM resolved"
NORMALIZED_LOCATIONS = (
    "WITH " + _resolve_cte("SELECT location FROM stored_users")
    + "\nSELECT u.id, u.location, r.normalized FROM stored_users u LEFT JOIN resolved r USING (location)"
)

# Users and serving tables of one batch.
KEPT_FIELDS = "fields WHERE route IN ('home', 'secondary', 'placeless')"
RESOLVED_USERS = BASE + "," + _resolve_cte("SELECT u_location AS location FROM fields")
CLEAN_USER_PROFILES = RESOLVED_USERS + (
    "\nSELECT seq, u_id AS id, u_name AS name, u_screen_name AS screen_name, r.normalized AS location, "
    "u_description AS description, u_followers_count AS followers_count, u_friends_count AS friends_count, "
    "u_profile_image_url_https AS profile_image_url_https FROM fields f LEFT JOIN resolved r ON f.u_location = r.location"
)
SERVING_BASE = RESOLVED_USERS + FLAT_BATCH_CTE + (
    ", batchu AS (SELECT b.*, r.normalized AS u_loc FROM batch b LEFT JOIN resolved r ON b.u_location = r.location)"
)
JOINED_SQL = (
    "u_name AS name, u_screen_name AS screen_name, u_loc AS location, u_description AS description, "
    "u_followers_count AS followers_count, u_friends_count AS friends_count, "
    "u_profile_image_url_https AS profile_image_url_https, " + FLAT_COLUMNS_SQL
)
LATEST_POSTS_BY_ID = SERVING_BASE + (
    f"\nSELECT {FLAT_COLUMNS_SQL} FROM batchu WHERE id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1"
)
LATEST_POSTS_BY_LANG = SERVING_BASE + (
    f"\nSELECT {FLAT_COLUMNS_SQL} FROM batchu WHERE id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY lang, id ORDER BY seq DESC, pos DESC) = 1"
)
LATEST_POSTS_BY_COUNTRY = SERVING_BASE + (
    f"\nSELECT {FLAT_COLUMNS_SQL} FROM batchu WHERE id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY country, id ORDER BY seq DESC, pos DESC) = 1"
)
LATEST_POSTS_USERS_BY_MONTH = SERVING_BASE + (
    f"\nSELECT {JOINED_SQL}, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS created_year, "
    "CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS created_month FROM batchu "
    "WHERE id IS NOT NULL AND created_at IS NOT NULL QUALIFY row_number() OVER (PARTITION BY "
    "year(created_at AT TIME ZONE 'UTC'), month(created_at AT TIME ZONE 'UTC'), id ORDER BY seq DESC, pos DESC) = 1"
)
POSTS_USERS_BY_COUNTRY_CTE = (
    f", by_country AS (SELECT {JOINED_SQL} FROM batchu WHERE id IS NOT NULL AND created_at IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY country, created_at, id ORDER BY seq DESC, pos DESC) = 1)"
)
LATEST_POSTS_USERS_BY_COUNTRY = SERVING_BASE + POSTS_USERS_BY_COUNTRY_CTE + "\nSELECT * FROM by_country"
NEPAL_POSTS_IN_RANGE = SERVING_BASE + POSTS_USERS_BY_COUNTRY_CTE + (
    "\nSELECT * FROM by_country WHERE country = 'Nepal' AND created_at >= TIMESTAMPTZ '2024-01-10 00:00:00+00' "
    "AND created_at < TIMESTAMPTZ '2024-01-20 00:00:00+00' ORDER BY created_at DESC, id DESC"
)
LATEST_USERS_BY_ID = RESOLVED_USERS + (
    "\nSELECT u_id AS id, u_name AS name, u_screen_name AS screen_name, r.normalized AS location, "
    "u_description AS description, u_followers_count AS followers_count, u_friends_count AS friends_count, "
    f"u_profile_image_url_https AS profile_image_url_https FROM (SELECT * FROM {KEPT_FIELDS}) f "
    "LEFT JOIN resolved r ON f.u_location = r.location WHERE u_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY u_id ORDER BY seq DESC) = 1"
)
SERVING_TABLE_COUNTS = (
    "SELECT 'serve_posts_by_id' AS table_name, count(*) AS row_count FROM (" + LATEST_POSTS_BY_ID + ")"
    " UNION ALL SELECT 'serve_users_by_id', count(*) FROM (" + LATEST_USERS_BY_ID + ")"
    " UNION ALL SELECT 'serve_posts_by_lang', count(*) FROM (" + LATEST_POSTS_BY_LANG + ")"
    " UNION ALL SELECT 'serve_posts_users_by_month', count(*) FROM (" + LATEST_POSTS_USERS_BY_MONTH + ")"
    " UNION ALL SELECT 'serve_posts_users_by_country', count(*) FROM (" + LATEST_POSTS_USERS_BY_COUNTRY + ")"
)
ARCHIVE_COLUMNS_SQL = (
    "id, created_at, text, source, user_id, in_reply_to_status_id, in_reply_to_user_id, lang, retweet_count, "
    "reply_count, coordinates, hashtags, user_mentions_id, user_mentions_name, country"
)
ARCHIVE_AFTER_MERGE = (
    "WITH latest AS (" + LATEST_POSTS_BY_ID + ")\nSELECT " + ARCHIVE_COLUMNS_SQL + " FROM post_archive "
    "WHERE id NOT IN (SELECT id FROM latest) UNION ALL SELECT " + ARCHIVE_COLUMNS_SQL + " FROM latest"
)


def _user_change(col: str) -> str:
    return f"CASE WHEN ins THEN u_{col} ELSE coalesce(u_{col}, '') END AS {col}"


USER_TABLE_AFTER_UPSERT = RESOLVED_USERS + (
    f",\nbu AS (SELECT * FROM {KEPT_FIELDS} AND u_id IS NOT NULL),"
    "\ncnt AS (SELECT u_id, count(*) AS n FROM bu GROUP BY u_id),"
    "\nlatest AS (SELECT * FROM bu QUALIFY row_number() OVER (PARTITION BY u_id ORDER BY seq DESC) = 1),"
    "\nch AS (SELECT l.*, (s.id IS NULL AND c.n = 1) AS ins, r.normalized AS norm FROM latest l "
    "JOIN cnt c USING (u_id) LEFT JOIN stored_users s ON s.id = l.u_id "
    "LEFT JOIN resolved r ON r.location = l.u_location),"
    "\nchanges AS (SELECT u_id AS id, " + _user_change("name") + ", " + _user_change("screen_name") + ", "
    "CASE WHEN ins THEN (CASE WHEN route = 'home' THEN norm ELSE u_location END) ELSE coalesce(norm, '') END "
    "AS location, " + _user_change("description") + ", u_followers_count AS followers_count, "
    "u_friends_count AS friends_count, " + _user_change("profile_image_url_https") + " FROM ch)"
    "\nSELECT * FROM stored_users WHERE id NOT IN (SELECT id FROM changes) UNION ALL SELECT * FROM changes"
)

# Exports, backfill and appends.
ENGLISH_POSTS_EXPORT = (
    "SELECT id, created_at, text, source, user_id, in_reply_to_status_id, in_reply_to_user_id, lang, "
    f"retweet_count, reply_count, coordinates, {_bracketed('hashtags')} AS hashtags, "
    f"{_bracketed('user_mentions_id')} AS user_mentions_id, {_bracketed('user_mentions_name')} AS user_mentions_name, "
    "country FROM (" + POSTS_SINCE_LANG + ")"
)
_FLAT_TEXT_LISTS = (
    "created_at, id, text, source, user_id, in_reply_to_status_id, in_reply_to_user_id, lang, retweet_count, "
    f"reply_count, coordinates, {_bracketed('hashtags')} AS hashtags, {_bracketed('user_mentions_id')} AS "
    f"user_mentions_id, {_bracketed('user_mentions_name')} AS user_mentions_name, country"
)
ENGLISH_FLAT_EXPORT = BASE + FLAT_BATCH_CTE + (
    f"\nSELECT seq, {_FLAT_TEXT_LISTS} FROM batch "
    "WHERE created_at >= TIMESTAMPTZ '2024-01-16 00:00:00+00' AND lang = 'en'"
)
MONTHLY_BACKFILL = (
    r"SELECT *, CAST(year(d) AS INTEGER) AS created_year, CAST(month(d) AS INTEGER) AS created_month FROM ("
    r"SELECT *, CASE WHEN regexp_matches(createdat, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') "
    r"THEN try_strptime(createdat, '%Y-%m-%d %H:%M:%S') END AS d FROM analytic_posts)"
).replace("SELECT *, CAST", "SELECT * EXCLUDE (d), CAST", 1)
PLACED_CSV_ROWS = BASE + (
    "\nSELECT " + _FLAT_TEXT_LISTS + " FROM (SELECT " + _flat_select(FULLEST, RING_TEXT, RECODED)
    + " FROM rings WHERE route IN ('home', 'secondary'))"
)
PLACELESS_TABLE_ROWS = BASE + (
    "\nSELECT " + _flat_select("short_text", "CAST(NULL AS VARCHAR)", "CAST(NULL AS VARCHAR)")
    + " FROM fields WHERE route = 'placeless'"
)

# Query name -> SQL, for every job with a stated result.
BY_JOB = {
    "watched_phrase_report": PHRASE_DAYS, "reply_threads": REPLY_THREADS,
    "split_rejects": SPLIT_REJECTS, "route_by_country": ROUTES, "filter_country": COUNTRY_NP_MESSAGES,
    "first_matching": FIRST_JP_MESSAGE, "user_profiles": USER_PROFILES, "known_users": KNOWN_AUTHORS,
    "new_users": NEW_AUTHORS, "latest_per_key": LATEST_USER_SNAPSHOTS,
    "user_profile_history": PROFILE_VERSIONS, "dedupe_posts": LAST_DELIVERY_PER_POST,
    "extract_hashtags": HASHTAG_LISTS, "extract_mentions": MENTION_LISTS, "parse_created_at": CREATED_AT_INSTANTS,
    "shift_to_utc": SHIFTED_CREATED_AT, "explode_rings": PLACE_RINGS, "format_rings": RING_TEXTS,
    "flatten_placed": FLAT_PLACED, "flatten_extended": FLAT_EXTENDED, "flatten_placeless": FLAT_PLACELESS,
    "flatten_posts": FLAT_POSTS, "fill_key_defaults": FLAT_WITH_DEFAULTS, "filter_terms": TERM_MATCHES,
    "filter_accounts": ACCOUNT_MATCHES, "filter_boxes": BOX_MATCHES, "filter_subscription": SUBSCRIPTION_MATCHES,
    "filter_since_lang": POSTS_SINCE_LANG, "stringify_arrays": BRACKETED_LISTS, "recode_country": RECODED_COUNTRIES,
    "add_year_month": POST_YEAR_MONTH, "join_users_posts": USERS_WITH_POSTS, "read_gazetteer": LOWERED_GAZETTEER,
    "gazetteer_terms": PLACE_TERMS, "clean_location_text": LOCATION_WORDS, "match_gazetteer": BEST_PLACE_WORDS,
    "normalize_location": NORMALIZED_LOCATIONS, "clean_user_profiles": CLEAN_USER_PROFILES,
    "serve_posts_by_id": LATEST_POSTS_BY_ID, "serve_posts_by_lang": LATEST_POSTS_BY_LANG,
    "serve_posts_by_country": LATEST_POSTS_BY_COUNTRY, "serve_posts_users_by_month": LATEST_POSTS_USERS_BY_MONTH,
    "serve_posts_users_by_country": LATEST_POSTS_USERS_BY_COUNTRY, "serve_users_by_id": LATEST_USERS_BY_ID,
    "country_posts_in_range": NEPAL_POSTS_IN_RANGE, "serving_tables": SERVING_TABLE_COUNTS,
    "merge_posts_into_archive": ARCHIVE_AFTER_MERGE, "upsert_users": USER_TABLE_AFTER_UPSERT,
    "export_posts": ENGLISH_POSTS_EXPORT, "export_from_messages": ENGLISH_FLAT_EXPORT,
    "backfill_by_month": MONTHLY_BACKFILL, "append_csv": PLACED_CSV_ROWS, "append_jdbc": PLACELESS_TABLE_ROWS,
}
