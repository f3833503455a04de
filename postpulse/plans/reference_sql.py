"""Reference SQL, for DuckDB, stating what the main queries return.

Each constant is one self-contained DuckDB query over the raw tables
(``post_records``, ``post_statuses``) registered as views under those names.
They re-state the queries' semantics independently of Spark: the JSON
envelope is read with DuckDB's JSON functions, typed the way the fixed schema
types it (a number in a text field becomes its text, a value of the wrong
type or out of range becomes null), and half-even means are computed with
exact integer arithmetic.  The test suite runs them beside the Spark queries
and compares the rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

from postpulse.functions.languages import LANGUAGE_NAMES
from postpulse.functions.text import ENGLISH_STOP_WORDS, TOKEN_SEPARATOR
from postpulse.schema import AUDIT_STATUS


def _json_text(p: str, path: str) -> str:
    return (f"CASE json_type({p}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({p}, '{path}') "
            f"WHEN 'NULL' THEN NULL ELSE json_extract({p}, '{path}')::VARCHAR END")


def _json_int(p: str, path: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type({p}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({p}, '{path}')::VARCHAR AS {sql_type}) END")


def _json_bool(p: str, path: str) -> str:
    return f"CASE WHEN json_type({p}, '{path}') = 'BOOLEAN' THEN json_extract({p}, '{path}')::VARCHAR = 'true' END"


def _json_array(p: str, path: str) -> str:
    return f"CASE WHEN json_type({p}, '{path}') = 'ARRAY' THEN CAST(json_extract({p}, '{path}') AS JSON[]) END"


# Valid posts of messages as flat columns; entity arrays stay JSON lists.
def _flat_posts(messages: str, carry: str = "") -> str:
    """``carry`` lists message columns kept beside the post fields, each followed by a comma."""
    return f"""
msg AS ({messages}),
env AS (
  SELECT {carry} CASE WHEN json_valid(s) AND json_type(s::JSON) = 'OBJECT'
                   AND json_type(s::JSON, '$.payload') = 'OBJECT'
              THEN json_extract(s::JSON, '$.payload') END AS p
  FROM msg
),
posts AS (
  SELECT {carry} {_json_text('p', '$.Id')} AS Id,
         {_json_int('p', '$.CreatedAt', 'BIGINT')} AS CreatedAt,
         {_json_text('p', '$.Text')} AS Text,
         {_json_int('p', '$.FavoriteCount', 'INTEGER')} AS FavoriteCount,
         {_json_bool('p', '$.Retweet')} AS Retweet,
         {_json_int('p', '$.RetweetCount', 'INTEGER')} AS RetweetCount,
         {_json_text('p', '$.User.Id')} AS UserId,
         {_json_int('p', '$.User.FollowersCount', 'INTEGER')} AS FollowersCount,
         {_json_int('p', '$.User.FriendsCount', 'INTEGER')} AS FriendsCount,
         {_json_int('p', '$.User.StatusesCount', 'INTEGER')} AS StatusesCount,
         {_json_bool('p', '$.User.Verified')} AS verified,
         {_json_array('p', '$.HashtagEntities')} AS HashtagEntities,
         {_json_array('p', '$.UserMentionEntities')} AS UserMentionEntities,
         {_json_text('p', '$.Lang')} AS Lang,
         {_json_text('p', '$.Source')} AS Source,
         {_json_int('p', '$.InReplyToUserId', 'BIGINT')} AS InReplyToUserId,
         {_json_text('p', '$.User.Location')} AS Location
  FROM env WHERE p IS NOT NULL
),
valid AS (
  SELECT *, make_timestamp(((CreatedAt - CreatedAt % 1000) // 1000) * 1000000) AS t
  FROM posts WHERE Text IS NOT NULL AND CreatedAt IS NOT NULL
)"""


# Bus messages are bytes, read as UTF-8; landed lines are text already.
_FLAT_POSTS = _flat_posts("SELECT TRY(decode(value)) AS s FROM post_records")
_LANDED_POSTS = _flat_posts("SELECT line AS s FROM post_files")

_ARCHIVE_POSTS = """
valid AS (
  SELECT Id, CreatedAt, Text, FavoriteCount, Retweet, RetweetCount, "User".Id::VARCHAR AS UserId,
         "User".FollowersCount AS FollowersCount, "User".FriendsCount AS FriendsCount,
         "User".StatusesCount AS StatusesCount, "User".Verified AS verified, Lang, ingested_at,
         make_timestamp(((CreatedAt - CreatedAt % 1000) // 1000) * 1000000) AS t
  FROM {source} WHERE Text IS NOT NULL AND CreatedAt IS NOT NULL
)"""

_LATEST_CAPTURES = """
latest AS (
  SELECT * FROM post_statuses
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC) = 1
),"""


def _word_length(t: str) -> str:
    return (f"CASE WHEN {t} = '' THEN 1 WHEN rtrim({t}, ' ') = '' THEN 0 "
            f"ELSE len(string_split(rtrim({t}, ' '), ' ')) END")


def _utf16_length(t: str) -> str:
    return f"length(regexp_replace({t}, '[\\x{{10000}}-\\x{{10FFFF}}]', 'xx', 'g'))"


def _half_even_mean(x: str, scale: int) -> str:
    """Mean of an integer column rounded half-even, with exact integer arithmetic."""
    m = 10 ** scale
    s, c = f"(sum({x})::HUGEINT * {m})", f"count({x})"
    q, r = f"({s} // {c})", f"({s} % {c})"
    return (f"CASE WHEN {c} = 0 THEN NULL ELSE (({q}) + CASE WHEN 2 * {r} > {c} "
            f"OR (2 * {r} = {c} AND ({q}) % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / {m} END")


def _metrics(fav: int, rt: int, fol: int) -> str:
    return f"""
       {_half_even_mean(_word_length('Text'), 3)} AS AverageWord,
       {_half_even_mean(_utf16_length('Text'), 3)} AS AverageCharacter,
       count(Id)::BIGINT AS CountTweet,
       {_half_even_mean('FriendsCount', 2)} AS AverageFriends,
       {_half_even_mean('StatusesCount', 2)} AS AverageStatus,
       sum((FavoriteCount >= {fav})::INT)::BIGINT AS PositiveTweet,
       sum((RetweetCount >= {rt})::INT)::BIGINT AS ViralTweet,
       sum((FollowersCount >= {fol})::INT)::BIGINT AS InfluencedTweet,
       sum(verified::INT)::BIGINT AS VerifiedTweet,
       sum(Retweet::INT)::BIGINT AS Retweet,
       sum((NOT Retweet)::INT)::BIGINT AS PersonalTweet"""


def _window(seconds: int) -> tuple[str, str]:
    start = f"make_timestamp((epoch_us(t) // {seconds * 1000000}) * {seconds * 1000000})"
    return start, f"{start} + INTERVAL {seconds} SECOND"


def _windowed_metrics(seconds: int, fav: int, rt: int, fol: int, ctes: str) -> str:
    start, end = _window(seconds)
    return f"""WITH {ctes}
SELECT {start} AS start, {end} AS "end", Lang,{_metrics(fav, rt, fol)}
FROM valid GROUP BY 1, 2, Lang"""


def _language_map() -> str:
    keys = ", ".join(f"'{k}'" for k in sorted(LANGUAGE_NAMES))
    vals = ", ".join(f"'{LANGUAGE_NAMES[k]}'" for k in sorted(LANGUAGE_NAMES))
    return f"MAP([{keys}], [{vals}])"


def _part_of_day(hour: str) -> str:
    return (f"CASE WHEN {hour} <= 6 THEN 'midnight' WHEN {hour} <= 12 THEN 'morning' "
            f"WHEN {hour} <= 15 THEN 'afternoon' WHEN {hour} <= 18 THEN 'evening' ELSE 'night' END")


def _tokens(t: str) -> str:
    # Java's full lower-casing maps a dotted capital I to i plus a combining dot.
    lowered = f"lower(replace({t}, 'İ', 'i' || chr(775)))"
    return f"list_filter(regexp_split_to_array({lowered}, '{TOKEN_SEPARATOR}'), lambda x: x <> '')"


def _entity_counts(array_col: str, field: str, name: str, count_name: str, seconds: int, by: str) -> str:
    start, end = _window(seconds)
    return f"""WITH {_FLAT_POSTS},
occ AS (
  SELECT t, {by}, {_json_text('e', '$.' + field)} AS {name}
  FROM (SELECT t, {by}, unnest({array_col}) AS e FROM valid)
)
SELECT {start} AS start, {end} AS "end", {by}, {name}, count({name})::BIGINT AS {count_name}
FROM occ GROUP BY 1, 2, {by}, {name}"""


def _word_counts(seconds: int, drop_stop_words: bool) -> str:
    start, end = _window(seconds)
    stop = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    where = f"WHERE WordToken NOT IN ({stop})" if drop_stop_words else ""
    return f"""WITH {_FLAT_POSTS},
occ AS (SELECT t, Lang, unnest({_tokens('Text')}) AS WordToken FROM valid)
SELECT {start} AS start, {end} AS "end", Lang, WordToken, count(*)::BIGINT AS CountWords
FROM occ {where} GROUP BY 1, 2, Lang, WordToken"""


HOURLY_ENGAGEMENT_SQL = _windowed_metrics(3600, 10, 50, 3000, _FLAT_POSTS)
HOURLY_ENGAGEMENT_STRICT_SQL = _windowed_metrics(3600, 50, 100, 3000, _FLAT_POSTS)
DAILY_ENGAGEMENT_SQL = _windowed_metrics(86400, 10, 50, 3000, _FLAT_POSTS)

ENRICHED_HOURLY_ENGAGEMENT_SQL = f"""WITH m AS ({HOURLY_ENGAGEMENT_STRICT_SQL})
SELECT *, CAST(start AS DATE) AS date, {_language_map()}[Lang] AS language,
       {_part_of_day('hour(start)')} AS PartsOfDay
FROM m"""

ARCHIVE_HOURLY_ENGAGEMENT_SQL = _windowed_metrics(
    3600, 10, 50, 3000, _ARCHIVE_POSTS.format(source="post_statuses"))
LATEST_CAPTURE_HOURLY_ENGAGEMENT_SQL = _windowed_metrics(
    3600, 10, 50, 3000, _LATEST_CAPTURES + _ARCHIVE_POSTS.format(source="latest"))

HOURLY_HASHTAG_COUNTS_SQL = _entity_counts("HashtagEntities", "Text", "Hashtag", "CountHashtag", 3600, "Lang")
DAILY_HASHTAG_COUNTS_SQL = _entity_counts("HashtagEntities", "Text", "Hashtag", "CountHashtag", 86400, "Lang")
HOURLY_MENTION_COUNTS_SQL = _entity_counts(
    "UserMentionEntities", "ScreenName", "Mentions", "CountMentions", 3600, "Lang")
DAILY_MENTION_COUNTS_SQL = _entity_counts(
    "UserMentionEntities", "ScreenName", "Mentions", "CountMentions", 86400, "Lang")
HOURLY_AUTHOR_MENTION_COUNTS_SQL = _entity_counts(
    "UserMentionEntities", "ScreenName", "Mentions", "CountMentions", 3600, "UserId")

HOURLY_WORD_COUNTS_SQL = _word_counts(3600, drop_stop_words=False)
DAILY_WORD_COUNTS_SQL = _word_counts(86400, drop_stop_words=False)
HOURLY_CONTENT_WORD_COUNTS_SQL = _word_counts(3600, drop_stop_words=True)

LANGUAGE_NAMES_SQL = f"""WITH {_FLAT_POSTS}
SELECT Lang, {_language_map()}[Lang] AS language, count(*)::BIGINT AS posts
FROM valid GROUP BY Lang"""

DAILY_LANGUAGE_ACTIVITY_SQL = f"""WITH {_FLAT_POSTS}
SELECT CAST(t AS DATE) AS date, {_language_map()}[Lang] AS language, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE Retweet)::BIGINT AS retweets,
       count(*) FILTER (WHERE NOT Retweet)::BIGINT AS originals
FROM valid GROUP BY 1, 2"""

PART_OF_DAY_ENGAGEMENT_SQL = f"""WITH {_FLAT_POSTS}
SELECT CAST(t AS DATE) AS date, {_part_of_day('hour(t)')} AS PartsOfDay, Lang,{_metrics(10, 50, 3000)}
FROM valid GROUP BY 1, 2, Lang"""

POST_TEXT_LENGTHS_SQL = f"""WITH {_FLAT_POSTS}
SELECT Id, Text, {_word_length('Text')}::INT AS WordLength, {_utf16_length('Text')}::INT AS CharacterLength
FROM valid"""

POST_ENGAGEMENT_FLAGS_SQL = f"""WITH {_FLAT_POSTS}
SELECT Id, (FavoriteCount >= 10)::INT AS PositiveTweet, (FavoriteCount >= 50)::INT AS PositiveStrict,
       (RetweetCount >= 50)::INT AS ViralTweet, (RetweetCount >= 100)::INT AS ViralStrict,
       (FollowersCount >= 3000)::INT AS InfluencedTweet, verified::INT AS VerifiedTweet,
       Retweet::INT AS RT, (NOT Retweet)::INT AS NotRT
FROM valid"""

POST_EVENT_TIMES_SQL = f"""WITH {_FLAT_POSTS}
SELECT Id, CreatedAt, t AS time, ((CreatedAt - CreatedAt % 1000) // 1000)::BIGINT AS epoch_seconds,
       hour(t)::INT AS hour
FROM valid"""

POST_PART_OF_DAY_SQL = f"""WITH {_FLAT_POSTS}
SELECT Id, t AS time, {_part_of_day('hour(t)')} AS PartsOfDay FROM valid"""

POST_TOKENS_SQL = f"""WITH {_FLAT_POSTS}
SELECT Id, {_tokens('Text')} AS tokens FROM valid"""

POST_HASHTAG_ROWS_SQL = f"""WITH {_FLAT_POSTS},
occ AS (SELECT Id, t, Lang, unnest(HashtagEntities) AS e,
               unnest(range(len(HashtagEntities)::INT)) AS position FROM valid)
SELECT Id, t AS time, Lang, position::INT AS position, {_json_text('e', '$.Text')} AS Hashtag FROM occ"""

LATEST_POST_STATE_SQL = """SELECT Id, CreatedAt, Text, Lang, "User".Id AS UserId, FavoriteCount, RetweetCount,
       ingested_at, count(*) OVER (PARTITION BY Id)::BIGINT AS captures
FROM post_statuses
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC) = 1"""

_STOP_WORDS_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def _without_stop_words(tokens: str) -> str:
    return f"list_filter({tokens}, lambda x: NOT list_contains({_STOP_WORDS_LIST}, x))"


def _bigrams(tokens: str) -> str:
    return f"list_transform(range(1, len({tokens})), lambda i: {tokens}[i] || ' ' || {tokens}[i + 1])"


POST_STOP_WORD_REMOVAL_SQL = f"""WITH {_FLAT_POSTS},
tok AS (SELECT Id, {_tokens('Text')} AS tokens FROM valid)
SELECT Id, tokens, {_without_stop_words('tokens')} AS filtered FROM tok"""

_LOCATIONS = f"""
msg AS (SELECT TRY(decode(value)) AS s FROM post_records),
env AS (
  SELECT CASE WHEN json_valid(s) AND json_type(s::JSON) = 'OBJECT'
                   AND json_type(s::JSON, '$.payload') = 'OBJECT'
              THEN json_extract(s::JSON, '$.payload') END AS p
  FROM msg
),
loc AS (SELECT {_json_text('p', '$.User.Location')} AS Location FROM env WHERE p IS NOT NULL),
tok AS (SELECT {_without_stop_words(_tokens('Location'))} AS t FROM loc WHERE Location IS NOT NULL),
grams AS (SELECT {_bigrams('t')} AS ngrams FROM tok)"""

LOCATION_BIGRAMS_SQL = f"""WITH {_LOCATIONS}
SELECT ngrams FROM grams"""

LOCATION_BIGRAM_COUNTS_SQL = f"""WITH {_LOCATIONS},
numbered AS (SELECT row_number() OVER () AS msg, ngrams FROM grams),
occ AS (SELECT msg, unnest(ngrams) AS bigram FROM numbered)
SELECT bigram, count(*)::BIGINT AS occurrences, count(DISTINCT msg)::BIGINT AS messages
FROM occ GROUP BY bigram"""


# Spark's 32-bit Murmur3 with seed 42 over a token's bytes (tokens are ASCII letters): the 4-byte
# little-endian blocks, then each leftover byte mixed as a block of its own; arithmetic modulo 2^32.
_M32 = 2 ** 32


def _rotl(x: str, r: int) -> str:
    return f"((({x}) * {2 ** r}) % {_M32} + ({x}) // {2 ** (32 - r)})"


def _mul32(x: str, c: int) -> str:
    return f"((({x}) * {c}) % {_M32})"


def _feature_bucket(t: str) -> str:
    n = f"length({t})"
    blocks = (f"list_transform(range(0, {n} // 4), lambda i: ord({t}[4*i+1])::HUGEINT + ord({t}[4*i+2]) * 256"
              f" + ord({t}[4*i+3]) * 65536 + ord({t}[4*i+4]) * 16777216)")
    tail = f"list_transform(range(4 * ({n} // 4) + 1, {n} + 1), lambda j: ord({t}[j])::HUGEINT)"
    mixed = (f"list_transform(list_concat({blocks}, {tail}), "
             f"lambda k: {_mul32(_rotl(_mul32('k', 0xcc9e2d51), 15), 0x1b873593)})")
    h = f"list_reduce({mixed}, lambda h, k: ({_mul32(_rotl('xor(h, k)', 13), 5)} + {0xe6546b64}) % {_M32}, 42::HUGEINT)"
    h = f"xor({h}, {n})"
    h = _mul32(f"xor({h}, ({h}) // 65536)", 0x85ebca6b)
    h = _mul32(f"xor({h}, ({h}) // 8192)", 0xc2b2ae35)
    h = f"xor({h}, ({h}) // 65536)"
    return f"(({h}) % 262144)::INTEGER"


_TOKEN_BUCKETS = f"""
tok AS (SELECT unnest({_tokens('Text')}) AS token FROM valid),
counted AS (SELECT token, count(*)::BIGINT AS occurrences FROM tok GROUP BY token),
buckets AS (SELECT token, {_feature_bucket('token')} AS bucket, occurrences FROM counted)"""

TOKEN_BUCKETS_SQL = f"""WITH {_FLAT_POSTS},{_TOKEN_BUCKETS}
SELECT token, bucket, occurrences FROM buckets"""

BUCKET_COLLISIONS_SQL = f"""WITH {_FLAT_POSTS},{_TOKEN_BUCKETS}
SELECT bucket, list(token ORDER BY token) AS tokens, sum(occurrences)::BIGINT AS occurrences
FROM buckets GROUP BY bucket HAVING count(*) >= 2"""


def _term_frequencies(ctes: str, rows: str, words: str, carry: str) -> str:
    return f"""WITH {ctes},
numbered AS (SELECT row_number() OVER () AS rid, {carry}, {words} AS words FROM {rows}),
occ AS (SELECT rid, unnest(words) AS w FROM numbered),
distinct_words AS (SELECT DISTINCT w FROM occ),
word_buckets AS (SELECT w, {_feature_bucket('w')} AS b FROM distinct_words),
hits AS (SELECT rid, b, count(*) AS n FROM occ JOIN word_buckets USING (w) GROUP BY rid, b),
vectors AS (SELECT rid, list(struct_pack("index" := b, tf := n::DOUBLE) ORDER BY b) AS v FROM hits GROUP BY rid)
SELECT {carry}, words,
       coalesce(v, CAST([] AS STRUCT("index" INTEGER, tf DOUBLE)[])) AS rawFeatures
FROM numbered LEFT JOIN vectors USING (rid)"""


POST_TERM_FREQUENCIES_SQL = _term_frequencies(_FLAT_POSTS, "valid", _tokens("Text"), "Id, Text")
POST_CONTENT_TERM_FREQUENCIES_SQL = _term_frequencies(
    _FLAT_POSTS, "valid", _without_stop_words(_tokens("Text")), "Id, Text")
ARCHIVE_TERM_FREQUENCIES_SQL = _term_frequencies(
    _ARCHIVE_POSTS.format(source="post_statuses"), "valid", _tokens("Text"), "Id, ingested_at, Text")


LANDED_HOURLY_ENGAGEMENT_SQL = _windowed_metrics(3600, 10, 50, 3000, _LANDED_POSTS)

# Windows a one-hour watermark has closed: those ending at or before the latest event time minus an hour.
CLOSED_HOURLY_HASHTAG_COUNTS_SQL = f"""WITH counts AS ({HOURLY_HASHTAG_COUNTS_SQL}),
{_FLAT_POSTS[1:]},
horizon AS (SELECT max(t) - INTERVAL 1 HOUR AS h FROM valid WHERE len(HashtagEntities) > 0)
SELECT counts.* FROM counts, horizon WHERE counts."end" <= horizon.h"""

CLOSED_ENRICHED_HOURLY_ENGAGEMENT_SQL = f"""WITH m AS ({ENRICHED_HOURLY_ENGAGEMENT_SQL}),
{_FLAT_POSTS[1:]},
horizon AS (SELECT max(t) - INTERVAL 1 HOUR AS h FROM valid)
SELECT m.* FROM m, horizon WHERE m."end" <= horizon.h"""



def _entity_structs(array_col: str, fields: list[str]) -> str:
    """Entity JSON elements as structs of text fields; a JSON null element stays null."""
    packed = ", ".join(f'"{f}" := {_json_text("e", "$." + f)}' for f in fields)
    return f"list_transform({array_col}, lambda e: CASE WHEN e IS NULL THEN NULL ELSE struct_pack({packed}) END)"


_FLAT_COLUMNS = f"""Id, CreatedAt, Text, Source, FavoriteCount, Retweet, RetweetCount, UserId, FollowersCount,
       FriendsCount, StatusesCount, verified,
       {_entity_structs('HashtagEntities', ['Text', 'Start', 'END'])} AS HashtagEntities,
       {_entity_structs('UserMentionEntities', ['Name', 'Id', 'Text', 'ScreenName'])} AS UserMentionEntities,
       Lang, Location"""

FLAT_POSTS_SQL = f"""WITH {_FLAT_POSTS}
SELECT {_FLAT_COLUMNS} FROM valid"""

_LANDED_WITH_PLACE = _flat_posts("SELECT file_path, line_no, line AS s FROM post_files", "file_path, line_no,")

LANDED_FLAT_POSTS_SQL = f"""WITH {_LANDED_WITH_PLACE}
SELECT file_path, line_no, {_FLAT_COLUMNS} FROM valid"""


def _mismatch(doc: str, path: str, dtype) -> str:
    """SQL true when the JSON value at ``path`` of ``doc`` is present but cannot hold ``dtype``."""
    kind = f"json_type({doc}, '{path}')"
    if isinstance(dtype, T.StringType):
        return "false"
    if isinstance(dtype, T.BooleanType):
        return f"coalesce({kind} NOT IN ('NULL', 'BOOLEAN'), false)"
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        sql_type = "INTEGER" if isinstance(dtype, T.IntegerType) else "BIGINT"
        return (f"coalesce({kind} NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR ({kind} IN ('BIGINT', 'UBIGINT') "
                f"AND TRY_CAST(json_extract({doc}, '{path}')::VARCHAR AS {sql_type}) IS NULL), false)")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return f"coalesce({kind} NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)"
    if isinstance(dtype, T.StructType):
        inner = " OR ".join(_mismatch(doc, f"{path}.{f.name}", f.dataType) for f in dtype.fields)
        return f"coalesce({kind} NOT IN ('NULL', 'OBJECT'), false) OR ({inner})"
    if isinstance(dtype, T.ArrayType):
        element = _mismatch("e", "$", dtype.elementType)
        items = f"CAST(json_extract({doc}, '{path}') AS JSON[])"
        return (f"coalesce({kind} NOT IN ('NULL', 'ARRAY'), false) OR "
                f"({kind} = 'ARRAY' AND len(list_filter({items}, lambda e: {element})) > 0)")
    raise TypeError(f"no check for {dtype}")


def _quarantine_sql() -> str:
    fields = " OR ".join(_mismatch("p", f"$.{f.name}", f.dataType) for f in AUDIT_STATUS.fields)
    return f"""WITH raw AS (SELECT topic, "partition", "offset", value, TRY(decode(value)) AS s FROM post_records),
doc AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s::JSON) = 'OBJECT' THEN s::JSON END AS o FROM raw),
env AS (SELECT *, CASE WHEN json_type(o, '$.payload') = 'OBJECT' THEN json_extract(o, '$.payload') END AS p FROM doc),
judged AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN value IS NULL THEN 'null'
              WHEN s IS NULL THEN 'not_utf8'
              WHEN o IS NULL THEN 'not_json'
              WHEN p IS NULL THEN 'no_payload'
              WHEN {fields} THEN 'type_mismatch' END AS reason
  FROM env
)
SELECT * FROM judged WHERE reason IS NOT NULL"""


QUARANTINE_SQL = _quarantine_sql()


_POST_MEASURES = f"""Id, UserId, Lang, t AS time, {_part_of_day('hour(t)')} AS PartsOfDay,
       {_word_length('Text')}::INT AS WordLength, {_utf16_length('Text')}::INT AS CharacterLength,
       (FavoriteCount >= 10)::INT AS PositiveTweet, (RetweetCount >= 50)::INT AS ViralTweet,
       (FollowersCount >= 3000)::INT AS InfluencedTweet, verified::INT AS VerifiedTweet,
       Retweet::INT AS RT, (NOT Retweet)::INT AS NotRT, Text"""

POST_FEATURES_SQL = _term_frequencies(
    _FLAT_POSTS, f"(SELECT {_POST_MEASURES} FROM valid)", _tokens("Text"),
    "Id, UserId, Lang, time, PartsOfDay, WordLength, CharacterLength, PositiveTweet, ViralTweet, "
    "InfluencedTweet, VerifiedTweet, RT, NotRT")

FEATURE_FUNCTIONS_SQL = f"""WITH {_FLAT_POSTS}
SELECT Id, {_word_length('Text')}::INT AS getTweetLength, {_utf16_length('Text')}::INT AS getCharacterLength,
       (FavoriteCount >= 10)::INT AS countFavorite, (RetweetCount >= 50)::INT AS getRetweet,
       (FollowersCount >= 3000)::INT AS getFollower, verified::INT AS getVerified, Retweet::INT AS getType,
       (NOT Retweet)::INT AS NotRT, {_language_map()}[Lang] AS language,
       ((CreatedAt - CreatedAt % 1000) // 1000)::BIGINT AS convertEpoch,
       {_part_of_day('hour(t)')} AS part_of_day
FROM valid"""

HOURLY_SOURCE_APP_COUNTS_SQL = f"""WITH {_FLAT_POSTS}
SELECT {_window(3600)[0]} AS start, {_window(3600)[1]} AS "end", Lang,
       CASE WHEN regexp_matches(Source, '<a[^>]*>(.*?)</a>') THEN regexp_extract(Source, '<a[^>]*>(.*?)</a>', 1)
            ELSE Source END AS App,
       count(*)::BIGINT AS posts
FROM valid GROUP BY 1, 2, Lang, App"""

HOURLY_REPLY_COUNTS_SQL = f"""WITH {_FLAT_POSTS}
SELECT {_window(3600)[0]} AS start, {_window(3600)[1]} AS "end", InReplyToUserId, count(*)::BIGINT AS replies
FROM valid WHERE InReplyToUserId > 0 GROUP BY 1, 2, InReplyToUserId"""

HOURLY_TRENDING_HASHTAGS_SQL = f"""WITH hourly AS (SELECT * FROM ({HOURLY_HASHTAG_COUNTS_SQL}) WHERE Hashtag IS NOT NULL),
scored AS (SELECT a.start, a."end", a.Lang, a.Hashtag, a.CountHashtag,
                  coalesce(sum(b.CountHashtag), 0)::BIGINT AS previous_day
           FROM hourly a LEFT JOIN hourly b ON a.Hashtag = b.Hashtag AND a.Lang IS NOT DISTINCT FROM b.Lang
                AND b.start < a.start AND b.start >= a.start - INTERVAL 24 HOUR
           GROUP BY ALL)
SELECT start, "end", Lang, (row_number() OVER best)::INT AS rank, Hashtag, CountHashtag, previous_day,
       (24 * CountHashtag - previous_day)::BIGINT AS score
FROM scored WHERE 24 * CountHashtag > previous_day
WINDOW best AS (PARTITION BY start, Lang ORDER BY 24 * CountHashtag - previous_day DESC, Hashtag)
QUALIFY row_number() OVER best <= 10"""

UPSERTED_POST_STATE_SQL = """WITH known AS (
  SELECT Id, CreatedAt, Text, Lang, "User".Id AS UserId, FavoriteCount, RetweetCount, ingested_at, 1 AS n, 0 AS stored
  FROM post_statuses
  UNION ALL
  SELECT Id, CreatedAt, Text, Lang, UserId, FavoriteCount, RetweetCount, ingested_at, captures, 1 FROM post_state)
SELECT * EXCLUDE (n, stored), (sum(n) OVER (PARTITION BY Id))::BIGINT AS captures
FROM known QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, stored DESC) = 1"""
