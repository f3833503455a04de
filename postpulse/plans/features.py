"""Per-post text and engagement features.

Each function takes messages with a ``value`` column or, except the location
queries (which also read messages without text or time), the flat post table
a ``parse_posts`` run wrote.  The per-post features are map-only: one output
row per valid post (repeated messages give repeated rows), with no shuffle,
so they stream in append mode as they are.  The summaries at the end (token
buckets, collisions, bigram counts) are grouped counts with partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import engagement as E
from postpulse.functions import text as X
from postpulse.functions.languages import language_name
from postpulse.functions.time import epoch_seconds_of_text, event_time, part_of_day, utc_hour
from postpulse.operators.parse import as_posts, author_locations
from postpulse.session import saved


def text_lengths(messages: DataFrame) -> DataFrame:
    """Words between single spaces and UTF-16 length of each post's text."""
    posts = as_posts(messages, ["Id", "Text"])
    return posts.select("Id", "Text", X.word_length(F.col("Text")).alias("WordLength"),
                        X.utf16_length(F.col("Text")).alias("CharacterLength"))


def engagement_flags(messages: DataFrame) -> DataFrame:
    """The 0/1 engagement flags of each post under both threshold sets."""
    posts = as_posts(messages, ["Id", "FavoriteCount", "RetweetCount", "FollowersCount",
                                   "verified", "Retweet"])
    return posts.select(
        "Id",
        E.positive(F.col("FavoriteCount"), E.DEFAULT).alias("PositiveTweet"),
        E.positive(F.col("FavoriteCount"), E.STRICT).alias("PositiveStrict"),
        E.viral(F.col("RetweetCount"), E.DEFAULT).alias("ViralTweet"),
        E.viral(F.col("RetweetCount"), E.STRICT).alias("ViralStrict"),
        E.influenced(F.col("FollowersCount"), E.DEFAULT).alias("InfluencedTweet"),
        E.is_true(F.col("verified")).alias("VerifiedTweet"),
        E.is_true(F.col("Retweet")).alias("RT"),
        E.is_false(F.col("Retweet")).alias("NotRT"),
    )


def event_times(messages: DataFrame) -> DataFrame:
    """Event timestamp, epoch seconds and UTC hour of each post."""
    posts = as_posts(messages, ["Id", "CreatedAt"])
    time = event_time(F.col("CreatedAt"))
    return posts.select("Id", "CreatedAt", time.alias("time"),
                        epoch_seconds_of_text(F.col("CreatedAt").cast("string")).alias("epoch_seconds"),
                        utc_hour(time).alias("hour"))


def parts_of_day(messages: DataFrame) -> DataFrame:
    """Part of the day of each post's event time."""
    posts = as_posts(messages, ["Id", "CreatedAt"])
    time = event_time(F.col("CreatedAt"))
    return posts.select("Id", time.alias("time"), part_of_day(time).alias("PartsOfDay"))


def tokenize_posts(messages: DataFrame) -> DataFrame:
    """The token list of each post."""
    posts = as_posts(messages, ["Id", "Text"])
    return posts.select("Id", X.tokenize(F.col("Text")).alias("tokens"))


def stop_word_removal(messages: DataFrame) -> DataFrame:
    """Each post's tokens, and the tokens left after English stop words are removed."""
    tokens = tokenize_posts(messages)
    return tokens.select("Id", "tokens", X.remove_stop_words(F.col("tokens")).alias("filtered"))


def term_frequencies(messages: DataFrame, drop_stop_words: bool = False) -> DataFrame:
    """Hashed term-frequency vector of each post: ``Id, Text, words, rawFeatures``."""
    posts = as_posts(messages, ["Id", "Text"])
    words = X.tokenize(F.col("Text"))
    if drop_stop_words:
        words = X.remove_stop_words(words)
    with_words = posts.select("Id", "Text", words.alias("words"))
    return with_words.select("Id", "Text", "words", X.term_frequencies(F.col("words")).alias("rawFeatures"))


def tf_idf_vectors(messages: DataFrame) -> DataFrame:
    """Term-frequency vectors weighted by rarity: ``Id, features``, one row per valid post.

    A bucket weighs its frequency in the post times ln((posts + 1) / (posts
    with the bucket + 1)).  The weights of all buckets are one array, whose
    length is the fixed number of buckets whatever the vocabulary, so no vector
    is shuffled.
    """
    vectors = saved(term_frequencies(messages).select("Id", "rawFeatures"), "term-frequencies")
    holding = vectors.select(F.explode("rawFeatures.index").alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("posts"))
    buckets = vectors.sparkSession.range(X.NUM_FEATURES).join(holding, "id", "left").select(
        F.struct("id", F.coalesce("posts", F.lit(0)).alias("posts")).alias("bucket"))
    rarity = F.log((F.lit(vectors.count()) + 1) / (F.col("bucket.posts") + 1))
    ordered = F.array_sort(F.collect_list(F.struct("bucket.id", rarity.alias("rarity"))))
    weights = buckets.agg(ordered.getField("rarity").alias("weights")).scalar()
    weighted = F.transform("rawFeatures", lambda e: F.struct(
        e["index"].alias("index"), (e["tf"] * F.get("weights", e["index"])).alias("weight")))
    return vectors.withColumn("weights", weights).select("Id", weighted.alias("features"))


def location_bigrams(messages: DataFrame) -> DataFrame:
    """Word bigrams of the author location of every message that carries one.

    Stop words are removed before pairing.  Messages without text or time
    count too; an empty or blank location gives an empty array.
    """
    locations = author_locations(messages)
    tokens = X.remove_stop_words(X.tokenize(F.col("Location")))
    return locations.select(X.ngrams(tokens, 2).alias("ngrams"))


def post_hashtag_rows(messages: DataFrame) -> DataFrame:
    """One row per hashtag entity of each valid post, with its 0-based position."""
    posts = as_posts(messages, ["Id", "CreatedAt", "Lang", "HashtagEntities"])
    return posts.select("Id", event_time(F.col("CreatedAt")).alias("time"), "Lang",
                        F.posexplode(F.col("HashtagEntities").getField("Text")).alias("position", "Hashtag"))


def post_features(messages: DataFrame) -> DataFrame:
    """One feature row per valid post: time, part of day, lengths, flags, words and vector."""
    posts = as_posts(messages, ["Id", "UserId", "Lang", "CreatedAt", "Text", "FavoriteCount",
                                   "RetweetCount", "FollowersCount", "verified", "Retweet"])
    time = event_time(F.col("CreatedAt"))
    flags = E.flag_columns(E.DEFAULT)
    base = posts.select(
        "Id", "UserId", "Lang", time.alias("time"), part_of_day(time).alias("PartsOfDay"),
        X.word_length(F.col("Text")).alias("WordLength"),
        X.utf16_length(F.col("Text")).alias("CharacterLength"),
        *[c.alias(n) for n, c in flags.items()],
        X.tokenize(F.col("Text")).alias("words"),
    )
    return base.withColumn("rawFeatures", X.term_frequencies(F.col("words")))


def language_names(messages: DataFrame) -> DataFrame:
    """Every language code on valid posts with its name and number of posts."""
    posts = as_posts(messages, ["Lang", "CreatedAt", "Text"])
    counted = posts.groupBy("Lang").agg(F.count(F.lit(1)).alias("posts"))
    return counted.select("Lang", language_name(F.col("Lang")).alias("language"), "posts")


def token_buckets(messages: DataFrame) -> DataFrame:
    """Every distinct token of valid posts with its feature bucket and occurrences."""
    posts = as_posts(messages, ["Text"])
    tokens = posts.select(F.explode(X.tokenize(F.col("Text"))).alias("token"))
    counted = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("token", X.feature_bucket(F.col("token")).alias("bucket"), "occurrences")


def tf_bucket_collisions(messages: DataFrame) -> DataFrame:
    """Feature buckets shared by two or more distinct tokens.

    A group holds the distinct tokens of one bucket: the vocabulary, spread
    evenly over all buckets by the hash.
    """
    buckets = token_buckets(messages)
    grouped = buckets.groupBy("bucket").agg(
        F.array_sort(F.collect_list("token")).alias("tokens"),
        F.sum("occurrences").alias("occurrences"),
    )
    return grouped.where(F.size("tokens") >= 2)


def location_bigram_counts(messages: DataFrame) -> DataFrame:
    """Occurrences of each location bigram, and the number of messages holding it.

    Each message contributes one (bigram, 1, 0) per occurrence and one
    (bigram, 0, 1) per distinct bigram, so both counts come from one grouped
    pass with partial aggregation and a single shuffle, linear in the array.
    """
    bigrams = location_bigrams(messages)
    every = F.transform("ngrams", lambda b: F.struct(b.alias("bigram"), F.lit(1).alias("o"), F.lit(0).alias("m")))
    once = F.transform(F.array_distinct("ngrams"),
                       lambda b: F.struct(b.alias("bigram"), F.lit(0).alias("o"), F.lit(1).alias("m")))
    hits = bigrams.select(F.inline(F.concat(every, once)))
    return hits.groupBy("bigram").agg(F.sum("o").cast("bigint").alias("occurrences"),
                                      F.sum("m").cast("bigint").alias("messages"))
