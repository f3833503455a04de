"""Batch jobs over a folder of tables.

Every job takes a ``SparkSession`` and the folder holding the tables and
returns the result as a DataFrame; nothing is collected.  They wire the
sources of ``postpulse.sources`` to the query plans of ``postpulse.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions import engagement as E
from postpulse.operators import windowed as W
from postpulse.operators import parse as P
from postpulse.plans import analytics as A
from postpulse.plans import anomalies as AN
from postpulse.plans import archive as R
from postpulse.plans import archive_build as B
from postpulse.plans import authors as AU
from postpulse.plans import export as X
from postpulse.plans import features as FE
from postpulse.plans import influence as I
from postpulse.plans import landed as L
from postpulse.plans import quality as QA
from postpulse.plans import sketches as K
from postpulse.plans import sql_queries as Q
from postpulse.session import new_run_dir, saved
from postpulse.sources import tables as T


def windowed_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly engagement metrics per language, default thresholds."""
    return A.engagement_analytics(T.bus_records(spark, folder))


def windowed_analytics_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly engagement metrics per language, strict thresholds."""
    return A.engagement_analytics(T.bus_records(spark, folder), thresholds=E.STRICT)


def daily_engagement_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily engagement metrics per language, default thresholds."""
    return A.engagement_analytics(T.bus_records(spark, folder), window=W.DAY)


def enriched_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Strict hourly metrics with date, language name and part of day."""
    return A.enriched_analytics(T.bus_records(spark, folder))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly occurrences of each hashtag entity per language."""
    return A.hashtag_counts(T.bus_records(spark, folder))


def hashtag_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily occurrences of each hashtag entity per language."""
    return A.hashtag_counts(T.bus_records(spark, folder), window=W.DAY)


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and language, the ten hashtags that rise most above the day before."""
    return A.trending_hashtags(T.bus_records(spark, folder))


def late_export_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected metrics of exported hours that late posts have changed."""
    return A.late_export_corrections(T.bus_records(spark, folder))


def mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly occurrences of each mentioned screen name per language."""
    return A.mention_counts(T.bus_records(spark, folder))


def mention_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily occurrences of each mentioned screen name per language."""
    return A.mention_counts(T.bus_records(spark, folder), window=W.DAY)


def author_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of how often each author mentions each screen name."""
    return A.author_mention_counts(T.bus_records(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly occurrences of each text token per language, stop words included."""
    return A.word_counts(T.bus_records(spark, folder))


def word_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily occurrences of each text token per language, stop words included."""
    return A.word_counts(T.bus_records(spark, folder), window=W.DAY)


def word_counts_no_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly token occurrences per language with English stop words removed."""
    return A.word_counts(T.bus_records(spark, folder), drop_stop_words=True)


def engagement_by_part_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement metrics per UTC date, part of day and language of each post's own time."""
    return A.engagement_by_part_of_day(T.bus_records(spark, folder))


def language_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, retweets and original posts per UTC date and language name."""
    return A.language_daily_activity(T.bus_records(spark, folder))


# Per-post features -------------------------------------------------------

def parse_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen-column flat post table of valid posts."""
    return P.parse_posts(T.bus_records(spark, folder))


def text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, words between single spaces and UTF-16 length of the text."""
    return FE.text_lengths(T.bus_records(spark, folder))


def engagement_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, the 0/1 engagement flags under the default and strict thresholds."""
    return FE.engagement_flags(T.bus_records(spark, folder))


def event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, the event timestamp, epoch seconds and UTC hour."""
    return FE.event_times(T.bus_records(spark, folder))


def part_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, the part of the day of its event time."""
    return FE.parts_of_day(T.bus_records(spark, folder))


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, its lower-case ASCII letter tokens, handles and links removed."""
    return FE.tokenize_posts(T.bus_records(spark, folder))


def stop_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, its tokens and the tokens left after English stop words are removed."""
    return FE.stop_word_removal(T.bus_records(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, the hashed term-frequency vector of its tokens (262,144 buckets)."""
    return FE.term_frequencies(T.bus_records(spark, folder))


def term_frequencies_no_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, the hashed term-frequency vector of its tokens without stop words."""
    return FE.term_frequencies(T.bus_records(spark, folder), drop_stop_words=True)


def location_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Word bigrams of the author location of every message that carries one."""
    return FE.location_bigrams(T.bus_records(spark, folder))


def location_bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each location bigram and the number of messages holding it."""
    return FE.location_bigram_counts(T.bus_records(spark, folder))


def post_hashtag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hashtag entity of each valid post, with its position, time and language."""
    return FE.post_hashtag_rows(T.bus_records(spark, folder))


def post_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row per valid post: time, part of day, lengths, flags, words and vector."""
    return FE.post_features(T.bus_records(spark, folder))


def language_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every language code on valid posts with its name and number of posts."""
    return FE.language_names(T.bus_records(spark, folder))


def token_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct token with its hashed-feature bucket and occurrences."""
    return FE.token_buckets(T.bus_records(spark, folder))


def tf_bucket_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Feature buckets shared by two or more distinct tokens."""
    return FE.tf_bucket_collisions(T.bus_records(spark, folder))


def sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the feature functions in the session and calls them from SQL."""
    return Q.sql_feature_functions(spark, T.bus_records(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Bus records that cannot be read as a post envelope, with the reason."""
    return QA.quarantine(T.bus_records(spark, folder))


# Landed files and the post archive ----------------------------------------

def parse_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The flat post table of landed JSON-lines files, keeping each post's file and line."""
    return L.parse_landed_lines(T.landed_lines(spark, folder))


def analytics_from_parsed_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly engagement metrics per language over every archived capture."""
    return R.analytics_from_archive(T.post_archive(spark, folder))


def latest_post_state(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post: the latest capture's fields and the number of captures."""
    return R.latest_post_state(T.post_archive(spark, folder))


def incremental_post_state(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the archive's captures into the stored post state; the new state is written as a table."""
    return saved(R.upsert_post_state(T.post_state(spark, folder), T.post_archive(spark, folder)), "post-state")


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations reassembled from the archive's reply links."""
    return R.reply_threads(T.post_archive(spark, folder))


def deduplicated_archive_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly engagement metrics per language counting each archived post once."""
    return R.deduplicated_analytics(T.post_archive(spark, folder))


def archive_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Term-frequency vectors of every archived capture with text and time."""
    return R.archive_term_frequencies(T.post_archive(spark, folder))


# Approximate analytics ----------------------------------------------------

def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly posts and estimated distinct authors per language (HLL sketches)."""
    return K.approx_distinct_authors(T.bus_records(spark, folder))


def approx_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly token occurrences and estimated vocabulary per language (HLL sketches)."""
    return K.approx_distinct_tokens(T.bus_records(spark, folder))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly approximate median and 90th percentile of text length per language."""
    return K.approx_length_quantiles(T.bus_records(spark, folder))


def approx_top_hashtags_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the ten most frequent hashtags (frequent-item sketches)."""
    return K.approx_top_hashtags_daily(T.bus_records(spark, folder))


def approx_heavy_authors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the authors sending at least 1% of the posts (frequent-item sketches)."""
    return K.approx_heavy_authors_daily(T.bus_records(spark, folder))


def approx_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly token counts per language from a count-min sketch."""
    return K.approx_word_counts(T.bus_records(spark, folder))


def approx_top_words_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and language, the ten most frequent words with approximate counts."""
    return K.approx_top_words(T.bus_records(spark, folder))


# Exports -------------------------------------------------------------------

def partitioned_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the enriched analytics as a partitioned CSV export under ``root`` and return what was written.

    Without a root, the export goes to a fresh folder under the session's checkpoint root.
    """
    root = root or new_run_dir(spark, "partitioned-export")
    X.write_partitioned_csv(A.enriched_analytics(T.bus_records(spark, folder)), root)
    return X.read_partitioned_csv(spark, root)


def export_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Export the enriched analytics, then read the partitioned CSV folder back."""
    return partitioned_export(spark, folder)


def kafka_record_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly engagement rows encoded as bus records."""
    return X.encode_records(A.engagement_analytics(T.bus_records(spark, folder)))


def source_app_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly posts per language and posting application (the anchor text of Source)."""
    return A.source_app_counts(T.bus_records(spark, folder))


def reply_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly replies per replied-to account (positive InReplyToUserId)."""
    return A.reply_counts(T.bus_records(spark, folder))


def author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of posts of each author, half an hour or more of silence apart."""
    return AU.author_sessions(T.bus_records(spark, folder))


def distinct_authors_any_range(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Approximate distinct authors of the day and the week up to each hour, from hourly summaries stored under ``path``.

    Without a path, the summaries go to a fresh folder under the session's checkpoint root.
    """
    path = path or new_run_dir(spark, "author-summaries")
    AU.add_author_summaries(T.bus_records(spark, folder), path)
    return AU.trailing_distinct_authors(AU.read_author_summaries(spark, path), {"authors_day": 24, "authors_week": 168})


def unusual_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a language has far more or fewer posts than usual at that hour of the day."""
    return AN.unusual_hours(T.bus_records(spark, folder))


def hashtag_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a hashtag is used far more than usual, with their strength."""
    return AN.hashtag_bursts(T.bus_records(spark, folder))


def influential_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every account in the network of who mentions whom."""
    return I.influential_accounts(T.bus_records(spark, folder))


def tf_idf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Term-frequency vectors of valid posts, weighted by how rare each bucket is."""
    return FE.tf_idf_vectors(T.bus_records(spark, folder))


def post_archive_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archive each post of the bus and the landed files once, by date, under ``root``; bad messages go aside.

    Without a root, the archive goes to a fresh folder under the session's checkpoint root.
    """
    root = root or new_run_dir(spark, "post-archive")
    return B.build_archive(spark, T.bus_records(spark, folder), T.landed_lines(spark, folder), root)
