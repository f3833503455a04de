"""Event-time windowed aggregates over flat posts.

The same functions serve batch and streaming input: windows are tumbling and
epoch-aligned, and an optional watermark bounds the state a stream keeps.
Every aggregate here is algebraic (count, sum, mean), so Spark combines rows
inside each map task before the shuffle and a hot key costs one partial row
per task, not one row per post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import engagement as E
from postpulse.functions import text as X
from postpulse.functions.time import event_time

HOUR = "1 hour"
DAY = "1 day"

# Output columns of the engagement metrics, in order.
METRIC_NAMES = [
    "AverageWord", "AverageCharacter", "CountTweet", "AverageFriends", "AverageStatus",
    "PositiveTweet", "ViralTweet", "InfluencedTweet", "VerifiedTweet", "Retweet", "PersonalTweet",
]

# Flat post columns the engagement metrics read.
METRIC_INPUTS = [
    "Id", "CreatedAt", "Text", "FavoriteCount", "Retweet", "RetweetCount",
    "FollowersCount", "FriendsCount", "StatusesCount", "verified", "Lang",
]


def with_event_time(df: DataFrame, created_at: str = "CreatedAt", name: str = "time") -> DataFrame:
    """Add the event time: creation milliseconds truncated to whole seconds."""
    return df.withColumn(name, event_time(F.col(created_at)))


def post_measures(t: E.Thresholds = E.DEFAULT) -> list[Column]:
    """Per-post inputs of the engagement metrics: lengths and 0/1 flags."""
    flags = E.flag_columns(t)
    return [
        X.word_length(F.col("Text")).alias("WordLength"),
        X.utf16_length(F.col("Text")).alias("CharacterLength"),
        F.col("Id"), F.col("FriendsCount"), F.col("StatusesCount"),
        *[c.alias(n) for n, c in flags.items()],
    ]


def metric_aggregates() -> list[Column]:
    """The eleven engagement metrics over per-post measures.

    Means are rounded half-even; means skip nulls, counts count non-null ids
    and the flag sums are null over a group whose inputs are all null.
    """
    return [
        F.bround(F.avg("WordLength"), 3).alias("AverageWord"),
        F.bround(F.avg("CharacterLength"), 3).alias("AverageCharacter"),
        F.count("Id").alias("CountTweet"),
        F.bround(F.avg("FriendsCount"), 2).alias("AverageFriends"),
        F.bround(F.avg("StatusesCount"), 2).alias("AverageStatus"),
        F.sum("PositiveTweet").alias("PositiveTweet"),
        F.sum("ViralTweet").alias("ViralTweet"),
        F.sum("InfluencedTweet").alias("InfluencedTweet"),
        F.sum("VerifiedTweet").alias("VerifiedTweet"),
        F.sum("RT").alias("Retweet"),
        F.sum("NotRT").alias("PersonalTweet"),
    ]


def engagement_by(posts: DataFrame, keys: Sequence[Column | str],
                  t: E.Thresholds = E.DEFAULT) -> DataFrame:
    """Engagement metrics of flat posts grouped by arbitrary key columns.

    ``keys`` may refer to any column of ``posts`` (such as ``time``).
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    measured = posts.select(*key_cols, *post_measures(t))
    names = measured.columns[: len(key_cols)]
    return measured.groupBy(*names).agg(*metric_aggregates())


def windowed_engagement(posts: DataFrame, window: str = HOUR, t: E.Thresholds = E.DEFAULT,
                        watermark: str | None = None) -> DataFrame:
    """Engagement metrics per tumbling event-time window and language.

    Columns: ``start, end, Lang`` and the eleven metrics.  Null ``Lang`` is a
    group of its own.
    """
    timed = posts.select(event_time(F.col("CreatedAt")).alias("time"), *post_measures(t), F.col("Lang"))
    return windowed_metrics(timed, window, watermark)


def windowed_metrics(timed: DataFrame, window: str = HOUR, watermark: str | None = None) -> DataFrame:
    """The metrics of ``windowed_engagement`` from ``time``, ``Lang`` and the per-post measures."""
    if watermark:
        timed = timed.withWatermark("time", watermark)
    agg = timed.groupBy(F.window("time", window).alias("window"), "Lang").agg(*metric_aggregates())
    return agg.select("window.start", "window.end", "Lang", *METRIC_NAMES)


def windowed_counts(occurrences: DataFrame, term: str, count_name: str, window: str = HOUR,
                    watermark: str | None = None, by: str = "Lang") -> DataFrame:
    """Occurrences per tumbling window, ``by`` column and term.

    ``occurrences`` has one row per occurrence with columns ``time``, ``by``
    and ``term``.  The count skips null terms, so a group of null terms
    counts 0.  The watermark, when given, is set on the occurrences, so rows
    that carry no term never move it.
    """
    if watermark:
        occurrences = occurrences.withWatermark("time", watermark)
    agg = (occurrences.groupBy(F.window("time", window).alias("window"), by, term)
           .agg(F.count(term).alias(count_name)))
    return agg.select("window.start", "window.end", by, term, count_name)
