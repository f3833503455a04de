"""Approximate analytics with bounded memory per group.

Distinct counts use HLL sketches, quantiles use Spark's approximate
percentile, heavy hitters use frequent-item sketches, and token counts use a
count-min sketch.  Each keeps a fixed-size state per group, so they suit
streams and groups of any size.  Like the other plans they take raw messages
or the flat post table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as X
from postpulse.functions.time import event_time, utc_date
from postpulse.operators import entities as N
from postpulse.operators import sketches as K
from postpulse.operators import windowed as W
from postpulse.operators.parse import as_posts


def _window_cols() -> list:
    return [F.col("window.start").alias("start"), F.col("window.end").alias("end")]


def approx_distinct_authors(messages: DataFrame, window: str = W.HOUR) -> DataFrame:
    """Posts and estimated distinct authors per window and language."""
    posts = as_posts(messages, ["CreatedAt", "Lang", "UserId"])
    timed = posts.select(event_time(F.col("CreatedAt")).alias("time"), "Lang", "UserId")
    agg = timed.groupBy(F.window("time", window).alias("window"), "Lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("UserId").alias("with_author"),
        K.approx_distinct("UserId").alias("estimate"))
    # An estimate can never exceed the number of posts that name an author.
    return agg.select(*_window_cols(), "Lang", "posts",
                      F.least("estimate", "with_author").alias("authors"))


def approx_distinct_tokens(messages: DataFrame, window: str = W.HOUR) -> DataFrame:
    """Token occurrences and estimated vocabulary size per window and language."""
    posts = as_posts(messages, ["CreatedAt", "Lang", "Text"])
    occ = N.token_occurrences(posts)
    agg = occ.groupBy(F.window("time", window).alias("window"), "Lang").agg(
        F.count(F.lit(1)).alias("tokens"),
        K.approx_distinct("WordToken").alias("estimate"))
    return agg.select(*_window_cols(), "Lang", "tokens", F.least("estimate", "tokens").alias("vocabulary"))


def approx_length_quantiles(messages: DataFrame, window: str = W.HOUR) -> DataFrame:
    """Posts and approximate median and 90th percentile of UTF-16 text length."""
    posts = as_posts(messages, ["CreatedAt", "Lang", "Text"])
    timed = posts.select(event_time(F.col("CreatedAt")).alias("time"), "Lang",
                         X.utf16_length(F.col("Text")).alias("chars"))
    agg = timed.groupBy(F.window("time", window).alias("window"), "Lang").agg(
        F.count(F.lit(1)).alias("posts"),
        K.approx_quantiles("chars", [0.5, 0.9]).alias("q"))
    return agg.select(*_window_cols(), "Lang", "posts",
                      F.col("q")[0].cast("int").alias("p50_chars"),
                      F.col("q")[1].cast("int").alias("p90_chars"))


def approx_top_hashtags_daily(messages: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` most frequent hashtags with estimated counts and ranks."""
    posts = as_posts(messages, ["CreatedAt", "HashtagEntities"])
    occ = N.hashtag_occurrences(posts, carry=()).where(F.col("Hashtag").isNotNull())
    daily = occ.select(utc_date(F.col("time")).alias("day"), "Hashtag")
    top = K.top_items(daily, "day", "Hashtag", k)
    return top.select("day", F.col("rank").cast("int"), "Hashtag", F.col("count").cast("bigint").alias("approx_count"))


def approx_heavy_authors_daily(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC day, the authors sending at least ``share`` of the day's posts.

    Frequent-item sketches per day track the candidates (no more than
    ``1 / share`` authors can reach the share); the cut is set halfway into the
    sketches' error margin below ``share``, so every author at or above it is
    reported and none far below it.
    """
    posts = as_posts(messages, ["CreatedAt", "UserId"]).where(F.col("UserId").isNotNull())
    keyed = posts.select(utc_date(event_time(F.col("CreatedAt"))).alias("day"), "UserId")
    top = K.top_items(keyed, "day", "UserId", int(1 / share) + 1)
    cut = share - 0.0005
    return (top.where(F.col("count") >= F.lit(cut) * F.col("total"))
            .select("day", "UserId", F.col("count").cast("bigint").alias("approx_posts")))


def approx_word_counts(messages: DataFrame, window: str = W.HOUR) -> DataFrame:
    """Token counts per window and language from a count-min sketch.

    Never below the exact count; above it by at most a small share of the
    group's token total.  Groups are keyed by the window start (a single
    timestamp) rather than the window struct, which keeps the join keys small.
    """
    posts = as_posts(messages, ["CreatedAt", "Lang", "Text"])
    occ = N.token_occurrences(posts).select(F.window("time", window).start.alias("start"), "Lang", "WordToken")
    est = K.count_min_counts(occ, ["start", "Lang"], "WordToken", "approx_count")
    end = F.col("start") + F.expr(f"INTERVAL {window}")
    return est.select("start", end.alias("end"), "Lang", "WordToken", "approx_count")


def approx_top_words(messages: DataFrame, k: int = 10, window: str = W.HOUR) -> DataFrame:
    """Per window and language, the ``k`` most frequent tokens with estimated counts and ranks."""
    posts = as_posts(messages, ["CreatedAt", "Lang", "Text"])
    words = N.token_occurrences(posts).select(F.window("time", window).start.alias("start"), "Lang", "WordToken")
    top = K.top_items(words, ["start", "Lang"], "WordToken", k, buckets=8)
    return top.select("start", (F.col("start") + F.expr(f"INTERVAL {window}")).alias("end"), "Lang",
                      F.col("rank").cast("int"), "WordToken", F.col("count").cast("bigint").alias("approx_count"))
