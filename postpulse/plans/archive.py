"""Queries over the archive of already parsed post captures.

The archive holds one row per capture; a post captured again later carries
grown counters.  ``latest_captures`` keeps the latest capture per post with
a ``max_by`` aggregate, which Spark combines inside each map task, so a post
captured many times still moves one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import engagement as E
from postpulse.functions import text as X
from postpulse.functions.time import event_time
from postpulse.operators import windowed as W
from postpulse.operators.components import lowest_reachable
from postpulse.operators.parse import is_valid_post
from postpulse.session import saved

# Archive fields under the flat post names used by the analytics.
ARCHIVE_FLAT = {
    "Id": "Id", "CreatedAt": "CreatedAt", "Text": "Text", "Source": "Source",
    "FavoriteCount": "FavoriteCount", "Retweet": "Retweet", "RetweetCount": "RetweetCount",
    "UserId": "User.Id", "FollowersCount": "User.FollowersCount", "FriendsCount": "User.FriendsCount",
    "StatusesCount": "User.StatusesCount", "verified": "User.Verified",
    "HashtagEntities": "HashtagEntities", "UserMentionEntities": "UserMentionEntities",
    "Lang": "Lang", "Location": "User.Location",
}


def flat_archive(captures: DataFrame, names: Sequence[str] | None = None,
                 extra: Sequence[str] = ()) -> DataFrame:
    """Archive captures as flat post columns (all sixteen by default)."""
    names = list(ARCHIVE_FLAT if names is None else names)
    return captures.select(*[F.col(c) for c in extra], *[F.col(ARCHIVE_FLAT[n]).alias(n) for n in names])


def valid_captures(flat: DataFrame) -> DataFrame:
    return flat.where(is_valid_post(F.col("Text"), F.col("CreatedAt")))


def analytics_from_archive(captures: DataFrame, window: str = W.HOUR,
                           thresholds: E.Thresholds = E.DEFAULT) -> DataFrame:
    """Windowed engagement metrics counting every capture."""
    posts = valid_captures(flat_archive(captures, W.METRIC_INPUTS))
    return W.windowed_engagement(posts, window, thresholds)


def latest_captures(flat: DataFrame, key: str = "Id", order: str = "ingested_at",
                    count_name: str | None = "captures") -> DataFrame:
    """One row per ``key``: the columns of the capture with the greatest ``order``.

    With ``count_name`` the number of captures of the key is added.  Captures
    never tie on ``order``.
    """
    others = [c for c in flat.columns if c != key]
    aggs: list[Column] = [F.max_by(F.struct(*others), F.col(order)).alias("latest")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = flat.groupBy(key).agg(*aggs)
    cols = [key, *[F.col("latest").getField(c).alias(c) for c in others]]
    if count_name:
        cols.append(count_name)
    return out.select(*cols)


STATE_COLUMNS = ["Id", "CreatedAt", "Text", "Lang", "UserId", "FavoriteCount", "RetweetCount", "ingested_at"]


def latest_post_state(captures: DataFrame) -> DataFrame:
    """Current state of each post: the latest capture's fields and the capture count."""
    flat = flat_archive(captures, ["Id", "CreatedAt", "Text", "Lang", "UserId", "FavoriteCount",
                                   "RetweetCount"], extra=["ingested_at"])
    return latest_captures(flat.select(*STATE_COLUMNS))


def upsert_post_state(state: DataFrame, captures: DataFrame) -> DataFrame:
    """Merge a batch of new captures into a previous ``latest_post_state`` result.

    The latest capture wins, the stored one on equal times, and capture counts
    add up, so upserting batches one at a time gives the same rows as
    ``latest_post_state`` over all of them.
    """
    batch = latest_post_state(captures)
    both = state.select(*STATE_COLUMNS, "captures", F.lit(True).alias("stored")).unionByName(
        batch.select(*STATE_COLUMNS, "captures", F.lit(False).alias("stored")))
    others = [c for c in STATE_COLUMNS if c != "Id"]
    merged = both.groupBy("Id").agg(F.max_by(F.struct(*others), F.struct("ingested_at", "stored")).alias("latest"),
                                    F.sum("captures").alias("captures"))
    return merged.select("Id", *[F.col("latest").getField(c).alias(c) for c in others], "captures")


def reply_threads(captures: DataFrame) -> DataFrame:
    """Conversations of two or more posts: size, authors and time span of each.

    A reply shares a thread with the post it answers, captured or not, and
    with all other replies to it, over any distance.  A thread is named by its
    smallest post id.
    """
    flat = captures.select("Id", "ingested_at", "CreatedAt", F.col("User.Id").alias("author"),
                           F.when(F.col("InReplyToStatusId") > 0, F.col("InReplyToStatusId").cast("string")).alias("target"))
    posts = saved(latest_captures(flat, count_name=None), "thread-posts")
    reached = lowest_reachable(posts.select("Id", "target"))
    threads = posts.join(reached, posts.Id == reached.node).groupBy("lowest").agg(
        F.min("Id").alias("thread_id"), F.count(F.lit(1)).alias("posts"), F.count("target").alias("replies"),
        F.count_distinct("author").alias("authors"), F.min(event_time(F.col("CreatedAt"))).alias("first_post"),
        F.max(event_time(F.col("CreatedAt"))).alias("last_post"))
    return threads.where("posts > 1").drop("lowest")


def deduplicated_analytics(captures: DataFrame, window: str = W.HOUR,
                           thresholds: E.Thresholds = E.DEFAULT) -> DataFrame:
    """Windowed engagement metrics counting each post once, by its latest capture."""
    flat = flat_archive(captures, W.METRIC_INPUTS, extra=["ingested_at"])
    # Measured first, so that no text is sorted or shuffled with the captures.
    measured = flat.select("ingested_at", "Lang", event_time(F.col("CreatedAt")).alias("time"),
                           is_valid_post(F.col("Text"), F.col("CreatedAt")).alias("valid"), *W.post_measures(thresholds))
    return W.windowed_metrics(latest_captures(measured, count_name=None).where("valid"), window)


def archive_term_frequencies(captures: DataFrame) -> DataFrame:
    """Term-frequency vectors of every capture with text and time."""
    rows = valid_captures(flat_archive(captures, ["Id", "Text", "CreatedAt"], extra=["ingested_at"]))
    words = rows.select("Id", "ingested_at", "Text", X.tokenize(F.col("Text")).alias("words"))
    return words.withColumn("rawFeatures", X.term_frequencies(F.col("words")))
