"""Windowed analytics over raw bus messages.

Each function takes a DataFrame of messages with a ``value`` column (binary
or text, batch or streaming), or the flat post table a ``parse_posts`` run
wrote, and returns the analytics as a DataFrame.  The JSON parser reads only
the fields a query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import engagement as E
from postpulse.functions.languages import language_name
from postpulse.functions.time import event_time, part_of_day, utc_date
from postpulse.operators import entities as N
from postpulse.operators import windowed as W
from postpulse.operators.parse import STATUS_COL, as_posts, is_valid_post, parse_posts, with_status


def engagement_analytics(messages: DataFrame, window: str = W.HOUR, thresholds: E.Thresholds = E.DEFAULT,
                         watermark: str | None = None) -> DataFrame:
    """Engagement metrics per window and language of the valid posts."""
    posts = as_posts(messages, W.METRIC_INPUTS)
    return W.windowed_engagement(posts, window, thresholds, watermark)


def enrich(analytics: DataFrame) -> DataFrame:
    """Add the window's UTC date, the language name and the part of day of its start."""
    return analytics.select(
        "*",
        utc_date(F.col("start")).alias("date"),
        language_name(F.col("Lang")).alias("language"),
        part_of_day(F.col("start")).alias("PartsOfDay"),
    )


def enriched_analytics(messages: DataFrame, window: str = W.HOUR, thresholds: E.Thresholds = E.STRICT,
                       watermark: str | None = None) -> DataFrame:
    """Strict windowed metrics with date, language name and part of day."""
    return enrich(engagement_analytics(messages, window, thresholds, watermark))


def hashtag_counts(messages: DataFrame, window: str = W.HOUR, watermark: str | None = None) -> DataFrame:
    """Hashtag entity occurrences per window, language and hashtag."""
    posts = as_posts(messages, ["CreatedAt", "Lang", "HashtagEntities"])
    return W.windowed_counts(N.hashtag_occurrences(posts), "Hashtag", "CountHashtag", window, watermark)


def mention_counts(messages: DataFrame, window: str = W.HOUR, watermark: str | None = None) -> DataFrame:
    """Mention entity occurrences per window, language and screen name."""
    posts = as_posts(messages, ["CreatedAt", "Lang", "UserMentionEntities"])
    return W.windowed_counts(N.mention_occurrences(posts), "Mentions", "CountMentions", window, watermark)


def author_mention_counts(messages: DataFrame, window: str = W.HOUR,
                          watermark: str | None = None) -> DataFrame:
    """How often each author mentions each screen name, per window."""
    posts = as_posts(messages, ["CreatedAt", "UserId", "UserMentionEntities"])
    occ = N.mention_occurrences(posts, carry=("UserId",))
    return W.windowed_counts(occ, "Mentions", "CountMentions", window, watermark, by="UserId")


def word_counts(messages: DataFrame, window: str = W.HOUR, watermark: str | None = None,
                drop_stop_words: bool = False) -> DataFrame:
    """Token occurrences per window, language and token."""
    posts = as_posts(messages, ["CreatedAt", "Lang", "Text"])
    occ = N.token_occurrences(posts, drop_stop_words=drop_stop_words)
    return W.windowed_counts(occ, "WordToken", "CountWords", window, watermark)


def engagement_by_part_of_day(messages: DataFrame, thresholds: E.Thresholds = E.DEFAULT) -> DataFrame:
    """Engagement metrics per UTC date, part of day and language of each post's own time."""
    posts = W.with_event_time(as_posts(messages, W.METRIC_INPUTS))
    keys = [utc_date(F.col("time")).alias("date"), part_of_day(F.col("time")).alias("PartsOfDay"), "Lang"]
    return W.engagement_by(posts, keys, thresholds)


def language_daily_activity(messages: DataFrame) -> DataFrame:
    """Posts, retweets and original posts per UTC date and language name."""
    posts = as_posts(messages, ["CreatedAt", "Lang", "Retweet"])
    keyed = posts.select(
        utc_date(event_time(F.col("CreatedAt"))).alias("date"),
        language_name(F.col("Lang")).alias("language"),
        E.is_true(F.col("Retweet")).alias("rt"),
        E.is_false(F.col("Retweet")).alias("orig"),
    )
    return keyed.groupBy("date", "language").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("rt"), F.lit(0)).alias("retweets"),
        F.coalesce(F.sum("orig"), F.lit(0)).alias("originals"),
    )


# The posting application's name: the text of the Source anchor.
SOURCE_ANCHOR = r"<a[^>]*>(.*?)</a>"


def source_app(source: Column) -> Column:
    """Name of the posting application: the anchor text of ``Source``, or ``Source`` as is when it is no anchor."""
    name = F.regexp_extract(source, SOURCE_ANCHOR, 1)
    return F.when(source.rlike(SOURCE_ANCHOR), name).otherwise(source)


def source_app_counts(messages: DataFrame, window: str = W.HOUR, watermark: str | None = None) -> DataFrame:
    """Posts per window, language and posting application."""
    posts = as_posts(messages, ["CreatedAt", "Lang", "Source"])
    timed = posts.select(event_time(F.col("CreatedAt")).alias("time"), "Lang",
                         source_app(F.col("Source")).alias("App"))
    if watermark:
        timed = timed.withWatermark("time", watermark)
    agg = timed.groupBy(F.window("time", window).alias("window"), "Lang", "App").agg(
        F.count(F.lit(1)).alias("posts"))
    return agg.select("window.start", "window.end", "Lang", "App", "posts")


def reply_counts(messages: DataFrame, window: str = W.HOUR, watermark: str | None = None) -> DataFrame:
    """Replies per window and replied-to account.

    A valid post is a reply when ``InReplyToUserId`` names an account (a
    positive id; the feed writes -1 for posts that reply to no one).  The ids
    can exceed 32 bits and are parsed as 64-bit numbers.  Reads raw messages,
    since the flat post table does not carry reply fields.
    """
    parsed = with_status(messages, ["CreatedAt", "Text", "InReplyToUserId"])
    st = F.col(STATUS_COL)
    replies = (parsed.where(is_valid_post(st.getField("Text"), st.getField("CreatedAt"))
                            & (st.getField("InReplyToUserId") > 0))
               .select(event_time(st.getField("CreatedAt")).alias("time"),
                       st.getField("InReplyToUserId").alias("InReplyToUserId")))
    if watermark:
        replies = replies.withWatermark("time", watermark)
    agg = replies.groupBy(F.window("time", window).alias("window"), "InReplyToUserId").agg(
        F.count(F.lit(1)).alias("replies"))
    return agg.select("window.start", "window.end", "InReplyToUserId", "replies")


def trending_hashtags(messages: DataFrame, top: int = 10) -> DataFrame:
    """Per hour and language, the ``top`` hashtags that rise most above their own average of the day before.

    ``score`` is 24 times the hour's count less the count of the 24 hours
    before; only positive scores rank, ties by hashtag.
    """
    second = F.unix_seconds("start")
    day_before = Window.partitionBy("Lang", "Hashtag").orderBy(second).rangeBetween(-86400, -1)
    rising = (hashtag_counts(messages).where("Hashtag IS NOT NULL")
              .withColumn("previous_day", F.coalesce(F.sum("CountHashtag").over(day_before), F.lit(0)))
              .withColumn("score", 24 * F.col("CountHashtag") - F.col("previous_day")).where("score > 0"))
    best = Window.partitionBy("start", "Lang").orderBy(F.desc("score"), "Hashtag")
    return rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "start", "end", "Lang", "rank", "Hashtag", "CountHashtag", "previous_day", "score")


def late_export_corrections(messages: DataFrame, arrival: str = "timestamp") -> DataFrame:
    """Corrected metrics of the exported hours that later posts have changed.

    An hour is exported once, an hour after its end.  Posts arriving from then
    on are late; hours and languages without late posts give no row.
    """
    posts = parse_posts(messages, W.METRIC_INPUTS, keep=[arrival])
    timed = posts.select(F.window(event_time(F.col("CreatedAt")), W.HOUR).alias("window"), "Lang", arrival,
                         *W.post_measures(E.STRICT))
    late = F.coalesce(F.col(arrival) >= F.col("window.end") + F.expr("INTERVAL 1 HOUR"), F.lit(False))
    groups = timed.withColumn("late", late).groupBy("window", "Lang").agg(
        *W.metric_aggregates(), F.count_if(~F.col("late")).alias("exported_posts"), F.count_if("late").alias("late_posts"))
    changed = groups.where("late_posts > 0").select("window.start", "window.end", "Lang", *W.METRIC_NAMES,
                                                    "exported_posts", "late_posts")
    added = enrich(changed)
    counts = ["exported_posts", "late_posts"]
    return added.select(*[c for c in added.columns if c not in counts], *counts)
