"""Unnest posts into one row per term occurrence.

Hashtags and mentions come from the entity arrays, never from the text;
words come from the tokenizer.  Each returns ``time`` (the event time) beside
the grouping columns, ready for a windowed count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as X
from postpulse.functions.time import event_time


def _timed(posts: DataFrame, carry: Sequence[str]) -> list:
    return [event_time(F.col("CreatedAt")).alias("time"), *[F.col(c) for c in carry]]


def hashtag_occurrences(posts: DataFrame, carry: Sequence[str] = ("Lang",)) -> DataFrame:
    """One row per hashtag entity, ``Hashtag`` its text as given (null if missing).

    Case and repeats are kept; null or empty arrays give no rows.
    """
    return posts.select(*_timed(posts, carry),
                        F.explode(F.col("HashtagEntities").getField("Text")).alias("Hashtag"))


def mention_occurrences(posts: DataFrame, carry: Sequence[str] = ("Lang",)) -> DataFrame:
    """One row per mention entity, ``Mentions`` its screen name as given."""
    return posts.select(*_timed(posts, carry),
                        F.explode(F.col("UserMentionEntities").getField("ScreenName")).alias("Mentions"))


def token_occurrences(posts: DataFrame, carry: Sequence[str] = ("Lang",),
                      drop_stop_words: bool = False) -> DataFrame:
    """One row per token of the post text, ``WordToken``; stop words kept by default."""
    tokens = X.tokenize(F.col("Text"))
    if drop_stop_words:
        tokens = X.remove_stop_words(tokens)
    return posts.select(*_timed(posts, carry), F.explode(tokens).alias("WordToken"))
