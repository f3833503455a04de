"""Per-post engagement flags.

Each flag is 1 when its condition holds, 0 when it fails and null when its
input is null, so that a sum over a group skips posts without the field and is
null over a group where every input is null.  The flags measure reach only;
they do not judge sentiment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Thresholds:
    """Minimum favourites, retweets and followers for the three count flags."""

    favorites: int = 10
    retweets: int = 50
    followers: int = 3000


# The live job's thresholds and the stricter ones of the export job.
DEFAULT = Thresholds(favorites=10, retweets=50, followers=3000)
STRICT = Thresholds(favorites=50, retweets=100, followers=3000)


def at_least(count: Column, minimum: int) -> Column:
    """1 when ``count >= minimum``, 0 when below, null when null."""
    return (count >= F.lit(minimum)).cast("int")


def is_true(flag: Column) -> Column:
    """1 for true, 0 for false, null for null."""
    return flag.cast("int")


def is_false(flag: Column) -> Column:
    """1 for false, 0 for true, null for null."""
    return (~flag).cast("int")


def positive(favorite_count: Column, t: Thresholds = DEFAULT) -> Column:
    return at_least(favorite_count, t.favorites)


def viral(retweet_count: Column, t: Thresholds = DEFAULT) -> Column:
    return at_least(retweet_count, t.retweets)


def influenced(followers_count: Column, t: Thresholds = DEFAULT) -> Column:
    return at_least(followers_count, t.followers)


def flag_columns(t: Thresholds = DEFAULT) -> dict[str, Column]:
    """The six flags of a flat post, by output name."""
    return {
        "PositiveTweet": positive(F.col("FavoriteCount"), t),
        "ViralTweet": viral(F.col("RetweetCount"), t),
        "InfluencedTweet": influenced(F.col("FollowersCount"), t),
        "VerifiedTweet": is_true(F.col("verified")),
        "RT": is_true(F.col("Retweet")),
        "NotRT": is_false(F.col("Retweet")),
    }
