"""Hours and periods that stand out from what is usual."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.time import event_time
from postpulse.operators.parse import as_posts
from postpulse.plans.analytics import hashtag_counts
from postpulse.session import saved


def unusual_hours(messages: DataFrame, least_deviation: float = 5.0) -> DataFrame:
    """Hours in which a language has far more or fewer posts than usual at that hour of the day.

    ``usual`` is the median over all dates with posts in any language, hours
    without posts counting 0; ``spread`` is the median distance from it, at least
    1, and ``deviation`` how many spreads the hour lies off.  Only what is beyond
    ``least_deviation`` either way is returned.  Medians do not move when a few
    hours are extreme, so one burst does not hide another.
    """
    hour = F.floor(F.unix_seconds(event_time(F.col("CreatedAt"))) / 3600)
    counted = saved(as_posts(messages, ["CreatedAt", "Lang"]).groupBy(hour.alias("hour"), "Lang").agg(
        F.count(F.lit(1)).alias("posts")).where("hour IS NOT NULL"), "hourly-posts")
    # A calendar of dates, 365 a year.
    dates = [r.date for r in counted.select(F.floor(F.col("hour") / 24).alias("date")).distinct().collect()]
    every_hour = F.array(*(F.lit(date * 24 + h) for date in dates for h in range(24))).cast("array<bigint>")
    places = counted.select("Lang").distinct().select("Lang", F.explode(every_hour).alias("hour"),
                                                      F.lit(0).cast("bigint").alias("posts"))
    hours = counted.unionByName(places).groupBy("Lang", "hour").agg(F.sum("posts").alias("posts"))
    same_hour = Window.partitionBy("Lang", F.pmod("hour", F.lit(24)))
    usual = hours.withColumn("usual", F.median("posts").over(same_hour))
    spread = usual.withColumn("spread", F.greatest(F.median(F.abs(F.col("posts") - F.col("usual"))).over(same_hour), F.lit(1.0)))
    start = F.timestamp_seconds(F.col("hour") * 3600)
    judged = spread.withColumn("deviation", (F.col("posts") - F.col("usual")) / F.col("spread"))
    return judged.where(F.abs("deviation") > least_deviation).select(
        start.alias("start"), (start + F.expr("INTERVAL 1 HOUR")).alias("end"), "Lang", "posts", "usual", "spread", "deviation")


def burst_periods(used: np.ndarray, total: np.ndarray, at: np.ndarray, share: float, hours: int, factor: float) -> list[tuple]:
    """Bursts of one hashtag as (first hour, last hour, occurrences, strength), hours by number.

    ``used`` of the ``total`` occurrences in the hours ``at`` are the hashtag's;
    in all others it is not used.  An hour costs what its counts are worth under
    the usual ``share`` or ``factor`` times it, and a burst ``ln(hours)`` to
    begin; the cheapest course over all hours is taken, and of equal ones that
    with the fewest bursting hours.
    """
    def gain(used: np.ndarray, total: np.ndarray) -> np.ndarray:
        """What an hour costs less as bursting than as calm."""
        return used * math.log(factor) + (total - used) * (math.log1p(-factor * share) - math.log1p(-share))

    gains = gain(used, total)
    begin = math.log(hours)
    # best: (cost, bursting hours) of the cheapest course that ends calm or bursting.
    calm, burst, came = (0.0, 0), (math.inf, 0), []
    for value in gains.tolist():
        begun, gone_on = (calm[0] + begin - value, calm[1] + 1), (burst[0] - value, burst[1] + 1)
        came.append((burst < calm, gone_on < begun))
        calm, burst = min(calm, burst), min(begun, gone_on)
    bursting, state = np.zeros(len(gains), bool), burst < calm
    for k in range(len(gains) - 1, -1, -1):
        bursting[k] = state
        state = came[k][1] if state else came[k][0]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], bursting, [False]]).astype(np.int8))).reshape(-1, 2)
    return [(int(at[a]), int(at[b - 1]), int(used[a:b].sum()), float(gains[a:b].sum())) for a, b in edges.tolist()]


def hashtag_bursts(messages: DataFrame, factor: float = 3.0) -> DataFrame:
    """Periods in which a hashtag is used far more than usual: ``Hashtag, start, end, occurrences, strength``.

    In each hour with hashtags, a hashtag is calm, with its share of all
    occurrences, or bursting, with ``factor`` times it; entering a burst costs
    the logarithm of the number of hours.  ``strength`` is how much better the
    burst explains its hours.  Each hashtag is solved on its own over its hourly
    counts, so a task holds the hours of one hashtag, not its posts.
    """
    counts = saved(hashtag_counts(messages).where("Hashtag IS NOT NULL").groupBy(
        "Hashtag", F.floor(F.unix_seconds("start") / 3600).alias("hour")).agg(F.sum("CountHashtag").alias("used")),
        "hashtag-hours")
    totals = counts.groupBy("hour").agg(F.sum("used").alias("total"))
    # One number an hour: 9,000 rows a year.
    rows = totals.orderBy("hour").collect()
    hours = np.array([r.hour for r in rows], np.int64)
    total = np.array([r.total for r in rows], np.int64)

    def solved(of_tag: pd.DataFrame) -> pd.DataFrame:
        used = np.zeros(len(hours), np.int64)
        used[np.searchsorted(hours, of_tag["hour"].to_numpy())] = of_tag["used"].to_numpy()
        share = int(used.sum()) / int(total.sum())
        found = burst_periods(used, total, hours, share, len(hours), factor) if factor * share < 1 else []
        return pd.DataFrame([(of_tag["Hashtag"].iloc[0], *row) for row in found],
                            columns=["Hashtag", "first", "last", "occurrences", "strength"])

    found = counts.groupBy("Hashtag").applyInPandas(
        solved, "Hashtag string, first bigint, last bigint, occurrences bigint, strength double")
    return found.select("Hashtag", F.timestamp_seconds(F.col("first") * 3600).alias("start"),
                        F.timestamp_seconds((F.col("last") + 1) * 3600).alias("end"), "occurrences", "strength")
