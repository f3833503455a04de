"""Unusual hours, hashtag bursts and quiet authors against plain Python; every post here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import time
from collections import Counter, defaultdict
from itertools import product
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse import jobs
from postpulse.plans import anomalies
from postpulse.streaming import quiet_authors as Q

START = dt.datetime(2021, 5, 3, tzinfo=dt.timezone.utc)
BUS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def record(k: int, second: float, **status) -> tuple:
    at = START + dt.timedelta(seconds=second)
    payload = {"CreatedAt": int(at.timestamp() * 1000), "Text": "made up", "Id": str(k)} | status
    return (b"k", json.dumps({"payload": payload}).encode(), "posts", 0, k, at)


def test_unusual_hours_equal_medians_over_all_dates(spark):
    rng = random.Random(1)
    posts = [(rng.choice(["en", None]), rng.randrange(6 * 24)) for _ in range(2000)] + [("en", 30)] * 60 + [("fr", 50)] * 9
    messages = spark.createDataFrame([record(k, h * 3600 + 5, Lang=lang) for k, (lang, h) in enumerate(posts)], BUS)
    counts, expected = Counter(posts), {}
    for lang, hour in product(["en", None, "fr"], range(24)):
        same = {day * 24 + hour: counts[lang, day * 24 + hour] for day in range(6)}
        usual = median(same.values())
        spread = max(1, median(abs(n - usual) for n in same.values()))
        expected |= {(lang, h): (n, usual, spread, (n - usual) / spread) for h, n in same.items() if abs(n - usual) > 5 * spread}
    found = {(r.Lang, round((r.start.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600)):
             (r.posts, r.usual, r.spread, r.deviation) for r in anomalies.unusual_hours(messages).collect()}
    assert found == expected and {("en", 30), ("fr", 50)} <= set(found)


def test_bursts_are_the_cheapest_of_all_courses():
    rng = random.Random(2)
    for _ in range(150):
        total = np.array([rng.randint(5, 30) for _ in range(9)])
        used = np.array([rng.choice([0, 1, rng.randint(0, int(n))]) for n in total])
        used[0] += not used.sum()
        p = used.sum() / total.sum()
        if 3 * p >= 1:
            continue

        def cost(course):
            shares = [3 * p if b else p for b in course]
            entries = sum(b and not a for a, b in zip([0, *course], course))
            return entries * math.log(9) - sum(r * math.log(s) + (n - r) * math.log(1 - s)
                                               for r, n, s in zip(used.tolist(), total.tolist(), shares))

        best = min(product([0, 1], repeat=9), key=lambda c: (round(cost(c), 9), sum(c)))
        found = anomalies.burst_periods(used, total, np.arange(9), p, 9, 3.0)
        assert {h for a, b, *_ in found for h in range(a, b + 1)} == {h for h in range(9) if best[h]}
        assert sum(s for *_, s in found) == pytest.approx(
            cost([0] * 9) - cost(best) + math.log(9) * len(found))


def test_a_burst_is_found_among_steady_hashtags(spark):
    tags = [(h, "steady") for h in range(48) for _ in range(20)] + [(h, "rare") for h in (3, 20, 21, 22, 23, 40)] + [
        (h, "rare") for h in (20, 21, 22) for _ in range(15)]
    messages = spark.createDataFrame([record(k, h * 3600, HashtagEntities=[{"Text": t}, {}]) for k, (h, t) in enumerate(tags)], BUS)
    (burst,) = anomalies.hashtag_bursts(messages).collect()
    hours = [(t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600 for t in (burst.start, burst.end)]
    assert (burst.Hashtag, hours, burst.occurrences) == ("rare", [20, 23], 48) and burst.strength > 10


@pytest.mark.parametrize("seed", [1, 2])
def test_quiet_authors_do_not_depend_on_the_order_of_reading(spark, scratch_dir, seed):
    rng = random.Random(seed)
    day = 86_400
    posts = [(u, b * 2 * day + rng.randrange(day // 2)) for u in "abc" for b in range(3) for _ in range(rng.randint(3, 8))]
    posts += [("edge", s) for s in (0, 1, 2, 3, 3, 3 + day)] + [("gone", 9 * day - k) for k in range(5)]
    rows = [record(k, s, User={"Id": u}) for k, (u, s) in enumerate(posts)]
    rng.shuffle(rows)
    for k in range(3):
        spark.createDataFrame(rows[k::3] + rows[:2], BUS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/bus")
        Q.quiet_author_query(spark.readStream.schema(BUS).parquet(f"{scratch_dir}/bus"), "quiet", f"{scratch_dir}/checkpoints",
                             f"{scratch_dir}/alerts", {"availableNow": True}).awaitTermination()
    by_author, expected = defaultdict(list), []
    for user, second in posts:
        by_author[user].append(second)
    for user, seconds in by_author.items():
        for last in set(seconds):
            recent = sum(last - day < s <= last for s in seconds)
            if recent >= 5 and last + day <= 9 * day and not any(last < s <= last + day for s in seconds):
                expected.append((user, last, recent))
    found = [(r.UserId, (r.last_post.replace(tzinfo=dt.timezone.utc) - START).total_seconds(), r.posts)
             for r in Q.current_alerts(spark, f"{scratch_dir}/alerts").collect()]
    assert sorted(found) == sorted(expected) and found


def test_one_author_with_very_many_posts_a_day(spark):
    arrivals = spark.range(80_000).select(F.lit("busy").alias("UserId"), F.timestamp_seconds("id").alias("arrived"))
    began = time.monotonic()
    alert = Q.quiet_authors(arrivals, F.timestamp_seconds(F.lit(10 ** 6))).select(F.unix_seconds("last_post"), "posts").collect()
    # Adding up the day before each post anew takes minutes.
    assert [tuple(r) for r in alert] == [(79_999, 80_000)] and time.monotonic() - began < 45


def test_jobs_run_over_tables_with_odd_rows(spark, odd):
    assert jobs.unusual_hours(spark, odd).columns[:4] == ["start", "end", "Lang", "posts"]
    assert jobs.hashtag_bursts(spark, odd).where("strength <= 0 OR occurrences < 1").count() == 0
