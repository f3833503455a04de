"""Author sessions, distinct authors and the streams that remember messages, against plain Python.

Every post here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.plans import analytics as A
from postpulse.plans import authors

START = dt.datetime(2021, 5, 3, tzinfo=dt.timezone.utc)
BUS = "key binary, value binary, timestamp timestamp"


def record(created: float, arrived: float, key: str | None = "k", **status) -> tuple:
    """A bus record of a post created and arrived so many seconds after the start."""
    at = START + dt.timedelta(seconds=created)
    payload = {"CreatedAt": int(at.timestamp() * 1000), "Text": "made up", "Lang": "en"} | status
    return (key and key.encode(), json.dumps({"payload": payload}).encode(), START + dt.timedelta(seconds=arrived))


def test_sessions_equal_a_walk_over_each_author(spark):
    rng = random.Random(4)
    posts = [(rng.choice(["1", "01", "a"]), rng.randrange(0, 200_000, rng.choice([1, 900]))) for _ in range(500)]
    posts += [("edge", 0), ("edge", 1800), ("edge", 3599), ("edge", 3599)]
    messages = spark.createDataFrame([record(s + 0.9, s, User={"Id": u}) for u, s in posts]
                                     + [record(5, 5), (None, b"{bad", START)], BUS)
    expected, by_author = [], defaultdict(list)
    for user, second in sorted(posts):
        by_author[user].append(second)
    for user, seconds in by_author.items():
        session = [seconds[0]]
        for second in [*seconds[1:], None]:
            if second is None or second - session[-1] >= 1800:
                expected.append((user, session[0], session[-1], len(session)))
                session = []
            session.append(second)
    rows = authors.author_sessions(messages).select("UserId", F.unix_seconds("first_post"), F.unix_seconds("last_post"), "posts")
    start = int(START.timestamp())
    assert sorted((u, a - start, b - start, n) for u, a, b, n in rows.collect()) == sorted(expected)


def test_any_span_of_hours_is_answered_from_stored_summaries(spark, scratch_dir):
    rng = random.Random(9)
    posts = [(str(rng.randrange(80)), rng.choice([0, 1, 2, 5, 6, 7, 13, 40]) * 3600 + 10) for _ in range(300)]
    path = f"{scratch_dir}/summaries"
    for part in (posts[:200], posts[200:], posts[:50]):
        authors.add_author_summaries(spark.createDataFrame([record(s, s, User={"Id": u}) for u, s in part], BUS), path)
    stored = authors.read_author_summaries(spark, path)
    spans = {"one": 1, "three": 3, "seven": 7, "day": 24}
    first = int(START.timestamp()) // 3600
    rows = authors.trailing_distinct_authors(stored, spans).withColumn("hour", F.unix_seconds("start") / 3600 - first).collect()
    assert len(rows) == 8
    for row in rows:
        for name, span in spans.items():
            assert row[name] == len({u for u, s in posts if row.hour - span < s // 3600 <= row.hour})
    count = authors.distinct_authors(stored, "2021-05-03T05:00:00Z", "2021-05-03T08:00:00Z").first().authors
    assert count == len({u for u, s in posts if 5 <= s // 3600 < 8})
