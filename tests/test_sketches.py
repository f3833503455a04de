"""Approximate queries stay within their stated error bounds of exact results."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse import jobs
from postpulse.plans import sketches as K


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _groups(df, keys, cols):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in cols) for r in df.collect()}


def test_distinct_authors(spark, folder):
    posts = jobs.parse_posts(spark, folder).withColumn("time", F.timestamp_seconds(
        ((F.col("CreatedAt") - F.col("CreatedAt") % 1000) / 1000).cast("bigint")))
    exact = (posts.groupBy(F.window("time", "1 hour").start.alias("start"), "Lang")
             .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("UserId").alias("authors")))
    want = _groups(exact, ["start", "Lang"], ["posts", "authors"])
    got = _groups(jobs.approx_distinct_authors(spark, folder), ["start", "Lang"], ["posts", "authors"])
    assert set(got) == set(want)
    errors = []
    for k, (posts_n, authors) in want.items():
        g_posts, g_auth = got[k]
        assert g_posts == posts_n and g_auth <= g_posts
        if authors <= 100:
            assert abs(g_auth - authors) <= 0.02 * authors
        errors.append(abs(g_auth - authors) / max(authors, 1))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_tokens(spark, folder):
    exact = jobs.word_counts(spark, folder).groupBy("start", "Lang").agg(
        F.sum("CountWords").alias("tokens"), F.count(F.lit(1)).alias("vocabulary"))
    want = _groups(exact, ["start", "Lang"], ["tokens", "vocabulary"])
    got = _groups(jobs.approx_distinct_tokens(spark, folder), ["start", "Lang"], ["tokens", "vocabulary"])
    assert set(got) == set(want)
    for k, (tokens, vocab) in want.items():
        assert got[k][0] == tokens
        if vocab <= 100:
            assert got[k][1] == vocab
        else:
            assert abs(got[k][1] - vocab) <= 0.10 * vocab


def test_length_quantiles(spark, folder):
    lengths = defaultdict(list)
    posts = jobs.post_features(spark, folder).select(
        F.window("time", "1 hour").start.alias("start"), "Lang", "CharacterLength")
    for r in posts.collect():
        lengths[(r.start, r.Lang)].append(r.CharacterLength)
    got = _groups(jobs.approx_length_quantiles(spark, folder), ["start", "Lang"],
                  ["posts", "p50_chars", "p90_chars"])
    assert set(got) == set(lengths)
    for k, values in lengths.items():
        values.sort()
        n = len(values)
        posts_n, p50, p90 = got[k]
        assert posts_n == n and p50 <= p90
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_top_hashtags(spark, folder):
    rows = jobs.post_hashtag_rows(spark, folder).where(F.col("Hashtag").isNotNull())
    counts = defaultdict(Counter)
    for r in rows.select(F.to_date("time").alias("day"), "Hashtag").collect():
        counts[r.day][r.Hashtag] += 1
    got = defaultdict(list)
    for r in jobs.approx_top_hashtags_daily(spark, folder).collect():
        got[r.day].append((r.rank, r.Hashtag, r.approx_count))
    assert set(got) == set(counts)
    for day, c in counts.items():
        n = sum(c.values())
        ordered = sorted(c.values(), reverse=True)
        c10 = ordered[min(9, len(ordered) - 1)]
        listed = sorted(got[day])
        assert [r for r, _, _ in listed] == list(range(1, min(10, len(c)) + 1))
        for _, tag, approx in listed:
            assert abs(approx - c[tag]) <= 0.001 * n
            assert c[tag] >= c10 - 0.002 * n
        names = {t for _, t, _ in listed}
        assert all(t in names for t, v in c.items() if v > c10 + 0.002 * n)


def test_heavy_authors(spark, folder):
    posts = jobs.parse_posts(spark, folder).where(F.col("UserId").isNotNull())
    counts = defaultdict(Counter)
    for r in posts.select(F.to_date(F.timestamp_millis("CreatedAt")).alias("day"), "UserId").collect():
        counts[r.day][r.UserId] += 1
    got = defaultdict(dict)
    for r in jobs.approx_heavy_authors_daily(spark, folder).collect():
        got[r.day][r.UserId] = r.approx_posts
    for day, c in counts.items():
        n = sum(c.values())
        for user, v in c.items():
            if v >= 0.01 * n:
                assert user in got[day]
        for user, approx in got[day].items():
            assert c[user] >= 0.009 * n
            assert abs(approx - c[user]) <= 0.001 * n


def test_word_counts_upper_bound(spark, folder):
    exact = jobs.word_counts(spark, folder)
    totals = {(r.start, r.Lang): r.n for r in exact.groupBy("start", "Lang").agg(
        F.sum("CountWords").alias("n")).collect()}
    want = _groups(exact, ["start", "Lang", "WordToken"], ["CountWords"])
    got = _groups(jobs.approx_word_counts(spark, folder), ["start", "Lang", "WordToken"], ["approx_count"])
    assert set(got) == set(want)
    over = 0
    for k, (v,) in want.items():
        n = totals[k[:2]]
        g = got[k][0]
        assert v <= g <= v + 0.01 * n
        over += g > v + 0.001 * n
    assert over <= 0.01 * len(want)


def test_hot_keys_hold_a_third_of_rows(spark):
    # Made-up posts: one author and one hashtag carry a third of all rows, the rest a long tail.
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        payload = {"Id": str(i), "CreatedAt": 1772409600000 + i * 1000, "Text": "made up", "Lang": "en",
                   "User": {"Id": 1 if hot else 1000 + i % 700},
                   "HashtagEntities": [{"Text": "hot" if hot else f"tag{i % 500}"}]}
        rows.append((json.dumps({"payload": payload}).encode(),))
    messages = spark.createDataFrame(rows, "value binary").repartition(8)
    top = [(r.rank, r.Hashtag, r.approx_count) for r in K.approx_top_hashtags_daily(messages).collect()]
    assert sorted(top)[0] == (1, "hot", 1000)
    assert len(top) == 10 and all(c <= 1000 for _, _, c in top)
    heavy = {r.UserId: r.approx_posts for r in K.approx_heavy_authors_daily(messages).collect()}
    assert heavy["1"] == 1000
    assert all(v >= 0.009 * 3000 for v in heavy.values())
