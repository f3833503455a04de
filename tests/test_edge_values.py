"""Values at the edge of what posts can hold: times, texts in exports, author ids, and stream shutdown."""

from __future__ import annotations

import datetime as dt
import contextlib
import io
import json

import pytest
from pyspark.sql import functions as F
from postpulse.functions.text import ngrams, term_frequencies, tokenize
from postpulse.functions.time import event_time
from postpulse.plans import archive, sketches
from postpulse.plans.analytics import engagement_analytics
from postpulse.streaming.app import run_until_any_stops

NANOSECONDS = 1772409600123456789


def messages(spark, posts):
    """Made-up posts as bus messages."""
    return spark.createDataFrame([(json.dumps({"payload": p}),) for p in posts], "value string")


def test_event_times_round_down_and_never_fail(spark):
    rows = spark.createDataFrame([(-500,), (1999,), (NANOSECONDS,), (-2 ** 63,), (None,)], "ms long")
    got = [r[0] for r in rows.select(F.unix_micros(event_time(F.col("ms")))).collect()]
    assert got == [-1_000_000, 1_000_000, None, None, None]


def test_a_post_stamped_in_nanoseconds_leaves_the_others_counted(spark):
    posts = [{"Id": str(k), "Text": "hi", "CreatedAt": at, "Lang": "en"} for k, at in enumerate([NANOSECONDS, 1772409600000])]
    assert [r.CountTweet for r in engagement_analytics(messages(spark, posts)).collect()] == [1]


def test_an_empty_author_id_is_an_author(spark):
    for user, authors in (("", 1), (None, 0)):
        post = {"Id": "1", "Text": "t", "CreatedAt": 1772409600000, "Lang": "en", "User": {"Id": user}}
        assert [r.authors for r in sketches.approx_distinct_authors(messages(spark, [post])).collect()] == [authors]


def test_tokens_and_buckets_are_computed_once(spark):
    def plan(column):
        with contextlib.redirect_stdout(io.StringIO()) as out:
            spark.range(1).select(F.col("id").cast("string").alias("t")).select(column.alias("v")).explain("extended")
        return out.getvalue().partition("Optimized Logical Plan")[2].partition("Physical Plan")[0]

    assert plan(term_frequencies(tokenize(F.col("t")))).count("split(") == 1
    assert plan(term_frequencies(tokenize(F.col("t")))).count("pmod(hash(") == 1
    assert plan(ngrams(tokenize(F.col("t")))).count("split(") == 1


def test_no_text_is_shuffled_to_find_the_latest_captures(spark, odd):
    captures = spark.read.parquet(f"{odd}/post_statuses.parquet")
    with contextlib.redirect_stdout(io.StringIO()) as out:
        archive.deduplicated_analytics(captures).explain()
    assert all("Text" not in line for line in out.getvalue().splitlines() if "max_by" in line)


def test_the_app_runs_until_one_of_its_own_queries_stops(spark):
    def start(name, fail=False):
        def sink(batch, number):
            if fail and number > 1:
                raise ValueError("made-up failure")

        return (spark.readStream.format("rate").load().writeStream.queryName(name).foreachBatch(sink)
                .trigger(processingTime="0 seconds").start())

    earlier = start("earlier")
    earlier.stop()
    queries = [start("steady"), start("failing", fail=True)]
    with pytest.raises(Exception, match="made-up failure"):
        run_until_any_stops(spark, queries)
    assert queries[1].lastProgress["batchId"] >= 1 and not any(q.isActive for q in queries)


def test_top_words_of_an_hour_are_exact_when_few(spark):
    posts = [{"Id": "1", "Text": "a a a b b c", "CreatedAt": 1772409600000, "Lang": lang} for lang in ("en", None)]
    got = sorted((str(r.Lang), r.rank, r.WordToken, r.approx_count) for r in sketches.approx_top_words(messages(spark, posts), 2).collect())
    assert got == [("None", 1, "a", 3), ("None", 2, "b", 2), ("en", 1, "a", 3), ("en", 2, "b", 2)]
