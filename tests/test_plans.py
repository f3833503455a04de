"""Plan shape: native expressions only, one JSON parse per message, one shuffle per aggregate."""

from __future__ import annotations

import re

import pytest

from postpulse import jobs

BATCH_JOBS = [
    "parse_posts", "windowed_analytics", "windowed_analytics_strict", "daily_engagement_analytics",
    "enriched_analytics", "hashtag_counts", "mention_counts", "author_mention_counts", "word_counts",
    "word_counts_no_stop_words", "engagement_by_part_of_day", "language_daily_activity", "text_lengths",
    "engagement_flags", "event_times", "part_of_day", "tokenize_posts", "stop_word_removal",
    "term_frequencies", "location_bigrams", "location_bigram_counts", "post_hashtag_rows", "post_features",
    "language_names", "token_buckets", "tf_bucket_collisions", "parse_landed_files",
    "analytics_from_parsed_archive", "latest_post_state", "deduplicated_archive_analytics",
    "archive_term_frequencies", "approx_distinct_authors", "approx_distinct_tokens",
    "approx_length_quantiles", "approx_top_hashtags_daily", "approx_heavy_authors_daily",
    "kafka_record_encoding", "quarantine_bad_messages", "source_app_counts", "reply_counts",
]

SINGLE_SHUFFLE = ["windowed_analytics", "hashtag_counts", "mention_counts", "word_counts", "language_names",
                  "approx_distinct_authors", "approx_length_quantiles"]

MAP_ONLY = ["parse_posts", "text_lengths", "engagement_flags", "tokenize_posts", "term_frequencies",
            "location_bigrams", "post_features", "parse_landed_files", "archive_term_frequencies"]


def _plan(spark, folder, name) -> str:
    df = getattr(jobs, name)(spark, folder)
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_one_parse(spark, sf001, name):
    plan = _plan(spark, sf001, name)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)
    assert plan.count("from_json(") <= 1


@pytest.mark.parametrize("name", SINGLE_SHUFFLE)
def test_one_hash_shuffle_per_aggregate(spark, sf001, name):
    plan = _plan(spark, sf001, name)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


@pytest.mark.parametrize("name", MAP_ONLY)
def test_per_post_features_do_not_shuffle_by_key(spark, sf001, name):
    plan = _plan(spark, sf001, name)
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(spark, sf001, "windowed_analytics")
    assert re.search(r"ReadSchema: struct<value:binary>", plan)
