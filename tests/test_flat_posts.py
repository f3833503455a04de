"""Plans give the same rows from a written flat post table as from raw messages."""

from __future__ import annotations

import os

import pytest

from postpulse.operators.parse import parse_posts
from postpulse.plans import analytics as A
from postpulse.plans import features as FE
from postpulse.plans import sketches as K
from postpulse.sources import tables as T
from tests.compare import spark_rows

PLANS = [A.engagement_analytics, A.enriched_analytics, A.hashtag_counts, A.mention_counts, A.word_counts,
         A.author_mention_counts, A.engagement_by_part_of_day, A.language_daily_activity, A.source_app_counts,
         FE.text_lengths,
         FE.engagement_flags, FE.event_times, FE.parts_of_day, FE.term_frequencies, FE.post_hashtag_rows,
         FE.post_features, FE.language_names, FE.token_buckets, K.approx_length_quantiles]


@pytest.fixture(scope="module")
def flat_and_raw(spark, sf001, tmp_path_factory):
    raw = T.bus_records(spark, sf001)
    path = os.path.join(str(tmp_path_factory.mktemp("flat")), "posts")
    parse_posts(raw).write.parquet(path)
    return spark.read.parquet(path), raw


@pytest.mark.parametrize("plan", PLANS, ids=lambda p: p.__name__)
def test_flat_table_gives_same_rows(flat_and_raw, plan):
    flat, raw = flat_and_raw
    assert spark_rows(plan(flat)) == spark_rows(plan(raw))


def test_flat_scan_reads_only_needed_columns(flat_and_raw):
    flat, _ = flat_and_raw
    plan = A.hashtag_counts(flat)._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in plan
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<CreatedAt:bigint,HashtagEntities:array<struct<Text:string>>,Lang:string>"
