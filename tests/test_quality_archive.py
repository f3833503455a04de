"""Quarantine reasons, landed-file parsing, archive state and grouped summaries.

Messages and lines here are made up for the tests, some deliberately broken.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postpulse import jobs
from postpulse.operators.parse import parse_posts
from postpulse.plans import archive as R
from postpulse.plans import landed as L
from postpulse.plans import quality as Q


def test_quarantine_reasons(spark):
    # Deliberately broken and odd messages, made up for this test.
    values = [
        (0, None, None),
        (1, b'{"payload":{"Id":"1","Text":"caf\xe9"}}', "not_utf8"),
        (2, b"", "not_json"),
        (3, b'{"payload":{"Id":"1","Text":"cut', "not_json"),
        (4, b"[1, 2]", "not_json"),
        (5, b'{"Id":"bare","Text":"t","CreatedAt":1}', "no_payload"),
        (6, b'{"payload":null}', "no_payload"),
        (7, b'{"payload":[1]}', "no_payload"),
        (8, b'{"payload":{"Text":"t","CreatedAt":1,"RetweetCount":99999999999}}', "type_mismatch"),
        (9, b'{"payload":{"Text":"t","CreatedAt":"soon"}}', "type_mismatch"),
        (10, b'{"payload":{"Id":12345678901234567890,"Text":"t","CreatedAt":1}}', None),
        (11, b'{"payload":{"Text":"t"}}', None),
        (12, b'{"payload":{}}', None),
        (13, b'{"payload":{"Text":"a","CreatedAt":1}}{"payload":{"Text":"b","CreatedAt":1}}', "not_json"),
        (14, b'{"payload":{"Text":"a","CreatedAt":1}} tail', "not_json"),
        (15, b"{'payload':{'Text':'a','CreatedAt':1}}", "not_json"),
        (16, b'{"payload":"{\\"Text\\":\\"a\\"}"}', "no_payload"),
        (17, b'[{"payload":{"Text":"a","CreatedAt":1}}]', "not_json"),
        (18, b'{"payload":{"Text":"a","CreatedAt":1}} ]', "not_json"),
        (19, b' {"payload":{"Text":"}{","CreatedAt":1}}\r\n', None),
    ]
    rows = [("posts.raw", 0, off, v) for off, v, _ in values]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    got = {r.offset: r.reason for r in Q.quarantine(records).collect()}
    want = {off: reason or "null" for off, v, reason in values if reason is not None or v is None}
    assert got == want
    assert sorted(r.Text for r in parse_posts(records).collect()) == ["t", "t", "}{"]


def test_quarantine_on_tables(spark, sf001):
    out = jobs.quarantine_bad_messages(spark, sf001)
    assert out.columns == ["topic", "partition", "offset", "value", "reason"]
    reasons = {r.reason for r in out.select("reason").distinct().collect()}
    assert reasons <= {"null", "not_utf8", "not_json", "no_payload", "type_mismatch"}


def test_landed_lines(spark):
    # Landed lines made up for this test: a good post, one ending in a carriage return, junk and a comment.
    lines = [("a.jsonl", 1, '{"payload":{"Id":"1","Text":"x","CreatedAt":1000}}'),
             ("a.jsonl", 2, '{"payload":{"Id":"2","Text":"y","CreatedAt":2000}}\r'),
             ("a.jsonl", 3, "{bad"), ("a.jsonl", 4, ""), ("a.jsonl", 5, "# note"),
             ("a.retry.jsonl", 1, '{"payload":{"Id":"1","Text":"x","CreatedAt":1000}}')]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    got = sorted((r.file_path, r.line_no, r.Id) for r in L.parse_landed_lines(df).collect())
    assert got == [("a.jsonl", 1, "1"), ("a.jsonl", 2, "2"), ("a.retry.jsonl", 1, "1")]


def _captures(spark, rows):
    schema = ("Id string, CreatedAt bigint, Text string, Lang string, FavoriteCount int, RetweetCount bigint, "
              "ingested_at timestamp, User struct<Id: bigint>")
    return spark.createDataFrame(rows, schema)


def test_latest_state_and_upsert(spark):
    t = dt.datetime(2026, 3, 2)
    rows = [("1", 1000, "a", "en", 1, 2, t, (7,)),
            ("1", 1000, "a", "en", None, 9, t + dt.timedelta(hours=1), (7,)),
            ("2", 2000, "b", None, 3, 4, t, (8,)),
            ("1", 1000, "a", "en", 5, 6, t + dt.timedelta(minutes=30), (7,))]
    full = {r.Id: r.asDict() for r in R.latest_post_state(_captures(spark, rows)).collect()}
    assert full["1"]["FavoriteCount"] is None and full["1"]["RetweetCount"] == 9 and full["1"]["captures"] == 3
    assert full["2"]["captures"] == 1 and full["1"]["UserId"] == 7
    state = R.latest_post_state(_captures(spark, rows[:2]))
    upserted = R.upsert_post_state(state, _captures(spark, rows[2:]))
    assert {r.Id: r.asDict() for r in upserted.collect()} == full


def test_latest_state_on_tables(spark, sf001):
    archive = spark.read.parquet(f"{sf001}/post_statuses.parquet")
    state = jobs.latest_post_state(spark, sf001)
    assert state.count() == archive.select("Id").distinct().count()
    assert state.agg(F.sum("captures")).first()[0] == archive.count()


def test_bucket_collisions_brute_force(spark, sf001):
    buckets = jobs.token_buckets(spark, sf001).collect()
    assert {r.token: r.bucket for r in buckets if r.token == "spark"} in ({}, {"spark": 234657})
    by_bucket = defaultdict(list)
    for r in buckets:
        by_bucket[r.bucket].append(r)
    want = {b: (sorted(x.token for x in rs), sum(x.occurrences for x in rs))
            for b, rs in by_bucket.items() if len(rs) >= 2}
    got = {r.bucket: (list(r.tokens), r.occurrences) for r in jobs.tf_bucket_collisions(spark, sf001).collect()}
    assert got == want


def test_location_bigram_counts_brute_force(spark, sf001):
    occurrences, messages = Counter(), Counter()
    for r in jobs.location_bigrams(spark, sf001).collect():
        occurrences.update(r.ngrams)
        messages.update(set(r.ngrams))
    got = {r.bigram: (r.occurrences, r.messages) for r in jobs.location_bigram_counts(spark, sf001).collect()}
    assert got == {b: (occurrences[b], messages[b]) for b in occurrences}


def test_token_buckets_brute_force(spark, sf001):
    counts = Counter()
    for r in jobs.tokenize_posts(spark, sf001).collect():
        counts.update(r.tokens)
    got = {r.token: r.occurrences for r in jobs.token_buckets(spark, sf001).collect()}
    assert got == dict(counts)


def test_stop_word_removal_keeps_order(spark, sf001):
    from postpulse.functions.text import ENGLISH_STOP_WORDS
    stop = set(ENGLISH_STOP_WORDS)
    for r in jobs.stop_word_removal(spark, sf001).collect():
        assert r.filtered == [t for t in r.tokens if t not in stop]
