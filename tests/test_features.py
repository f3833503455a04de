"""Feature functions and per-post queries on hand-built messages, including odd ones.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as X
from postpulse.functions.time import parse_timestamp_text, part_of_day
from postpulse.plans import analytics as A
from postpulse.plans import features as FE

GOLDEN = [
    '{"payload":{"Id":1,"CreatedAt":1577837400000,"Lang":"en","Text":"RT @Bob_smith: Hello, #Spark '
    'https://t.co/Ab1 now!","FavoriteCount":10,"RetweetCount":50,"Retweet":true,"User":{"FollowersCount":3000,'
    '"FriendsCount":10,"StatusesCount":100,"Verified":true,"Location":"New York, NY"},"HashtagEntities":'
    '[{"Text":"Spark"}],"UserMentionEntities":[{"ScreenName":"Bob_smith"}]}}',
    '{"payload":{"Id":2,"CreatedAt":1577840399999,"Lang":"en","Text":"hi \U0001F600","FavoriteCount":50,'
    '"RetweetCount":100,"Retweet":false,"User":{"FollowersCount":2999,"FriendsCount":21,"StatusesCount":201,'
    '"Verified":false,"Location":"Jakarta"},"HashtagEntities":[{"Text":"Spark"},{"Text":"spark"},'
    '{"Text":"Spark"},{}],"UserMentionEntities":[]}}',
    '{"payload":{"CreatedAt":1577838600000,"Lang":"en","Text":"a  b ","FavoriteCount":9,"RetweetCount":49}}',
    '{"payload":{"Id":4,"CreatedAt":1577840400000,"Lang":"xx","Text":"   "}}',
    '{"payload":{"Id":5,"CreatedAt":1577839200000,"Lang":"en","User":{"Location":"The City of London"}}}',
    '{bad',
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(m.encode("utf-8"),) for m in GOLDEN] + [(None,), (b"",), (b'{"payload":null}',)]
    return spark.createDataFrame(rows, "value binary")


def _one(df, **where):
    cond = F.lit(True)
    for k, v in where.items():
        cond = cond & (F.col(k) == F.lit(v))
    rows = df.where(cond).collect()
    assert len(rows) == 1
    return rows[0]


def test_engagement_metrics_golden(golden):
    out = A.engagement_analytics(golden)
    assert out.count() == 2
    en = _one(out, Lang="en").asDict()
    assert en["start"] == dt.datetime(2020, 1, 1, 0, 0)
    assert (en["AverageWord"], en["AverageCharacter"], en["CountTweet"]) == (3.667, 20.0, 2)
    assert (en["AverageFriends"], en["AverageStatus"]) == (15.5, 150.5)
    assert (en["PositiveTweet"], en["ViralTweet"], en["InfluencedTweet"], en["VerifiedTweet"]) == (2, 2, 1, 1)
    assert (en["Retweet"], en["PersonalTweet"]) == (1, 1)
    xx = _one(out, Lang="xx").asDict()
    assert (xx["AverageWord"], xx["AverageCharacter"], xx["CountTweet"]) == (0.0, 3.0, 1)
    assert xx["AverageFriends"] is None and xx["PositiveTweet"] is None and xx["Retweet"] is None


def test_strict_thresholds_golden(golden):
    from postpulse.functions.engagement import STRICT
    en = _one(A.engagement_analytics(golden, thresholds=STRICT), Lang="en")
    assert (en.PositiveTweet, en.ViralTweet) == (1, 1)


def test_entity_and_word_counts_golden(golden):
    tags = {r.Hashtag: r.CountHashtag for r in A.hashtag_counts(golden).collect()}
    assert tags == {"Spark": 3, "spark": 1, None: 0}
    mentions = {r.Mentions: r.CountMentions for r in A.mention_counts(golden).collect()}
    assert mentions == {"Bob_smith": 1}
    words = {r.WordToken: r.CountWords for r in A.word_counts(golden).collect()}
    assert words == {w: 1 for w in ["rt", "smith", "hello", "spark", "now", "hi", "a", "b"]}


def test_term_frequencies_golden(golden):
    vectors = {r.Id: [(e["index"], e["tf"]) for e in r.rawFeatures] for r in FE.term_frequencies(golden).collect()}
    assert vectors["1"] == [(28402, 1.0), (160636, 1.0), (165160, 1.0), (234657, 1.0), (248305, 1.0)]
    assert vectors["2"] == [(49304, 1.0)]
    assert vectors[None] == [(30913, 1.0), (227410, 1.0)]
    assert vectors["4"] == []


def test_location_bigrams_golden(golden):
    got = sorted(tuple(r.ngrams) for r in FE.location_bigrams(golden).collect())
    assert got == sorted([("new york", "york ny"), (), ("city london",)])


@pytest.mark.parametrize("text,words,units", [
    ("a  b", 3, 4), (" a", 2, 2), ("a  ", 1, 3), ("", 1, 0), ("   ", 0, 3), ("a\nb", 1, 3),
    ("a\tb c", 2, 5), ("\U0001F600", 1, 2), ("\U0001F1EF\U0001F1F5", 1, 4), ("café", 1, 4),
])
def test_lengths(spark, text, words, units):
    row = spark.createDataFrame([(text,)], "t string").select(
        X.word_length(F.col("t")).alias("w"), X.utf16_length(F.col("t")).alias("u")).first()
    assert (row.w, row.u) == (words, units)


@pytest.mark.parametrize("text,tokens", [
    ("RT @Bob_smith: Hello, #Spark https://x.example/Ab1 now!", ["rt", "smith", "hello", "spark", "now"]),
    ("don't café 2020", ["don", "t", "caf"]),
    ("こんにちは", []),
    ("a@b.com", ["a", "com"]),
    ("", []),
    ("İstanbul", ["i", "stanbul"]),
])
def test_tokenize(spark, text, tokens):
    row = spark.createDataFrame([(text,)], "t string").select(X.tokenize(F.col("t")).alias("k")).first()
    assert row.k == tokens


def test_stop_words_and_ngrams(spark):
    assert len(X.ENGLISH_STOP_WORDS) == 181 == len(set(X.ENGLISH_STOP_WORDS))
    df = spark.createDataFrame([(["the", "city", "of", "london", "the"],), (["one"],), ([],)], "t array<string>")
    rows = df.select(X.remove_stop_words(F.col("t")).alias("f"),
                     X.ngrams(X.remove_stop_words(F.col("t"))).alias("g")).collect()
    assert [r.f for r in rows] == [["city", "london"], ["one"], []]
    assert [r.g for r in rows] == [["city london"], [], []]
    tri = df.select(X.ngrams(F.col("t"), 3).alias("g")).first().g
    assert tri == ["the city of", "city of london", "of london the"]


def test_term_frequencies_brute_force(spark):
    df = spark.createDataFrame([(["b", "a", "b", "c", "a", "b"],), (["x"] * 3000 + ["y"],), ([],), (None,)],
                               "t array<string>")
    rows = df.select("t", X.term_frequencies(F.col("t")).alias("v"),
                     F.transform("t", lambda w: X.feature_bucket(w)).alias("b")).collect()
    for r in rows:
        if r.t is None:
            assert r.v is None
            continue
        assert [(e["index"], e["tf"]) for e in r.v] == [(k, float(c)) for k, c in sorted(Counter(r.b).items())]


def test_part_of_day_boundaries(spark):
    times = ["2026-03-02 06:59:59", "2026-03-02 07:00:00", "2026-03-02 12:59:59", "2026-03-02 13:00:00",
             "2026-03-02 15:59:59", "2026-03-02 16:00:00", "2026-03-02 18:59:59", "2026-03-02 19:00:00",
             "2026-03-02 23:59:59", "2026-03-02 00:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.to_timestamp("t").alias("ts"))
    got = [r.p for r in df.select(part_of_day(F.col("ts")).alias("p")).collect()]
    assert got == ["midnight", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night",
                   "night", "midnight"]
    texts = spark.createDataFrame([("2026-03-02T06:59:59.000+07:00",), ("2026-03-02T07:00:00.000Z",),
                                   ("2026-03-02T07:00:00.000+0000",), ("junk",)], "t string")
    got = [r.p for r in texts.select(part_of_day(parse_timestamp_text(F.col("t"))).alias("p")).collect()]
    assert got == ["night", "morning", "morning", None]
