"""Archive building, account influence and weighted term vectors, against plain Python versions."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postpulse import jobs
from postpulse.operators.parse import parse_posts
from postpulse.plans import features, influence
from postpulse.plans.landed import parse_landed_lines
from postpulse.sources import tables as T


def _post(author, mentioned, text="t"):
    """A made-up post that mentions the given accounts."""
    return json.dumps({"payload": {"Id": "1", "CreatedAt": 1, "Text": text, "User": {"ScreenName": author},
                                   "UserMentionEntities": [{"ScreenName": m} for m in mentioned]}})


def _ranks(links: Counter) -> dict:
    names = {n for link in links for n in link}
    given = Counter()
    for (a, _), k in links.items():
        given[a] += k
    score = dict.fromkeys(names, 1 / len(names))
    for _ in range(300):
        idle = sum(score[n] for n in names if not given[n])
        new = dict.fromkeys(names, (0.15 + 0.85 * idle) / len(names))
        for (a, b), k in links.items():
            new[b] += 0.85 * score[a] * k / given[a]
        score = new
    return score


def test_influence_of_a_small_network(spark):
    posts = [("a", ["b", "b", "c", "a", None]), ("b", ["c"]), ("c", ["a", "d"]), ("e", ["e"]), (None, ["a"]), ("f", ["A"])]
    links = Counter((a, m) for a, ms in posts for m in ms if a and m and a != m)
    df = spark.createDataFrame([(_post(*p),) for p in posts] + [(_post("x", ["y"], None),)], "value string")
    got = {r.account: r for r in influence.influential_accounts(df).collect()}
    want = _ranks(links)
    assert got.keys() == want.keys() == {"a", "b", "c", "d", "f", "A"}
    assert all(abs(got[n].score / want[n] - 1) < 1e-3 for n in want)
    assert (got["b"].mentions, got["b"].mentioned_by, got["f"].mentions) == (2, 1, 0)
    assert influence.influential_accounts(df.limit(0)).count() == 0


def test_influence_on_tables(spark, sf001):
    links = Counter({(r.author, r.mentioned): r.times for r in influence.mention_links(T.bus_records(spark, sf001)).collect()})
    want = _ranks(links)
    got = {r.account: r.score for r in jobs.influential_accounts(spark, sf001).collect()}
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-6
    assert max(abs(got[n] / want[n] - 1) for n in want) < 1e-3


def test_weighted_vectors(spark, sf001):
    rows = jobs.term_frequencies(spark, sf001).select("Id", "rawFeatures").collect()
    holding = Counter(b for r in rows for b, _ in r.rawFeatures)
    key = lambda i, vector: (i, tuple((b, round(w, 9)) for b, w in vector))
    want = Counter(key(r.Id, [(b, tf * math.log((len(rows) + 1) / (holding[b] + 1))) for b, tf in r.rawFeatures])
                   for r in rows)
    assert Counter(key(r.Id, r.features) for r in jobs.tf_idf_vectors(spark, sf001).collect()) == want
    assert features.tf_idf_vectors(T.bus_records(spark, sf001).limit(0)).count() == 0


def test_archive_holds_each_post_once(spark, sf001, scratch_dir):
    bus = parse_posts(T.bus_records(spark, sf001), keep=["timestamp"]).withColumnRenamed("timestamp", "arrived")
    landed = parse_landed_lines(T.landed_lines(spark, sf001), keep=("file_mtime",)).withColumnRenamed("file_mtime", "arrived")
    found = defaultdict(list)
    for r in bus.unionByName(landed).where("Id IS NOT NULL").collect():
        found[r.Id].append(r)
    root = f"{scratch_dir}/archive"
    got = jobs.post_archive_build(spark, sf001, root)
    rows = got.collect()
    assert len(rows) == len(found)
    for r in rows:
        last = max(p.arrived for p in found[r.Id])
        fields = {k: v for k, v in r.asDict().items() if k not in ("date", "deliveries")}
        assert r.deliveries == len(found[r.Id]) and r.arrived == last
        assert any(fields == p.asDict() for p in found[r.Id] if p.arrived == last)
    assert got.where(~F.col("date").eqNullSafe(F.to_date(F.timestamp_millis("CreatedAt")))).count() == 0
    aside = Counter(r.reason for r in spark.read.parquet(f"{root}/set_aside").collect())
    total = T.bus_records(spark, sf001).count() + T.landed_lines(spark, sf001).count()
    assert sum(aside.values()) + sum(map(len, found.values())) == total
    assert {"null", "not_json", "no_payload", "no_text"} <= aside.keys()
