"""Reply threads and corrections of exported hours, against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from postpulse import jobs
from postpulse.operators.components import lowest_reachable
from postpulse.operators.parse import parse_posts
from postpulse.plans import archive


def test_threads_join_over_any_distance(spark):
    # Made-up captures: (id, replied-to id, author, creation time).
    rows = [("1", -1, 7, 5999), ("2", 1, 8, 1000), ("3", 2, 8, None), ("4", 3, None, 9000),
            ("50", 99, 1, 1), ("60", 99, 2, 2), ("70", 70, 3, 3), ("80", None, 3, 3), ("90", 98, 3, 3),
            ("11", 12, 4, 0), ("12", 11, 4, 0)]
    at = dt.datetime(2026, 3, 2)
    captures = [(i, t, (u,), c, at) for i, t, u, c in rows] + [("90", 1, (3,), 3, at - dt.timedelta(hours=1))]
    df = spark.createDataFrame(captures, "Id string, InReplyToStatusId long, User struct<Id: long>, CreatedAt long, "
                                         "ingested_at timestamp")
    found = archive.reply_threads(df).withColumns({c: F.unix_seconds(c) for c in ("first_post", "last_post")})
    assert sorted(map(tuple, found.collect())) == [
        ("1", 4, 3, 2, 1, 9), ("11", 2, 2, 1, 0, 0), ("50", 2, 2, 2, 0, 0)]
    assert archive.reply_threads(df.limit(0)).count() == 0


def test_threads_on_tables(spark, sf001):
    latest = {}
    for r in spark.read.parquet(f"{sf001}/post_statuses.parquet").select(
            "Id", "InReplyToStatusId", "ingested_at").collect():
        latest[r.Id] = max(latest.get(r.Id, r), r, key=lambda x: x.ingested_at)
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in latest.values():
        if (r.InReplyToStatusId or 0) > 0:
            parent[root(r.Id)] = root(str(r.InReplyToStatusId))
    threads = defaultdict(list)
    for i in latest:
        threads[root(i)].append(i)
    want = {min(ids): len(ids) for ids in threads.values() if len(ids) > 1}
    assert want and {r.thread_id: r.posts for r in jobs.reply_threads(spark, sf001).collect()} == want


def test_corrections_are_the_full_metrics_of_changed_hours(spark, sf001):
    hour = 3_600_000
    groups = defaultdict(lambda: [0, 0])
    records = spark.read.parquet(f"{sf001}/post_records.parquet")
    posts = parse_posts(records, ["CreatedAt", "Lang"], keep=["timestamp"])
    for r in posts.select("CreatedAt", "Lang", F.unix_millis("timestamp").alias("arrived")).collect():
        start = r.CreatedAt // hour
        groups[start * 3600, r.Lang][r.arrived >= (start + 2) * hour] += 1
    found = jobs.late_export_corrections(spark, sf001)
    got = {(r.s, r.Lang): [r.exported_posts, r.late_posts]
           for r in found.select(F.unix_seconds("start").alias("s"), "Lang", "exported_posts", "late_posts").collect()}
    assert got and got == {k: v for k, v in groups.items() if v[1]}
    metrics = found.drop("exported_posts", "late_posts")
    assert metrics.exceptAll(jobs.enriched_analytics(spark, sf001)).count() == 0


def test_components_of_a_long_chain_and_a_large_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, k) for k in range(101, 300)]
    got = {r.node: r.lowest for r in lowest_reachable(spark.createDataFrame(chain + star + [(7, 7), (None, 3)], "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 300)}
