"""Top scores against all inner products."""

import math
import random

from pyspark.sql import functions as F

from postpulse.llm.top_inner_products import scaled, top_inner_products


def test_top_scores_match_all_products(spark):
    rng = random.Random(2)
    rows = [(k, [rng.gauss(0, 1) * (1 + k % 5) for _ in range(12)]) for k in range(700)]
    rows += [(1000 + k, rows[3][1]) for k in range(60)]  # many equal vectors
    rows += [(50, rows[1][1]), (2000, None), (2050, [1.0, None]), (2100, [math.nan] * 12), (2150, [math.inf] * 12), (None, rows[0][1]),
             (2200, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("vector"))
    usable = [(r.id, r.vector) for r in vectors.where("id IS NOT NULL AND vector IS NOT NULL").collect()]
    assert {v for v, _ in usable} >= {50, 2200} and not {v for v, _ in usable} & {2000, 2050, 2100, 2150}
    expected = []
    for q in sorted({v for v, _ in usable if v % 50 == 0}):
        asked = max(x for v, x in usable if v == q)
        scores = sorted((-sum(a * b for a, b in zip(asked, x)), v) for v, x in usable if v != q)[:5]
        expected += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores, 1)]
    for sizes in ({}, {"band_rows": 100, "query_rows": 5, "lead": 3}):
        got = top_inner_products(vectors, F.col("id") % 50 == 0, **sizes)
        assert sorted(map(tuple, got.collect())) == expected


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3, -4])], "id long, vector array<long>")
    assert [tuple(r) for r in top_inner_products(vectors, F.col("id") % 50 == 0).collect()] == [(0, 1, 1, -5)]
    assert top_inner_products(vectors.limit(0), F.col("id") % 50 == 0).count() == 0
