"""Targets and word counts of a mix."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from postpulse.llm.mixing import inclusion, mixed, targets, with_size
from tests.llm.rows import collected, documents


def test_targets_share_everything_and_respect_the_limit():
    sizes = {"a": 100, "b": 1000, "c": 5, "d": 0, None: 400}
    got = targets(sizes, {"a": 1, "b": 1, "c": 3, "d": 2, None: 3})
    assert abs(sum(got.values()) - 1505) < 1e-6 and got["c"] == 15 and got["d"] == 0
    assert all(got[s] <= 3 * sizes[s] for s in sizes) and abs(got[None] - 3 * got["b"]) < 1e-6 or got[None] == 1200
    assert targets({}, {}) == {} and targets({"a": 0}, {"a": 1}) == {"a": 0}


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rng = random.Random(1)
    rows = [(k, "w " * int(rng.lognormvariate(4, 1)), "en", rng.choice(["hot"] * 5 + ["b", "c", "tiny", None]) if k % 50 else "x")
            for k in range(3000)]
    docs = with_size(documents(spark, rows), "text").drop("text").withColumnRenamed("n_chars", "taken")
    first, second = ([sorted(map(str, (tuple(r.values()) for r in rows)))] for rows in
                     (collected(mixed(docs, "source", "doc_id", bin_rows=b)) for b in (200, 200)))
    assert first == second
    taken, target = defaultdict(int), {}
    for r in collected(mixed(docs, "source", "doc_id", bin_rows=200)):
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert len(target) == 6 and all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 20 for s in target)


def test_copies_equal_a_plain_pareto_sample(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(k, rng.choice("aaab"), int(rng.lognormvariate(3, 1)) + 1) for k in range(800)],
                                 "doc_id long, source string, size long")
    for seed in (1, 2):
        drawn = docs.withColumn("u", F.expr(f"(pmod(xxhash64({seed}, doc_id, size), {1 << 52}) + 0.5) / {float(1 << 52)}D"))
        rows = collected(drawn)
        goal = targets({s: sum(r["size"] for r in rows if r["source"] == s) for s in "ab"}, {"a": 1, "b": 2})
        expected = {}
        for source in "ab":
            mine = [r for r in rows if r["source"] == source]
            total, classes = sum(r["size"] for r in mine), defaultdict(int)
            for r in mine:
                classes[r["size"].bit_length()] += r["size"]
            whole, left = divmod(goal[source], total)
            chance = inclusion(classes, left, -0.25)
            odds = lambda p: p / (1 - p) if p < 1 else float("inf")
            for r in sorted(mine, key=lambda r: odds(r["u"]) / odds(chance[r["size"].bit_length()])):
                fits = r["size"] <= left and chance[r["size"].bit_length()] > 0
                left -= r["size"] * fits
                expected[r["doc_id"]] = int(whole) + fits
        assert {r["doc_id"]: r["copies"] for r in collected(mixed(docs, "source", "doc_id", seed=seed))} == expected


def test_documents_are_taken_as_often_as_their_odds_say(spark):
    docs = spark.createDataFrame([(k, "ab"[k % 10 == 0], (200, 400, 800)[k % 3]) for k in range(24_000)],
                                 "doc_id long, source string, size long")
    rows = [r for r in collected(mixed(docs, "source", "doc_id", bin_rows=1000)) if r["source"] == "a"]
    words = {size.bit_length(): sum(r["size"] for r in rows if r["size"] == size) for size in (200, 400, 800)}
    chance = inclusion(words, rows[0]["target"] % rows[0]["source_size"], -0.25)
    assert 1 > chance[8] > chance[9] > chance[10] > 0
    for size in (200, 400, 800):
        copies = [r["copies"] for r in rows if r["size"] == size]
        assert abs(sum(copies) / len(copies) - chance[size.bit_length()]) < 0.03
    assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 200


def test_chances_expect_the_wanted_words():
    for wanted in (0, 10, 600, 1100, 1110):
        words = {1: 10, 5: 100, 9: 1000, 12: 0}
        assert abs(sum(p * words[k] for k, p in inclusion(words, wanted, -0.5).items()) - wanted) < 1e-6
    assert inclusion({1: 0}, 0, 1) == {}


def test_repeated_empty_and_null_rows(spark):
    rows = [(1, "a b c", None, "s")] * 50 + [(None, None, None, None), (3, "", None, "t"), (4, " \n", None, "t")]
    got = collected(mixed(with_size(documents(spark, rows), "text"), "source", "doc_id"))
    assert len(got) == 53 and {r["size"] for r in got} == {0, 3}
    empty = with_size(documents(spark, rows), "text").limit(0)
    assert mixed(empty, "source", "doc_id").count() == 0
