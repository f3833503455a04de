"""Every order of the filters against applying them one by one; all texts are made up."""

from __future__ import annotations

import random
from itertools import permutations

from pyspark.sql import functions as F

from postpulse.llm import filter_audit
from postpulse.llm.queries import filter_order_audit
from tests.llm.rows import collected, documents

FILTERS = ["S", "T", "U", "V"]


def applied(rows: list[dict], order: tuple[str, ...]) -> list[dict]:
    """The steps of one order over documents that hold their failed filters."""
    steps, left = [], rows
    for step, name in enumerate(order, 1):
        gone, left = [r for r in left if name in r["fails"]], [r for r in left if name not in r["fails"]]
        steps.append({"filter_order": "".join(order), "step": step, "filter": name, "kept": len(left), "removed": len(gone),
                      "redundant": sum(name in r["fails"] for r in rows) - len(gone),
                      "unique_fails": sum(r["fails"] == name for r in rows), "good_lost": sum(bool(r["good"]) for r in gone)})
    return steps


def test_every_order_equals_applying_the_filters(spark):
    rng = random.Random(5)
    rows = [{"part": rng.choice(["a", "b", None]), "fails": "".join(f for f in FILTERS if rng.random() < 0.4),
             "good": rng.choice([True, False, None])} for _ in range(200)]
    docs = spark.createDataFrame([(r["part"], r["fails"], r["good"]) for r in rows], "part string, fails string, good boolean")
    found = filter_audit.filter_interactions(docs, "part", {f: F.col("fails").contains(f) for f in FILTERS},
                                             {"good": F.col("good")})
    expected = {}
    for part in ("a", "b", None):
        steps = [s for order in permutations(FILTERS) for s in applied([r for r in rows if r["part"] == part], order)]
        for s in steps:
            total = sum(x["removed"] for x in steps if x["filter"] == s["filter"])
            expected[part, s["filter_order"], s["step"]] = s | {"part": part, "shapley": total}
    assert {(r["part"], r["filter_order"], r["step"]): r for r in collected(found)} == expected


def test_null_conditions_are_false_and_empty_tables_have_no_parts(spark):
    docs = spark.createDataFrame([("a", None), ("a", True)], "part string, bad boolean")
    steps = filter_audit.filter_interactions(docs, "part", {"X": F.col("bad")}, {})
    assert [(r["kept"], r["removed"], r["unique_fails"]) for r in collected(steps)] == [(1, 1, 1)]
    assert collected(filter_audit.filter_interactions(docs.limit(0), "part", {"X": F.col("bad")}, {})) == []


def test_only_copies_of_a_smaller_id_repeat(spark):
    rows = [(1, "x"), (2, "x"), (2, "x"), (3, "y"), (3, "y"), (None, "y"), (5, None), (4, None), (6, "z")]
    docs = spark.createDataFrame(rows, "id long, content string")
    found = filter_audit.with_earlier_copy(docs, "id", "content", "copy")
    assert sorted((str(r["id"]), str(r["content"])) for r in collected(found) if r["copy"]) == [
        ("2", "x"), ("2", "x"), ("5", "None")]
    assert found.count() == len(rows)


def test_quality_filters_over_odd_documents(spark, scratch_dir):
    long_text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [(1, long_text, "en", "s"), (2, long_text, "en", "s"), (3, None), (4, ""), (5, "AB # ab", "en", "s"),
                             (6, "same " * 100_000, "en", "s")])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    steps = {(r["part"], r["filter_order"], r["step"]): r for r in collected(filter_order_audit(spark, scratch_dir))}
    assert len(steps) == 2 * 120 * 5
    of = lambda part: [steps[part, "ABCDE", k]["removed"] for k in range(1, 6)]
    assert (of("s"), of("")) == ([1, 1, 0, 0, 1], [2, 0, 0, 0, 0])
    last = steps["s", "ABCDE", 5]
    assert (last["kept"], last["unique_fails"], last["good_lost"], last["toxic_lost"]) == (1, 1, 1, 1)
