"""Benchmark matches against a search of every window in every document."""

import re

from postpulse.llm.decontamination import with_contamination
from tests.llm.rows import collected, documents, invented_text


def plain(text, items, window=13):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        parts = words_of(item)
        width = min(window, len(parts))
        for j in range(len(parts) - width + 1 if parts else 0):
            for i in range(len(words) - width + 1):
                if words[i:i + width] == parts[j:j + width]:
                    hit.update(range(i, i + width))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def check(spark, texts, items, **options):
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, list(enumerate(texts)))
    rows = collected(with_contamination(docs, "text", bench, "item_id", "text", **options))
    for r in rows:
        n, hit, found = plain(r["text"], items)
        assert (r["n_words"], r["n_hit"], r["items"]) == (n, hit, found), r["doc_id"]
        assert r["contaminated"] == (hit > 0 and 20 * hit >= n)
    return rows


def test_matches_equal_a_plain_search(spark):
    items = [(k, invented_text(k, 20 + k)) for k in range(12)]
    items += [(40, "Just Four Words here"), (41, "word"), (42, ""), (43, None), (44, items[3][1]), (300, invented_text(2, 14))]
    cut = lambda k, a, b: " ".join(items[k][1].split()[a:b])
    texts = [items[1][1], f"x {cut(5, 2, 16)}, {cut(5, 4, 20)} y", cut(6, 0, 12), f"{cut(3, 0, 15)}. {cut(4, 3, 17).upper()}!",
             "so JUST four words-here it is", "a word; WORD, é", invented_text(99, 900) + " " + cut(8, 0, 14), "", None, "- - -",
             cut(7, 0, 10), cut(7, 10, 27)]
    rows = check(spark, texts, items)
    match, = [m for m in next(r for r in rows if r["doc_id"] == 0)["matches"] if m["item_id"] == "1"]
    assert match == {"start": 0, "words": 21, "item_id": "1"}


def test_vocabulary_beyond_one_byte_and_empty_tables(spark):
    long_item = " ".join(f"w{k}" for k in range(600))
    texts = [" ".join(f"w{k}" for k in range(250, 270)), " ".join(f"w{k}" for k in range(500, 512))]
    check(spark, texts, [(1, long_item)])
    check(spark, texts, [(1, None)])
    bench = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, list(enumerate(texts)))
    assert not any(r.contaminated for r in with_contamination(docs, "text", bench, "item_id", "text").collect())
    assert with_contamination(docs.limit(0), "text", bench, "item_id", "text").count() == 0


def test_a_benchmark_in_several_blocks_gives_the_same(spark):
    from pyspark.sql import functions as F

    from postpulse.llm.decontamination import benchmark_matches, words_covered

    items = [(k, invented_text(k, 30)) for k in range(6)]
    docs = documents(spark, [(k, f"{items[k][1]} {items[(k + 1) % 6][1]}") for k in range(6)])
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select(benchmark_matches(F.col("text"), bench, "item_id", "text", block_chars=200).alias("m"))
    assert [r[0] for r in found.select(words_covered(F.col("m.matches"))).collect()] == [60] * 6


def test_a_passage_that_many_items_share_is_searched_once(spark):
    from postpulse.llm.decontamination import item_suffixes, matches_in

    shared = invented_text(5, 14)
    items = [(k, "yes") for k in range(30)] + [(100 + k, f"{shared} {invented_text(200 + k, 6)}") for k in range(5)]
    check(spark, ["yes " * 50, f"{shared} and {shared} {invented_text(203, 6)}", f"no {shared}"], items)
    many = item_suffixes([(str(k), b"yes") for k in range(2000)], 13)
    found, = matches_in([b"yes " * 20_000], many)
    assert len(many.low) == 1 and len(found["matches"]) == 20_000 and len(found["items"]) == 2000


def test_a_copied_item_is_one_match_though_others_begin_like_it(spark):
    shared = invented_text(5, 14)
    items = [(k, f"{shared} {invented_text(200 + k, 20)}") for k in range(3)]
    row, = check(spark, [items[2][1]], items)
    assert [(m["start"], m["words"]) for m in row["matches"]] == [(0, 34)] and row["items"] == ["0", "1", "2"]
