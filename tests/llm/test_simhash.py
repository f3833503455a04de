"""Near-duplicate groups against all pairs compared one by one."""

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from postpulse.llm import simhash
from postpulse.operators.components import lowest_reachable
from tests.llm.rows import collected, documents, invented_text


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_match_a_plain_vote_and_spark_hash(spark):
    texts = [invented_text(1, 50), invented_text(2, 300), "One", "two words", "", "  \t\n", None, "É A b ß"]
    rows = collected(documents(spark, list(enumerate(texts))).select(
        "text", simhash.fingerprint(F.col("text")).alias("f"), F.xxhash64(F.lower("text")).alias("h")))
    for r in rows:
        assert r["f"] % 2 ** 64 == plain_fingerprint(r["text"])
    assert next(r["f"] == r["h"] for r in rows if r["text"] == "One")


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 2 ** 63, 150)] + [0, 0, 0]
    for k in range(150):  # chains of near fingerprints, some of them long
        prints.append(prints[int(rng.integers(0, len(prints)))] ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), False)))
    rows = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    for tile_rows in (4096, 2):
        links = simhash.near_links(rows.select("fingerprint").distinct(), 3, tile_rows)
        lowest = {r.node: r.lowest for r in lowest_reachable(links).collect()}
        named = [lowest.get(p, p) for p in prints]
        plain = plain_groups(prints, 3)
        assert len(set(zip(named, plain))) == len(set(named)) == len(set(plain))
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows, "doc_id").collect()}
    assert got == dict(enumerate(plain))


def test_repeated_rows_null_ids_clashing_columns_and_empty_tables(spark):
    text = invented_text(5, 40)
    rows = spark.createDataFrame([(4, text, "x"), (4, text, "x"), (None, text, "y"), (None, "alone here now", None),
                                  (9, None, None), (8, "", None)], "doc_id long, text string, component_id string")
    prints = rows.withColumn("fingerprint", simhash.fingerprint(F.col("text")))
    got = sorted(map(str, ((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(prints, "doc_id").collect())))
    assert got == sorted(map(str, [(4, 4), (4, 4), (None, 4), (None, None), (9, 8), (8, 8)]))
    assert simhash.near_duplicate_groups(prints.limit(0), "doc_id").count() == 0
