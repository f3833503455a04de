"""Licence phrases and notices against plain searches; all texts are made up apart from the notices."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from postpulse.llm import licences
from postpulse.llm.licence_notices import NOTICES
from postpulse.llm.queries import LICENCE_PHRASES
from tests.llm.rows import collected, documents, invented_text


def longest_known(words: list[int], sequences: list[list[int]]) -> list[int]:
    """For each word, the longest run that ends there and stands in a sequence."""
    runs = {tuple(s[a:b]) for s in sequences for a in range(len(s)) for b in range(a + 1, len(s) + 1)}
    return [max(n for n in range(end + 1) if n == 0 or tuple(words[end - n:end]) in runs) for end in range(1, len(words) + 1)]


def test_automaton_finds_the_longest_known_run_at_each_word():
    rng = random.Random(3)
    for _ in range(60):
        sequences = [[rng.randint(1, 3) for _ in range(rng.randint(1, 12))] for _ in range(3)]
        automaton = licences.SuffixAutomaton()
        for sequence in sequences:
            automaton.add(sequence)
        words = [rng.randint(0, 4) for _ in range(40)]
        assert [length for length, _ in automaton.ending_at(words)] == longest_known(words, sequences)


def test_phrases_equal_a_plain_search():
    rng = random.Random(8)
    phrases = {"a b": "ab", "b a b": "bab", "c c": "cc", "a b c d e": "abcde"}
    index = licences.LicenceIndex({"n": ("a b c a b d e a", "e d c b a b")}, phrases, least_words=3)
    texts = [" ".join(rng.choices("abcdex", k=rng.randint(0, 30))) for _ in range(300)]
    for text, found in zip(texts, index.scanned([t.encode() for t in texts], 5)):
        words = text.split()
        expected = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                    if words[at:at + len(phrase.split())] == phrase.split()]
        assert sorted((p["start"], p["label"]) for p in found["phrases"]) == sorted(expected)
        assert found["n_words"] == len(words)


def labels_of(spark, texts: list[str | None]) -> list[tuple]:
    docs = documents(spark, list(enumerate(texts))).withColumn(
        "found", licences.licence_spans(F.col("text"), NOTICES, LICENCE_PHRASES))
    rows = docs.select("doc_id", licences.licence_labels(F.col("found")).alias("labels"),
                       licences.licence_score(F.col("found")).alias("score")).orderBy("doc_id")
    return [(r["labels"], round(r["score"], 2)) for r in collected(rows)]


def test_every_notice_is_found_whole_and_changed(spark):
    notices = [(label, text) for label, texts in NOTICES.items() for text in texts]
    whole = labels_of(spark, [f"{invented_text(k, 30)} {text} {invented_text(-k, 30)}" for k, (_, text) in enumerate(notices)])
    assert all(label in labels and score == 1 for (label, _), (labels, score) in zip(notices, whole))
    changed = []
    for k, (label, text) in enumerate(notices):
        words = text.split()
        if len(words) > 60:
            words[10:11] = ["Example", "Company"]
            changed.append((label, " ".join(words)))
    assert all(label in labels and score > 0.9
               for (label, _), (labels, score) in zip(changed, labels_of(spark, [t for _, t in changed])))


def test_only_the_closest_of_similar_notices_is_named(spark):
    text = {label: texts[0] for label, texts in NOTICES.items()}
    assert [labels for labels, _ in labels_of(spark, [text["bsd-2-clause"], text["bsd-3-clause"], text["lgpl-3.0"]])] == [
        ["bsd-2-clause"], ["bsd-3-clause"], ["lgpl-3.0"]]


def test_odd_texts(spark):
    half = NOTICES["isc"][0][:70]
    texts = [None, "", "no terms in this one", "MIT-License, gnu GENERAL public\nlicense", "mit licenses", half]
    found = labels_of(spark, texts)
    assert found[:5] == [([], 0.0)] * 3 + [(["gpl", "mit"], 1.0), ([], 0.0)]
    assert found[5][0] == [] and 0 < found[5][1] < 0.8
    assert labels_of(spark, []) == []


def test_a_long_text_of_many_notices_takes_seconds():
    index = licences.LicenceIndex(NOTICES, LICENCE_PHRASES, 4)
    statement = NOTICES["apache-2.0"][1]
    began = time.monotonic()
    (found,) = index.scanned([f"{statement} x y z {NOTICES['mit'][0]} ".encode() * 3000], 12)
    assert (len(found["phrases"]), len(found["notices"])) == (3000, 6000)
    assert time.monotonic() - began < 60
