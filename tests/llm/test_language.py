"""Held-out accuracy on invented languages, and texts without a language."""

import random

import numpy as np
from pyspark.sql import functions as F

from postpulse.llm import language
from tests.llm.rows import documents

SOUNDS = {"aa": "the and ing wh sh er", "bb": "ción que ñe la os ar", "cc": "sch ung ein ü ß ach", "dd": "eaux ment é oi qu un",
          "ee": "szcz owa ę ł nie", "ff": "ään kuu yy tta lla", "gg": "привет ов ать ск"}


def texts(languages, each, seed):
    rng = random.Random(seed)
    speak = lambda code: " ".join("".join(rng.choices(SOUNDS[code].split(), k=2)) for _ in range(rng.randint(8, 60)))
    return [(speak(code), code) for code in languages for _ in range(each)]


def predictions(spark, model, rows):
    docs = documents(spark, [(k, text) for k, text in enumerate(rows)])
    found = docs.select("doc_id", language.prediction(F.col("text"), model).alias("p")).collect()
    return [r.p for r in sorted(found, key=lambda r: r.doc_id)]


def test_held_out_accuracy(spark):
    for languages in (["aa", "bb", "cc", "dd"], list(SOUNDS), ["aa"]):
        known = texts(languages, 40, 1)
        model = language.train(documents(spark, [(k, *row) for k, row in enumerate(known)]), "text", "lang")
        fresh = texts(languages, 20, 2)
        got = predictions(spark, model, [t for t, _ in fresh])
        assert np.mean([p.language == code for p, (_, code) in zip(got, fresh)]) > 0.97
        assert all(0 <= p.score <= 1 and not p.rejected for p in got)


def test_codewords_are_far_apart():
    for languages in (2, 3, 5, 6, 40):
        codes = language.codewords(languages)
        apart = min((a != b).sum() for k, a in enumerate(codes) for b in codes[:k])
        assert apart >= (2 ** (languages - 2) if languages <= 5 else codes.shape[1] // 5)


def test_texts_without_letters_models_without_rows(spark):
    model = language.train(documents(spark, [(k, *row) for k, row in enumerate(texts(["aa", "bb"], 5, 1))]), "text", "lang")
    odd = [None, "", "123 ... !", "9 a"]
    assert [p.language == "und" for p in predictions(spark, model, odd)] == [True, True, True, False]
    assert language.train(documents(spark, [(1, "text without a language"), (2, None, "aa")]), "text", "lang") is None
    assert [(p.language, p.rejected) for p in predictions(spark, None, ["words", None])] == [("und", False), ("und", True)]


def test_long_texts_count_like_short_ones(monkeypatch):
    text = texts(["dd"], 1, 3)[0][0]
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "SLICE", 50)
    assert abs(language.gram_counts(text) - whole).sum() <= 10 * (len(text) // 50)
