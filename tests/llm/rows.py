"""Rows for the corpus tests.  All texts, names, numbers and credentials are made up."""

from __future__ import annotations

import random

SYLLABLES = "the an re ti on er ou sta blen wer kin do la mi".split()


def invented_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, rows, schema="doc_id long, text string, lang string, source string, n_chars long"):
    """A documents table; short rows are filled with nulls."""
    width = schema.count(",") + 1
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)


def collected(df) -> list[dict]:
    return [r.asDict(True) for r in df.collect()]
