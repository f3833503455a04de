"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier over character
n-grams predicts each bit; the language whose codeword costs the least, each
bit weighted by how well its classifier separates the training texts, wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import decoded

UNDETERMINED = "und"
#: Hashed n-gram features; the sample and the model hold this many numbers per text and per bit.
FEATURES = 1 << 12
#: Characters counted at once.
SLICE = 1 << 20
#: Texts with fewer n-grams than this may be ambiguous only because they are short.
ENOUGH_GRAMS = 600


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> np.ndarray:
    """Hashed counts of the 1- to 3-letter grams of a text; other characters count as one space.

    Texts beyond a slice are counted slice by slice, so memory stays bounded.
    """
    counts = np.zeros(FEATURES)
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at:at + SLICE].lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        codes = np.where(_letters()[codes], codes, 32)
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        grams = codes
        for size in (1, 2, 3):
            mixed = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 12)
            counts += np.bincount(mixed.view(np.int64), minlength=FEATURES)
            grams = grams[:-1] * np.uint64(0x100000001B3) + codes[size:]
    return counts


def features(text: str) -> np.ndarray:
    """Square roots of the gram frequencies: a vector of length one."""
    counts = gram_counts(text)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language, all different in many bits.

    Up to five languages get every split of the languages into two groups; more
    get the best of several random codes of about ten bits per doubling.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = range(1, 2 ** (languages - 1))
        return np.array([[1 if split >> k & 1 else -1 for split in splits] for k in range(languages)])
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    codes = [rng.choice([-1, 1], (languages, bits)) for _ in range(50)]
    apart = lambda code: min((a != b).sum() for a, b in islice(combinations(code, 2), 20_000))
    return max(codes, key=apart)


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Share of each language: the softmax of the negative weighted losses of its codeword."""
        margins = x @ self.weights + self.bias
        loss = np.logaddexp(0, -self.codes * margins[..., None, :]) @ self.trust
        odds = np.exp(loss.min(-1, keepdims=True) - loss)
        return odds / odds.sum(-1, keepdims=True)


def fit(x: np.ndarray, labels: list[str], steps: int = 150, rate: float = 8.0, decay: float = 1e-4) -> Model:
    """Fit one logistic classifier per bit of the codewords by gradient descent with momentum."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    wanted = codes[np.searchsorted(languages, labels)].astype(np.float32)
    weights, bias = np.zeros((x.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    move, shift = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        pull = wanted / (1 + np.exp(wanted * (x @ weights + bias)))
        move = 0.9 * move + rate * (x.T @ pull / len(x) - decay * weights)
        shift = 0.9 * shift + rate * pull.mean(0)
        weights, bias = weights + move, bias + shift
    right = ((x @ weights + bias) * wanted > 0).mean(0)
    trust = np.clip(2 * right - 1, 0.01, 1)
    return Model(languages, codes, weights, bias, trust / trust.mean())


def train(docs: DataFrame, text: str, language: str, sample_per_language: int = 500) -> Model | None:
    """Fit a model on about ``sample_per_language`` documents of each language, chosen by a hash.

    Only vectors of fixed size of the sampled documents reach Spark's driver.
    Returns None when no row has both a text and a language.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = known.groupBy(F.col(language).alias("language")).count().collect()
    if not sizes:
        return None

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array([features(decoded(t.as_py())).tobytes() for t in texts], pa.binary())

    share = F.create_map(*(F.lit(v) for r in sizes for v in (r["language"], min(1.0, sample_per_language / r["count"]))))
    order = F.xxhash64(text)
    chosen = known.where(F.pmod(order, F.lit(1_000_000)) < 1_000_000 * share[F.col(language)])
    # A text with many copies is drawn with all of them: the limit keeps the sample bounded even then.
    rows = (chosen.select(text, F.col(language).alias("language"), order.alias("order"))
            .orderBy("order").limit(2 * sample_per_language * len(sizes))
            .select("language", vector(F.col(text).cast("binary")).alias("x")).collect())
    if not rows:
        return train(docs, text, language, 4 * sample_per_language)
    return fit(np.stack([np.frombuffer(r["x"], np.float32) for r in rows]), [r["language"] for r in rows])


def prediction(text: Column, model: Model | None, ambiguous_below: float = 0.5) -> Column:
    """Struct of ``language``, ``score`` (0 to 1), ``ambiguous`` and ``rejected`` for a text column.

    A text that is null or has no letter, and every text when there is no
    model, is ``und`` with score 0.  ``ambiguous`` marks scores below
    ``ambiguous_below``.  ``rejected`` marks texts that hold no language: those
    without letters, and ambiguous ones too long for that to be chance.
    """
    kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_()),
                      ("rejected", pa.bool_())])

    def predicted(text: str) -> dict:
        letters = any(map(str.isalpha, text))
        if not letters or model is None:
            return {"language": UNDETERMINED, "score": 0.0, "ambiguous": letters, "rejected": not letters}
        shares = model.probabilities(features(text))
        best = int(shares.argmax())
        unsure = bool(shares[best] < ambiguous_below)
        return {"language": model.languages[best], "score": float(shares[best]), "ambiguous": unsure,
                "rejected": unsure and 3 * len(text) > ENOUGH_GRAMS}

    @F.arrow_udf("struct<language: string, score: double, ambiguous: boolean, rejected: boolean>")
    def identified(texts: pa.Array) -> pa.Array:
        return pa.array([predicted(decoded(t.as_py())) for t in texts], kind)

    return identified(text.cast("binary"))
