"""Secrets in text: known formats, and strings that a battery of tests finds random.

Long tokens get an encoding by their alphabet.  A chi-squared test asks how
evenly the alphabet is used, compared with ordinary names and numbers of the
same length; a runs test and a serial-correlation test then rule out sequences
and patterns.  A false-discovery threshold over the whole corpus decides which
tokens are secrets; short tokens carry less evidence, so they need to look more
random.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
TOKEN = re.compile(rb"[A-Za-z0-9+/_-]{20,}")
#: What to test of a token that no encoding fits as a whole, such as a path that holds a key.
PART = re.compile(rb"[A-Za-z0-9_-]{20,}")
KINDS = ("assign", "access", "hex", "random")


@dataclass(frozen=True)
class Encoding:
    """An alphabet in value order; ``ordinary`` and ``triple`` are the chances that two and three
    symbols of an ordinary string of that alphabet are equal."""

    alphabet: bytes
    ordinary: float
    triple: float


#: Ordinary hexadecimal strings are decimal numbers; ordinary strings of letters follow English letter counts.
ENCODINGS = (
    Encoding(b"0123456789abcdef", 0.1, 0.01),
    Encoding(b"0123456789ABCDEF", 0.1, 0.01),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066, 0.0055),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 0.066, 0.0055),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.066, 0.0055),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", 0.066, 0.0055),
)


def encoding_of(token: bytes) -> Encoding | None:
    """The smallest alphabet that has all symbols of the token."""
    return next((e for e in ENCODINGS if not token.strip(e.alphabet) and not set(token) - set(e.alphabet)), None)


def below(z: float) -> float:
    """Chance that a standard normal value is below ``z``."""
    return erfc(-z / sqrt(2)) / 2


def chance_ordinary(token: bytes, pattern_level: float = 0.001) -> float:
    """Chance that an ordinary string of this length uses its alphabet as evenly as the token does.

    It is 1 when the token has no known encoding, or when its runs or its serial
    correlation would be this far from random in less than ``pattern_level`` of
    random strings.
    """
    encoding, n = encoding_of(token), len(token)
    if encoding is None or n < 3:
        return 1.0
    size = len(encoding.alphabet)
    values = np.array([encoding.alphabet.index(b) for b in token], float)
    equal, triple = encoding.ordinary, encoding.triple
    chi2 = size / n * (np.bincount(values.astype(int)) ** 2).sum() - n
    expected = size * (1 + (n - 1) * equal) - n
    spread = size / n * sqrt(2 * n * (n - 1) * equal * (1 - equal)
                             + 4 * n * (n - 1) * (n - 2) * max(0, triple - equal ** 2))
    high = values >= size / 2
    up = int(high.sum())
    if not 0 < up < n:
        return 1.0
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * up * (n - up) / n
    runs_z = (runs - mean) / max(1e-9, sqrt((mean - 1) * (mean - 2) / (n - 1)))
    centred = values - values.mean()
    serial_z = ((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum() + 1 / n) * sqrt(n)
    if min(2 * below(-abs(runs_z)), 2 * below(-abs(serial_z))) < pattern_level:
        return 1.0
    return below((chi2 - expected) / spread)


def long_tokens(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Start and bytes of every token to test."""
    for m in TOKEN.finditer(text):
        if encoding_of(m[0]):
            yield m.start(), m[0]
        else:
            yield from ((part.start(), part[0]) for part in PART.finditer(text, *m.span()))


def spans_of(text: bytes | None) -> list[dict]:
    """All candidate spans of a UTF-8 text, in code points; ``chance`` is 0 for the known formats."""
    text = text or b""
    known = [("assign", m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    known += [("access", m.span()) for m in ACCESS.finditer(text)] + [("hex", m.span()) for m in HEX.finditer(text)]
    found = [(a, KINDS.index(kind), b, 0.0) for kind, (a, b) in known]
    found += [(at, 3, at + len(token), chance_ordinary(token)) for at, token in long_tokens(text)]
    out, at, points = [], 0, 0
    for a, kind, b, chance in sorted(found):
        points += len(text[at:a].decode("utf-8", "replace"))
        at = a
        out.append({"start": points, "kind": kind, "end": points + len(text[a:b].decode("utf-8", "replace")),
                    "chance": chance})
    return out


def candidates(text: Column) -> Column:
    """Array of candidate spans: ``start``, ``kind`` (position in KINDS), ``end`` and ``chance``."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("chance", pa.float64())]))

    @F.arrow_udf("array<struct<start: bigint, kind: int, end: bigint, chance: double>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([spans_of(t.as_py()) for t in texts], kind)

    return found(text.cast("binary"))


def discovery_threshold(found: DataFrame, spans: str, false_share: float = 0.01) -> float:
    """Highest chance at which no more than ``false_share`` of the random tokens found are expected to be ordinary.

    This is the Benjamini-Hochberg rule over all tokens of the corpus, with
    chances rounded up to a thousandth of a power of ten, so that only a table
    of bounded size is sorted.
    """
    step = F.greatest(F.lit(-20_000), F.ceil(F.log10("chance") * 1000))
    bins = (found.select(F.explode(spans).alias("span")).where("span.kind = 3")
            .select(F.greatest("span.chance", F.lit(1e-20)).alias("chance")).groupBy(step.alias("step")).count()
            .orderBy("step").collect())
    total, seen, threshold = sum(r["count"] for r in bins), 0, 0.0
    for r in bins:
        seen += r["count"]
        chance = 10 ** (r["step"] / 1000)
        if chance * total <= false_share * seen:
            threshold = chance
    return threshold


def secrets(found: DataFrame, spans: str) -> DataFrame:
    """Keep, in the column ``spans``, the known formats and the tokens under the false-discovery threshold.

    ``found`` is read twice, so pass a written table.
    """
    threshold = discovery_threshold(found, spans)
    return found.withColumn(spans, F.filter(spans, lambda s: (s["kind"] < 3) | (s["chance"] <= threshold)))
