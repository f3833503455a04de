"""Benchmark passages in training documents, found with suffix arrays.

The documents of each Arrow batch are one shard.  The suffixes of the shard are
sorted, and every suffix of every benchmark item is looked up by binary search;
hits on neighbouring suffixes join into the longest verbatim matches.  Documents
are only mapped over: no row is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What each UTF-8 byte becomes before splitting: A-Z lower-cased; ASCII other than letters and digits separates.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
MATCHES = ("struct<n_words: bigint, matches: array<struct<start: bigint, words: bigint, item_id: string>>, "
           "items: array<string>>")
#: Suffixes sorted at once.
SHARD_SUFFIXES = 1 << 20


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class Suffixes:
    """Every different suffix of the benchmark items, cut to one window, as search bounds.

    A word is its four-byte vocabulary number; 0 stands for all words that no
    item has.  ``low`` and ``high`` bound the training suffixes that start with
    the window.  The items that hold window ``k`` are ``holders`` from
    ``first_holder[k]`` to ``first_holder[k + 1]``.  ``follows`` has, sorted,
    ``k * len(low) + j`` for each window ``j`` that comes a word after ``k`` in some item.
    """

    vocabulary: dict[bytes, int]
    item_ids: list[str | None]
    words: np.ndarray
    low: np.ndarray
    high: np.ndarray
    holders: np.ndarray
    first_holder: np.ndarray
    follows: np.ndarray
    window: int


def item_suffixes(items: list[tuple[str | None, bytes | None]], window: int) -> Suffixes:
    """Suffixes of (id, text) items; an item shorter than the window is one shorter window."""
    vocabulary: dict[bytes, int] = {}
    windows: dict[bytes, int] = {}
    held, follows = set(), set()
    for item, (_, text) in enumerate(items):
        numbers = b"".join(vocabulary.setdefault(w, len(vocabulary) + 1).to_bytes(4, "big") for w in words_of(text))
        before = None
        for at in range(0, max(4, len(numbers) - 4 * window + 4) if numbers else 0, 4):
            number = windows.setdefault(numbers[at:at + 4 * window], len(windows))
            held.add((number, item))
            if before is not None:
                follows.add((before, number))
            before = number
    size = 4 * window
    pairs = np.array(sorted(held), np.int64).reshape(-1, 2)
    links = np.array(sorted(follows), np.int64).reshape(-1, 2)
    return Suffixes(vocabulary, [i for i, _ in items], np.array([len(w) // 4 for w in windows], np.int64),
                    np.array(list(windows), f"S{size}"), np.array([w.ljust(size, b"\xff") for w in windows], f"S{size}"),
                    pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1)),
                    links[:, 0] * len(windows) + links[:, 1], window)


def window_hits(shard: np.ndarray, suffixes: Suffixes) -> np.ndarray:
    """Rows (window, start in shard) of all benchmark windows in a shard of vocabulary numbers.

    Documents in the shard are separated by 0.  Only suffixes that start with
    enough benchmark words to hold a window are sorted.
    """
    hits = [np.empty((2, 0), np.int64)]
    if len(suffixes.low):
        padded = np.concatenate([shard, np.zeros(suffixes.window, shard.dtype)]).astype(">u4")
        at = np.arange(len(padded))
        run_end = np.minimum.accumulate(np.where(padded == 0, at, len(padded))[::-1])[::-1]
        starts = np.flatnonzero(run_end - at >= suffixes.words.min())
        for cut in range(0, len(starts), SHARD_SUFFIXES):
            part = starts[cut:cut + SHARD_SUFFIXES]
            keys = np.ascontiguousarray(padded[part[:, None] + np.arange(suffixes.window)])
            keys = keys.view(suffixes.low.dtype)[:, 0]
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            first = np.searchsorted(keys, suffixes.low, "left")
            count = np.searchsorted(keys, suffixes.high, "right") - first
            which = np.repeat(np.arange(len(count)), count)
            within = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            hits.append(np.stack([which, part[order[first[which] + within]]]))
    return np.concatenate(hits, axis=1).T


def longest_matches(hits: np.ndarray, suffixes: Suffixes) -> np.ndarray:
    """Rows (start in shard, words, first window) of the longest matches that the hits form.

    A match goes on while its next window comes a word after the last one in some item.
    """
    window, start = hits[np.lexsort((hits[:, 1], suffixes.words[hits[:, 0]]))].T
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 1) | ~np.isin(window[:-1] * len(suffixes.low) + window[1:], suffixes.follows)
    head = np.flatnonzero(new)
    last = np.append(head[1:], len(start))[:len(head)] - 1
    return np.stack([start[head], start[last] + suffixes.words[window[last]] - start[head], window[head]], axis=1)


def matches_in(texts: list[bytes | None], suffixes: Suffixes) -> list[dict]:
    """Word count, longest matches and matched items of each text."""
    shards = []
    for text in texts:
        words = words_of(text)
        shards += [np.fromiter(map(suffixes.vocabulary.get, words, repeat(0)), np.uint32, len(words)),
                   np.zeros(1, np.uint32)]
    sizes = np.array([len(s) for s in shards[::2]], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    out = [{"n_words": int(n), "matches": [], "items": []} for n in sizes]
    hits = window_hits(np.concatenate(shards), suffixes) if shards else np.empty((0, 2), np.int64)
    if not len(hits):
        return out
    for start, words, window in longest_matches(hits, suffixes).tolist():
        doc = int(np.searchsorted(begins, start, "right")) - 1
        out[doc]["matches"].append({"start": start - int(begins[doc]), "words": words,
                                    "item_id": suffixes.item_ids[suffixes.holders[suffixes.first_holder[window]]]})
    in_doc = np.searchsorted(begins, hits[:, 1], "right") - 1
    found: dict[int, set[int]] = {}
    for doc, window in np.unique(np.stack([in_doc, hits[:, 0]], axis=1), axis=0).tolist():
        held = suffixes.holders[suffixes.first_holder[window]:suffixes.first_holder[window + 1]]
        found.setdefault(doc, set()).update(held.tolist())
    for doc, items in found.items():
        out[doc]["items"] = [suffixes.item_ids[k] for k in items]
    return out


def benchmark_matches(text: Column, items: DataFrame, item_id: str, item_text: str, window: int = 13,
                      block_chars: int = 16_000_000) -> Column:
    """Longest verbatim matches of at least ``window`` words between ``text`` and benchmark items.

    Returns a struct of ``n_words``, ``matches`` (start word, number of words,
    and the id of one item that has its beginning) and ``items``, the ids of all
    items with a window in the text.  Ids are strings.  A passage that many
    items share is searched and listed once.  The items are held in memory by
    each task, in blocks of about ``block_chars`` characters; a larger benchmark
    takes one pass of the same row for each block.  Null and empty texts have no
    words; items without words match nothing.
    """

    def located(block: Suffixes) -> Column:
        @F.arrow_udf(MATCHES)
        def matches(texts: pa.Array) -> pa.Array:
            return pa.array(matches_in(texts.to_pylist(), block), pa.struct(
                [("n_words", pa.int64()), ("matches", pa.list_(pa.struct(
                    [("start", pa.int64()), ("words", pa.int64()), ("item_id", pa.string())]))),
                 ("items", pa.list_(pa.string()))]))

        return matches(text.cast("binary"))

    items = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).cast("binary").alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_chars)
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k) if blocks > 1 else items
        found.append(located(item_suffixes([(r.item_id, r.text and bytes(r.text)) for r in block.collect()], window)))
    if blocks == 1:
        return found[0]
    return F.struct(found[0]["n_words"].alias("n_words"),
                    *(F.concat(*(f[name] for f in found)).alias(name) for name in ("matches", "items")))


def words_covered(matches: Column) -> Column:
    """Number of distinct words that lie in any match."""
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(F.array_sort(matches), zero, lambda seen, m: F.struct(
        F.greatest(seen["end"], m["start"] + m["words"]).alias("end"),
        (seen["hit"] + F.greatest(F.lit(0), m["start"] + m["words"] - F.greatest(seen["end"], m["start"])))
        .alias("hit")))["hit"]


def with_contamination(docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str, window: int = 13,
                       least_share: int = 20) -> DataFrame:
    """Add what each document shares with the benchmark.

    ``n_words`` and ``n_hit`` count the document's words and those inside a
    match, ``matches`` lists the matches, ``items`` the distinct ids of matched
    items, sorted as strings (null ids are left out), and ``contaminated`` is
    true when at least one in ``least_share`` words is hit.  Columns of these
    names are replaced.
    """
    found = docs.withColumn("_found", benchmark_matches(F.col(text), items, item_id, item_text, window))
    found = found.withColumns({
        "n_words": F.col("_found.n_words"), "n_hit": words_covered(F.col("_found.matches")),
        "items": F.array_sort(F.array_compact(F.array_distinct("_found.items"))),
        "matches": F.col("_found.matches")}).drop("_found")
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 AND {least_share} * n_hit >= n_words"))
