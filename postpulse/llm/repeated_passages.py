"""Removal of passages that an earlier document already holds.

Every window of consecutive words gets a Rabin-Karp hash.  The hashes are
counted in buckets spread over the cluster; each window that a smaller document
id holds as well is reported back to its document, where overlapping windows
merge into the longest removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import slices

#: Odd multipliers of the polynomial hashes, modulo 2 ** 64: of the hash that tells windows apart, and of that which deals them.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
DEALING = np.uint64(0xC2B2AE3D27D4EB4F)
KEPT = "struct<n_words: bigint, removed: array<struct<start: bigint, words: bigint>>, kept: string>"


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int, multiplier: np.uint64 = MULTIPLIER) -> np.ndarray:
    """Rabin-Karp hash of each window of ``width`` word hashes, by its first word."""
    windows = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width if len(windows) else 0):
        windows = windows * multiplier + hashes[k:k + len(windows)]
    return windows


def dealt(hashes: np.ndarray, width: int, buckets: int) -> np.ndarray:
    """The bucket of each window."""
    return ((window_hashes(hashes, width, DEALING) >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)


def repeats(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each hash at its smallest document, and of its repeats in greater ones, once per document."""
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    smallest = d[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(h) else d
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (d[1:] == d[:-1])
    return np.sort(order[new]), order[(d > smallest) & ~again]


def grouped(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Distinct keys, and for each the values of the columns as Arrow lists."""
    order = np.argsort(keys, kind="stable")
    distinct, begins = np.unique(keys[order], return_index=True)
    ends = pa.array(np.append(begins, len(keys)), pa.int32())
    return distinct, [pa.ListArray.from_arrays(ends, pa.array(c[order])) for c in columns]


def repeated_windows(docs: DataFrame, width: int, bucket_bytes: int = 8_000_000) -> DataFrame:
    """The windows that a smaller id holds too: one row of ``doc_id, hash`` for each.

    ``docs`` has ``doc_id`` (bigint) and ``text`` (binary).  Windows repeated
    among the texts that are read together are settled there, so a very common
    passage sends few entries to its bucket.  There is a bucket for each
    ``bucket_bytes`` of text.  A window is dealt by a second hash of all its
    words: no passage makes a bucket larger than others, and windows read apart
    count as equal only if both hashes agree, which tells more of them apart the
    more buckets there are.
    """
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bucket_bytes

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1), bucket_bytes):
                words = [word_hashes(t.as_py().split()) for t in batch.column(1)[part.start:part.stop]]
                hashes = np.concatenate([window_hashes(w, width) for w in words]).view(np.int64)
                deal = np.concatenate([dealt(w, width, buckets) for w in words])
                docs_of = np.repeat(ids[part], [max(0, len(w) - width + 1) for w in words])
                first, again = repeats(hashes, docs_of)
                bucket, (of, by) = grouped(deal[first], docs_of[first], hashes[first])
                yield pa.RecordBatch.from_arrays([pa.array(bucket), of, by], ["bucket", "docs", "hashes"])
                known, (of, by) = grouped(docs_of[again], docs_of[again], hashes[again])
                yield pa.RecordBatch.from_arrays([pa.array(-1 - known % buckets), of, by], ["bucket", "docs", "hashes"])

    def settled(bucket: pa.Table) -> pa.Table:
        docs_of, hashes = (bucket.column(c).combine_chunks().flatten().to_numpy() for c in ("docs", "hashes"))
        if bucket.column("bucket")[0].as_py() >= 0:
            _, again = repeats(hashes, docs_of)
            docs_of, hashes = docs_of[again], hashes[again]
        return pa.table({"doc_id": docs_of, "hash": hashes})

    sent = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(
        hashed, "bucket bigint, docs array<bigint>, hashes array<bigint>")
    return sent.groupBy("bucket").applyInArrow(settled, "doc_id bigint, hash bigint")


def removed(text: bytes | None, hashes: np.ndarray | None, width: int) -> dict:
    """The text without the words of the windows whose hashes are given."""
    words = (text or b"").split()
    if hashes is None:
        return {"n_words": len(words), "removed": [], "kept": b" ".join(words)}
    hit = np.isin(window_hashes(word_hashes(words), width).view(np.int64), hashes)
    depth = np.zeros(len(words) + 1, np.int64)
    depth[:len(hit)] += hit
    depth[width:] -= hit[:len(depth) - width]
    gone = np.cumsum(depth)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    spans = [{"start": a, "words": b - a} for a, b in edges.reshape(-1, 2).tolist()]
    return {"n_words": len(words), "removed": spans, "kept": b" ".join(w for w, g in zip(words, gone) if not g)}


def without_repeated_passages(docs: DataFrame, id_column: str, text: str, width: int = 13) -> DataFrame:
    """Remove each word in a window of ``width`` words that also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared unchanged.  All
    windows are judged on the input.  Adds ``n_words``, ``removed`` (start word
    and number of words of each interval) and ``kept`` (the other words joined
    by one space), replacing columns of these names.  Rows that share an id do
    not remove from each other.  A null text has no words; a row with a null id
    keeps all its words and removes none elsewhere.
    """
    hashes = repeated_windows(docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                                          F.col(text).cast("binary").alias("text")), width)
    per_doc = hashes.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("hash").alias("_hashes"))

    @F.arrow_udf(KEPT)
    def kept(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = [removed(t.as_py(), h.values.to_numpy() if h.is_valid else None, width) for t, h in zip(texts, found)]
        return pa.array([r | {"kept": r["kept"].decode("utf-8", "replace")} for r in rows], pa.struct(
            [("n_words", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))),
             ("kept", pa.string())]))

    joined = docs.join(per_doc, F.col(id_column).cast("bigint") == F.col("_doc"), "left").drop("_doc")
    return (joined.withColumn("_kept", kept(F.col(text).cast("binary"), F.col("_hashes")))
            .withColumns({c: F.col(f"_kept.{c}") for c in ("n_words", "removed", "kept")}).drop("_kept", "_hashes"))
