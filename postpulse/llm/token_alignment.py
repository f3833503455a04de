"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers cut the same bytes, so their token ends are two rising lists.
Merging the lists visits each pair of tokens that overlap exactly once, and an
end that stands in both closes a group of tokens that cover the same bytes.
The merge is cut into independent pieces of equal work, each found by a binary
search on a diagonal of the merge.

How many documents link two token ids is counted over the whole corpus.  Texts
are handled in slices: a slice lists its distinct links once, so the counts
travel per slice and not per document.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import lists, slices
from postpulse.session import saved

#: How a byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token ends merged at once.
PIECE_ENDS = 1 << 16


class Encoder(NamedTuple):
    """Token ids of texts, each text with a space before it, and the bytes of every id."""

    encode: Callable[[list[str]], list[np.ndarray]]
    tokens: list[bytes]

    def covers(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == text


def byte_symbols() -> dict[str, int]:
    """The byte behind each printable symbol of a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the symbols from U+0100 on.
    """
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=4)
def byte_level_encoder(vocabulary: bytes) -> Encoder:
    """Encoder of a byte-level BPE file (JSON) whose ids follow the order of its merges.

    Strings of special tokens in a text are plain text.
    """
    model = json.loads(vocabulary)["model"]
    ids = model["vocab"]
    merged = [ids["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids do not follow the order of the merges")
    symbols = byte_symbols()
    tokens = [b""] * (max(ids.values()) + 1)
    for token, k in ids.items():
        tokens[k] = bytes(symbols[c] for c in token)
    single = {k for k, token in enumerate(tokens) if len(token) == 1}
    ranks = {tokens[k]: k for k in [*single, *merged]}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Encoder(lambda texts: [encoding.encode_to_numpy(" " + t).astype(np.int64) for t in texts], tokens)


@lru_cache(maxsize=4)
def piece_encoder(model: bytes) -> Encoder:
    """Encoder of a SentencePiece model with byte fallback that puts a space before each text."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else
              pieces.id_to_piece(k).replace("▁", " ").encode() for k in range(pieces.vocab_size())]
    return Encoder(lambda texts: [np.array(ids, np.int64) for ids in pieces.encode(texts, num_threads=1)], tokens)


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int) -> Iterator[tuple[slice, slice]]:
    """Cut the merge of two rising lists into pieces of about ``work`` entries that need nothing of each other.

    On the diagonal where ``i + j`` entries are merged, a binary search finds
    how many of them come from ``a``.  Equal ends stay in one piece.
    """
    merged = np.arange(0, len(a) + len(b) + work, work).clip(max=len(a) + len(b))
    low, high = np.maximum(0, merged - len(b)), np.minimum(merged, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = open_.copy()
        first[open_] = a[middle[open_]] <= b[merged[open_] - 1 - middle[open_]]
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    from_b = merged - low
    split = (low > 0) & (from_b < len(b))
    split[split] = a[low[split] - 1] == b[from_b[split]]
    from_b = from_b + split
    for i, j, k, m in zip(low[:-1], from_b[:-1], low[1:], from_b[1:]):
        if i < k or j < m:
            yield slice(i, k), slice(j, m)


class Alignment(NamedTuple):
    """Overlapping tokens as positions in ``a`` and ``b``, where each overlap ends, and the ends both share."""

    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray
    shared: np.ndarray


def aligned(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> Alignment:
    """Merge two rising lists of token ends over the same bytes."""
    found = [(np.empty(0, np.int64),) * 4]
    for of_a, of_b in merge_pieces(a, b, work):
        both = np.sort(np.concatenate([a[of_a], b[of_b]]), kind="stable")
        new = np.diff(both, prepend=-1) > 0
        ends = both[new]
        # An end that occurs twice closes a token of both and with them a group; groups go on over pieces without one.
        found.append((of_a.start + np.searchsorted(a[of_a], ends), of_b.start + np.searchsorted(b[of_b], ends), ends,
                      both[~new]))
    return Alignment(*map(np.concatenate, zip(*found)))


@lru_cache(maxsize=8)
def numerals(most: int, end: str) -> np.ndarray:
    """The decimal texts of 0 to at least ``most``, each followed by ``end``."""
    return np.array([f"{k}{end}" for k in range(1 << most.bit_length())], "S")


def group_texts(ids_a: np.ndarray, ids_b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray, cuts: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text: its groups, ids of both sides in order.

    ``upto_a`` and ``upto_b`` count the tokens up to the end of each group, and
    ``cuts`` the groups up to the end of each text.
    """
    def written(ids: np.ndarray, last: np.ndarray, end: str) -> np.ndarray:
        out = numerals(int(ids.max(initial=0)), ",")[ids]
        out[last] = numerals(int(ids.max(initial=0)), end)[ids[last]]
        return out

    size_a, size_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
    parts = [written(ids_a, upto_a - 1, "|"), written(ids_b, upto_b - 1, ";")]
    texts = np.empty(len(ids_a) + len(ids_b), max((p.dtype for p in parts), key=lambda t: t.itemsize))
    texts[np.arange(len(ids_a)) + np.repeat(upto_b - size_b, size_a)] = parts[0]
    texts[np.arange(len(ids_b)) + np.repeat(upto_a, size_b)] = parts[1]
    ends = np.concatenate([[0], upto_a + upto_b])[cuts].tolist()
    return [texts[start:end].tobytes().translate(None, b"\0")[:-1].decode() for start, end in zip([0, *ends], ends)]


def aligned_slice(texts: list[str | None], a: Encoder, b: Encoder) -> dict[str, np.ndarray | list]:
    """Alignment of each text, and the distinct links of all of them.

    Per text: ``n_a, n_b, n_groups, n_links, groups``.  ``links`` holds the
    distinct links (id of ``a`` times 2 ** 32, plus id of ``b``) and ``documents``
    how many texts have each; ``used, times`` name the links of one text after
    the other, ``until`` where those of each text end.
    """
    present = [k for k, t in enumerate(texts) if t]
    ids: list[list[np.ndarray]] = [[np.empty(0, np.int64)] * len(texts) for _ in range(2)]
    given = [texts[k] for k in present]
    for k, text, of_a, of_b in zip(present, given, a.encode(given), b.encode(given)):
        whole = b" " + text.encode()
        if a.covers(of_a, whole) and b.covers(of_b, whole):
            ids[0][k], ids[1][k] = of_a, of_b
    counts = [np.array([len(x) for x in side], np.int64) for side in ids]
    ids_a, ids_b = (np.concatenate([np.empty(0, np.int64), *side]) for side in ids)
    sizes = [np.array([len(t) for t in e.tokens], np.int64) for e in (a, b)]
    ends = [np.cumsum(size[x]) for size, x in zip(sizes, (ids_a, ids_b))]
    found = aligned(*ends)
    # Every text ends with a shared end, so no link or group crosses texts.
    text_ends = np.concatenate([[0], ends[0]])[np.cumsum(counts[0])]
    groups = np.searchsorted(found.shared, text_ends, "right")
    overlaps = np.searchsorted(found.ends, text_ends, "right")
    text_of = np.repeat(np.arange(len(texts)), np.diff(overlaps, prepend=0))
    links, place = np.unique(ids_a[found.a] << 32 | ids_b[found.b], return_inverse=True)
    used, times = np.unique(text_of * max(len(links), 1) + place, return_counts=True)
    owner, used = np.divmod(used, max(len(links), 1))
    upto = [np.searchsorted(e, found.shared, "right") for e in ends]
    return {"n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(groups, prepend=0), "n_links": np.diff(overlaps, prepend=0),
            "groups": group_texts(ids_a, ids_b, *upto, groups), "links": links,
            "documents": np.bincount(used, minlength=len(links)), "used": used, "times": times,
            "until": np.searchsorted(owner, np.arange(len(texts)), "right")}


PER_TEXT = ("n_a", "n_b", "n_groups", "n_links", "groups")
PER_SLICE = {"links": "bigint", "documents": "int", "used": "int", "times": "int", "until": "int"}


def token_alignments(docs: DataFrame, id_column: str, text: str, byte_level: bytes, pieces: bytes,
                     keep_groups: Callable[[Column], Column] = lambda groups: groups,
                     slice_bytes: int = 2_000_000) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document.

    ``byte_level`` and ``pieces`` are the contents of a byte-level BPE file (a)
    and a SentencePiece model (b).  Returns one row per document: its id,
    ``n_a, n_b`` tokens, ``n_groups`` of tokens that cover the same bytes,
    ``n_links`` (pairs of tokens that overlap), ``groups`` (``a1,a2|b1;a3|b2,b3``,
    or what ``keep_groups`` makes of it), ``n_best`` and ``count_sum``.  A link's
    count is the number of documents that hold its two ids linked; ``count_sum``
    adds it up over the links, and ``n_best`` counts the links with the highest
    count of their id in ``a``.  Null and empty texts, and those whose tokens do
    not give back the text with a space before it, have no tokens: zeros and an
    empty ``groups``.  Ids may repeat or be null.
    """
    id_field = docs.select(F.col(id_column).alias("id")).schema[0].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_encoder(byte_level), piece_encoder(pieces)
        for batch in batches:
            for part in slices(batch.column(1).cast(pa.binary()), slice_bytes):
                rows = batch.slice(part.start, part.stop - part.start)
                found = aligned_slice(rows.column(1).to_pylist(), a, b)
                of_texts = pa.StructArray.from_arrays([rows.column(0), *(pa.array(found[c]) for c in PER_TEXT)],
                                                      ["id", *PER_TEXT])
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [one(of_texts), *(one(pa.array(found[c], pa.int64() if t == "bigint" else pa.int32()))
                                      for c, t in PER_SLICE.items())], ["texts", *PER_SLICE])

    per_text = f"struct<id: {id_field}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string>"
    read_slices = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        read, f"texts array<{per_text}>, " + ", ".join(f"{c} array<{t}>" for c, t in PER_SLICE.items()))
    parts = saved(read_slices.select(
        F.monotonically_increasing_id().alias("slice"), *PER_SLICE,
        F.transform("texts", lambda t: t.withField("groups", keep_groups(t["groups"]))).alias("texts")), "alignments")

    held = parts.select("slice", F.posexplode(F.arrays_zip("links", "documents")).alias("place", "x"))
    counts = held.groupBy(F.col("x.links").alias("link")).agg(F.sum("x.documents").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("link", 32)))
    counts = counts.select("link", "count", (F.col("count") == highest).alias("best"))
    answers = (held.select("slice", "place", F.col("x.links").alias("link")).join(counts, "link").groupBy("slice")
               .agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("found")))

    @F.arrow_udf("array<struct<n_best: bigint, count_sum: bigint>>")
    def summed(count: pa.Array, best: pa.Array, used: pa.Array, times: pa.Array, until: pa.Array) -> pa.Array:
        rows = []
        for n, top, link, often, ends in zip(*map(lists, (count, best, used, times, until))):
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)
            rows.append([{"n_best": x, "count_sum": y} for x, y in zip(total(top[link] * often).tolist(),
                                                                      total(n[link] * often).tolist())])
        return pa.array(rows, pa.list_(pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])))

    known = lambda name: F.coalesce(f"found.{name}", F.array().cast("array<bigint>"))
    sums = summed(known("count"), F.coalesce("found.best", F.array().cast("array<boolean>")), "used", "times", "until")
    rows = parts.join(answers, "slice", "left").select(F.inline(F.arrays_zip(F.col("texts").alias("t"), sums.alias("s"))))
    return rows.select(F.col("t.id").alias(id_column), *(f"t.{c}" for c in PER_TEXT), "s.n_best", "s.count_sum")
