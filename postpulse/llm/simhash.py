"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has one bit per bit position of the shingle hashes: the majority
vote of the document's shingles.  Documents link when their fingerprints differ
in few bits, and linked documents form groups.

Fingerprints are cut into tiles by the population counts of their four 16-bit
quarters.  A differing bit changes one of these counts by one, so two
fingerprints within the radius lie in tiles whose counts differ by no more than
the radius in sum; all other tile pairs are skipped unread.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.components import lowest_reachable
from postpulse.llm.tables import lists
from postpulse.session import saved

HASH_SEED = 42
QUARTERS = (0, 16, 32, 48)
CELL_BASE = 32
#: Shingles voted on, and fingerprint pairs compared, at once.
STEP = 1 << 16
PAIRS_AT_ONCE = 1 << 20


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one UTF-8 text, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle; a text without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    votes, total = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, total, STEP):
        part = words[at:at + STEP + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash fingerprint of a text column as a bigint; null and blank texts give 0."""

    @F.arrow_udf("bigint")
    def computed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return computed(text.cast("binary"))


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same values: each value with the lowest it reaches."""
    values, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(at, 2)
    lowest, before = np.arange(len(values)), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        low = np.minimum(lowest[a], lowest[b])
        np.minimum.at(lowest, a, low)
        np.minimum.at(lowest, b, low)
        lowest = lowest[lowest]
    moved = lowest != np.arange(len(values))
    return values[moved], values[lowest[moved]]


def links_between(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of all pairs of two tiles whose fingerprints differ in at most ``radius`` bits."""
    found = [(left[:0], left[:0])]
    rows = max(1, PAIRS_AT_ONCE // max(1, len(right)))
    for at in range(0, len(left), rows):
        near = np.bitwise_count(left[at:at + rows, None] ^ right) <= radius
        if not near.any():
            continue
        i, j = np.nonzero(near)
        a, b = left[at:at + rows][i], right[j]
        if (apart := a != b).any():
            found.append(spanning_links(a[apart], b[apart]))
    if len(found) < 3:
        return found[-1]
    return spanning_links(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))


def near_links(fingerprints: DataFrame, radius: int, tile_rows: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Not every near pair is returned, but every near pair is connected through
    returned links.  A cell that holds more than ``tile_rows`` fingerprints is
    split into several tiles; the others stay whole, however large one is.
    """
    cell = sum((F.bit_count(F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit(0xFFFF))).cast("long")
                * CELL_BASE ** i for i, at in enumerate(QUARTERS)), F.lit(0).cast("long"))
    cells = fingerprints.select("fingerprint", cell.alias("cell"))
    # Four counts from 0 to 16 make at most 83,521 cells.
    sizes = F.broadcast(cells.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("splits")))
    tiles = (cells.join(sizes, "cell").groupBy("cell", F.pmod(F.xxhash64("fingerprint"), F.col("splits")).alias("split"))
             .agg(F.collect_list("fingerprint").alias("tile")))
    steps = [sum(d * CELL_BASE ** i for i, d in enumerate(ds))
             for ds in product(range(-radius, radius + 1), repeat=len(QUARTERS)) if sum(map(abs, ds)) <= radius]
    reach = tiles.select(F.explode(F.array(*(F.lit(s).cast("long") for s in steps if s >= 0))).alias("step"),
                         (F.col("cell") + F.col("step")).alias("cell"),
                         F.col("split").alias("other_split"), F.col("tile").alias("other"))
    pairs = reach.join(tiles, "cell").where("step > 0 OR other_split <= split").select("other", "tile")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(lists(batch.column(0)), lists(batch.column(1))):
                a, b = links_between(left, right, radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compared, "a bigint, b bigint")


def near_duplicate_groups(rows: DataFrame, id_column: str, radius: int = 3) -> DataFrame:
    """Add ``component_id`` to rows that have a ``fingerprint``: the smallest id of the row's group.

    Rows link when their fingerprints differ in at most ``radius`` bits; a
    group is all that links reach.  Equal fingerprints are compared once, so
    large groups of copies cost no pairs.  Null ids are never the smallest; a
    group of null ids has a null ``component_id``.  Columns called
    ``component_id`` are replaced; all other columns stay.  ``rows`` is read
    several times, so pass a written table.
    """
    distinct = saved(rows.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "fingerprints")
    groups = lowest_reachable(near_links(distinct, radius))
    linked = distinct.join(groups, distinct.fingerprint == groups.node)
    smallest = linked.groupBy("lowest").agg(F.min("first_id").alias("group_id"))
    named = linked.join(smallest, "lowest").select("fingerprint", "group_id")
    named = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return rows.drop("component_id").join(named, "fingerprint", "left")
