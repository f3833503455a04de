"""Bounded-memory summaries: distinct counts, quantiles, heavy hitters, count-min.

All of these are mergeable aggregates, so Spark builds a sketch inside each
map task and merges sketches after the shuffle; the state per group is fixed
by the sketch parameters, not by the number of rows or distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers, about 0.8% relative error, and exact in
# practice for small sets, where the sketch still lists its hashed values.
HLL_LG_K = 14

# Rank accuracy of approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000

# Items tracked by frequent-item sketches; the count error is about
# 3.5 / (4/3 * tracked) of the group's total, well under 0.1%.
TOP_K_TRACKED = 20000

# Count-min sketch shape: 5 hash rows of 4096 counters.  Overestimates by at
# most e / 4096 (under 0.07%) of the group total with probability 1 - e^-5.
CMS_DEPTH = 5
CMS_WIDTH = 4096


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values (0 when all are null).

    The sketch takes hashes of the values, as it would skip an empty text.
    """
    c = F.col(col) if isinstance(col, str) else col
    hashed = F.when(c.isNotNull(), F.xxhash64(c))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)), F.lit(0)).cast("bigint")


def approx_quantiles(col: Column | str, probabilities: Sequence[float],
                     accuracy: int = PERCENTILE_ACCURACY) -> Column:
    """Values of a column at the given ranks, each one that occurs in the group."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(probabilities), accuracy)


def approx_top(col: Column | str, k: int, tracked: int = TOP_K_TRACKED) -> Column:
    """The ``k`` most frequent non-null values with estimated counts, most frequent first.

    An ``array<struct<item, count>>``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("approx_top_k", c, F.lit(int(k)), F.lit(int(tracked)))


def count_min_counts(occurrences: DataFrame, group: Sequence[str], item: str, count_name: str,
                     depth: int = CMS_DEPTH, width: int = CMS_WIDTH) -> DataFrame:
    """Per group and item, a count-min sketch estimate of the item's occurrences.

    Each occurrence adds 1 to one counter in each of ``depth`` hash rows of
    ``width`` counters kept per group; an item's estimate is its smallest
    counter.  The estimate never falls below the true count, and the counter
    table of a group never exceeds ``depth * width`` entries whatever its
    vocabulary.

    Occurrences are first combined per (group, item) inside the map tasks and
    shuffled once; the counter table and the list of items both come from
    that one shuffle, so the input is read and tokenized a single time.
    """
    combined = occurrences.groupBy(*group, item).agg(F.count(F.lit(1)).alias("_c"))
    rows = F.array(*[F.struct(F.lit(i).alias("row"),
                              F.pmod(F.xxhash64(F.col(item), F.lit(i)), F.lit(width)).alias("cell"))
                     for i in range(depth)])
    cells = (combined.select("*", F.explode(rows).alias("h"))
             .select(*group, item, "_c", F.col("h.row").alias("row"), F.col("h.cell").alias("cell")))
    counters = cells.groupBy(*group, "row", "cell").agg(F.sum("_c").alias("n")).alias("c")
    items = cells.select(*group, item, "row", "cell", "_c").alias("i")
    # Group keys may be null (a null language is a group of its own): match them null-safely.
    cond = [F.col(f"i.{k}").eqNullSafe(F.col(f"c.{k}")) for k in [*group, "row", "cell"]]
    estimates = items.join(counters, on=cond, how="inner")
    out = (estimates.groupBy(*[F.col(f"i.{k}").alias(k) for k in group], F.col(f"i.{item}").alias(item))
           .agg(F.min("c.n").alias(count_name), F.max("i._c").alias("_own")))
    # Every counter holds the item's own occurrences, so no estimate is below them.  Reading the
    # item's own count here also keeps both branches on the one shared shuffle of ``combined``.
    return out.where(F.col(count_name) >= F.col("_own")).drop("_own")


def top_items(items: DataFrame, key: str | Sequence[str], item: str, k: int, buckets: int = 64,
              tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``k`` most frequent items per ``key`` with estimated counts and the key's total.

    Items are split into ``buckets`` disjoint slices by their hash, one
    frequent-item sketch per (key, slice), so the sketches of a busy key are
    merged by many tasks instead of one.  Every item falls in exactly one
    slice, so the key's top ``k`` lie among the slices' top ``k``; the
    candidates (at most ``k * buckets`` per key) are ranked by a window.
    ``key`` may name several columns.  Columns: ``key, rank, item, count, total``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    sliced = items.select(*keys, item, F.pmod(F.xxhash64(F.col(item)), F.lit(buckets)).alias("_slice"))
    per_slice = sliced.groupBy(*keys, "_slice").agg(
        F.count(F.col(item)).alias("_n"), approx_top(F.col(item), k, tracked).alias("_top"))
    by_key = Window.partitionBy(*keys)
    with_total = per_slice.select(*keys, F.sum("_n").over(by_key).alias("total"), "_top")
    ranked = (with_total.select(*keys, "total", F.explode("_top").alias("_t"))
              .select(*keys, "total", F.col("_t.item").alias(item), F.col("_t.count").alias("count")))
    order = Window.partitionBy(*keys).orderBy(F.col("count").desc(), F.col(item))
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*keys, "rank", item, "count", "total"))
