"""Mixing sources to target weights by Pareto order sampling.

A source whose target is r times its size takes every document floor(r) times
for certain.  The words still wanted come from one more copy of some documents.
Longer documents are somewhat less likely to get it, so that a few very long
ones do not fill a source's share.  Documents are ranked by their random odds
divided by their odds of inclusion, and the lowest ranks are taken until the
source has its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import saved

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict, weights: dict, most: float = 3.0, total: float | None = None) -> dict:
    """Share ``total``, or the sum of all sizes, by weight; none gets more than ``most`` times its size.

    What a full source cannot take is shared again by weight among the others.
    """
    shares, left, open_ = {}, float(sum(sizes.values()) if total is None else total), dict(weights)
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > most * sizes[s]]
        if not full:
            return shares | {s: w * unit for s, w in open_.items()}
        for s in full:
            shares[s] = most * sizes[s]
            left -= shares[s]
            del open_[s]
    return shares


def inclusion(words: dict[int, int], wanted: float, length_power: float) -> dict[int, float]:
    """Chance of one more copy for documents of each length class, so that ``wanted`` words are expected.

    Class k has ``words[k]`` words in documents of 2**(k-1) words or more; the
    chance grows with the length to ``length_power`` and is at most 1.
    """
    words = {k: n for k, n in words.items() if n}
    shares = targets(words, {k: n * 2.0 ** (k * length_power) for k, n in words.items()}, 1, wanted)
    return {k: min(1.0, shares[k] / n) for k, n in words.items()}


def with_size(docs: DataFrame, text: str) -> DataFrame:
    """Add ``size``: the number of words between ASCII white space; 0 for a null text."""
    return docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))


def _cut(ranks: pd.DataFrame) -> pd.DataFrame:
    """Where one source stops taking documents: all ranks below ``cut``, a ``share`` of those at it, and ``extra``.

    Ranks after the cut are added while they fit, so whole documents fill the
    target closely.
    """
    ranks = ranks.sort_values("rank")
    gap = float(ranks["wanted"].iloc[0] - ranks["before"].iloc[0])
    through = ranks["words"].cumsum().to_numpy()
    at = int(np.searchsorted(through, gap, "right"))
    if at == len(ranks):
        return pd.DataFrame({"source": ranks["source"].iloc[:1], "cut": [np.inf], "share": [0.0], "extra": [[]]})
    gap -= through[at - 1] if at else 0
    words, rows = ranks["words"].iloc[at], ranks["rows"].iloc[at]
    share = np.floor(gap / words * rows) / rows
    gap, extra = gap - share * words, []
    for rank, more in zip(ranks["rank"].iloc[at + 1:], ranks["words"].iloc[at + 1:]):
        if 0 < more <= gap:
            extra.append(rank)
            gap -= more
    return pd.DataFrame({"source": ranks["source"].iloc[:1], "cut": ranks["rank"].iloc[[at]].to_numpy(),
                         "share": [share], "extra": [extra]})


def mixed(docs: DataFrame, source: str, id_column: str, weights: Sequence[float] = (1, 2, 3), most: float = 3.0,
          length_power: float = -0.25, seed: int = 1, bin_rows: int = 20_000) -> DataFrame:
    """Say how often each document, with its ``size`` in words, enters a mix of its corpus.

    The sources, sorted by code point with null last, take the ``weights`` in
    turn.  Adds ``source_size``, ``target`` (words the source should take),
    ``copies`` and ``taken`` (words in the copies), replacing columns of these
    names.  The chance of a further copy goes with the length to
    ``length_power``, lengths being rounded down to a power of two.  Repeated
    rows are documents of their own that share a rank.  Empty documents take
    part like those of one word.  Reruns agree: random numbers are hashes of the
    id, the size and ``seed``.

    Sources are named feeds that someone gives a weight, so a row for each of
    them and each length class is held in memory.  Ranks are summed in bins of about ``bin_rows``
    documents; only the bin in which a source reaches its target is sorted.
    """
    spark = docs.sparkSession
    u = (F.pmod(F.xxhash64(F.lit(seed), id_column, "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    docs = saved(docs.drop("source_size", "target", "copies", "taken").withColumns(
        {"_u": u, "_length": F.length(F.bin("size")), "_row": F.monotonically_increasing_id()}), "sizes")
    lengths: dict[str | None, dict[int, int]] = {}
    rows: Counter[str | None] = Counter()
    for name, length, words, count in docs.groupBy(source, "_length").agg(F.sum("size"), F.count("*")).collect():
        lengths.setdefault(name, {})[length] = words
        rows[name] += count
    order = sorted(lengths, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(lengths[s].values()) for s in order}
    goal = targets(sizes, {s: weights[k % len(weights)] for k, s in enumerate(order)}, most)
    plans = []
    for s in order:
        whole = int(goal[s] / sizes[s]) if sizes[s] else 0
        wanted = goal[s] - whole * sizes[s]
        chances = inclusion(lengths[s], wanted, length_power)
        plans += [(s, length, sizes[s], float(goal[s]), whole, chances.get(length, 0.0), wanted, 1 + rows[s] // bin_rows)
                  for length in lengths[s]]
    plan = spark.createDataFrame(plans, "_source string, _class int, source_size long, target double, whole long, "
                                        "part double, wanted double, bins long")
    ranked = (docs.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_source")) & (F.col("_length") == F.col("_class")))
              .withColumn("_rank", F.expr("CASE WHEN part > 0 THEN _u * (1 - part) / ((1 - _u) * part) END")))
    # The cut is near rank 1, where a bin of this scale holds at most about ``bin_rows`` documents whatever their odds.
    ranks = (ranked.where("part > 0 AND size > 0")
             .select(F.col("_source").alias("source"), "wanted", "size", F.col("_rank").alias("rank"),
                     F.floor(F.col("_rank") / (1 + F.col("_rank")) * F.col("bins")).alias("bin")))
    through = Window.partitionBy("source").orderBy("bin")
    last = (ranks.groupBy("source", "bin", "wanted").agg(F.sum("size").alias("words"))
            .withColumn("through", F.sum("words").over(through))
            .where("through > wanted AND through - words <= wanted")
            .select(F.col("source").alias("s"), F.col("bin").alias("b"), (F.col("through") - F.col("words")).alias("before")))
    cuts = (ranks.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
            .groupBy("source", "wanted", "before", "rank")
            .agg(F.sum("size").cast("double").alias("words"), F.count("*").alias("rows"))
            .groupBy("source").applyInPandas(_cut, "source string, cut double, share double, extra array<double>"))
    cuts = spark.createDataFrame(cuts.collect(), cuts.schema).withColumnRenamed("source", "_cut_source")
    more = F.expr("""part > 0 AND (cut IS NULL OR _rank < cut OR array_contains(extra, _rank)
                     OR _rank = cut AND pmod(xxhash64(_row), 1000000) < 1000000 * share)""")
    taken = (ranked.join(F.broadcast(cuts), F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
             .withColumn("copies", F.col("whole") + more.cast("long"))
             .withColumn("taken", F.col("copies") * F.col("size")))
    return taken.select(*docs.drop("_u", "_length", "_row").columns, "source_size", "target", "copies", "taken")
