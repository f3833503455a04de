"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are cut into bands by descending length.  A query skips each band whose
longest vector cannot reach the query's k-th best score so far.  Queries that
need about as many bands share a block, and a band is sent only to the blocks
that need it.  Within a band,
scores are summed over the leading directions of a singular value decomposition
first; the Cauchy-Schwarz bound on the rest rules out most vectors before their
exact scores are computed in integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import saved

FOUND = "query_id bigint, id bigint, score bigint"


def scaled(vector: Column, by: int = 256) -> Column:
    """Each component times ``by``, rounded down; null if the vector is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * by)))


def directions(vectors: DataFrame) -> np.ndarray:
    """Right singular vectors of a table of vectors, strongest first, from a sum of small Gram matrices."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    def gram(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch["vector"], width)
            total += x.T @ x
        yield pd.DataFrame({"gram": [total.ravel()]})

    parts = vectors.mapInPandas(gram, "gram array<double>")
    sums = (parts.select(F.posexplode("gram").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
            .orderBy("at").collect())
    if not sums:
        return np.eye(width)
    return np.linalg.eigh(np.array([r["value"] for r in sums]).reshape(width, width))[1][:, ::-1]


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of integer vectors as doubles, with zeros for missing trailing components."""
    out = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        out[k, :len(v)] = v
    return out


def best(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query_ids))
    q = query_ids[order]
    first = np.searchsorted(q, q, "left")
    order = order[np.arange(len(q)) - first < k]
    return pd.DataFrame({"query_id": query_ids[order], "id": ids[order], "score": scores[order]})


def band_scores(queries: pd.DataFrame, band: pd.DataFrame, rotation: np.ndarray, k: int, lead: int) -> pd.DataFrame:
    """Top scores of queries in one band of vectors; a query's ``floor`` is a score it need not go below."""
    width = len(rotation)
    q, x = matrix(queries["vector"], width), matrix(band["vector"], width)
    ids, query_ids = band["id"].to_numpy(), queries["id"].to_numpy()
    q_turned, x_turned = q @ rotation, x @ rotation
    q_rest, x_rest = (np.linalg.norm(m[:, lead:], axis=1) for m in (q_turned, x_turned))
    floor = queries["floor"].to_numpy(float) - 0.5
    found = []
    rows = max(1, 4_000_000 // max(1, len(x)))
    for at in range(0, len(q), rows):
        cut = slice(at, at + rows)
        bound = q_turned[cut, :lead] @ x_turned[:, :lead].T + np.outer(q_rest[cut], x_rest)
        i, j = np.nonzero((bound >= floor[cut, None]) & (query_ids[cut, None] != ids))
        for part in range(0, len(i), 500_000):
            a, b = i[part:part + 500_000] + at, j[part:part + 500_000]
            # Sums of products of integers below 2 ** 53 are exact in doubles.
            found.append(best(query_ids[a], ids[b], np.einsum("ij,ij->i", q[a], x[b]).astype(np.int64), k))
    if not found:
        return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)
    found = pd.concat(found)
    return best(found["query_id"].to_numpy(), found["id"].to_numpy(), found["score"].to_numpy(), k)


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5, band_rows: int = 8192, query_rows: int = 8192,
                       lead: int = 16) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, id, score``.

    ``vectors`` has a bigint ``id`` and an array of bigint ``vector``; rows that
    satisfy ``queries`` are the queries.  Ties go to the smaller id.  A vector
    is no candidate for a query of the same id; rows that share a query's id
    ask once, with the greatest of their vectors.  Rows with a null id or
    vector take no part; missing trailing components count as zero.  Queries
    meet the bands in blocks of ``query_rows``, so memory stays bounded for both.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda n, x: n + x * x))
    usable = vectors.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector", norm.alias("norm"))
    count = usable.count()
    banded = saved(usable.repartitionByRange(1 + count // band_rows, F.desc("norm"), "id")
                   .withColumn("band", F.spark_partition_id()), "bands")
    rotation = directions(banded)
    asked = saved(banded.where(queries).groupBy("id").agg(F.max("vector").alias("vector")).withColumn("norm", norm),
                  "queries")
    blocks = 1 + asked.count() // query_rows
    bands = saved(banded.groupBy("band").agg(F.max("norm").alias("longest")), "band-lengths")
    top = bands.agg(F.min("band")).first()[0] or 0

    def searched(asked: DataFrame, needed: DataFrame) -> DataFrame:
        """Search the bands that ``needed`` (``band, block``) lists for the queries of each block."""
        needed = saved(needed, "needed-bands")
        sent = needed.select(*(F.col(c).alias(c) for c in ("band", "block")))
        return ranked(asked.join(needed, "block").groupBy("band", "block")
                      .cogroup(banded.join(sent, "band").groupBy("band", "block"))
                      .applyInPandas(lambda q, x: band_scores(q, x, rotation, k, lead), FOUND), k)

    none_yet = F.lit(float("-inf"))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    first = saved(searched(asked.withColumns({"block": block, "floor": none_yet}),
                           asked.select(F.lit(top).alias("band"), block.alias("block")).distinct()), "first-band")
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    # The length that a vector needs to reach the floor; a query of length 0 scores 0 everywhere.
    least = F.when(F.col("norm") > 0, (F.col("floor") - 1) / F.col("norm")).otherwise(none_yet)
    lower = saved(asked.join(floors, "id", "left").withColumn("floor", F.coalesce(F.col("floor").cast("double"), none_yet))
                  .withColumn("least", least).repartitionByRange(blocks, "least", "id")
                  .withColumn("block", F.spark_partition_id()), "query-blocks")
    needed = (lower.groupBy("block").agg(F.min("least").alias("least"))
              .join(bands.where(F.col("band") != top), F.col("longest") >= F.col("least")).select("band", "block"))
    rest = searched(lower, needed)
    return ranked(first.drop("rank").union(rest.drop("rank")), k).select("query_id", "rank", "id", "score")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` best rows of each query, numbered from 1 in ``rank``."""
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
