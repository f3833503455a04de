"""What each document filter removes, alone and behind the others.

Documents are counted by the set of filters they fail, which leaves at most
2 ** n cells for n filters, whatever the number of documents.  A Gray-code walk
over all subsets of filters then finds how many documents each subset keeps;
every order of the filters is a path through these states, and what a step does
is the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_earlier_copy(docs: DataFrame, id_column: str, content: str, name: str) -> DataFrame:
    """Add column ``name``: whether a row with a smaller id has equal ``content``.

    Rows that share the smallest id are all first.  A null id is neither an
    earlier nor a later copy; null contents equal each other.
    """
    first = docs.where(F.col(id_column).isNotNull()).groupBy(F.col(content).alias("_content")).agg(
        F.min(id_column).alias("_first"))
    # Joined by id as well as content, so that the copies of one text are spread over the tasks.
    is_first = (F.col(id_column) == F.col("_first")) & F.col(content).eqNullSafe(F.col("_content"))
    return (docs.join(first, is_first, "left")
            .withColumn(name, F.col(id_column).isNotNull() & F.col("_first").isNull()).drop("_content", "_first"))


def survivors(masks: np.ndarray, sizes: np.ndarray, filters: int) -> np.ndarray:
    """What each subset of the filters keeps, indexed by the subset's bits.

    ``masks`` holds the bits of the filters that a cell fails and ``sizes`` its
    counts, one row per cell.  Neighbouring subsets of the walk differ in one
    filter, so a step only touches the cells that fail this filter: a cell is
    out while any of its failures is active.
    """
    kept = np.zeros((1 << filters, sizes.shape[1]), np.int64)
    running, subset = sizes.sum(axis=0), 0
    kept[0] = running
    active_failures = np.zeros(len(masks), np.int64)
    for step in range(1, 1 << filters):
        toggled = step & -step
        subset ^= toggled
        cells = masks & toggled != 0
        if subset & toggled:
            running = running - sizes[cells & (active_failures == 0)].sum(axis=0)
            active_failures[cells] += 1
        else:
            active_failures[cells] -= 1
            running = running + sizes[cells & (active_failures == 0)].sum(axis=0)
        kept[subset] = running
    return kept


def order_steps(kept: np.ndarray, names: list[str]) -> Iterator[tuple]:
    """Every order of the filters, step by step, from what each subset keeps.

    Yields order, step, filter, and the numbers kept, removed, redundant,
    failing only this filter, and lost of each further count.
    """
    everything = len(kept) - 1
    paths = []
    for order in permutations(range(len(names))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            paths.append((order, step, k, after, kept[before] - kept[after]))
            before = after
    shapley = [sum(int(gone[0]) for _, _, f, _, gone in paths if f == k) for k in range(len(names))]
    for order, step, k, after, gone in paths:
        failing = kept[0, 0] - kept[1 << k, 0]
        unique = kept[everything ^ 1 << k, 0] - kept[everything, 0]
        yield ("".join(names[f] for f in order), step, names[k], kept[after, 0], gone[0], failing - gone[0], unique,
               *gone[1:], shapley[k])


def filter_interactions(docs: DataFrame, part: str, filters: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """How the filters act together, for every order in which they can be applied.

    ``filters`` maps a short name to the condition under which a document fails;
    ``losses`` maps a name to the documents whose removal is counted as
    ``<name>_lost``.  A null condition is false.  Returns one row per part,
    order and step: ``part, filter_order`` (the names run together), ``step,
    filter, kept`` after the step, ``removed`` by it, ``redundant`` (failing,
    but removed earlier), ``unique_fails`` (failing no other filter), the
    losses, and ``shapley`` (what the filter removes, summed over all orders).
    There are n! orders of n filters, so this is meant for a handful.  A null
    part is a part of its own; an empty table has none.
    """
    names = list(filters)
    counted = ["documents", *losses]
    bits = [F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(filters.values())]
    cells = (docs.select(F.col(part).alias("part"), sum(bits[1:], bits[0]).alias("mask"), F.lit(1).alias("documents"),
                         *(F.when(lost, 1).otherwise(0).alias(name) for name, lost in losses.items()))
             .groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in counted)))
    columns = ["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
               *(f"{name}_lost" for name in losses), "shapley"]

    def walked(part_cells: pd.DataFrame) -> pd.DataFrame:
        kept = survivors(part_cells["mask"].to_numpy(), part_cells[counted].to_numpy(), len(names))
        rows = pd.DataFrame(order_steps(kept, names), columns=columns)
        rows.insert(0, "part", part_cells["part"].iloc[0])
        return rows

    kinds = {"filter_order": "string", "step": "int", "filter": "string"}
    schema = ", ".join(f"`{c}` {kinds.get(c, 'bigint')}" for c in columns)
    return cells.groupBy("part").applyInPandas(walked, f"part {docs.schema[part].dataType.simpleString()}, {schema}")
