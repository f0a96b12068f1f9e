"""Exact search for the most similar vectors within groups.

The vectors of a group are dealt into blocks of bounded size, and every block
of searching vectors meets every block of candidates in a task of its own.  A
task multiplies the two blocks and returns a short list for each searching
vector; the lists of a vector are then merged.  However large a group is, its
work spreads over many tasks and only short lists are shuffled after them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: vectors in a block, about
BLOCK = 4096
#: two products of equal vectors may differ by this much, depending on their places in the blocks
ROUNDING = 1e-9


def similarities(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine similarity of neighbouring rows; 0 where one has no length."""
    lengths = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
    return np.clip(np.divide((x * y).sum(axis=1), lengths, out=np.zeros(len(x)), where=lengths > 0), -1, 1)


def best_of_block(x: np.ndarray, y: np.ndarray, y_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``x`` its ``k`` most similar rows of ``y``, ties by id: the pairs' rows and similarities."""
    unit = lambda v: v / np.where((n := np.sqrt((v * v).sum(axis=1, keepdims=True))) > 0, n, 1)
    rough = unit(x) @ unit(y).T
    k = min(k, len(y))
    edge = np.partition(rough, len(y) - k, axis=1)[:, len(y) - k]
    i, j = np.nonzero(rough >= edge[:, None] - ROUNDING)
    exact = similarities(x[i], y[j])
    order = np.lexsort((y_ids[j], -exact, i))
    i, j, exact = i[order], j[order], exact[order]
    first = np.searchsorted(i, np.arange(len(x)))
    kept = np.arange(len(i)) - first[i] < k
    return i[kept], j[kept], exact[kept]


def _dealt(vectors: DataFrame, group: str, id_col: str, block: int, name: str) -> tuple[DataFrame, DataFrame]:
    """The vectors with their block, and the number of blocks of each group."""
    sizes = vectors.groupBy(group).agg(F.ceil(F.count("*") / block).alias(f"{name}_blocks"))
    return vectors.join(sizes, group).withColumn(f"{name}_block", F.pmod(F.xxhash64(id_col), F.col(f"{name}_blocks"))), sizes


def most_similar(searching: DataFrame, candidates: DataFrame, vector: list[str], group: str, id_col: str, k: int,
                 block: int = BLOCK) -> DataFrame:
    """``id_col``, ``rank`` (from 1), ``similar`` (the candidate's id) and ``similarity``.

    Candidates are those with the same ``group``; ranks go by cosine
    similarity, ties by the smaller id.  A vector without candidates gives no
    row, one with fewer than ``k`` gives all of them.  Rows without a group
    match nothing."""
    columns = [group, id_col, *vector]
    wanted, wanted_sizes = _dealt(searching.select(columns), group, id_col, block, "x")
    held, held_sizes = _dealt(candidates.select(columns), group, id_col, block, "y")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    x = wanted.join(held_sizes, group).withColumn("y_block", every("y_blocks"))
    y = held.join(wanted_sizes, group).withColumn("x_block", every("x_blocks"))
    keys = [group, "x_block", "y_block"]
    ids = dict(searching.dtypes)[id_col]

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"id": a[id_col][:0], "similar": b[id_col][:0], "similarity": np.zeros(0)})
        i, j, found = best_of_block(a[vector].to_numpy(float), b[vector].to_numpy(float), b[id_col].to_numpy(), k)
        return pd.DataFrame({"id": a[id_col].to_numpy()[i], "similar": b[id_col].to_numpy()[j], "similarity": found})

    sent = [*keys, id_col, *vector]
    lists = (x.select(sent).groupBy(*keys).cogroup(y.select(sent).toDF(*sent).groupBy(*keys))  # both sides may come from one frame
             .applyInPandas(run, f"id {ids}, similar {ids}, similarity double"))
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar")
    return (lists.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
            .select(F.col("id").alias(id_col), "rank", "similar", "similarity"))
