"""Nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order.  Each pivot has an
inverted file of the vectors that name it, with its place in their order.  A
query adds up, over its own pivots' files, how well the places agree; that ranks
vectors by Spearman's footrule.  The best are ranked again by inner product.

Pivots compare angles, which order inner products only among vectors of one
length.  So all vectors are first lifted to the length of the longest by a
coordinate of their own, which is zero in queries: inner products stay as they are.

Equal vectors are one entry with their smallest ids, so copies neither crowd out
other vectors nor fill the pivots.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.vectors import unit, usable
from skein.session import materialize

BASE_BLOCK, QUERY_BLOCK = 8192, 4096


def lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """The rows divided by ``longest``, with one more coordinate that makes them unit vectors."""
    rows = rows / longest
    return np.hstack([rows, np.sqrt(np.maximum(1 - (rows**2).sum(axis=1, keepdims=True), 0))])


def pivot_order(rows: np.ndarray, pivots: np.ndarray, named: int) -> np.ndarray:
    """Each row's nearest pivots, nearest first."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :named]


class InvertedFiles:
    """The vectors of one block, posted under the pivots they name."""

    def __init__(self, order: np.ndarray, pivots: int):
        self.size, self.named = order.shape
        by_pivot = np.argsort(order, axis=None, kind="stable")
        self.rows, self.gains = by_pivot // self.named, (self.named - by_pivot % self.named).astype(np.int32)
        self.bounds = np.searchsorted(order.ravel()[by_pivot], np.arange(pivots + 1))

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """How well each vector's order agrees with one query's: the footrule distance, turned round.

        With missing pivots placed last, the distance is a constant less twice
        the sum, over shared pivots, of the smaller of the two distances from the end.
        """
        total = np.zeros(self.size, np.int32)
        for place, pivot in enumerate(order):
            part = slice(self.bounds[pivot], self.bounds[pivot + 1])
            total[self.rows[part]] += np.minimum(self.gains[part], self.named - place)
        return total


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = 2048, named: int = 64, share: float = 0.15) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest by inner product.

    Both tables have ``vec_id`` and ``embedding``; a query does not find its own
    id.  Null, zero and non-finite vectors take no part; repeated rows count once.
    Ties go to the smaller id.  The pivots are a sample of ``pivots`` different
    vectors; every vector is indexed.  Of each block of different vectors the best
    ``share`` by footrule is ranked exactly, at least ``10 * k``, with all that
    agree as well as the last of them; with a share of 1 the result is exact.  Blocks of queries meet blocks of vectors,
    so memory does not grow with either.
    """
    rows, asked = (t.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) for t in (vectors, queries))
    # One of the ids may be the query's own; no copy after the next k can be among its k nearest.
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("vec_ids"))
    rows, asked = materialize(copies.withColumn("vec_id", F.col("vec_ids")[0]), "nearest-rows"), materialize(asked, "nearest-queries")
    largest = F.array_max(F.transform("embedding", F.abs))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
    longest = rows.agg(F.max(largest * F.sqrt(squares))).first()[0]
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    if not sample:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    points = lifted(np.array([r["embedding"] for r in sample]), longest)
    named = min(named, len(points))
    blocks, query_blocks = -(-rows.count() // BASE_BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))

    def search(base: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(base) and len(wanted):
            base = base.sort_values("vec_id")
            ids, values = base["vec_ids"].to_numpy(), np.stack(base["embedding"])
            files = InvertedFiles(pivot_order(lifted(values, longest), points, named), len(points))
            likely = min(len(ids), max(10 * k, int(share * len(ids))) + 1)
            targets = np.stack(wanted["embedding"])
            for query, target, order in zip(wanted["vec_id"], targets, pivot_order(unit(targets), points[:, :-1], named), strict=True):
                agreement = files.agreement(order)
                best = np.flatnonzero(agreement >= np.partition(agreement, -likely)[-likely])
                scores = values[best] @ target
                first = np.lexsort((best, -scores))[: k + 1]
                near, scores = np.concatenate(ids[best[first]]), np.repeat(scores[first], [len(i) for i in ids[best[first]]])
                near, scores = near[near != query], scores[near != query]
                top = np.lexsort((near, -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": near[top], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def cells(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        return table.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    base = cells(rows, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    wanted = cells(asked, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    found = base.cogroup(wanted).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
