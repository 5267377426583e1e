"""Ranking helpers that stay distributed.

``top_k`` keeps the first ``k`` rows of a total order: Spark plans it as a
per-partition top-k followed by one small merge, so at most ``k`` rows per
partition ever move.  ``global_rank`` numbers every row of a total order
without funnelling the data through one task: a range-partitioned sort, then
per-partition offsets from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1.

    ``order`` must be a total order (end it with a unique key).  The window
    that numbers the rows only ever sees the ``k`` rows kept by the limit.
    """
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order``.

    ``order`` must be a total order.  The sorted rows, each tagged with its
    sort partition and index inside it, are written once under the shared
    checkpoint folder and read back, so the tags stay fixed however often
    the result is read and survive the loss of an executor.  A row's rank is
    its partition's offset plus its index.  The offsets table has one row per
    sort partition, a bound set by the shuffle partition count, which is what
    makes broadcasting it safe.
    """
    sorted_rows = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "global-rank")
    located = sorted_rows.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = located.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_local") + 1).drop("_mid", "_part", "_local", "_offset")
