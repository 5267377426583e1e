"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie a node's neighbours (the larger ones, or the smaller ones and itself) to the smallest of them."""
    a, b = F.col("a"), F.col("b")
    both = edges.unionAll(edges.select(b.alias("a"), a.alias("b"))) if larger else edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "components-least")
    tied = both.join(least, "a")
    if larger:
        tied = tied.where(b > a).select(b.alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(b.alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return materialize(tied.where(a != b).distinct(), "components-edges")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``edges`` but those smallest ones.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops do
    not matter.  Large and small stars alternate until nothing changes, which
    takes about as many rounds as the logarithm of the number of nodes.
    """
    edges = materialize(edges.select("a", "b").where("a != b").distinct(), "components-edges")
    before = None
    while True:
        edges = _star(_star(edges, True), False)
        # All edges lead to a smaller node, so the sum falls until every component is one star.
        now = edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
