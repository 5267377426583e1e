"""Put documents into shards of near equal size by a k-d tree.

The tree splits a node at the weighted median of its widest dimension, and goes
on until every leaf is one shard.  Medians are found by summing sizes in bins of
the dimension, then in finer bins within the one that holds the median: all
nodes of a level share each pass, and the driver sees bins only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import materialize

BINS = 1024
VALUE_BITS = 30


@dataclass
class Node:
    """Shards ``first`` to ``first + count - 1``; once split, the dimension and the largest key that goes left."""

    first: int
    count: int
    dimension: int = 0
    cut: int | None = None
    left: Node | None = None
    right: Node | None = None

    def leaf(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if self.cut is None:
            return F.lit(self.first)
        return F.when(F.col(f"_k{self.dimension}") <= self.cut, self.left.leaf()).otherwise(self.right.leaf())


def _cut_nodes(rows: DataFrame, nodes: list[Node], dimensions: int, tolerance: float) -> None:
    """Split every node of one level at its weighted median."""
    keys = [f"_k{d}" for d in range(dimensions)]
    bounds = rows.groupBy("_node").agg(F.sum("size").alias("size"), *[f(k).alias(f"{n}{k}") for k in keys for n, f in (("lo", F.min), ("hi", F.max))])
    found = {r["_node"]: r for r in bounds.collect()}
    searches = {}
    for node in nodes:
        left = node.count // 2
        node.left, node.right, node.cut = Node(node.first, left), Node(node.first + left, node.count - left), 0
        if r := found.get(node.first):
            node.dimension = max(range(dimensions), key=lambda d: (r[f"hi_k{d}"] >> 32) - (r[f"lo_k{d}"] >> 32))
            key = f"_k{node.dimension}"
            searches[node.first] = [node, r[f"lo{key}"], r[f"hi{key}"], 0, r["size"] * left / node.count]
    while searches:
        key = low = width = None
        for first, (node, lo, hi, _, _) in searches.items():
            here, step = F.col("_node") == first, (hi - lo) // BINS + 1
            inside = F.when(F.col(f"_k{node.dimension}").between(lo, hi), F.col(f"_k{node.dimension}"))
            key = F.when(here, inside) if key is None else key.when(here, inside)
            low = F.when(here, F.lit(lo)) if low is None else low.when(here, F.lit(lo))
            width = F.when(here, F.lit(step)) if width is None else width.when(here, F.lit(step))
        bins = rows.select("_node", "size", F.expr("0").alias("_zero"), key.alias("_key"), low.alias("_low"), width.alias("_width")).where("_key is not null")
        bins = bins.groupBy("_node", F.expr("(_key - _low) div _width").alias("bin")).agg(F.sum("size").alias("size")).collect()
        for first, search in list(searches.items()):
            node, lo, hi, before, target = search
            step = (hi - lo) // BINS + 1
            for b, size in sorted((r["bin"], r["size"]) for r in bins if r["_node"] == first):
                if before + size >= target:
                    break
                before += size
            start, end = lo + b * step, min(hi, lo + (b + 1) * step - 1)
            if size <= tolerance or start == end:
                node.cut = end if before + size - target < target - before else start - 1
                del searches[first]
            else:
                searches[first] = [node, start, end, before, target]


def shard(docs: DataFrame, dimensions: list[str], shards: int, text: str = "text", tolerance: float = 0.002) -> DataFrame:
    """``docs`` without its text, with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes and 8 more; null has none.  Shards hold
    near equal sums of it; ``slot`` counts a shard's documents from 0.
    ``dimensions`` names numeric columns; null is their smallest value.
    Documents with equal texts and dimensions stay together, but texts whose
    copies exceed ``tolerance`` of a shard are dealt out in parts of that size.
    With fewer texts than shards, some shards stay empty.
    """
    keep = [c for c in docs.columns if c not in {text, "size", "text_crc32", "shard", "slot"}]
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        *keep,
        (F.octet_length(content) + F.lit(8)).cast("long").alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"),
        F.xxhash64(content).alias("_text"),
        F.xxhash64("doc_id").alias("_row"),
        *[F.coalesce(F.col(d).cast("double"), F.lit(float("-inf"))).alias(f"_d{i}") for i, d in enumerate(dimensions)],
    )
    rows = materialize(rows, "shard-sizes")
    finite = [F.when(F.abs(f"_d{i}") < float("inf"), F.col(f"_d{i}")) for i in range(len(dimensions))]
    whole = rows.agg(F.sum("size").alias("size"), F.count("*").alias("rows"), *[f(c).alias(f"{n}{i}") for i, c in enumerate(finite) for n, f in (("lo", F.min), ("hi", F.max))]).first()
    most = max(1.0, tolerance * (whole["size"] or 0) / shards)

    # At most shards / tolerance texts are that large, whatever the input.
    large = rows.groupBy("_text").agg(F.sum("size").alias("_sum")).where(F.col("_sum") > most)
    large = large.select("_text", F.ceil(F.col("_sum") / most).alias("_parts"))
    rows = rows.join(F.broadcast(large), "_text", "left")
    unit = F.shiftrightunsigned(F.xxhash64("_text", F.pmod("_row", F.coalesce("_parts", F.lit(1)))), 32)

    def key(i: int) -> Column:
        lo, hi = whole[f"lo{i}"] or 0.0, whole[f"hi{i}"] or 0.0
        level = F.floor((finite[i] - lo) / ((hi - lo) or 1.0) * (2**VALUE_BITS - 1))
        return F.shiftleft(F.coalesce(level, F.lit(0)).cast("long"), 32) + unit

    rows = materialize(rows.select(*keep, "size", "text_crc32", "_row", *[key(i).alias(f"_k{i}") for i in range(len(dimensions))]), "shard-keys")
    root = Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        _cut_nodes(rows.withColumn("_node", root.leaf()), level, len(dimensions), most)
        level = [n for parent in level for n in (parent.left, parent.right) if n.count > 1]
    return _number(rows.withColumn("shard", root.leaf()), whole["rows"], shards).select(*keep, "size", "text_crc32", "shard", "slot")


def _number(rows: DataFrame, count: int, shards: int) -> DataFrame:
    """Gapless numbers within each shard: counted by part, then within the parts."""
    parts = int((count / shards) ** 0.5) + 1
    rows = rows.withColumn("_part", F.pmod("_row", F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    starts = rows.groupBy("shard", "_part").count().withColumn("_start", F.sum("count").over(before) - F.col("count")).drop("count")
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row", "size", "text_crc32")) - 1
    return rows.withColumn("_place", place).join(materialize(starts, "shard-starts"), ["shard", "_part"]).withColumn("slot", (F.col("_start") + F.col("_place")).cast("long"))
