"""Merkle trees over the rows of a table, with a proof for every row.

Rows are leaves.  Those of one group, in order, are hashed ``width`` at a time
until one digest is left, the group's; those of all groups are hashed on in the
same way to the root.

Proofs come from pointer jumping: each node starts with the digests of its
siblings and a pointer to its parent.  A join of the nodes with themselves adds
what the pointed-to node holds and moves the pointer as far again, so a few joins
reach the root from any depth.  Leaves, the many, join once, with their finished
parents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import materialize

LOCAL_BITS = 33  # monotonically_increasing_id counts a partition's rows in these
NO_STEPS = "cast(array() as array<struct<left: binary, right: binary>>)"


def digest_of(*values: Column) -> Column:
    """SHA-256 of values laid end to end: null is ``-``, others their UTF-8 length, ``:`` and themselves."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``index``, from 0 within the tree, and ``size``, the tree's number of nodes."""
    placed = materialize(nodes.orderBy("tree", *order).withColumn("_at", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("_at", LOCAL_BITS).alias("_part")
    # One row for each tree in each sorted partition.
    runs = placed.groupBy("tree", part).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("tree").orderBy("_part")) - F.col("_n")
    runs = runs.select("tree", "_part", "_first", before.alias("_before"), F.sum("_n").over(Window.partitionBy("tree")).alias("size"))
    found = placed.withColumn("_part", part).join(runs, ["tree", "_part"])
    return found.withColumn("index", F.expr("_at - _first + _before")).drop("_part", "_first", "_before", "_at")


def _climb(nodes: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of ``width`` until one node is left in each tree: the runs of every level, and those last nodes.

    A run has ``members`` and ``up``, the name of the node it becomes.  A lone
    first node is a run of its own that becomes nothing new.
    """
    levels, tops, level = [], [], 0
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1 or not level:
        run = F.floor(F.col("index") / width)
        members = F.array_sort(F.collect_list(F.struct("index", *(c for c in nodes.columns if c not in ("tree", "size", "index")))))
        runs = nodes.groupBy("tree", "size", run.alias("run")).agg(members.alias("members"), F.min("node").alias("node"))
        up = F.when(F.col("size") == 1, F.col("node")).otherwise(F.concat_ws(":", "tree", F.lit(level + 1), "run"))
        runs = materialize(runs.withColumn("up", up).drop("node"), "merkle-level")
        levels.append(runs)
        whole = F.when(F.col("size") == 1, F.col("members")[0]["digest"]).otherwise(F.sha2(F.array_join("members.digest", ""), 256))
        size = F.ceil(F.col("size") / width)
        nodes = runs.select("tree", size.alias("size"), F.col("run").alias("index"), F.col("up").alias("node"), whole.alias("digest"))
        tops.append(nodes.where("size = 1").select("tree", "node", "digest"))
        nodes = nodes.where("size > 1")
        most, level = -(-most // width), level + 1
    return levels, reduce(DataFrame.unionAll, tops)


def _step() -> Column:
    """The siblings to the left and right of the member at ``_place``; none where a tree has one node only."""
    digests, at = F.col("members.digest"), F.col("_place")
    left, right = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.size(digests))
    step = F.struct(F.unhex(F.array_join(left, "")).alias("left"), F.unhex(F.array_join(right, "")).alias("right"))
    return F.when(F.col("size") == 1, F.expr(NO_STEPS)).otherwise(F.array(step))


def prove(rows: DataFrame, group: Column, order: Column, digest: Column, width: int = 8) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``: the siblings' digests at each level up to the root.

    Groups stand in the order of their UTF-8 bytes, null first, and so do the
    rows of one group by ``order``; rows with equal ``order`` go by ``digest``.
    Other columns pass through and must be sortable; those named like the three
    new ones are replaced.  An empty table gives an empty result.
    """
    rows = rows.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("-"))
    leaves = materialize(rows.select(tree.alias("tree"), order.alias("order"), digest.alias("digest"), F.struct(*rows.columns).alias("row")), "merkle-leaves")
    leaves = _numbered(leaves, "order", "digest").drop("order").withColumn("node", F.concat_ws(":", "tree", F.lit(0), "index"))
    (first, *inner), subroots = _climb(leaves, width)
    subroots = materialize(subroots, "merkle-subroots")
    upper, top = _climb(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "node", "digest"), "order").drop("order"), width)
    root = top.first()

    above = [*inner, *upper]
    pointers = reduce(DataFrame.unionAll, [r.where("size > 1").select("size", "up", "members", F.posexplode("members").alias("_place", "_member")) for r in above])
    pointers = materialize(pointers.select(F.col("_member.node").alias("node"), "up", _step().alias("path")), "merkle-pointers")
    for _ in range(len(above).bit_length()):
        ahead = pointers.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("path").alias("_path"))
        moved = pointers.where("up is not null").join(ahead, "up", "left")
        moved = moved.select("node", F.col("_up").alias("up"), F.concat("path", F.coalesce("_path", F.expr(NO_STEPS))).alias("path"))
        pointers = materialize(moved.unionAll(pointers.where("up is null")), "merkle-pointers")

    parents = first.join(pointers.select(F.col("node").alias("up"), F.col("path").alias("_path")), "up", "left")
    parents = parents.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    proved = parents.select("size", "members", "subroot", "_path", F.posexplode("members").alias("_place", "_member"))
    path = F.concat(_step(), F.coalesce("_path", F.expr(NO_STEPS)))
    return proved.select("_member.row.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), path.alias("path"))


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(_hex(step["left"]), node, _hex(step["right"])), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings' digests, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)
