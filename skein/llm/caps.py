"""Find near-equal embeddings with spherical-cap filters.

A filter is a direction; a vector passes the filters it points to best.  The
directions are a product code: one codeword for each half of the vector, 65,536
pairs in all, of which list decoding finds a vector's best without trying each.
Vectors that share a filter and a label are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.llm.components import components
from skein.llm.vectors import matrix, unit, usable
from skein.session import materialize

CODEWORDS = 256
CELL = 2_000


def codebook(half: int, size: int) -> np.ndarray:
    """Random directions for one half of the vectors, the same everywhere."""
    words = np.random.default_rng(half).normal(size=(CODEWORDS, size))
    return words / np.linalg.norm(words, axis=1, keepdims=True) / 2**0.5


def cap_filters(rows: np.ndarray, within: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and filters: those at most ``within`` below the row's best filter."""
    half = (rows.shape[1] + 1) // 2
    left, right = rows[:, :half] @ codebook(0, half).T, rows[:, half:] @ codebook(1, rows.shape[1] - half).T
    best = right.max(axis=1)
    least = left.max(axis=1) + best - within
    # Only codewords that reach the threshold with the best of the other half are tried with the rest.
    row, first = np.nonzero(left + best[:, None] >= least[:, None])
    at, second = np.nonzero(left[row, first][:, None] + right[row] >= least[row][:, None])
    return row[at], first[at] * CODEWORDS + second


def compare_cell(rows: np.ndarray, filters: list[np.ndarray], here: int, weights: np.ndarray, parts: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row the weight of its links that this filter counts, and its first row of those it is connected to.

    A pair that shares several filters is counted at the smallest of them.
    With ``parts``, only pairs of different parts are compared.
    """
    linked = rows @ rows.T >= least
    np.fill_diagonal(linked, False)
    if parts is not None:
        linked &= parts[:, None] != parts[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    counts, first = np.zeros(len(rows), np.int64), np.arange(len(rows))
    if len(some):
        linked = linked[np.ix_(some, some)]
        smaller = [f[f < here] for f in (filters[i] for i in some)]
        names, place = np.unique(np.concatenate(smaller), return_inverse=True)
        held = np.zeros((len(some), len(names)), np.float32)
        held[np.repeat(np.arange(len(some)), [len(f) for f in smaller]), place] = 1
        counts[some] = (linked & (held @ held.T == 0)) @ weights[some]
        reached = np.arange(len(some))
        while True:
            near = np.minimum(reached, np.where(linked, reached[None, :], len(some)).min(axis=1))
            if (near == reached).all():
                break
            reached = near
        first[some] = some[reached]
    return counts, first


def near_vectors(embeddings: DataFrame, least: float = 0.98, within: float = 0.05) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link when their labels are equal and not null and their cosine is at
    least ``least``.  ``component_id`` is the smallest ``vec_id`` that links lead
    to; that row is ``kept``.  Null, zero and non-finite vectors link with
    nothing.  Equal vectors are searched once.  Larger ``within`` finds more of
    the pairs just above ``least``, at more comparisons.
    """
    rows = materialize(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label"), "caps-rows")
    known = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull())
    same = materialize(known.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")), "caps-same")

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                row, passed = cap_filters(unit(matrix(batch.column(batch.schema.get_field_index("embedding")))), within)
                all_filters = pa.array(np.split(passed, np.flatnonzero(np.diff(row)) + 1), pa.list_(pa.int64()))
                table = batch.append_column("filters", all_filters).take(pa.array(row))
                yield table.append_column("filter", pa.array(passed))

    added = [T.StructField("filters", T.ArrayType(T.LongType())), T.StructField("filter", T.LongType())]
    posts = materialize(same.mapInArrow(post, T.StructType([*same.schema.fields, *added])), "caps-posts")
    # A crowded filter is compared in cells of two parts, so no task gets all its rows.
    crowded = posts.groupBy("label", "filter").count().where(F.col("count") > CELL).select("label", "filter", F.ceil(F.col("count") * 2 / CELL).cast("int").alias("parts"))
    posts = posts.join(materialize(crowded, "caps-crowded"), ["label", "filter"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    posts = posts.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    posts = posts.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other", "parts")
    cell = ["label", "filter", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cells() -> Iterator[pa.Table]:
            held = None
            for batch in batches:
                table = pa.Table.from_batches([batch])
                table = table if held is None else pa.concat_tables([held, table])
                keys = np.stack([table.column(c).to_numpy() for c in cell])
                ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
                for start, end in zip([0, *ends[:-1]], ends, strict=False):
                    if end - start > 1:
                        yield table.slice(start, end - start)
                held = table.slice(ends[-1] if len(ends) else 0)
            if held is not None and held.num_rows > 1:
                yield held

        for table in cells():
            table = table.combine_chunks()
            nodes, weights = table.column("node").to_numpy(), table.column("weight").to_numpy()
            filters = [np.array(f) for f in table.column("filters").to_pylist()]
            vectors = unit(matrix(table.column("embedding").combine_chunks()))
            parts = table.column("part").to_numpy() if table.column("low")[0] != table.column("high")[0] else None
            counts, first = compare_cell(vectors, filters, table.column("filter")[0].as_py(), weights, parts, least)
            hit = (counts > 0) | (first != np.arange(len(first)))
            if hit.any():
                yield pa.RecordBatch.from_pydict({"a": nodes[hit], "b": nodes[first[hit]], "links": counts[hit]})

    dealt = posts.repartition(*cell).sortWithinPartitions(*cell, "part", "node")
    found = materialize(dealt.mapInArrow(compare, "a long, b long, links long"), "caps-links")
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    joined = components(found)
    same = same.join(links, "node", "left").join(joined, "node", "left")
    same = materialize(same.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "caps-found")
    result = rows.join(same, ["label", "embedding"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
