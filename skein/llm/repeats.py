"""Remove passages that an earlier document, or an earlier place in the same one, already holds.

A window is a run of consecutive words.  Most windows occur once, so a count-min
sketch comes first: every task counts its windows in a few cells each, the counts
of all tasks are added, and a window with a small cell in any row is known to be
unique.  Cells can only count too much, so no repeated window is lost.  The
second pass groups the other windows exactly, by 96-bit hashes, to find each
one's first place.

Equal windows have equal anchors: the shorter run of words in them with the
smallest hash.  The sketch counts anchors, about six times fewer than windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.llm.shingles import BASE, BYTES_AT_ONCE, ODD, mix, powers, word_hashes
from skein.session import materialize

CHUNK = 2**16
CELLS_AT_ONCE = 4_000_000
MOST_CELLS = 2**29  # in each row: 128 MB for the sketch in a Python worker
SPANS = "first long, second int, doc_id long, check int, start int, length int, known boolean"
FIRST_DOCUMENT = -(2**63)  # stands for a null doc_id


def _rolled(hashes: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of every run of ``length`` of ``hashes``."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(base, len(hashes)))])
    return mix((sums[length:] - sums[:-length]) * powers(pow(base, -1, 2**64), len(hashes))[: max(len(sums) - length, 0)])


def _anchors(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window its anchor's place, and the hashes of all runs that can be anchors."""
    length = (words + 1) // 2
    runs = _rolled(hashes, length, BASE)
    # The place in the low bits lets the leftmost of equal runs win.
    least = (runs & ~np.uint64(2**32 - 1)) | np.arange(len(runs), dtype=np.uint64)
    width, span = words - length + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & np.uint64(2**32 - 1)).astype(np.int64), runs


def _hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, about half a megabyte at a time, which bounds its memory."""
    piece = np.cumsum([len(t or "") for t in texts]) // BYTES_AT_ONCE
    firsts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
    parts = [word_hashes(texts[a:b], fold=False) for a, b in zip(firsts, firsts[1:])]
    before = np.cumsum([0, *(len(h) for h, _ in parts[:-1])])
    return np.concatenate([h for h, _ in parts]), np.concatenate([ends + n for (_, ends), n in zip(parts, before, strict=True)])


class Windows:
    """The windows of several texts: where each starts, and its anchor."""

    def __init__(self, texts: list[str | None], words: int):
        self.hashes, ends = _hashes(texts)
        starts = np.concatenate([[0], ends[:-1]])
        counts = np.maximum(ends - starts - words + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.start = np.arange(len(self.text)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.place = self.start + starts[self.text]
        if len(self.place):
            anchors, self.runs = _anchors(self.hashes, words)
            self.anchor = anchors[self.place]

    def cells(self, places: np.ndarray, bits: int) -> list[np.ndarray]:
        """The cells, one in each row of the sketch, of the anchors at ``places``."""
        found = self.runs[places]
        return [(found >> np.uint64(64 - bits)).astype(np.int64), (mix(found * ODD[3]) >> np.uint64(64 - bits)).astype(np.int64) + (1 << bits)]


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list[list], list[str | None]]]:
    """All columns but the last, and the last one's texts, about ``length`` characters at a time."""
    keys, texts, size = [], [], 0
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns[:-1]]
        for i, text in enumerate(batch.column(batch.num_columns - 1)):
            texts.append(text.as_py())
            keys.append([c[i] for c in columns])
            size += len(texts[-1] or "")
            if size >= length:
                yield keys, texts
                keys, texts, size = [], [], 0
    if texts:
        yield keys, texts


def repeated_cells(docs: DataFrame, words: int, bits: int, block: int) -> np.ndarray:
    """The merged sketch: for each cell a bit that says whether it counted two or more.

    Two rows of ``2**bits`` cells.  Tasks pass on the cells they met, two bytes
    each, by chunks of the sketch.
    """

    def chunks(held: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.sort(np.concatenate(held))
        found, firsts = np.unique(cells // CHUNK, return_index=True)
        parts = np.split((cells % CHUNK).astype(np.uint16), firsts[1:])
        return pa.RecordBatch.from_pydict({"chunk": pa.array(found, pa.int32()), "cells": pa.array([p.tobytes() for p in parts], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for _, texts in _blocks(batches, block):
            windows = Windows(texts, words)
            if len(windows.place):
                # Neighbouring windows often share an anchor: each place counts once.
                held += windows.cells(np.unique(windows.anchor), bits)
            if sum(map(len, held)) > CELLS_AT_ONCE:
                yield chunks(held)
                held = []
        if held:
            yield chunks(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                table, cells = counts.setdefault(chunk, np.zeros(CHUNK, np.uint8)), np.frombuffer(cells.as_buffer(), np.uint16)
                # The cells are sorted: one that counts again follows itself.
                again = cells[1:][cells[1:] == cells[:-1]]
                table[cells] = np.minimum(table[cells] + 1, 2)
                table[again] = 2
        if counts:
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(counts, pa.int32()), "cells": pa.array([np.packbits(t >= 2).tobytes() for t in counts.values()], pa.binary())})

    schema = "chunk int, cells binary"
    # As many rows as the sketch has chunks, however many texts there are.
    found = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).toArrow()
    table = np.zeros(max((2 << bits) // CHUNK, 1) * CHUNK // 8, np.uint8)
    for chunk, cells in zip(found["chunk"].to_pylist(), found["cells"], strict=True):
        table[chunk * CHUNK // 8 : (chunk + 1) * CHUNK // 8] = np.frombuffer(cells.as_py(), np.uint8)
    return table


def candidate_windows(docs: DataFrame, table: np.ndarray, words: int, bits: int, block: int) -> DataFrame:
    """The first place in a block of texts of each window that may be repeated, and what the block itself shows to be repeated.

    The latter are ``known`` and meet no others: ``first`` and ``second`` are their own place.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _blocks(batches, block):
            windows = Windows(texts, words)
            if not len(windows.place):
                continue
            places, back = np.unique(windows.anchor, return_inverse=True)
            likely = np.ones(len(places), bool)
            for cells in windows.cells(places, bits):
                likely &= (table[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
            kept = np.flatnonzero(likely[back])
            text, start, place = windows.text[kept], windows.start[kept], windows.place[kept]
            doc_id, check = np.array(keys, np.int64).T[:, text]
            hashes = np.stack([_rolled(windows.hashes, words, int(b))[place] for b in ODD[:2]])
            order = np.lexsort((start, check, doc_id, *hashes))
            new = np.ones(len(order), bool)
            new[1:] = (hashes[:, order[1:]] != hashes[:, order[:-1]]).any(0)
            first = order[new][np.cumsum(new) - 1]
            later = (doc_id[order] != doc_id[first]) | (check[order] != check[first]) | (start[order] != start[first])
            firsts, later = order[~later], np.sort(order[later])
            # Spans that overlap or touch in one text become one.
            opens = np.ones(len(later), bool)
            opens[1:] = (text[later[1:]] != text[later[:-1]]) | (start[later[1:]] > start[later[:-1]] + words)
            opened, closed = later[opens], later[np.append(opens[1:], True)[: len(later)]]
            rows = np.concatenate([firsts, opened])
            columns = {
                "first": np.concatenate([hashes[0, firsts].view(np.int64), doc_id[opened] ^ start[opened]]),
                "second": np.concatenate([hashes[1, firsts], start[opened].view(np.uint64)]).astype(np.uint32).view(np.int32),
                "doc_id": doc_id[rows],
                "check": check[rows].astype(np.int32),
                "start": start[rows].astype(np.int32),
                "length": (start[np.concatenate([firsts, closed])] + words - start[rows]).astype(np.int32),
                "known": np.arange(len(rows)) >= len(firsts),
            }
            found = pa.RecordBatch.from_pydict(columns)
            yield from (found.slice(i, 50_000) for i in range(0, found.num_rows, 50_000))

    return docs.select("doc_id", "check", "text").mapInArrow(find, SPANS)


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Texts without their spans, each given as the first word's place times 2**32 plus the place behind the last."""
    for texts, spans in batches:
        rows = []
        for text, removed in zip(texts, spans, strict=True):
            words = (text or "").encode().split()
            kept, gone = words, 0
            if removed is not None:
                edges = np.bincount(removed >> 32, minlength=len(words) + 1) - np.bincount(removed & 0xFFFFFFFF, minlength=len(words) + 1)
                keep = np.cumsum(edges)[: len(words)] == 0
                kept, gone = compress(words, keep.tolist()), len(words) - int(keep.sum())
            rows.append((b" ".join(kept).decode(), len(words), gone))
        yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, words: int = 20, block: int = 4_000_000) -> DataFrame:
    """``docs`` with ``text`` cut down to its kept words, ``n_words`` before and ``n_removed``.

    A word goes if a window of ``words`` words over it also starts earlier: in a
    document with a smaller ``doc_id``, or before it in the same one.  Windows are
    those of the input, whatever else is removed.  Words are runs without ASCII
    white space; the kept ones are joined by one space.  A null text has none.

    A null ``doc_id`` comes before all others.  Rows that share a ``doc_id`` go in
    the order of their texts' checksums; equal rows stay alike.  Other columns
    pass through; those named like the new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    doc_id, check = F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_DOCUMENT)), F.hash("text")
    keyed = docs.where("text is not null").select(doc_id.alias("doc_id"), check.alias("check"), "text")
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(size // 8, CHUNK).bit_length(), MOST_CELLS.bit_length() - 1)
    found = candidate_windows(keyed, repeated_cells(keyed, words, bits, block), words, bits, block)
    # A block of texts passes on one place of a window, so a group has no more rows than there are blocks.
    place = F.struct("doc_id", "check", "start")
    later = found.withColumn("_first", F.min(place).over(Window.partitionBy("first", "second"))).where(F.col("known") | (F.col("_first") != place))
    span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("start") + F.col("length")
    spans = materialize(later.groupBy("doc_id", "check").agg(F.collect_list(span).alias("spans")), "repeats-spans")
    rows = docs.select(doc_id.alias("doc_id"), check.alias("check"), F.struct("*").alias("row"))
    kept = rows.join(spans, ["doc_id", "check"], "left").select("row", _without("row.text", "spans").alias("kept"))
    return kept.select(*(F.col(f"kept.{c}" if c == "text" else f"row.{c}").alias(c) for c in docs.columns), "kept.n_words", "kept.n_removed")
