"""Pack documents into training sequences of one length.

Hierarchical best fit: every task packs the pieces it has read, largest first,
each into the fullest sequence that still has room.  Nearly full sequences are
done.  The others become items themselves and meet those of other tasks in the
next round, until one task holds all that is left or a round gains nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.llm.tokens import MOST_WORDS, encoder
from skein.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids binary"
ROWS_AT_ONCE = 256
PLACES = "_bin long, _offset long, _filled long"

type Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _cutter(tokenizer: str, capacity: int, end_id: int, most_words: int) -> Step:
    """From ``doc_id`` and ``text`` to ``PIECES``, within a task."""
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, most_words).encode
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                rows = [
                    (doc_id, start // step, start // 4, len(ids := full[start : start + step]) // 4, ids)
                    for doc_id, full in zip(batch.column(0).to_pylist(), (i + end for i in encode(batch.column(1).to_pylist())), strict=True)
                    for start in range(0, len(full), step)
                ]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, most_words: int = MOST_WORDS) -> DataFrame:
    """Every document's token ids and ``end_id``, cut into pieces of ``capacity`` where longer.

    Reads ``doc_id`` and ``text`` only; other columns do not matter.  A null or
    empty text gives one piece with the end id alone, a null ``doc_id`` stays
    null, and repeated rows give repeated pieces.  ``ids`` holds little-endian
    unsigned 32-bit integers, ``start`` the number of the document's ids before
    the piece.  A Python worker keeps the ids of up to ``most_words`` words, about
    200 bytes each.
    """
    cut = _cutter(tokenizer, capacity, end_id, most_words)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each item its bin and its place there; for each bin what it holds. Largest items first."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: dict[int, list[int]] = {}
    free_sizes, free = 0, []  # bit n of free_sizes: some bin has n places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := free_sizes >> length:
            left = length + (fitting & -fitting).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                free_sizes ^= 1 << left
        else:
            left, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - left
        free[b] = left - length
        room.setdefault(free[b], []).append(b)
        free_sizes |= 1 << free[b]
    return bins, offsets, capacity - np.array(free, np.int64)


def _packer(capacity: int, number: int) -> Step:
    """Adds ``PLACES`` to the items of one task in round ``number``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        bins, offsets, filled = best_fit(table.column("length").to_numpy(), capacity)
        first = ((number << 22) + TaskContext.get().partitionId()) << 24
        for name, column in (("_bin", bins + first), ("_offset", offsets), ("_filled", filled[bins])):
            table = table.append_column(name, pa.array(column))
        yield from table.to_batches(max_chunksize=1_000)

    return place


def _pack_round(items: DataFrame, capacity: int, number: int) -> DataFrame:
    """``items`` with ``_bin``, ``_offset`` and ``_filled``, packed within each partition."""
    extra = [T.StructField(n, T.LongType()) for n in ("_bin", "_offset", "_filled")]
    return items.mapInArrow(_packer(capacity, number), T.StructType([*items.schema.fields, *extra]))


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, most_words: int = MOST_WORDS) -> DataFrame:
    """What ``pack`` makes of ``token_pieces``; a task needs one Python worker for both, not two."""
    cut, place = _cutter(tokenizer, capacity, end_id, most_words), _packer(capacity, 0)
    placed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: place(cut(batches)), f"{PIECES}, {PLACES}")
    return _pack_open(materialize(placed, "packing"), capacity)


def pack(pieces: DataFrame, capacity: int = 4096, nearly_full: float = 0.998, task_items: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one lies, without gaps.

    ``length`` is a piece's size, from 0 to ``capacity``; null counts as 0 and
    a larger one raises.  All other columns pass through; columns named like
    the two new ones are replaced.  A sequence that holds ``nearly_full`` of its
    capacity is not packed again.  No task of a later round gets much more than
    ``task_items`` items.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    items = pieces.drop("sequence_id", "offset", "_bin", "_offset", "_filled").withColumn("length", F.coalesce(F.col("length").cast("long"), F.lit(0)))
    too_long = F.raise_error(F.lit(f"a piece is longer than {capacity}")).cast("long")
    items = items.withColumn("length", F.when(F.col("length") <= capacity, F.col("length")).otherwise(too_long))
    return _pack_open(materialize(_pack_round(items, capacity, 0), "packing"), capacity, nearly_full, task_items)


def _pack_open(placed: DataFrame, capacity: int, nearly_full: float = 0.998, task_items: int = 100_000) -> DataFrame:
    """Pack the sequences of a first round that have room left, round by round."""
    names = [c for c in placed.columns if c not in ("_bin", "_offset", "_filled")]
    moves, last, before = [], placed, None
    while True:
        open_bins = last.where((F.col("_offset") == 0) & (F.col("_filled") < nearly_full * capacity)).groupBy("_bin").agg(F.max("_filled").alias("length"))
        count = open_bins.count()
        if count < 2 or (before is not None and count > 0.98 * before):
            break
        tasks = -(-count // task_items)
        dealt = open_bins.withColumnRenamed("_bin", "item")
        dealt = (dealt.repartition(tasks, "item") if tasks > 1 else dealt.repartition(1)).sortWithinPartitions("item")
        last = materialize(_pack_round(dealt, capacity, len(moves) + 1), "packing")
        moves.append(last)
        before = count
        if tasks == 1:
            break
    for move in moves:
        to = move.select(F.col("item").alias("_bin"), F.col("_bin").alias("_to"), F.col("_offset").alias("_by"))
        placed = placed.join(to, "_bin", "left").withColumns({"_bin": F.coalesce("_to", "_bin"), "_offset": F.col("_offset") + F.coalesce("_by", F.lit(0))}).drop("_to", "_by")
    return placed.select(*names, F.col("_bin").alias("sequence_id"), F.col("_offset").alias("offset"))
