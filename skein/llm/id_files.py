"""Token-id files: each id in the fewest bits that hold the vocabulary.

A file is a run of blocks of 65,536 ids, each packed at a fixed width, lowest
bits first.  A footer holds each block's byte offset and each document's id and
first position, so any document can be read alone:

    blocks | block offsets u64 | document starts u64 (one more than documents)
    | document ids i64 | trailer: blocks u64, documents u64, ids u64, width u32, magic 4s
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.files import create, new_file, open_file
from skein.llm.tokens import encoder
from skein.session import job_folder, materialize

BLOCK = 65_536
TRAILER = struct.Struct("<QQQI4s")
MAGIC = b"IDS1"
NO_ID = -(2**63)  # stands for a null document id
ROWS_AT_ONCE = 256
MANIFEST = "part int, path string, documents long, tokens long"


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each, lowest bits first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint64)[:, None] >> np.arange(width, dtype=np.uint64)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, count: int, width: int) -> np.ndarray:
    """The first ``count`` ids of a block packed at ``width`` bits."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count).astype(np.uint32)
    raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint64)
    bit = np.arange(count, dtype=np.int64) * width
    value = np.zeros(count, np.uint64)
    for k in range((width + 14) // 8):
        value |= raw[(bit >> 3) + k] << np.uint64(8 * k)
    return ((value >> (bit & 7).astype(np.uint64)) & np.uint64(2**width - 1)).astype(np.uint32)


class IdWriter:
    """Writes one file, a block at a time."""

    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.waiting, self.count = [], 0
        self.offsets, self.starts, self.doc_ids, self.tokens, self.at = [], [0], [], 0, 0

    def _write_block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.at)
        self.at += self.stream.write(data := pack_bits(ids, self.width)) or len(data)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.tokens += len(ids)
        self.starts.append(self.tokens)
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= BLOCK:
            held = np.concatenate(self.waiting)
            full = len(held) // BLOCK * BLOCK
            for i in range(0, full, BLOCK):
                self._write_block(held[i : i + BLOCK])
            self.waiting, self.count = [held[full:]], len(held) - full

    def close(self) -> None:
        if self.count:
            self._write_block(np.concatenate(self.waiting))
        for values, kind in ((self.offsets, "<u8"), (self.starts, "<u8"), (self.doc_ids, "<i8")):
            self.stream.write(np.array(values, kind).tobytes())
        self.stream.write(TRAILER.pack(len(self.offsets), len(self.doc_ids), self.tokens, self.width, MAGIC))
        self.stream.close()


class IdFile:
    """Reads one file, as a whole or a document at a time."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size()
        blocks, documents, self.tokens, self.width, magic = TRAILER.unpack(self.file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token-id file")
        footer = 8 * (blocks + 2 * documents + 1)
        self.end = size - TRAILER.size - footer
        data = self.file.read_at(footer, self.end)
        self.offsets = np.frombuffer(data, "<u8", blocks).astype(np.int64)
        self.starts = np.frombuffer(data, "<u8", documents + 1, 8 * blocks).astype(np.int64)
        self.doc_ids = np.frombuffer(data, "<i8", documents, 8 * (blocks + documents + 1))
        self.block, self.held = -1, np.zeros(0, np.uint32)

    def _load(self, block: int) -> np.ndarray:
        if block != self.block:
            start = int(self.offsets[block])
            stop = int(self.offsets[block + 1]) if block + 1 < len(self.offsets) else self.end
            count = min(BLOCK, self.tokens - block * BLOCK)
            self.block, self.held = block, unpack_bits(self.file.read_at(stop - start, start), count, self.width)
        return self.held

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        """The ids of the file's document number ``i``, reading only its blocks."""
        start, stop = int(self.starts[i]), int(self.starts[i + 1])
        if start == stop:
            return np.zeros(0, np.uint32)
        blocks = range(start // BLOCK, (stop - 1) // BLOCK + 1)
        return np.concatenate([self._load(b)[max(0, start - b * BLOCK) : stop - b * BLOCK] for b in blocks])


def write_ids(docs: DataFrame, tokenizer: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Returns the manifest, a row for each file: ``part`` (their order), ``path``,
    ``documents`` and ``tokens``.  Reads ``doc_id`` and ``text`` only.  A null
    text is empty and gives the end id alone; null ids come first; documents
    that share an id follow each other.  An empty table gives no file.  The
    folder, by default a new one in the shared checkpoint folder, must be on
    storage that PyArrow can write.
    """
    folder = folder or job_folder(docs.sparkSession, "token-ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer, end = encoder(tokenizer), None, np.array([end_id], "<u4").tobytes()
        path = new_file(folder, ".ids")
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                writer = writer or IdWriter(create(path), max(words.vocabulary_size - 1, end_id).bit_length())
                for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1).to_pylist()), strict=True):
                    writer.add(doc_id, np.frombuffer(ids + end, "<u4"))
        if writer:
            writer.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "documents": [len(writer.doc_ids)], "tokens": [writer.tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, MANIFEST), "token-id-manifest")


def read_ids(manifest: DataFrame) -> DataFrame:
    """Every document of the files in ``manifest``: ``doc_id``, ``start``, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = IdFile(path)
                for at in range(0, len(file), ROWS_AT_ONCE):
                    rows = range(at, min(at + ROWS_AT_ONCE, len(file)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([None if (d := int(file.doc_ids[i])) == NO_ID else d for i in rows], pa.int64()),
                            pa.array([first + int(file.starts[i]) for i in rows], pa.int64()),
                            pa.array([file[i].astype("<u4").tobytes() for i in rows], pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )

    # One row for each file, so this window is small at any size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, ids binary")
