"""Align the tokens that two tokenizers make of the same texts.

Both cut the same bytes, so their tokens' ends are two rising sequences.  Where
an end stands in both, the texts' tokens fall into groups that cover equal bytes.

Merging the two sequences is split by merge paths: a binary search on each of
many evenly spaced diagonals finds how much of either sequence the merge has used
by then.  The pieces between them are equally long, whatever the texts, and are
merged on their own.  A group that crosses a piece's edge begins at the last
common end of an earlier piece, so stitching pieces is laying their common ends in
a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.tokens import TextEncoder
from skein.llm.worker import kept

PIECE = 2**16
TEXT_AT_ONCE = 1_000_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many items of the sorted ``a`` and ``b`` are among the first of their merge, for each of the ``diagonals``.

    Equal items stay together: if one is among the first, so is the other.
    """
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        used = np.zeros(len(low), bool)
        used[open_] = a[middle[open_]] <= b[diagonals[open_] - 1 - middle[open_]]
        low, high = np.where(open_ & used, middle + 1, low), np.where(open_ & ~used, middle, high)
    other = diagonals - low
    tied = (low > 0) & (other < len(b))
    tied[tied] = a[low[tied] - 1] == b[other[tied]]
    return low, other + tied


def common_items(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where items stand that two strictly rising sequences share, in each of them."""
    cuts_a, cuts_b = merge_path(a, b, np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b)))
    found = []
    for a0, a1, b0, b1 in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:]):
        _, in_a, in_b = np.intersect1d(a[a0:a1], b[b0:b1], assume_unique=True, return_indices=True)
        found.append((in_a + a0, in_b + b0))
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else (np.zeros(0, np.int64),) * 2


def _letters_of_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others as letters from U+0100 on."""
    same = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in same} | {chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in same)}


class Aligner:
    """Encodes texts with a byte-level tokenizers file (A) and a SentencePiece model (B) and aligns their tokens."""

    def __init__(self, a_file: str, b_file: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = TextEncoder(a_file, True), SentencePieceProcessor(model_file=b_file)
        letters = _letters_of_bytes()
        entries = sorted(self.a.tokenizer.get_vocab(with_added_tokens=True).items(), key=lambda e: e[1])
        self.a_bytes = [bytes(map(letters.__getitem__, token)) for token, _ in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        # What each id writes into the groups, first inside its side of a group, then at that side's end.
        self.names = [f"{i}{end}" for count, ends in ((len(self.a_bytes), ",|"), (len(pieces), ",;")) for i in range(count) for end in ends]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both tokenizers' ids of every text; none where a text is empty or its tokens' bytes are not the text."""
        a_ids = [np.frombuffer(ids, "<u4") for ids in self.a.encode([f" {t}" if t else "" for t in texts])]
        b_ids = [np.array(ids, np.uint32) for ids in self.b.encode([t or "" for t in texts], num_threads=1)]
        none = np.zeros(0, np.uint32)
        for i, text in enumerate(texts):
            whole = f" {text}".encode() if text else b""
            if not whole or any(b"".join(map(table.__getitem__, ids[i].tolist())) != whole for table, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
                a_ids[i] = b_ids[i] = none
        return a_ids, b_ids

    def __call__(self, doc_ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
        a_ids, b_ids = self.encode(texts)
        a_ends, b_ends = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
        a, b = (np.concatenate(ids).astype(np.int64) for ids in (a_ids, b_ids))
        # A text's last tokens end together, so all texts are merged as one.
        in_a, in_b = common_items(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]))
        groups = np.searchsorted(in_a, a_ends)  # of all texts before each one

        # Each group's tokens of A come before its tokens of B.
        sizes_a, sizes_b = np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)
        names = np.empty(len(a) + len(b), np.int64)
        at_a = np.arange(len(a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)
        at_b = np.arange(len(b)) + np.repeat(np.cumsum(sizes_a), sizes_b)
        names[at_a], names[at_b] = 2 * a, 2 * (len(self.a_bytes) + b)
        names[at_a[in_a]] += 1
        names[at_b[in_b]] += 1
        ends = (a_ends + b_ends).tolist()
        shown = ["".join(map(self.names.__getitem__, names[i:j].tolist()))[:-1] for i, j in zip(ends, ends[1:])]

        linked = np.repeat(np.arange(len(texts)), np.diff(groups)) << 40 | (a[in_a] * len(self.b_bytes) + b[in_b])
        pairs, times = np.unique(linked, return_counts=True)
        offsets = pa.array(np.searchsorted(pairs >> 40, np.arange(len(texts) + 1)), pa.int32())
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_a": np.diff(a_ends),
            "n_b": np.diff(b_ends),
            "n_groups": np.diff(groups),
            "groups": pa.array(shown, pa.string()),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs & (2**40 - 1))),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        }
        return pa.RecordBatch.from_pydict(columns)


def aligner(a_file: str, b_file: str) -> Aligner:
    """One aligner for each Python worker."""
    return kept(Aligner, a_file, b_file)


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Every document's tokens in groups of equal bytes: ``a1,a2|b1;a3|b2,b3``, ids of A before ``|``, of B after it.

    A reads the text behind a space, which B adds itself.  Strings of special
    tokens in a text are plain text.  Two tokens that end together are linked:
    ``pairs`` has each different pair of linked ids as ``a * size of B + b``,
    ``times`` how often it is linked.

    Reads ``doc_id`` and ``text`` only.  Null and empty texts, and those that a
    tokenizer does not keep byte for byte, have no tokens, zeros and empty groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(a_file, b_file)
        for batch in batches:
            keys, texts, size, first = batch.column(0).to_pylist(), [], 0, 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= TEXT_AT_ONCE or i == batch.num_rows - 1:
                    yield found(keys[first : i + 1], texts)
                    texts, size, first = [], 0, i + 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def with_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum``, by how often each pair is linked in all documents.

    ``n_best`` counts the links whose pair is the most frequent one of its id of B,
    ties included; ``count_sum`` adds up the links' counts.

    The table of counts goes to all tasks.  The shorter of two linked tokens ends the
    longer one, so a token has at most two shorter partners for each of its bytes:
    the vocabularies bound the table at about a million pairs.
    """
    linked = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("n"))
    table = linked.toArrow().sort_by("pairs")
    pairs, counts = table["pairs"].to_numpy(), table["n"].to_numpy()
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, pairs % size_b, counts)
    best = counts == most[pairs % size_b]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(pairs, found.flatten().to_numpy())
            # A sum over each row's part of the flat lists.
            ends = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())])
            for name, each in (("n_best", times * best[at]), ("count_sum", times * counts[at])):
                sums = np.concatenate([[0], np.cumsum(each, dtype=np.int64)])
                batch = batch.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]]))
            yield batch.drop_columns(["pairs", "times"])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name not in ("pairs", "times")]
    return aligned.mapInArrow(look_up, ", ".join([*kept, "n_best long", "count_sum long"]))


def vocabulary_size(piece_model: str) -> int:
    """The number of ids of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_model).vocab_size()
