"""Sets of word shingles as 64-bit hashes, worked out for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skein.llm.worker import release

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15
ODD = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
BYTES_AT_ONCE = 500_000


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64."""
    h = (h ^ (h >> np.uint64(32))) * ODD[0]
    h = (h ^ (h >> np.uint64(29))) * ODD[1]
    return h ^ (h >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers from 0, modulo 2**64."""
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: list[str | None], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, one text after another, and where each text's words end.

    Words are runs without ASCII white space; ``fold`` takes A-Z in lower case.
    """
    data = [(t or "").encode(errors="surrogatepass") for t in texts]
    raw = np.frombuffer(b" " + b" ".join(d.lower() for d in data) + b" " if fold else b" " + b" ".join(data) + b" ", np.uint8)
    ends_of_texts = np.cumsum([len(d) + 1 for d in data])
    turns = np.flatnonzero(np.diff(SPACE[raw])) + 1
    starts, ends = turns[::2], turns[1::2]
    # A word's hash is a polynomial in its bytes: a difference of running sums, shifted to the word's start.
    sums = np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(raw)))
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * powers(pow(BASE, -1, 2**64), len(raw))[starts])
    return hashes, np.searchsorted(starts, ends_of_texts)


def shingle_sets(texts: list[str | None], words: int = 5) -> list[np.ndarray]:
    """Each text's different shingles of ``words`` words, as sorted hashes.

    A-Z counts as lower case.  A text with fewer words has its whole sequence as
    one shingle; one without words or null has none.
    """
    hashes, bounds = word_hashes(texts)
    rows = len(hashes) - words + 1
    joined = np.zeros(max(rows, 0), np.uint64)
    for k in range(words if rows > 0 else 0):
        joined += hashes[k : k + rows] * (ODD[k % 5] + np.uint64(2 * (k // 5)))
    joined, found, first = mix(joined), [], 0
    for last in bounds.tolist():
        if last - first >= words:
            found.append(np.unique(joined[first : last - words + 1]))
        elif last > first:
            short = hashes[first:last]
            found.append(mix((short * ODD[: len(short)] if len(short) <= 5 else short * powers(BASE, len(short))).sum(keepdims=True) + np.uint64(len(short))))
        else:
            found.append(np.zeros(0, np.uint64))
        first = last
    return found


def document_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The first column's value and the shingles of the second's text, row by row, about half a megabyte at a time."""
    release()
    for batch in batches:
        keys, texts, held, size = batch.column(0).to_pylist(), batch.column(1), [], 0
        first = 0
        for i in range(len(keys)):
            held.append(texts[i].as_py())
            size += len(held[-1] or "")
            if size >= BYTES_AT_ONCE or i == len(keys) - 1:
                yield from zip(keys[first : i + 1], shingle_sets(held, words), strict=True)
                first, held, size = i + 1, [], 0
