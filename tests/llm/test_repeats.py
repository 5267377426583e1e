"""Removed passages against a plain search of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from skein.llm import repeats
from skein.llm.repeats import remove_repeats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows: list[tuple], words: int) -> list[tuple]:
    """doc_id, kept text, number of words and of removed ones; for different doc_ids."""
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        tokens = WORDS.findall(text or "")
        gone = set()
        for i in range(len(tokens) - words + 1):
            window = tuple(tokens[i : i + words])
            if window in seen:
                gone.update(range(i, i + words))
            seen.add(window)
        found.append((doc_id, " ".join(t for i, t in enumerate(tokens) if i not in gone), len(tokens), len(gone)))
    return found


def made_up_rows(seed: int, documents: int) -> list[tuple]:
    """Invented texts of few different words, with shared passages, copies and loops."""
    pick = random.Random(seed)
    passages = [" ".join(pick.choices("abcdefgh", k=pick.randint(3, 40))) for _ in range(8)]
    texts = [None, "", " \t\n", "x " * 70, "a b c " * 30, "Ä b  " * 12]
    for _ in range(documents - len(texts)):
        parts = [pick.choice(passages) if pick.random() < 0.4 else " ".join(f"w{pick.randrange(10**6)}" for _ in range(pick.randint(0, 30))) for _ in range(pick.randint(0, 6))]
        texts.append(pick.choice([" ", "\n", "  "]).join(parts))
    texts += texts[-10:]
    ids = [None, *pick.sample(range(-(10**12), 10**12), len(texts) - 1)]
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("words", "block"), [(20, 16_000_000), (5, 300), (1, 2_000), (2, 50)])
def test_kept_words_equal_a_plain_search(spark, words, block):
    rows = made_up_rows(words, 200)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = [tuple(r) for r in remove_repeats(docs, words, block).collect()]
    assert sorted(got, key=str) == sorted(expected(rows, words), key=str)


def test_no_rows_repeated_rows_and_other_columns(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(1, "a b c a b", "x", 5), (1, "a b c a b", "x", 5), (2, "b c d", "y", 6)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, known string, n_words long"), words=2)
    assert found.columns == ["doc_id", "text", "known", "n_words", "n_removed"]
    assert sorted(map(tuple, found.collect())) == [(1, "a b c", "x", 5, 2), (1, "a b c", "x", 5, 2), (2, "d", "y", 3, 2)]


def test_equal_windows_have_equal_anchors():
    windows = repeats.Windows(["a b c d e f g h i j"] * 2 + ["x a b c d e f g y"], 6)
    runs = windows.runs[windows.anchor]
    assert np.array_equal(runs[:5], runs[5:10]) and np.array_equal(runs[:2], runs[11:13])
