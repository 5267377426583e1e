"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from skein.llm.jobs import document_proofs
from skein.llm.merkle import digest_of, folded, prove, siblings_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests: list[str], width: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings to the left and right, level by level."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, place in zip(paths, places, strict=True):
            first = place - place % width
            path.append(("".join(digests[first:place]), "".join(digests[place + 1 : first + width])))
        digests = [sha(*digests[i : i + width]) for i in range(0, len(digests), width)]
        places = [p // width for p in places]
    return digests[0], paths


def expected(rows: list[tuple], width: int = 8) -> list[tuple]:
    """doc_id, leaf, subroot, root, digest of all siblings, root folded from the tampered leaf."""
    import zlib

    groups: dict = {}
    for doc_id, text, lang, source, n_chars in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(lang, []).append((doc_id, leaf_digest(doc_id, source, lang, n_chars, text), text, source, n_chars))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([g[1] for g in groups[lang]], width) for lang in order}
    root, upper = climb([trees[lang][0] for lang in order], width)
    found = []
    for lang, top in zip(order, upper, strict=True):
        for (doc_id, leaf, text, source, n_chars), path in zip(groups[lang], trees[lang][1], strict=True):
            if text is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            node = leaf_digest(doc_id, source, lang, n_chars, text)
            for left, right in path + top:
                node = sha(left, node, right)
            found.append((doc_id, leaf, trees[lang][0], root, sha(*(a + b for a, b in path + top)), node, node == root))
    return found


def table(spark, folder, rows) -> str:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "de": 8}, {"en": 600, "fr": 65, None: 3, "É": 1} | {f"l{i}": 1 + i % 3 for i in range(20)}])
def test_proofs_equal_a_plain_tree(spark, tmp_path, sizes):
    rows, doc_id = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            doc_id += 7
            rows.append((doc_id, None if doc_id % 5 == 0 else "Ähm Text " * (doc_id % 4), lang, None if doc_id % 3 else "web", doc_id % 11 or None))
    got = [tuple(r) for r in document_proofs(spark, table(spark, tmp_path, rows)).collect()]
    assert sorted(got) == sorted(expected(rows))


def test_no_rows_repeated_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string")
    assert prove(rows, F.col("lang"), F.col("doc_id"), digest_of(F.col("doc_id"))).collect() == []

    rows = spark.createDataFrame([(1, "x", "en")] * 3 + [(None, "y", None)], "doc_id long, root string, tree string")
    found = prove(rows, F.col("tree"), F.col("doc_id"), digest_of(F.col("doc_id")), width=2)
    got = found.select("doc_id", "tree", "root", folded(digest_of(F.col("doc_id")), F.col("path")), siblings_digest(F.col("path"))).collect()
    assert sorted((r[0] or 0, r[1] or "") for r in got) == [(0, ""), (1, "en"), (1, "en"), (1, "en")]
    assert {r[2] for r in got} == {r[3] for r in got} and len({r[2] for r in got}) == 1
