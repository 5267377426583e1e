"""The later stages of the pipeline on small documents with extra columns named like the stages' own."""

from __future__ import annotations

import pytest

import corpus_pipeline
from skein.session import materialize

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, key string, copies int, epochs string, target int, length string"


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up words; 1 and 2 differ in the last one only, 3 repeats 1.
    text = " ".join(f"word{i}" for i in range(60))
    texts = {1: text, 2: text + " end", 3: text, 4: None, 5: "", **{i: " ".join(f"w{i}x{j}" for j in range(i)) for i in range(6, 40)}}
    rows = [(i, t, "ab"[i % 2] if i % 7 else None, "en", len(t or ""), f"k{i}", -i, "e", 7, "l") for i, t in texts.items()]
    return materialize(spark.createDataFrame(rows, SCHEMA), "stage-test")


def test_one_document_of_each_group_stays(spark, documents):
    kept = corpus_pipeline.one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, documents.where("doc_id not in (2, 3)").collect()), key=str)


def test_mixed_documents_are_unchanged_copies(spark, documents):
    found = corpus_pipeline.mixed(spark, documents, "")
    assert found.columns == documents.columns
    given = {tuple(r) for r in documents.collect()}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) <= given and max(map(rows.count, rows)) <= 2
    words = sum(len((r[1] or "").split()) for r in rows)
    whole = sum(len((r[1] or "").split()) for r in given)
    assert words == pytest.approx(1.5 * whole, abs=3 * 30)  # each of three sources misses by half a document at most


def test_packed_documents_fill_sequences_without_gaps(spark, documents):
    rows = corpus_pipeline.packed(spark, documents.drop("length"), "").collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in documents.collect()}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.length * 4 == len(r.ids)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
