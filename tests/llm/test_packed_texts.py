"""Texts are encoded and packed by one Python worker for each task."""

from __future__ import annotations

from skein.llm import packing
from skein.llm.tokens import tokenizer_file


def test_packed_texts_equal_packed_pieces_in_one_python_step(spark, monkeypatch):
    texts = [None, "", "one two three", "a longer text of words " * 40, *(f"text {i} " * (i % 9) for i in range(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")
    tokenizer, materialize, steps = tokenizer_file("word_bpe_49k.json"), packing.materialize, []

    def counted(df, name):
        steps.append(df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow"))
        return materialize(df, name)

    expected = packing.pack(packing.token_pieces(docs, tokenizer, capacity=64), capacity=64).collect()
    monkeypatch.setattr(packing, "materialize", counted)
    found = packing.pack_texts(docs, tokenizer, capacity=64)
    assert sorted(found.collect(), key=str) == sorted(expected, key=str)
    assert steps[0] == 1
