"""Language models learn from every text."""

from __future__ import annotations

import numpy as np
import pytest

from skein.llm import language
from skein.llm.tokens import tokenizer_file


def test_every_text_teaches_its_language(spark):
    # Made-up texts: each has one letter that no other has.
    letters = [chr(0x4E00 + i) for i in range(900)]
    taught = spark.createDataFrame([(i, f"the {c}", "en") for i, c in enumerate(letters)], "doc_id long, text string, lang string")
    model = language.fit_languages(taught, tokenizer_file("piece_bpe_32k.model"))
    assert set(letters) <= set(model["en"])
    assert sum(model["en"].values()) == pytest.approx(1, abs=1e-3)


def test_usual_likelihood_is_the_median_of_all_texts(spark):
    rows = [("en", ("en", 1.0, 10, -10.0 * x)) for x in (1, 2, 3, 400, 500)] + [(None, ("en", 1.0, 10, -9000.0)), ("en", ("und", 0.0, 0, 0.0))]
    found = spark.createDataFrame(rows, "lang string, found struct<lang string, score double, letters long, likelihood double>")
    taught = language.in_taught_language(found)
    least = -3 * language.FOREIGN * 1000 - language.SPARE
    asked = spark.createDataFrame([(("en", 1.0, 1000, least + d),) for d in (1.0, -1.0)], "found struct<lang string, score double, letters long, likelihood double>")
    assert [r[0] for r in asked.select(taught(asked["found"])).collect()] == [True, False]


def test_expected_pieces_are_those_of_all_segmentations():
    pieces, chances = ["▁", "a", "b", "▁a", "ab"], np.array([0.1, 0.2, 0.3, 0.05, 0.07, 0.0])
    found = language.Graphs(["b", "ab"], language._hashes(pieces)).expected(np.array([2.0, 3.0]), chances)
    ways = {("▁", "a", "b"): 0.1 * 0.2 * 0.3, ("▁a", "b"): 0.05 * 0.3, ("▁", "ab"): 0.1 * 0.07}
    expected = [sum(3 * c for way, c in ways.items() if p in way) / sum(ways.values()) + 2 * (p in "▁b") for p in pieces]
    assert found[:-1] == pytest.approx(expected)
