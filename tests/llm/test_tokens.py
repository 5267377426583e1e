"""Encoding word by word gives the same ids as encoding whole texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skein.llm.tokens import TextEncoder, tokenizer_file

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
ODD = ["", " ", "a  b   c", "don't 'tis we'll", "a   b", "x\x1cy \x1f z", "é ́a", "ΑΣ Σ İI", "a²3 ½x", "<|endoftext|> a<|endoftext|>b", "tab\t\tnew\r\n\r\nline ", "ñandú,Über.Straße!(x)", "日本 語 text", "A" * 5000]


@pytest.mark.parametrize("name", FILES)
def test_odd_texts(name):
    path = tokenizer_file(name)
    own, plain = TextEncoder(path), Tokenizer.from_file(path)
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in ODD]
    assert own.encode(ODD) == expected
    assert own.encode([None]) == [b""]


PAIRS = [(TextEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))) for name in FILES]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aBé'sz.,!-1² \n\t ́_()Σß") | st.characters(codec="utf-8"), max_size=40))
def test_any_text(text):
    for own, plain in PAIRS:
        assert own.encode([text])[0] == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
