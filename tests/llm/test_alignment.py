"""Aligned tokens against a plain walk over both tokenizers' outputs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skein.llm.alignment import common_items, merge_path
from skein.llm.jobs import aligned_tokens

TEXTS = [
    None,
    "",
    " ",
    "The cat sat. The cat sat on the mat!",
    "Größe und  Maß\n\n\tnaïve – “quoted” 中文字 🙂👍🏽",
    "<|endoftext|> and </s> or <0x41> ▁under",
    "x" * 5_000,
    "12345 67 a  b   c\r\n d",
    "ﬁ ligature, full ＷＩＤＴＨ, soft­hyphen ​ zero",
    "tab\tseparated\x1cvalues\x1f end ",
] + [f"unbelievable number {i} of thereabouts" for i in range(40)]


def b_bytes(model, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def expected(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    found, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text:
            whole = f" {text}".encode()
            encoded = a.encode(f" {text}", add_special_tokens=False)
            b_ids = b.encode(text)
            letters = {c: n for n, c in zip(*[[*range(256)], byte_letters()], strict=True)}
            a_tokens = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
            b_tokens = [(i, b_bytes(b, i)) for i in b_ids]
            if b"".join(t for _, t in a_tokens) == whole == b"".join(t for _, t in b_tokens):
                i = j = 0
                while i < len(a_tokens):
                    left, right, x, y = [a_tokens[i][0]], [b_tokens[j][0]], len(a_tokens[i][1]), len(b_tokens[j][1])
                    while x != y:
                        if x < y:
                            i += 1
                            left.append(a_tokens[i][0])
                            x += len(a_tokens[i][1])
                        else:
                            j += 1
                            right.append(b_tokens[j][0])
                            y += len(b_tokens[j][1])
                    i, j = i + 1, j + 1
                    groups.append((left, right))
                    links.append((left[-1], right[-1]))
        counts.update(links)
        found.append((groups, links))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    rows = []
    for doc_id, (groups, links) in enumerate(found):
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        rows.append((doc_id, *sizes, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(shown.encode()).hexdigest() if shown else ""))
    return rows


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte."""
    letters, spare = [], 0
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte <= 255:
            letters.append(chr(byte))
        else:
            letters.append(chr(256 + spare))
            spare += 1
    return letters


def test_groups_and_counts_equal_a_plain_walk(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in aligned_tokens(spark, str(tmp_path)).collect())
    assert got == expected(TEXTS)
    assert sum(r[1] > 0 for r in got) > 40


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert aligned_tokens(spark, str(tmp_path)).collect() == []


rising = st.sets(st.integers(0, 60)).map(lambda s: np.array(sorted(s), np.int64))


@settings(deadline=None, max_examples=300)
@given(rising, rising, st.integers(1, 9))
def test_pieces_of_any_size_find_all_common_items(a, b, piece):
    in_a, in_b = common_items(a, b, piece)
    assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    cuts_a, cuts_b = merge_path(a, b, np.arange(0, len(a) + len(b) + 1))
    assert (np.abs(cuts_a + cuts_b - np.arange(len(a) + len(b) + 1)) <= 1).all()
