"""Token ids of whole texts, with a public tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from itertools import islice

from skein.llm.worker import kept

# Letters here are a subset that every pre-tokenizer takes as letters.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A word with the white space before it, its closing punctuation apart.
WORDS = re.compile(rf"\s*[{LETTERS}]+(?=[\s.,;:!?)]|\Z)|\s*\S+|\s+")
# Python takes these as white space; the tokenizers do not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
PLAIN = re.compile(f" ?[{LETTERS}]+")
MOST_WORDS = 800_000  # about 200 MB in a Python worker


class TextEncoder:
    """Encodes texts by encoding each different word once.

    Tokenizers cut a text at white space and between letters and punctuation
    before they look up tokens, so a word's ids do not depend on its
    neighbours.  Texts with a special token's string or a separator control
    character, where that cut differs, are encoded whole.  With ``plain``, special
    tokens' strings are ordinary text.  At most ``most_words`` words are kept.
    """

    def __init__(self, path: str, plain: bool = False, most_words: int = MOST_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.whole = (*SEPARATORS, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values()))
        # Plain words skip the normalizer and the pre-tokenizer: these say what the two make of each letter.
        self.model = self.tokenizer.model
        self.letters = str.maketrans({c: self._spelled(c) for c in map(chr, range(256)) if PLAIN.fullmatch(c) and c != " "})
        self.space = self._spelled(" a").removesuffix(self._spelled("a"))
        self.known: dict[str, bytes] = {}
        self.most_words = most_words

    def _spelled(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text))

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words."""
        plain = [w for w in words if PLAIN.fullmatch(w)]
        other = [w for w in words if not PLAIN.fullmatch(w)]
        spelled = [self.space + w[1:].translate(self.letters) if w[0] == " " else w.translate(self.letters) for w in plain]
        for key, text in zip(plain, spelled, strict=True):
            self.known[key] = array("I", [token.id for token in self.model.tokenize(text)]).tobytes()
        for key, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[key] = array("I", found.ids).tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is the empty text."""
        parts = [[t] if any(map(t.__contains__, self.whole)) else WORDS.findall(t) for t in (t or "" for t in texts)]
        if len(self.known) > self.most_words:  # common words came first; they stay
            self.known = dict(islice(self.known.items(), self.most_words // 2))
        self._learn([word for word in set().union(*parts) if word not in self.known])
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


def encoder(path: str, most_words: int = MOST_WORDS) -> TextEncoder:
    """One encoder for each Python worker, so its words serve all the worker's tasks."""
    return kept(TextEncoder, path, False, most_words)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
