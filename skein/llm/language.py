"""Tell a text's language by unigrams of word pieces, summed over all segmentations.

A public vocabulary fixes the pieces.  Each language has a probability for every
piece, learned by expectation maximisation from labelled texts.  A word's
probability in a language is the sum over all ways to cut it into pieces, by
the forward algorithm; a text's is the product over its words.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.worker import kept
from skein.session import materialize

# Runs of letters (Unicode category L); longer ones are read in parts, which keeps probabilities in range.
WORDS = regex.compile(r"\p{L}{1,32}")
LETTER = regex.compile(r"\p{L}")
UNKNOWN = 1e-8  # of a character without a piece
LONGEST = 12
BASE = 0x9E3779B97F4A7C15  # of the pieces' polynomial hashes
MOST_WORDS = 200_000
# A text is foreign when its letters are this many times as surprising as usual in its likeliest language,
FOREIGN = 2.5
# and by this much more in all, so one key or rare name does not condemn a short text.
SPARE = 100.0
Model = dict[str, dict[str, float]]


def vocabulary(path: str) -> set[str]:
    """The pieces of a SentencePiece model that letters can match; ``▁`` starts a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.vocab_size()) if not model.is_control(i) and not model.is_byte(i))
    return {p for p in pieces if len(p) <= LONGEST and LETTER.search(p)}


def words(text: str | None) -> list[str]:
    return WORDS.findall(text.lower()) if text else []


def _hashes(pieces: Sequence[str]) -> pd.Index:
    return pd.Index([functools.reduce(lambda h, c: (h * BASE + ord(c)) % 2**64, p, 0) for p in pieces], dtype=np.uint64)


class Graphs:
    """All ways to cut words into pieces, for many words at once.

    ``steps`` leads through them from the words' starts to their ends: an end, a
    length, the words (longest first) that have a piece there, and the piece, -1 for
    a lone character without one.
    """

    def __init__(self, found: Sequence[str], pieces: pd.Index):
        self.order = sorted(range(len(found)), key=lambda i: -len(found[i]))
        self.lengths = np.array([len(found[i]) + 1 for i in self.order])
        starts = np.cumsum(self.lengths) - self.lengths
        letters = np.frombuffer("".join("▁" + found[i] for i in self.order).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        # at[k][i] is the piece of k + 1 letters that starts at letter i.
        at, hashes = [], np.zeros(len(letters), np.uint64)
        for k in range(min(LONGEST, self.lengths[0])):
            hashes = hashes[: len(letters) - k] * np.uint64(BASE) + letters[k:]
            at.append(pieces.get_indexer(hashes))
        self.steps = []
        for end in range(1, self.lengths[0] + 1):
            reach = starts[: np.searchsorted(-self.lengths, -end, side="right")] + end
            for k in range(1, min(LONGEST, end) + 1):
                piece = at[k - 1][reach - k]
                row = np.flatnonzero((piece >= 0) | (k == 1))
                self.steps.append((end, k, row, piece[row]))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """The probability of each word's first letters, by their number and the word; ``chances`` has a row for each piece."""
        forward = np.zeros((self.lengths[0] + 1, len(self.order), *chances.shape[1:]))
        forward[0] = 1
        for end, k, row, piece in self.steps:
            forward[end, row] += forward[end - k, row] * chances[piece]
        return forward

    def expected(self, uses: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece stands in words with so many ``uses``, over all ways to cut them."""
        forward, words = self.forward(chances), np.arange(len(self.order))
        whole = forward[self.lengths, words]
        backward, found = np.zeros_like(forward), np.zeros(len(chances))
        backward[self.lengths, words] = np.divide(uses[self.order], whole, out=np.zeros(len(words)), where=whole > 0)
        for end, k, row, piece in reversed(self.steps):
            share = chances[piece] * backward[end, row]
            backward[end - k, row] += share
            np.add.at(found, piece, forward[end - k, row] * share)
        return found


def word_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``word`` and its number ``n`` in all texts of the language."""

    def rows(held: dict[str, Counter]) -> pa.RecordBatch:
        found = [(lang, word, n) for lang, counts in held.items() for word, n in counts.items()]
        return pa.RecordBatch.from_pydict(dict(zip(("lang", "word", "n"), map(list, zip(*found, strict=True)), strict=True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held[lang].update(words(text.as_py()))
            if sum(map(len, held.values())) > MOST_WORDS:
                yield rows(held)
                held.clear()
        if any(held.values()):
            yield rows(held)

    rows_with_both = labelled.where("lang is not null and text is not null").select("lang", "text")
    return rows_with_both.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit_pieces(counts: DataFrame, pieces: set[str], rounds: int = 3) -> Model:
    """Piece probabilities that explain each language's words, by expectation maximisation over all of them."""

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"letter": pa.array(sorted(set("".join(batch.column(0).to_pylist()))), pa.string())})

    # No more rows than there are letters; a lone one is always a piece.
    known = sorted(pieces.union(["▁"], (r.letter for r in counts.select("word").mapInArrow(letters, "letter string").distinct().collect())))
    start = np.array([len(p) ** 2 for p in known] + [0], float)
    chances: dict[str, np.ndarray] = {r.lang: start / start.sum() for r in counts.select("lang").distinct().collect()}

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, found = _hashes(known), {}
        for batch in batches:
            rows = batch.to_pandas()
            for lang, own in rows.groupby("lang"):
                for i in range(0, len(own), 10_000):
                    part = own.iloc[i : i + 10_000]
                    found[lang] = found.get(lang, 0) + Graphs(list(part["word"]), index).expected(part["n"].to_numpy(float), chances[lang])
        for lang, uses in found.items():
            met = np.flatnonzero(uses)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(met), pa.string()), "piece": met, "uses": uses[met]})

    uses: dict[str, np.ndarray] = {}
    for _ in range(rounds):
        uses = {lang: np.zeros(len(known) + 1) for lang in chances}
        # No more rows than the vocabulary has pieces for each language.
        for lang, piece, n in counts.mapInArrow(expect, "lang string, piece long, uses double").groupBy("lang", "piece").agg(F.sum("uses")).collect():
            uses[lang][piece] = n + 0.01
        chances = {lang: found / found.sum() for lang, found in uses.items()}
    return {lang: {known[i]: float(chances[lang][i]) for i in np.flatnonzero(uses[lang][:-1])} for lang in sorted(chances)}


def _sample(labelled: DataFrame, size: int) -> DataFrame:
    """``lang`` and ``text`` of about ``size`` rows of each language."""
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = rows.groupBy("lang").count().select("lang", (F.lit(float(size)) / F.col("count")).alias("_part"))
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53))
    # One row for each language.
    return rows.join(F.broadcast(sizes), "lang").where(uniform < F.col("_part")).select("lang", "text")


def fit_languages(labelled: DataFrame, vocabulary_file: str, sample: int | None = None) -> Model:
    """Learn every ``lang`` of ``labelled`` from all its texts, or from about ``sample`` of them.

    Rows without text or ``lang`` teach nothing.  Which rows are in a sample
    depends on their ``doc_id`` alone.  The model has at most the vocabulary's
    size for each language, and its letters.
    """
    counts = word_counts(labelled if sample is None else _sample(labelled, sample))
    return fit_pieces(materialize(counts, "language-words"), vocabulary(vocabulary_file))


class Identifier:
    """Scores texts in every language of a model, working out each different word once."""

    def __init__(self, model: Model):
        self.languages = list(model)
        floor = [min(m.values()) for m in model.values()]
        pieces = sorted(set().union(*model.values()))
        # The last row is for a character without a piece, which lookups give the number -1.
        self.chances = np.array([[m.get(p, f) for m, f in zip(model.values(), floor, strict=True)] for p in pieces] + [[UNKNOWN] * len(model)])
        self.pieces = _hashes(pieces)
        self.places: dict[str, int] = {}
        self.scores = np.zeros((MOST_WORDS, len(model)), np.float32)

    def word_scores(self, found: Sequence[str]) -> np.ndarray:
        """The log probabilities of words in each language, by the forward algorithm over all words at once."""
        graphs = Graphs(found, self.pieces)
        forward = graphs.forward(self.chances)
        scores = np.empty(forward.shape[1:])
        scores[graphs.order] = np.log(np.maximum(forward[graphs.lengths, np.arange(len(found))], 1e-300))
        return scores

    def _learn(self, parts: list[tuple[str, ...]]) -> None:
        """Keep the scores of new words."""
        if len(self.places) + sum(map(len, parts)) > MOST_WORDS:  # common words came first; they stay
            self.places = dict(islice(self.places.items(), MOST_WORDS // 2))
        for new in batched([w for w in set().union(*parts) if w not in self.places], 20_000):
            first = len(self.places)
            self.scores[first : first + len(new)] = self.word_scores(new)
            self.places.update(zip(new, range(first, first + len(new)), strict=True))

    def __call__(self, texts: Iterable[str | None]) -> list[tuple[str, float, int, float]]:
        """Each text's likeliest language, its probability among all, the text's letters and their log probability in it.

        ``und`` and zeros without letters or languages.
        """
        texts = list(texts)
        totals, letters = np.zeros((len(texts), len(self.languages))), [0] * len(texts)
        parts = ((row, part) for row, text in enumerate(texts if self.languages else []) for part in batched(words(text), 2_000))
        for group in batched(parts, MOST_WORDS // 4_000):
            self._learn([part for _, part in group])
            for row, part in group:
                totals[row] += self.scores[list(map(self.places.__getitem__, part))].sum(0, dtype=np.float64)
                letters[row] += sum(map(len, part))
        return [self._best(total, n) if n else ("und", 0.0, 0, 0.0) for total, n in zip(totals, letters, strict=True)]

    def _best(self, total: np.ndarray, letters: int) -> tuple[str, float, int, float]:
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum()), letters, float(total[best])


def _identifier(model: tuple) -> Identifier:
    return Identifier({lang: dict(pieces) for lang, pieces in model})


def identifier(model: tuple) -> Identifier:
    """One identifier for each Python worker, so its words serve all the worker's tasks."""
    return kept(_identifier, model)


def language_of(model: Model) -> Callable[[Column], Column]:
    """A column function: from a text to a struct of ``lang``, ``score``, ``letters`` and ``likelihood``."""

    frozen = tuple((lang, tuple(pieces.items())) for lang, pieces in model.items())

    @F.pandas_udf("lang string, score double, letters long, likelihood double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = identifier(frozen)
        for texts in batches:
            yield pd.DataFrame(known(texts), columns=["lang", "score", "letters", "likelihood"])

    return identify


def in_taught_language(labelled: DataFrame) -> Callable[[Column], Column]:
    """A column function: whether a text is in a taught language, from what ``language_of`` found.

    The likeliest language of a foreign text still explains it badly: its letters
    are far less probable than is usual in that language.  What is usual is the
    median of all ``labelled`` texts, given by their ``lang`` and what was ``found``.
    """
    each = labelled.where("lang is not null and found.letters > 0").select("lang", F.round(F.expr("found.likelihood / found.letters"), 3).alias("each"))
    # Rounded, so that a language has no more different values than the scale has steps.
    usual = each.groupBy("lang", "each").count().groupBy("lang").agg(F.percentile("each", 0.5, F.col("count"))).collect()

    def taught(found: Column) -> Column:
        least = F.coalesce(*(F.when(found["lang"] == lang, F.lit(FOREIGN * each)) for lang, each in usual), F.lit(0.0))
        return (found["letters"] > 0) & (found["likelihood"] >= least * found["letters"] - SPARE)

    return taught
