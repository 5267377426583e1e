"""Find questions that were asked before, by the words of their titles.

Two titles are alike when at least ``threshold`` of the words in either stand in
both.  Alike titles share several words, and if each title's words are sorted from
rare to common, they share some among the first ones.  So titles meet by
combinations of up to three of their rarer words.  A common word alone brings no
two titles together, and no alike pair is missed.  Most titles that meet are not
alike; 64 bits of each tell nearly all of these apart before they are kept as pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.text import words
from skein.session import materialize

COMMON_WORDS = 10_000  # the words whose frequency is looked up; the others count as equally rare
LONG_TITLE = 24  # words; longer titles meet by single words, as they would have too many combinations


def _sorted_titles(titles: DataFrame) -> DataFrame:
    """``id`` and ``words``, rare words first; of questions with the same words the first only."""
    each = titles.select("id", F.explode("words").alias("word"))
    common = each.groupBy("word").agg(F.count("*").alias("uses")).orderBy(F.desc("uses"), "word").limit(COMMON_WORDS)
    # The limit bounds the table.
    placed = each.join(F.broadcast(common), "word", "left")
    order = F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word")))
    return placed.groupBy("id").agg(order["word"].alias("words"))


def _parities(words: str) -> Column:
    """64 bits: whether an odd number of the words falls to each. Where two titles' bits differ, one has a word that the other lacks."""
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(word), F.lit(64)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))


def _combinations(titles: DataFrame, count: int, least: Column, kind: str) -> DataFrame:
    """``id``, ``n``, ``parities`` and a ``key`` for every ``count`` of a title's rarer words.

    An alike title has ``least`` of the ``n`` words or more; all but ``count`` of
    so many can be left out at the common end, and ``count`` shared ones remain.
    """
    size = F.col("n") - F.greatest(least, F.lit(count)) + count
    rows = titles.where(F.col("n") >= count).select("id", "n", "parities", F.slice("words", F.lit(1), size.cast("int")).alias("_left"), F.lit(kind).alias("key"))
    for _ in range(count):
        found = rows.select("id", "n", "parities", "_left", "key", F.posexplode("_left").alias("_at", "_word"))
        left = F.slice("_left", F.col("_at") + 2, F.size("_left"))
        rows = found.select("id", "n", "parities", left.alias("_left"), F.concat_ws(" ", "key", "_word").alias("key"))
    return rows.select("id", "n", "parities", F.xxhash64("key").alias("key"))


def _candidates(titles: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``id`` and ``earlier`` of titles that may be alike; every alike pair is among them."""
    n = F.col("n")
    least = F.ceil(n * threshold)
    titles = titles.withColumn("parities", _parities("words"))
    short, long = titles.where(n <= LONG_TITLE), titles.where(n >= F.floor(F.lit(LONG_TITLE * threshold)))
    keys = [_combinations(short.where(least <= count) if count < 3 else short, count, least, str(count)) for count in (1, 2, 3)]
    pairs = []
    for rows, may_meet in ((reduce(DataFrame.unionAll, keys), F.lit(True)), (_combinations(long, 1, least, "long"), F.greatest("n", "_n") > LONG_TITLE)):
        rows = materialize(rows, "title-keys")
        before = rows.select("key", F.col("id").alias("earlier"), F.col("n").alias("_n"), F.col("parities").alias("_parities"))
        alike = (F.col("earlier") < F.col("id")) & (F.least("n", "_n") >= threshold * F.greatest("n", "_n")) & may_meet
        unshared = F.bit_count(F.col("parities").bitwiseXOR(F.col("_parities")))
        alike &= (1 + threshold) * unshared <= (1 - threshold) * (F.col("n") + F.col("_n")) + 1e-6
        pairs.append(rows.join(before, "key").where(alike).select("id", "earlier"))
    return pairs[0].unionAll(pairs[1]).distinct()


def duplicate_questions(questions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Questions with an alike title of a smaller id: the most similar one, and the similarity.

    ``questions`` hold each id once.  A title's words are its different runs of
    letters, digits and underscores in lower case; titles without any take no part.
    The first of several equally similar questions is named.
    """
    titled = questions.select("id", F.array_sort(F.array_distinct(words("title"))).alias("words")).where(F.size("words") > 0)
    # Questions with the same words: all but the first are duplicates of it, and it alone is compared with others.
    titled = materialize(titled, "titles")
    titled = materialize(titled.join(titled.groupBy("words").agg(F.min("id").alias("first")), "words"), "titles-first")
    copies = titled.where("id != first").select("id", F.col("first").alias("duplicate_of"), F.lit(1.0).alias("similarity"))

    titles = materialize(_sorted_titles(titled.where("id = first")).withColumn("n", F.size("words").cast("bigint")), "titles-sorted")
    earlier = titles.select(F.col("id").alias("earlier"), F.col("words").alias("_words"))
    both = _candidates(titles, threshold).join(titles.select("id", "words"), "id").join(earlier, "earlier")
    shared = F.size(F.array_intersect("words", "_words"))
    compared = both.select("id", "earlier", (shared / (F.size("words") + F.size("_words") - shared)).alias("similarity")).where(F.col("similarity") >= threshold)
    best = compared.groupBy("id").agg(F.max(F.struct("similarity", (-F.col("earlier")).alias("minus"))).alias("best"))
    return copies.unionAll(best.select("id", (-F.col("best.minus")).alias("duplicate_of"), "best.similarity"))
