"""A full-text index of questions, and the search that it serves.

Every row says how much one word speaks for one question: more for rare words,
for words that the question repeats, and for short questions.  A search adds up
the weights of its words, so it needs no other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.text import words
from skein.session import job_folder, materialize

MARKUP_RE = r"<[^<>]*>"
REFERENCE_RE = r"&[A-Za-z0-9#]+;"
# How soon repeating a word stops to count, and how much a question's length does.
REPEATS, LENGTH = 1.2, 0.75


def search_index(questions: DataFrame, folder: str | None = None) -> DataFrame:
    """``word``, ``id``, ``n`` (occurrences) and ``weight`` for every different word of each question.

    ``questions`` hold each id once, with ``title`` and ``body``; null counts as
    empty.  The body's markup and character references are no words.  The index is
    written to ``folder`` (by default a new one for this run) in the order of its
    words, so a search reads only the row groups that hold its own.
    """
    spark = questions.sparkSession
    body = F.regexp_replace(F.regexp_replace("body", MARKUP_RE, " "), REFERENCE_RE, " ")
    text = F.concat_ws(" ", "title", body)
    found = questions.select("id", words(text).alias("words")).select("id", F.size("words").alias("length"), F.posexplode("words").alias("at", "word"))
    # Each question has one first word, so these rows also tell how many questions there are.
    counted = found.groupBy("word", "id", "length").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    postings = materialize(counted, "search-words")
    total, occurrences = postings.agg(F.count_if(F.col("first") == 0), F.sum("n")).first()
    uses = postings.groupBy("word").agg(F.count("*").alias("uses"))
    rarity = F.log(1 + (F.lit(total) - F.col("uses") + 0.5) / (F.col("uses") + 0.5))
    length = F.col("length") / F.lit((occurrences or 0) / max(total, 1))
    weight = rarity * (REPEATS + 1) * F.col("n") / (F.col("n") + REPEATS * (1 - LENGTH + LENGTH * length))
    index = postings.join(uses, "word").select("word", "id", "n", weight.alias("weight"))
    folder = folder or job_folder(spark, "search-index")
    index.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(folder)
    return spark.read.parquet(folder)


def search(index: DataFrame, text: str, k: int = 10) -> DataFrame:
    """The ``k`` questions that fit the words of ``text`` best: ``id`` and ``score``, ties to the smaller id."""
    wanted = index.sparkSession.range(1).select(F.array_distinct(words(F.lit(text)))).first()[0]
    hits = index.where(F.col("word").isin(wanted)).groupBy("id").agg(F.sum("weight").alias("score"))
    return hits.orderBy(F.desc("score"), "id").limit(k)
