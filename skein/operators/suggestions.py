"""Suggest tags for a question from the words of its title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import words
from skein.session import materialize

DOUBT = 20.0  # a word counts as if it had also stood in so many titles with the usual tags
TAGS_OF_A_WORD = 100


def _title_words(titles: DataFrame, *keep: str) -> DataFrame:
    return titles.select(*keep, F.explode(F.array_distinct(words("title"))).alias("word"))


def learn_tags(tagged: DataFrame, most: int = TAGS_OF_A_WORD) -> tuple[DataFrame, DataFrame]:
    """What titles tell about tags: every ``word`` with its likely tags, and every ``tag`` with its use.

    ``tagged`` has ``title`` and ``tags``; a question's tags count as a set.  Of
    each word the ``most`` frequent tags are kept: suggestions of a few tags need no
    long tails.  ``doubt`` is the part that usual tags keep where a word is rare.
    """
    sets = materialize(tagged.select("title", F.array_distinct("tags").alias("tags")).where("size(tags) > 0"), "suggestion-titles")
    uses = sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("uses"))
    usual = materialize(uses.withColumn("usual", F.col("uses") / F.lit(max(sets.count(), 1))), "suggestion-tags")
    titles = _title_words(sets).groupBy("word").agg(F.count("*").alias("titles"))
    together = _title_words(sets, "tags").select("word", F.explode("tags").alias("tag")).groupBy("word", "tag").agg(F.count("*").alias("n"))
    first = Window.partitionBy("word").orderBy(F.desc("n"), "tag")
    likely = together.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most)
    weight = F.col("titles") + DOUBT
    rows = likely.join(titles, "word").select("word", (F.lit(DOUBT) / weight).alias("doubt"), "tag", (F.col("n") / weight).alias("share"))
    return materialize(rows.groupBy("word", "doubt").agg(F.collect_list(F.struct("tag", "share")).alias("likely")), "suggestion-words"), usual


def suggest_tags(by_word: DataFrame, usual: DataFrame, asked: DataFrame, k: int = 5) -> DataFrame:
    """``id``, ``rank`` and ``tag``: the ``k`` tags that fit the title of each question of ``asked`` best.

    Reads ``id`` and ``title`` only; ids are unique.  A tag's score is the sum, over
    the title's words, of the share of learned titles with the word that carry it,
    drawn towards its share of all titles.  Without known words the most used tags
    are named.  Ties go to the more used tag, then to code-point order.
    """
    # k rows: with these, every question has k tags to choose from.
    most_used = usual.orderBy(F.desc("uses"), "tag").limit(k).agg(F.collect_list(F.struct("tag", F.lit(0.0).alias("share"))).alias("likely"))
    known = materialize(_title_words(asked, "id").join(by_word, "word").select("id", "doubt", "likely"), "suggestion-hits")
    default = asked.select("id").join(F.broadcast(most_used), how="cross")
    shares = known.select("id", "likely").unionAll(default).select("id", F.inline("likely")).groupBy("id", "tag").agg(F.sum("share").alias("share"))
    doubts = known.groupBy("id").agg(F.sum("doubt").alias("doubt"))
    scored = shares.join(usual, "tag").join(doubts, "id", "left").withColumn("score", F.col("share") + F.coalesce("doubt", F.lit(0.0)) * F.col("usual"))
    order = Window.partitionBy("id").orderBy(F.desc("score"), F.desc("uses"), "tag")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "rank", "tag")
