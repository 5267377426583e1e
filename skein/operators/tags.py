"""Which tags go together, and who answers them best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.sources.posts import questions


def related_tags(tagged: DataFrame) -> DataFrame:
    """Pairs of tags that a question carries together, how many do, and their share of those with either tag.

    A question's tags count as a set.  How many questions have either tag follows
    from the counts of the pair and of each tag, so no question is compared with another.
    """
    sets = questions(tagged).select(F.array_sort(F.array_distinct("tags")).alias("tags"))
    uses = sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("uses"))
    first = sets.select("tags", F.posexplode("tags").alias("_at", "tag"))
    pairs = first.select("tag", F.explode(F.slice("tags", F.col("_at") + 2, F.size("tags"))).alias("related"))
    together = pairs.groupBy("tag", "related").agg(F.count("*").alias("questions"))
    both = together.join(uses, "tag").join(uses.select(F.col("tag").alias("related"), F.col("uses").alias("_other")), "related")
    return both.select("tag", "related", "questions", (F.col("questions") / F.expr("uses + _other - questions")).alias("similarity"))


def tag_experts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading answerers of every tag, by accepted answers, then score, then answers, then id.

    ``posts`` hold each id once.  Answers are added up by owner and list of
    tags before each of the tags counts them.
    """
    asked = questions(posts).select(F.col("id").alias("parent_id"), "accepted_answer_id", F.array_distinct("tags").alias("tags")).where("size(tags) > 0")
    answers = posts.where((F.col("post_type_id") == 2) & F.col("owner_user_id").isNotNull()).select("id", "parent_id", "owner_user_id", "score")
    given = answers.join(asked, "parent_id").groupBy("tags", "owner_user_id").agg(
        F.count_if(F.col("id") == F.col("accepted_answer_id")).alias("accepted"),
        F.count("*").alias("answers"),
        F.sum(F.coalesce(F.col("score").cast("bigint"), F.lit(0))).alias("score"),
    )
    totals = given.select("*", F.explode("tags").alias("tag")).groupBy("tag", "owner_user_id").agg(*(F.sum(c).alias(c) for c in ("accepted", "answers", "score")))
    order = Window.partitionBy("tag").orderBy(F.desc("accepted"), F.desc("score"), F.desc("answers"), "owner_user_id")
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("tag", "rank", "owner_user_id", "accepted", "answers", "score")
