"""Questions with their answers as one record, the way a site page or an export shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.sources.posts import questions

# What a thread shows of each answer, besides whether the asker accepted it.
ANSWER_FIELDS = ("id", "owner_user_id", "creation_date", "score", "body")


def question_threads(posts: DataFrame) -> DataFrame:
    """One row per question with the list of its answers.

    The accepted answer comes first, then the highest score (unknown ones last),
    then the smallest id.  ``posts`` hold each id once.  Answers meet by their
    question before they meet the question itself, so its body is not copied to
    each of them.
    """
    answers = posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
    by_question = answers.groupBy(F.col("parent_id").alias("id")).agg(F.collect_list(F.struct(*ANSWER_FIELDS)).alias("_answers"))
    threads = questions(posts).join(by_question, "id", "left")

    def place(answer):
        accepted = F.coalesce(answer["id"] == F.col("accepted_answer_id"), F.lit(False))
        order = (~accepted, answer["score"].isNull(), -answer["score"].cast("bigint"), answer["id"])
        shown = F.struct(*(answer[f].alias(f) for f in ANSWER_FIELDS), accepted.alias("accepted"))
        return F.struct(*(o.alias(f"by{i}") for i, o in enumerate(order)), shown.alias("answer"))

    ordered = F.array_sort(F.transform(F.coalesce("_answers", F.array()), place))
    return threads.select("id", "creation_date", "title", "tags", "body", ordered["answer"].alias("answers"))


def orphaned_answers(posts: DataFrame) -> DataFrame:
    """Answers that belong to no question of ``posts``: ``id`` and the ``parent_id`` they name, if any."""
    asked = questions(posts).select(F.col("id").alias("parent_id"))
    return posts.where(F.col("post_type_id") == 2).join(asked, "parent_id", "left_anti").select("id", "parent_id")
