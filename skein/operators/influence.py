"""Rank members by whom they help: an answer weighs more when the asker is influential too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import materialize
from skein.sources.posts import questions

PASSED_ON = 0.85  # the part of a member's influence that their votes hand on


def votes_between(posts: DataFrame) -> DataFrame:
    """``voter``, ``member`` and ``votes``: how many answers of ``member`` the questions of ``voter`` got.

    ``posts`` hold each id once.  Posts without an owner and answers to oneself give none.
    """
    asked = questions(posts).select(F.col("id").alias("parent_id"), F.col("owner_user_id").alias("voter"))
    answers = posts.where("post_type_id = 2").select("parent_id", F.col("owner_user_id").alias("member"))
    # A comparison with a null owner is not true, so those go as well.
    return answers.join(asked, "parent_id").where("voter != member").groupBy("voter", "member").agg(F.count("*").alias("votes"))


def influence(votes: DataFrame, passed_on: float = PASSED_ON, tolerance: float = 0.0005) -> DataFrame:
    """``owner_user_id``, ``votes`` received and ``influence`` of all who cast or received a vote.

    Everyone starts with the same influence and hands ``passed_on`` of what
    arrives to those they voted for, in proportion to the votes.  The steps end when
    one adds no more than the share ``tolerance`` to any member.  What members
    without votes to cast would hand to everyone alike only scales the result, so
    scaling it to a sum of 1 accounts for it.
    """
    votes = materialize(votes, "influence-votes")
    cast = votes.groupBy("voter").agg(F.sum("votes").alias("cast"))
    shares = materialize(votes.join(cast, "voter").select("voter", "member", (passed_on * F.col("votes") / F.col("cast")).alias("share")), "influence-shares")
    received = votes.select("member", "votes").unionAll(votes.select("voter", F.lit(0).cast("bigint")))
    received = materialize(received.groupBy("member").agg(F.sum("votes").alias("votes")), "influence-members")

    state = received.select("member", F.lit(1.0).alias("arrived"), F.lit(1.0).alias("total"))
    while True:
        handed = shares.join(state.select(F.col("member").alias("voter"), "arrived"), "voter").select("member", (F.col("share") * F.col("arrived")).alias("arrived"))
        both = handed.select("member", "arrived", F.col("arrived").alias("total")).unionAll(state.select("member", F.lit(0.0), "total"))
        state = materialize(both.groupBy("member").agg(F.sum("arrived").alias("arrived"), F.sum("total").alias("total")), "influence-step")
        largest, whole = state.agg(F.max(F.col("arrived") / F.col("total")), F.sum("total")).first()
        if (largest or 0) <= tolerance:
            break
    return received.join(state, "member").select(F.col("member").alias("owner_user_id"), "votes", (F.col("total") / F.lit(whole)).alias("influence"))
