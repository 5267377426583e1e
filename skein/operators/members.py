"""How long the members of a Q&A site keep posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.parsing import utc_month


def contributor_retention(posts: DataFrame) -> DataFrame:
    """Per month of joining and months since: the members who joined, and how many of them posted.

    Posts are reduced to each member's active months first, so a member with very
    many posts weighs no more than others.
    """
    known = posts.where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull())
    months = known.groupBy("owner_user_id").agg(F.collect_set(utc_month("creation_date")).alias("months"))
    cohort = F.array_min("months")
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    joined = F.substring("cohort", 1, 4).cast("int") * 12 + F.substring("cohort", 6, 2).cast("int")
    active = months.select(cohort.alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", (number - joined).alias("months_since")).agg(F.count("*").alias("active"))
    members = active.where("months_since = 0").select("cohort", F.col("active").alias("members"))
    return active.join(members, "cohort").select("cohort", "months_since", "members", "active", (F.col("active") / F.col("members")).alias("share"))
