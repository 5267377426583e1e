"""Questions about a Q&A site's posts: activity, tags, answers and closures.

Every function takes the typed posts table (or its questions) and returns a
lazy DataFrame.  Counts and sums aggregate partially on each partition
before any shuffle, so a hot tag or owner never lands on one task whole.
A repeated dump line counts each time it appears unless a function says
otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.parsing import millis_between, utc_month
from skein.operators.ranking import global_rank, top_k
from skein.sources.posts import questions

UTC = dt.timezone.utc
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _count(df: DataFrame) -> DataFrame:
    """One row ``(n)``: the number of rows, 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def _any_substring(c: Column, terms: Sequence[str]) -> Column:
    cond = F.lit(False)
    for t in terms:
        cond = cond | c.contains(t)
    return cond


def _has_exact_tag(tags: Sequence[str]) -> Column:
    return F.arrays_overlap(F.col("tags"), F.array(*[F.lit(t) for t in tags]))


def _tag_occurrences(df: DataFrame, *keep: str) -> DataFrame:
    """One row per element of each row's tags (null or empty tags give none)."""
    return df.select(*keep, F.explode("tags").alias("tag"))


# ---------------------------------------------------------------- counts


def question_count(posts: DataFrame) -> DataFrame:
    """How many questions the dump holds."""
    return _count(questions(posts))


def question_ids(posts: DataFrame) -> DataFrame:
    """The id of every question row, repeated lines repeated."""
    return questions(posts).select("id")


def questions_per_month(posts: DataFrame) -> DataFrame:
    """Questions per calendar month (UTC) of creation."""
    q = questions(posts).where(F.col("creation_date").isNotNull())
    return q.groupBy(utc_month("creation_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))


def title_keyword_count(posts: DataFrame, words: Sequence[str] = ("hadoop",)) -> DataFrame:
    """Questions whose lower-cased title contains any keyword as a substring."""
    title = F.lower(F.col("title"))
    return _count(questions(posts).where(F.col("title").isNotNull() & _any_substring(title, words)))


# The topic words a title is checked for.
TOPIC_WORDS = ("data", "science", "nosql", "hadoop", "spark")


def title_topic_count(posts: DataFrame, words: Sequence[str] = TOPIC_WORDS) -> DataFrame:
    """Questions whose title mentions any topic word, each counted once."""
    return title_keyword_count(posts, words)


def unanswered_count(posts: DataFrame) -> DataFrame:
    """Questions whose answer count is 0 or missing; answer rows are not consulted."""
    return _count(questions(posts).where(F.coalesce(F.col("answer_count"), F.lit(0)) == 0))


def well_answered_count(posts: DataFrame, more_than: int = 2) -> DataFrame:
    """Questions whose answer count (missing as 0) exceeds ``more_than``."""
    return _count(questions(posts).where(F.coalesce(F.col("answer_count"), F.lit(0)) > more_than))


def long_lived_count(posts: DataFrame, days: int = 180) -> DataFrame:
    """Questions whose creation-to-last-activity span, in whole days, exceeds ``days``.

    The span is truncated toward zero, so 181 days less a millisecond is 180.
    """
    span = millis_between("creation_date", "last_activity_date")
    # Integral division truncates toward zero, as whole elapsed days do.
    whole_days = F.expr(f"span_ms div {MS_PER_DAY}")
    q = questions(posts).where(F.col("creation_date").isNotNull() & F.col("last_activity_date").isNotNull())
    return _count(q.withColumn("span_ms", span).where(whole_days > days))


def months_before(moment: dt.datetime, months: int) -> dt.datetime:
    """``moment`` moved back by calendar months, the day clamped to the month's end."""
    total = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_month = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_month - dt.timedelta(days=1)).day
    return moment.replace(year=year, month=month, day=min(moment.day, last_day))


def recently_active_count(
    posts: DataFrame, as_of: dt.datetime = dt.datetime(2017, 3, 1, tzinfo=UTC), months: int = 6
) -> DataFrame:
    """Questions whose last activity lies in the ``months`` up to ``as_of``, ends included."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=UTC)
    start = months_before(as_of, months)
    la = F.col("last_activity_date")
    return _count(questions(posts).where(la.isNotNull() & (la >= F.lit(start)) & (la <= F.lit(as_of))))


def closed_per_month(posts: DataFrame) -> DataFrame:
    """Closed questions per calendar month (UTC) of closing."""
    q = questions(posts).where(F.col("closed_date").isNotNull())
    return q.groupBy(utc_month("closed_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- tags


def tag_counts(posts: DataFrame) -> DataFrame:
    """Uses of every tag on questions, in code-point order of the tag."""
    occ = _tag_occurrences(questions(posts))
    return occ.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).orderBy("tag")


def closed_per_tag_month(posts: DataFrame) -> DataFrame:
    """Closed questions per tag and month of closing."""
    q = questions(posts).where(F.col("closed_date").isNotNull())
    occ = _tag_occurrences(q, utc_month("closed_date").alias("month"))
    return occ.groupBy("tag", "month").agg(F.count(F.lit(1)).alias("n"))


def questions_per_month_by_tag(posts: DataFrame) -> DataFrame:
    """Questions per tag and month of creation: each tag's trend over time."""
    q = questions(posts).where(F.col("creation_date").isNotNull())
    occ = _tag_occurrences(q, utc_month("creation_date").alias("month"))
    return occ.groupBy("tag", "month").agg(F.count(F.lit(1)).alias("n"))


def unanswered_by_tag(posts: DataFrame) -> DataFrame:
    """Per tag, its questions and how many of them have no answers."""
    occ = _tag_occurrences(questions(posts), "answer_count")
    none = F.coalesce(F.col("answer_count"), F.lit(0)) == 0
    return occ.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if(none).alias("unanswered")
    )


def tagged_questions_by_score(posts: DataFrame, terms: Sequence[str] = ("hadoop", "spark")) -> DataFrame:
    """All questions with a tag containing a term (case-sensitive), ranked by score."""
    cond = F.exists("tags", lambda t: _any_substring(t, terms))
    q = questions(posts).where(cond).select("line_no", "id", "score", "title", "tags")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc_nulls_last(), F.col("line_no").asc()]
    return global_rank(q, order).select("line_no", "rank", "id", "score", "title", "tags")


def top_tagged_questions(posts: DataFrame, tags: Sequence[str] = ("hadoop", "spark"), k: int = 10) -> DataFrame:
    """The ``k`` highest-scored questions carrying one of ``tags`` exactly."""
    q = questions(posts).where(_has_exact_tag(tags)).select("line_no", "id", "score", "title")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc_nulls_last(), F.col("line_no").asc()]
    ranked = top_k(q, order, k)
    return ranked.select(F.col("rank").cast("int"), "id", "score", "title")


def top_viewed_questions(posts: DataFrame, tags: Sequence[str] = ("hadoop", "spark"), k: int = 10) -> DataFrame:
    """The ``k`` most viewed questions carrying one of ``tags`` exactly."""
    q = questions(posts).where(_has_exact_tag(tags)).select("line_no", "id", "view_count", "score", "title")
    order = [
        F.col("view_count").desc_nulls_last(),
        F.col("score").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("line_no").asc(),
    ]
    ranked = top_k(q, order, k)
    return ranked.select(F.col("rank").cast("int"), "id", "view_count", "score", "title")


def top_questions_by_score(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scored questions; a missing score counts as 0."""
    q = questions(posts).select("line_no", "id", F.coalesce(F.col("score"), F.lit(0)).alias("score"), "title")
    order = [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("line_no").asc()]
    ranked = top_k(q, order, k)
    return ranked.select(F.col("rank").cast("int"), "id", "score", "title")


def tagged_questions_in_range(
    posts: DataFrame,
    start: dt.datetime = dt.datetime(2015, 1, 1, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2015, 1, 31, tzinfo=UTC),
    terms: Sequence[str] = ("bigdata", "hadoop", "spark"),
) -> DataFrame:
    """Questions created strictly between two instants whose lower-cased tags mention a term."""
    cd = F.col("creation_date")
    cond = (cd > F.lit(start)) & (cd < F.lit(end)) & F.exists("tags", lambda t: _any_substring(F.lower(t), terms))
    return questions(posts).where(cond).select("line_no", "id", "creation_date", "tags")


def tagged_count_in_year(posts: DataFrame, tags: Sequence[str] = ("nosql", "bigdata"), year: int = 2015) -> DataFrame:
    """Questions created in ``year`` (UTC) carrying one of ``tags`` exactly, each once."""
    cd = F.col("creation_date")
    lo, hi = dt.datetime(year, 1, 1, tzinfo=UTC), dt.datetime(year + 1, 1, 1, tzinfo=UTC)
    return _count(questions(posts).where((cd >= F.lit(lo)) & (cd < F.lit(hi)) & _has_exact_tag(tags)))


# ---------------------------------------------------------------- accepted answers
#
# A pair is an asking post p and a post a with a.id = p.accepted_answer_id.
# No job joins row to row.  Every post emits an "asking" record keyed by the
# id it accepts and an "answer" record keyed by its own id; one partial
# aggregation per key then gives, for P asking rows and A answer rows, P*A
# pairs whose gaps sum to P*sum(a) - A*sum(p).  A hot key (say, -1 on a third
# of the questions) is reduced on every partition before any shuffle, sums
# stay exact as decimals, and the dump is parsed once.


_PAIR_RECORD = "struct<key:bigint,g:string,asking:boolean,ms:decimal(20,0)>"


def _millis(ts: str) -> Column:
    return F.unix_millis(F.col(ts)).cast("decimal(20,0)")


def _pair_records(posts: DataFrame, groups: Column | None) -> DataFrame:
    """Asking and answer records ``(key, g, asking, ms)``; answer records have a null ``g``.

    ``groups`` is an array of the asking post's group values (its month, its
    tags); an asking post yields one record per value.
    """
    ms = _millis("creation_date")
    answer = F.struct(
        F.col("id").alias("key"), F.lit(None).cast("string").alias("g"), F.lit(False).alias("asking"), ms.alias("ms")
    )
    if groups is None:
        groups = F.array(F.lit(None).cast("string"))
    asking = F.transform(
        groups,
        lambda g: F.struct(F.col("accepted_answer_id").alias("key"), g.alias("g"), F.lit(True).alias("asking"), ms.alias("ms")),
    )
    # Null tags give no asking record but must keep the answer record.
    no_asking = F.array().cast(f"array<{_PAIR_RECORD}>")
    records = posts.where(F.col("creation_date").isNotNull()).select(
        F.inline(F.concat(F.coalesce(asking, no_asking), F.array(answer)))
    )
    return records.where(F.col("key").isNotNull())


def _per_key(records: DataFrame, *keys: str) -> DataFrame:
    asking = F.col("asking")
    return records.groupBy(*keys).agg(
        F.count_if(asking).alias("p_n"),
        F.sum(F.when(asking, F.col("ms"))).alias("p_ms"),
        F.count_if(~asking).alias("a_n"),
        F.sum(F.when(~asking, F.col("ms"))).alias("a_ms"),
    )


def _pair_summary(paired: DataFrame, *group: str) -> DataFrame:
    pairs = F.col("p_n") * F.col("a_n")
    gap_ms = F.col("p_n") * F.col("a_ms") - F.col("a_n") * F.col("p_ms")
    agg = (paired.groupBy(*group) if group else paired).agg(
        F.sum(pairs).cast("bigint").alias("n"), F.sum(gap_ms).alias("_gap_ms")
    )
    avg_hours = (F.try_divide(F.col("_gap_ms"), F.col("n")).cast("double") / MS_PER_HOUR).alias("avg_hours")
    return agg.select(*group, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), avg_hours)


def avg_hours_to_accepted_answer(posts: DataFrame) -> DataFrame:
    """Pairs of a post and its accepted answer, and their mean creation gap in hours.

    With no grouping both sides meet in the same per-key row, so there is no
    join at all: one scan and one keyed aggregation.
    """
    per_key = _per_key(_pair_records(posts, None), "key")
    return _pair_summary(per_key.where((F.col("p_n") > 0) & (F.col("a_n") > 0)))


def _grouped_pairs(posts: DataFrame, groups: Column, name: str) -> DataFrame:
    """Mean gap per group of the asking post, from one parse and no join.

    One keyed aggregation over ``(key, g)`` yields the asking side per group
    (rows with a group) and the answer side (the row with a null group).  A
    window partitioned by ``key`` then carries each key's answer totals onto
    its asking rows.  The window sees aggregated rows only, one per key and
    group, so even a hot key brings no more rows than it has groups.
    """
    per_key = _per_key(_pair_records(posts, groups), "key", "g")
    by_key = Window.partitionBy("key")
    paired = (
        per_key.withColumn("a_n", F.sum("a_n").over(by_key))
        .withColumn("a_ms", F.sum("a_ms").over(by_key))
        .where((F.col("p_n") > 0) & (F.col("a_n") > 0))
        .withColumnRenamed("g", name)
    )
    return _pair_summary(paired, name)


def avg_hours_to_accepted_answer_by_month(posts: DataFrame) -> DataFrame:
    """The mean gap to the accepted answer per month the asking post was created."""
    return _grouped_pairs(posts, F.array(utc_month("creation_date")), "month")


def avg_hours_to_accepted_answer_by_tag(posts: DataFrame) -> DataFrame:
    """The mean gap to the accepted answer per tag of the asking post."""
    return _grouped_pairs(posts, F.col("tags"), "tag")


def answer_latency_quantiles(posts: DataFrame) -> DataFrame:
    """Median and 90th-percentile hours to the accepted answer per tag of the asking post.

    Unlike a mean, a quantile needs every pair's gap, so this job joins.  The
    quantiles are exact for small tags and off by a ten-thousandth of the ranks
    at most for large ones, in bounded memory.
    """
    timed = posts.where(F.col("creation_date").isNotNull())
    asking = timed.where(F.col("accepted_answer_id").isNotNull()).select("accepted_answer_id", "tags", F.col("creation_date").alias("_asked"))
    answers = timed.select(F.col("id").alias("accepted_answer_id"), F.col("creation_date").alias("_answered"))
    gap = millis_between("_asked", "_answered") / MS_PER_HOUR
    pairs = asking.join(answers, "accepted_answer_id").select(F.explode("tags").alias("tag"), gap.alias("gap"))
    found = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("gap", [0.5, 0.9], 10_000).alias("q"))
    return found.select("tag", "n", F.get("q", F.lit(0)).alias("median_hours"), F.get("q", F.lit(1)).alias("p90_hours"))


# ---------------------------------------------------------------- validation


def dangling_accepted_answers(posts: DataFrame) -> DataFrame:
    """Questions whose accepted answer id matches no post of the dump.

    The ids are joined as they are: with an aggregate between shuffle and join,
    Spark could not split an id that very many questions name.
    """
    q = questions(posts).where(F.col("accepted_answer_id").isNotNull())
    ids = posts.where(F.col("id").isNotNull()).select(F.col("id").alias("accepted_answer_id"))
    return q.join(ids, "accepted_answer_id", "left_anti").select("line_no", "id", "accepted_answer_id")


def answer_count_mismatches(posts: DataFrame) -> DataFrame:
    """Questions whose stated answer count differs from the answers present."""
    answers = posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
    present = answers.groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("present"))
    q = questions(posts).where(F.col("id").isNotNull()).select("line_no", "id", "answer_count")
    joined = q.join(present, "id", "left").withColumn("present", F.coalesce(F.col("present"), F.lit(0)))
    differs = F.col("answer_count").isNull() | (F.col("answer_count").cast("bigint") != F.col("present"))
    return joined.where(differs).select("line_no", "id", "answer_count", "present")


# ---------------------------------------------------------------- owners


def posts_per_owner(posts: DataFrame) -> DataFrame:
    """Posts, questions and answers per owner, with the owner's share of all posts.

    Shows how concentrated activity is: a single account can hold a large
    share of a dump.  Posts without an owner id form one group of their own.
    The total is a scalar subquery over the per-owner counts: one small
    aggregate evaluated once, with no join or cross product.
    """
    per_owner = posts.groupBy("owner_user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("post_type_id") == 1).alias("questions"),
        F.count_if(F.col("post_type_id") == 2).alias("answers"),
    )
    total = per_owner.agg(F.sum("posts")).scalar()
    return per_owner.withColumn("share", F.col("posts") / total)
