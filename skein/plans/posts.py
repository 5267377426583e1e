"""Post-dump jobs: each reads the raw dump in ``base_dir`` and answers one question.

The XML parse is narrowed to the attributes a job needs; every row line is
still validated in full, so each job sees exactly the rows of the ingest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import duplicates, influence, members, search, suggestions, tags, threads
from skein.operators import posts as ops
from skein.operators.upsert import latest_versions
from skein.plans.ingest import ingested
from skein.session import job_folder, materialize, pin_utc
from skein.sources.post_table import current_posts, merge_batch
from skein.sources.posts import parse_posts
from skein.sources.raw import read_raw

Q = ("post_type_id",)


def load_posts(spark: SparkSession, base_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Typed posts of the dump in ``base_dir`` (only ``columns`` plus ``line_no``)."""
    pin_utc(spark)
    return parse_posts(read_raw(spark, base_dir, "post_dump"), columns)[0]


def ingest_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every well-formed post line of the dump as a typed row."""
    return ingested(spark, base_dir, "posts")


def post_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row lines of the dump that are not one well-formed element, with the reason."""
    pin_utc(spark)
    return parse_posts(read_raw(spark, base_dir, "post_dump"), ("id",))[1]


def question_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many questions the dump holds."""
    return ops.question_count(load_posts(spark, base_dir, Q))


def question_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id of every question row, repeated lines repeated."""
    return ops.question_ids(load_posts(spark, base_dir, Q + ("id",)))


def questions_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions per calendar month (UTC) of creation."""
    return ops.questions_per_month(load_posts(spark, base_dir, Q + ("creation_date",)))


def title_keyword_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions whose lower-cased title contains any keyword as a substring."""
    return ops.title_keyword_count(load_posts(spark, base_dir, Q + ("title",)))


def title_topic_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions whose title mentions any topic word, each counted once."""
    return ops.title_topic_count(load_posts(spark, base_dir, Q + ("title",)))


def top_questions_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-scored questions; a missing score counts as 0."""
    return ops.top_questions_by_score(load_posts(spark, base_dir, Q + ("id", "score", "title")))


def top_viewed_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most viewed questions tagged exactly hadoop or spark."""
    cols = Q + ("id", "view_count", "score", "title", "tags")
    return ops.top_viewed_questions(load_posts(spark, base_dir, cols))


def unanswered_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions whose answer count is 0 or missing; answer rows are not consulted."""
    return ops.unanswered_count(load_posts(spark, base_dir, Q + ("answer_count",)))


def well_answered_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions whose answer count (missing as 0) exceeds 2."""
    return ops.well_answered_count(load_posts(spark, base_dir, Q + ("answer_count",)))


def long_lived_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions whose creation-to-last-activity span, in whole days, exceeds 180."""
    return ops.long_lived_count(load_posts(spark, base_dir, Q + ("creation_date", "last_activity_date")))


def recently_active_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions last active in the six months up to 2017-03-01 00:00 UTC, ends included."""
    return ops.recently_active_count(load_posts(spark, base_dir, Q + ("last_activity_date",)))


def closed_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed questions per calendar month (UTC) of closing."""
    return ops.closed_per_month(load_posts(spark, base_dir, Q + ("closed_date",)))


def closed_per_tag_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed questions per tag and month of closing."""
    return ops.closed_per_tag_month(load_posts(spark, base_dir, Q + ("closed_date", "tags")))


def tagged_questions_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """All questions with a tag containing a term (case-sensitive), ranked by score."""
    cols = Q + ("id", "score", "title", "tags")
    return ops.tagged_questions_by_score(load_posts(spark, base_dir, cols))


def top_tagged_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-scored questions tagged exactly hadoop or spark."""
    return ops.top_tagged_questions(load_posts(spark, base_dir, Q + ("id", "score", "title", "tags")))


def tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uses of every tag on questions, in code-point order of the tag."""
    return ops.tag_counts(load_posts(spark, base_dir, Q + ("tags",)))


def tagged_questions_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions created strictly between two instants whose lower-cased tags mention a term."""
    cols = Q + ("id", "creation_date", "tags")
    return ops.tagged_questions_in_range(load_posts(spark, base_dir, cols))


def tagged_count_in_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions created in 2015 (UTC) tagged exactly nosql or bigdata, each once."""
    return ops.tagged_count_in_year(load_posts(spark, base_dir, Q + ("creation_date", "tags")))


_PAIR_COLS = ("id", "accepted_answer_id", "creation_date")


def avg_hours_to_accepted_answer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of a post and its accepted answer, and their mean creation gap in hours."""
    return ops.avg_hours_to_accepted_answer(load_posts(spark, base_dir, _PAIR_COLS))


def avg_hours_to_accepted_answer_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean gap to the accepted answer per month the asking post was created."""
    return ops.avg_hours_to_accepted_answer_by_month(load_posts(spark, base_dir, _PAIR_COLS))


def avg_hours_to_accepted_answer_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean gap to the accepted answer per tag of the asking post."""
    return ops.avg_hours_to_accepted_answer_by_tag(load_posts(spark, base_dir, _PAIR_COLS + ("tags",)))


def questions_per_month_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions per tag and month of creation: each tag's trend over time."""
    return ops.questions_per_month_by_tag(load_posts(spark, base_dir, Q + ("creation_date", "tags")))


def unanswered_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag, its questions and how many of them have no answers."""
    return ops.unanswered_by_tag(load_posts(spark, base_dir, Q + ("answer_count", "tags")))


def answer_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th-percentile hours to the accepted answer per tag."""
    cols = ("id", "accepted_answer_id", "creation_date", "tags")
    return ops.answer_latency_quantiles(materialize(load_posts(spark, base_dir, cols), "posts-latency"))


def dangling_accepted_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions whose accepted answer id matches no post of the dump."""
    # Both sides of the anti-join read the same narrow columns: parse once, write them once.
    narrow = materialize(load_posts(spark, base_dir, Q + ("id", "accepted_answer_id")), "posts-ids")
    return ops.dangling_accepted_answers(narrow)


def answer_count_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions whose stated answer count differs from the answers present."""
    cols = Q + ("id", "parent_id", "answer_count")
    # Questions and answers come from the same parse: write the narrow columns once.
    return ops.answer_count_mismatches(materialize(load_posts(spark, base_dir, cols), "posts-answers"))


def upsert_posts(spark: SparkSession, base_dir: str, batches: int = 2) -> DataFrame:
    """A posts table after merging the dump into it in consecutive batches of lines: each post's latest version."""
    pin_utc(spark)
    lines, table = read_raw(spark, base_dir, "post_dump"), job_folder(spark, "posts-table")
    first, last = lines.agg(F.min("line_no"), F.max("line_no")).first()
    step = ((last or 0) - (first or 0)) // batches + 1
    for i in range(batches if first is not None else 0):
        start = first + i * step
        merge_batch(parse_posts(lines.where(F.col("line_no").between(start, start + step - 1)))[0], table)
    return current_posts(spark, table)


def posts_per_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, questions and answers per owner, with the owner's share of all posts."""
    # The counts and their total read the same narrow columns: parse once, write them once.
    return ops.posts_per_owner(materialize(load_posts(spark, base_dir, ("owner_user_id", "post_type_id")), "posts-owners"))


def load_current_posts(spark: SparkSession, base_dir: str, columns: Iterable[str]) -> DataFrame:
    """The latest version of every post, parsed once and written with these columns only."""
    narrow = load_posts(spark, base_dir, ("id", "last_activity_date", *columns))
    return materialize(latest_versions(narrow), "posts-current")


def question_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every question with the list of its answers, the accepted one first."""
    cols = ("post_type_id", "accepted_answer_id", "parent_id", "owner_user_id", "creation_date", "score", "title", "tags", "body")
    return threads.question_threads(load_current_posts(spark, base_dir, cols))


def orphaned_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers that no thread shows, as they name no question of the dump."""
    return threads.orphaned_answers(load_current_posts(spark, base_dir, Q + ("parent_id",)))


def related_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags used together on questions, how often and how closely."""
    return tags.related_tags(load_current_posts(spark, base_dir, Q + ("tags",)))


def tag_experts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten leading answerers of every tag."""
    cols = Q + ("accepted_answer_id", "parent_id", "owner_user_id", "score", "tags")
    return tags.tag_experts(load_current_posts(spark, base_dir, cols))


def duplicate_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions whose title shares half of all words or more with an earlier question's."""
    return duplicates.duplicate_questions(load_current_posts(spark, base_dir, Q + ("title",)).where("post_type_id = 1"))


def contributor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many members still post in the months after they joined, per month of joining."""
    return members.contributor_retention(load_current_posts(spark, base_dir, ("owner_user_id", "creation_date")))


def question_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much every word speaks for every question that uses it, for full-text search."""
    return search.search_index(load_current_posts(spark, base_dir, Q + ("title", "body")).where("post_type_id = 1"))


def answerer_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members by whom they help: votes received through answers, weighed by the askers' own influence."""
    return influence.influence(influence.votes_between(load_current_posts(spark, base_dir, Q + ("parent_id", "owner_user_id"))))


def tag_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five tags for every fifth question by id, learned from the titles and tags of the others."""
    asked = load_current_posts(spark, base_dir, Q + ("title", "tags")).where("post_type_id = 1")
    learned = suggestions.learn_tags(asked.where("id % 5 != 0"))
    return suggestions.suggest_tags(*learned, asked.where("id % 5 = 0"))
