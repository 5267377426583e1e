"""Physical plans: the shapes that matter at scale, checked on small data."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest

from skein.operators import posts as post_ops
from skein.plans import hashtags, medals, passengers, posts
from skein.plans.ingest import ingest_all, read_typed
from skein.plans.registry import all_jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def nodes(plan: str, name: str) -> int:
    """How many operators named ``name`` the plan has (one numbered detail entry each)."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.M))


# tagged_questions_by_score writes its sorted rows while it is built; it is checked on its own below.
BATCH_JOBS = sorted(n for n in all_jobs() if n != "tagged_questions_by_score")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_any_job(spark, data_root, name):
    plan = plan_of(all_jobs()[name](spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_raw_scans_read_only_the_line(spark, data_root):
    base = f"{data_root}/sf0.001"
    for df in (posts.question_count(spark, base), passengers.sex_age_bands(spark, base), medals.medal_table(spark, base)):
        plan = plan_of(df)
        assert "ReadSchema: struct<line:string>" in plan


def test_xml_is_parsed_once_per_scan(spark, data_root):
    plan = plan_of(posts.avg_hours_to_accepted_answer_by_tag(spark, f"{data_root}/sf0.001"))
    assert nodes(plan, "Scan parquet") == 1
    assert len(re.findall(r"from_xml\(", plan)) == 1


def test_accepted_answer_latency_has_no_join(spark, data_root):
    plan = plan_of(posts.avg_hours_to_accepted_answer(spark, f"{data_root}/sf0.001"))
    assert "Join" not in plan


def test_top_per_window_is_limited_before_the_shuffle(spark, data_root):
    plan = plan_of(hashtags.top_hashtags_per_window(spark, f"{data_root}/sf0.001"))
    assert nodes(plan, "WindowGroupLimit") == 2


def test_typed_posts_prune_partitions_and_columns(spark, data_root):
    out = tempfile.mkdtemp(prefix="skein-plan-")
    ingest_all(spark, f"{data_root}/sf0.001", out)
    plan = plan_of(post_ops.question_count(read_typed(spark, out, "posts")))
    partition_filters = re.search(r"PartitionFilters: \[(.*)\]", plan).group(1)
    assert "(post_type_id" in partition_filters and "(status" in partition_filters
    assert "ReadSchema: struct<>" in plan


def test_global_rank_broadcasts_only_the_offsets(spark, data_root):
    plan = plan_of(posts.tagged_questions_by_score(spark, f"{data_root}/sf0.001"))
    assert nodes(plan, "BroadcastExchange") == 1
