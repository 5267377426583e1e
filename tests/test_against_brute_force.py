"""Every job over a real data set equals a plain-Python computation of the same question."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from skein.plans import hashtags, medals, passengers, posts
from tests_support import answers_for

ORDERED = {
    "tag_counts", "embarkation_counts", "medal_table", "medal_table_ascending", "athlete_medal_totals",
    "entries_by_country_year_sport", "entries_per_sport", "medallists_per_sport", "country_ranking",
    "top_questions_by_score", "top_viewed_questions", "top_tagged_questions", "top_gold_athletes",
}

POST_JOBS = [
    "question_count", "question_ids", "questions_per_month", "title_keyword_count", "title_topic_count",
    "top_questions_by_score", "top_viewed_questions", "top_tagged_questions", "unanswered_count",
    "well_answered_count", "long_lived_count", "recently_active_count", "closed_per_month", "closed_per_tag_month",
    "tag_counts", "tagged_questions_by_score", "tagged_questions_in_range", "tagged_count_in_year",
    "avg_hours_to_accepted_answer", "avg_hours_to_accepted_answer_by_month", "avg_hours_to_accepted_answer_by_tag",
    "questions_per_month_by_tag", "unanswered_by_tag", "dangling_accepted_answers", "answer_count_mismatches",
    "upsert_posts", "posts_per_owner", "question_threads", "orphaned_answers", "related_tags", "tag_experts",
    "duplicate_questions", "contributor_retention",
    "question_search_index",
]
PASSENGER_JOBS = [
    "avg_age_by_survival", "sex_age_bands", "survivor_sex_age_bands", "embarkation_counts", "survivors_by_class",
    "young_survivor_count", "young_male_survivor_count", "survival_rate_by_class_sex",
]
MEDAL_JOBS = [
    "entries_per_year", "athletes_per_year", "medal_table", "medal_table_ascending", "athlete_medal_totals",
    "top_gold_athletes", "young_gold_count", "young_gold_athlete_count", "gold_at_minimum_age",
    "youngest_gold_per_sport_year", "entries_by_country_year_sport", "medallists_by_country_year_sport",
    "entries_per_sport", "medallists_per_sport", "country_ranking", "leading_country", "athlete_career_totals",
    "country_ranking_all_events", "athlete_identities",
]
FEED_JOBS = [
    "tracked_messages", "extract_hashtags", "hashtag_window_counts", "top_hashtags_per_window",
    "trending_tracked_hashtags", "trending_hashtags_by_arrival", "hashtag_totals", "tracked_phrase_window_counts",
    "trending_hashtags_deduplicated", "normalized_hashtag_window_counts", "repeated_deliveries",
    "feed_lateness_by_hour", "hashtag_bursts",
]
CASES = (
    [(posts, n) for n in POST_JOBS]
    + [(passengers, n) for n in PASSENGER_JOBS]
    + [(medals, n) for n in MEDAL_JOBS]
    + [(hashtags, n) for n in FEED_JOBS]
)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_brute_force(spark, data_root, data_set, module, name):
    base = f"{data_root}/{data_set}"
    expected = answers_for(base)[name]
    assert_same_rows(getattr(module, name)(spark, base), expected, ordered=name in ORDERED)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_quarantines_match_brute_force(spark, data_root, data_set):
    from tests_support import parsed

    base = f"{data_root}/{data_set}"
    p = parsed(base)
    assert sorted(r.line_no for r in posts.post_quarantine(spark, base).collect()) == sorted(p["posts"][1])
    assert sorted(r.line_no for r in passengers.passenger_quarantine(spark, base).collect()) == sorted(p["passengers"][1])
    assert sorted(r.line_no for r in medals.medal_quarantine(spark, base).collect()) == sorted(p["medals"][1])
    assert sorted(r.seq for r in hashtags.tweet_quarantine(spark, base).collect()) == sorted(p["tweets"][1])
