"""Threads, tags and repeated questions on small built posts."""

from __future__ import annotations

import random

import pytest

import brute
from conftest import assert_same_rows
from skein.operators import duplicates, tags, threads
from test_operators import T0, _post, _posts


def test_a_question_with_very_many_answers(spark):
    answers = [_post(i, i, type_=2, parent_id=1, score=(i * 7) % 5 - 1 if i % 6 else None, body="b" * 50) for i in range(2, 20_002)]
    rows = _posts(spark, [_post(1, 1, accepted_answer_id=777, title="hot", creation_date=T0), *answers, _post(30_000, 30_000)])
    found = {r.id: r.answers for r in threads.question_threads(rows).collect()}
    assert found[30_000] == [] and len(found[1]) == 20_000
    assert (found[1][0].id, found[1][0].accepted, found[1][1].accepted) == (777, True, False)
    keys = [(a.score is None, -(a.score or 0), a.id) for a in found[1][1:]]
    assert keys == sorted(keys)


def test_tag_experts_break_ties_by_id_and_keep_unaccepted_owners(spark):
    rows = [_post(1, 1, tags=["a", "a"], accepted_answer_id=2)] + [_post(i, i, type_=2, parent_id=1, owner_user_id=100 - i, score=None) for i in range(2, 16)]
    found = tags.tag_experts(_posts(spark, rows)).collect()
    assert [(r["rank"], r.owner_user_id, r.accepted) for r in sorted(found, key=lambda r: r["rank"])][:3] == [(1, 98, 1), (2, 85, 0), (3, 86, 0)]
    assert len(found) == 10


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_alike_titles_equal_all_pairs(spark, threshold):
    pick = random.Random(4)
    vocabulary = [f"word{i}" for i in range(12)] + ["É", "x_1"]
    titles = [None, "", "?!", " ".join(f"w{i}" for i in range(60)), " ".join(f"W{i}" for i in range(20, 60))]
    titles += [", ".join(pick.choices(vocabulary, weights=[2**-i for i in range(14)], k=pick.randint(1, 9))) for _ in range(250)]
    titles += [" ".join(f"r{pick.randrange(60)}" for _ in range(pick.randint(20, 40))) for _ in range(60)]
    rows = list(enumerate(titles, 1))
    found = duplicates.duplicate_questions(spark.createDataFrame(rows, "id long, title string"), threshold)
    assert_same_rows(found, brute.duplicate_answers(rows, threshold))


def test_titles_that_share_a_phrase_only_are_not_paired(spark):
    # Made-up titles: four words that all have, and four of each one's own.
    rows = [(i, ["how", "do", "i", "sort", *(f"own{i}x{j}" for j in range(4))]) for i in range(60)]
    rows.append((60, [*rows[0][1][:-1], "other"]))
    titles = duplicates._sorted_titles(spark.createDataFrame(rows, "id long, words array<string>")).selectExpr("*", "bigint(size(words)) n")
    pairs = {(r.earlier, r.id) for r in duplicates._candidates(titles, 0.5).collect()}
    assert (0, 60) in pairs and len(pairs) < 400  # of 1,830
