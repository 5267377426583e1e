"""The search index, members' influence and suggested tags, on small built posts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import brute
from conftest import assert_same_rows
from skein.operators import influence, search, suggestions
from test_operators import _post, _posts

QUESTIONS = "id long, title string, body string"
TAGGED = "id long, title string, tags array<string>"


def test_index_reads_words_but_no_markup(spark):
    rows = [
        (1, "Spark joins", "<p>How do joins &amp; sorts work?</p><code>a < b</code>"),
        (2, None, "spark&#39;s <b>Élan</b> x_1 <>"),
        (3, "SPARK", None),
        (4, None, None),
        (5, "?!", "<p></p>"),
    ]
    index = search.search_index(spark.createDataFrame(rows, QUESTIONS))
    assert_same_rows(index, brute.index_answers(rows))
    assert [r.id for r in search.search(index, "JOINS, spark").collect()] == [1, 3, 2]
    assert search.search(index, "nothing").count() == search.search(index, "?").count() == 0


def test_index_of_no_questions(spark):
    assert search.search_index(spark.createDataFrame([], QUESTIONS)).count() == 0


def _check_influence(found, votes):
    want, got = brute.exact_influence(votes), {r.owner_user_id: (r.votes, r.influence) for r in found.collect()}
    assert got.keys() == want.keys() and all(got[p][0] == want[p][0] for p in want)
    assert all(got[p][1] == pytest.approx(want[p][1], rel=0.01) for p in want)
    assert sum(i for _, i in got.values()) == pytest.approx(1)


def test_influence_equals_the_solved_equations(spark):
    pick = random.Random(2)
    votes = Counter()
    for _ in range(400):  # member 0 answers and asks a third of everything; members over 40 never ask
        voter, member = pick.choice([0, *range(1, 41)]), pick.choice([0] * 20 + [*range(1, 61)])
        votes[voter, member] += voter != member
    votes = {pair: n for pair, n in votes.items() if n} | {(100 + i, 101 + i): 1 for i in range(12)} | {(200, 201): 3, (201, 200): 1}
    _check_influence(influence.influence(spark.createDataFrame([(*p, n) for p, n in votes.items()], "voter long, member long, votes long")), votes)


def test_votes_need_two_known_owners(spark):
    rows = [_post(1, 1, owner_user_id=7), _post(2, 2), _post(3, 3, type_=2, parent_id=1, owner_user_id=8), _post(4, 4, type_=2, parent_id=1, owner_user_id=7)]
    rows += [_post(5, 5, type_=2, parent_id=1), _post(6, 6, type_=2, parent_id=2, owner_user_id=8), _post(7, 7, type_=2, parent_id=3, owner_user_id=9)]
    assert_same_rows(influence.votes_between(_posts(spark, rows)), [(7, 8, 1)])
    assert influence.influence(influence.votes_between(_posts(spark, rows[1:2]))).count() == 0


def test_suggestions_follow_the_title_and_fall_back_on_common_tags(spark):
    common = [(i, f"something else {i}", ["java", "java"]) for i in range(60)]
    learned = spark.createDataFrame(common + [(100 + i, "Streaming with Kafka", ["kafka", "streams"]) for i in range(40)] + [(200, None, ["rare"]), (201, "x", None)], TAGGED)
    asked = spark.createDataFrame([(1, "kafka?", None), (2, None, None), (3, "unheard", ["kafka"])], TAGGED)
    found = suggestions.suggest_tags(*suggestions.learn_tags(learned), asked)
    usual = ["java", "kafka", "streams", "rare"]
    assert_same_rows(found, [(i, rank, tag) for i, tags in ((1, ["kafka", "streams", "java", "rare"]), (2, usual), (3, usual)) for rank, tag in enumerate(tags, 1)])


def test_no_suggestions_without_learned_tags(spark):
    none = spark.createDataFrame([], TAGGED)
    asked = spark.createDataFrame([(1, "a", ["b"])], TAGGED)
    assert suggestions.suggest_tags(*suggestions.learn_tags(none), asked).count() == 0
