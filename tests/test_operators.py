"""Operators on small built tables: boundaries, ties, skew and distributed ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from skein.operators import hashtags, medals, passengers, posts, ranking, upsert
from skein.sources.posts import POST_COLUMNS

POST_SCHEMA = (
    "line_no bigint, id bigint, post_type_id int, accepted_answer_id bigint, parent_id bigint, owner_user_id bigint, "
    "creation_date timestamp, last_activity_date timestamp, closed_date timestamp, score int, view_count bigint, "
    "answer_count int, comment_count int, title string, body string, tags array<string>"
)


def _post(line_no, id, type_=1, **kw):
    row = dict.fromkeys(POST_COLUMNS)
    row.update(line_no=line_no, id=id, post_type_id=type_, **kw)
    return tuple(row[c] for c in POST_COLUMNS)


def _posts(spark, rows):
    return spark.createDataFrame(rows, POST_SCHEMA)


T0 = dt.datetime(2015, 1, 1)


def test_long_lived_day_boundary(spark):
    day = dt.timedelta(days=1)
    ms = dt.timedelta(milliseconds=1)
    df = _posts(spark, [
        _post(1, 1, creation_date=T0, last_activity_date=T0 + 181 * day),
        _post(2, 2, creation_date=T0, last_activity_date=T0 + 181 * day - ms),
        _post(3, 3, creation_date=T0, last_activity_date=None),
        _post(4, 4, type_=2, creation_date=T0, last_activity_date=T0 + 400 * day),
    ])
    assert rows_of(posts.long_lived_count(df)) == [(1,)]


def test_recently_active_ends_included(spark):
    df = _posts(spark, [
        _post(1, 1, last_activity_date=dt.datetime(2016, 9, 1)),
        _post(2, 2, last_activity_date=dt.datetime(2017, 3, 1)),
        _post(3, 3, last_activity_date=dt.datetime(2016, 8, 31, 23, 59, 59)),
        _post(4, 4, last_activity_date=dt.datetime(2017, 3, 1, 0, 0, 0, 1000)),
    ])
    assert rows_of(posts.recently_active_count(df)) == [(2,)]
    assert posts.months_before(dt.datetime(2017, 8, 31), 6) == dt.datetime(2017, 2, 28)


def test_accepted_answer_pairs_with_hot_and_dangling_keys(spark):
    hour = dt.timedelta(hours=1)
    rows = [_post(i, 100 + i, accepted_answer_id=-1, creation_date=T0) for i in range(1, 40)]
    rows += [
        _post(50, 1, accepted_answer_id=2, creation_date=T0, tags=["a", "b"]),
        _post(51, 2, type_=2, creation_date=T0 + 3 * hour),
        _post(52, 2, type_=2, creation_date=T0 - hour),  # re-export: pairs multiply
        _post(53, 3, accepted_answer_id=999, creation_date=T0),
    ]
    df = _posts(spark, rows)
    assert rows_of(posts.avg_hours_to_accepted_answer(df)) == [(2, 1.0)]
    assert_same_rows(posts.avg_hours_to_accepted_answer_by_tag(df), [("a", 2, 1.0), ("b", 2, 1.0)])
    empty = _posts(spark, [_post(1, 1, creation_date=T0)])
    assert rows_of(posts.avg_hours_to_accepted_answer(empty)) == [(0, None)]
    dangling = posts.dangling_accepted_answers(df).select("line_no")
    assert sorted(r[0] for r in dangling.collect()) == list(range(1, 40)) + [53]


def test_top_questions_ties_and_missing_scores(spark):
    df = _posts(spark, [
        _post(1, 5, score=3, title="a"),
        _post(2, 5, score=3, title="a again"),
        _post(3, 1, score=None, title="none"),
        _post(4, None, score=3, title="no id"),
        _post(5, 2, score=-1),
    ])
    assert rows_of(posts.top_questions_by_score(df, k=4)) == [
        (1, 5, 3, "a"), (2, 5, 3, "a again"), (3, None, 3, "no id"), (4, 1, 0, "none"),
    ]


def test_global_rank_spans_partitions(spark):
    df = spark.range(0, 5000).select(
        F.col("id").alias("line_no"), (F.col("id") % 7).cast("int").alias("score")
    ).repartition(13)
    ranked = ranking.global_rank(df, [F.col("score").desc(), F.col("line_no").asc()])
    got = sorted(rows_of(ranked.select("rank", "score", "line_no")))
    want = sorted(((r[0], r[1]) for r in rows_of(df)), key=lambda t: (-t[1], t[0]))
    assert got == [(i + 1, s, ln) for i, (ln, s) in enumerate(want)]


def test_upsert_is_batch_independent(spark):
    la = dt.datetime(2016, 1, 1)
    rows = [
        _post(1, 1, title="v1", last_activity_date=la),
        _post(2, 2, title="only"),
        _post(3, 1, title="v2", last_activity_date=la + dt.timedelta(days=1)),
        _post(4, 1, title="older export", last_activity_date=la),
        _post(5, 2, title="later line, both unknown"),
        _post(6, None, title="no id"),
    ]
    whole = upsert.latest_versions(_posts(spark, rows))
    stepwise = upsert.latest_versions(_posts(spark, rows[:2]))
    for i in range(2, len(rows)):
        stepwise = upsert.merge_posts(stepwise, _posts(spark, rows[i:i + 1]))
    assert sorted(rows_of(whole)) == sorted(rows_of(stepwise))
    assert sorted((r.id, r.title) for r in whole.collect()) == [(1, "v2"), (2, "later line, both unknown")]


def test_answer_count_mismatches(spark):
    df = _posts(spark, [
        _post(1, 1, answer_count=2),
        _post(2, 10, type_=2, parent_id=1),
        _post(3, 11, type_=2, parent_id=1),
        _post(4, 2, answer_count=1),
        _post(5, 3, answer_count=None),
        _post(6, None, answer_count=5),
    ])
    assert rows_of(posts.answer_count_mismatches(df).orderBy("line_no")) == [(4, 2, 1, 0), (5, 3, None, 0)]


PASSENGER_SCHEMA = (
    "line_no bigint, passenger_id bigint, pclass string, survived int, name string, age double, embarked string, "
    "home_dest string, room string, ticket string, boat string, sex string"
)


def test_age_bands_and_survival(spark):
    rows = [
        (1, 1, "2nd", 1, "a", 20.0, "X", None, None, None, None, "male"),
        (2, 2, "2nd", 1, "b", 20.5, "X", None, None, None, None, "male"),
        (3, 3, "2nd", 0, "c", 50.5, None, None, None, None, None, "female"),
        (4, 4, "1st", 1, "d", None, None, None, None, None, None, "female"),
        (5, 5, "2nd", 1, "e", 29.9, "Y", None, None, None, None, "Male"),
        (6, 6, None, None, "f", 5.0, "Y", None, None, None, None, "male"),
    ]
    df = spark.createDataFrame(rows, PASSENGER_SCHEMA)
    assert rows_of(passengers.sex_age_bands(df)) == [
        ("male", 1, 2), ("male", 2, 1), ("male", 3, 0), ("female", 1, 0), ("female", 2, 0), ("female", 3, 2),
    ]
    assert rows_of(passengers.avg_age_by_survival(df)) == [(0, 50.5), (1, 23.466667)]
    assert rows_of(passengers.young_survivor_count(df)) == [(3,)]
    assert rows_of(passengers.young_male_survivor_count(df)) == [(2,)]
    assert rows_of(passengers.embarkation_counts(df)) == [(None, 2), ("X", 2), ("Y", 2)]


MEDAL_SCHEMA = (
    "line_no bigint, athlete string, age int, country string, year int, closing_date string, sport string, "
    "gold int, silver int, bronze int, total int"
)


def test_medal_groups_and_youngest(spark):
    rows = [
        (1, "A", 15, "L", 2012, None, "Wrestling", 1, 0, 0, 1),
        (2, "B", 15, "M", 2012, None, "Wrestling", 1, 0, 0, 2),
        (3, "C", 0, "M ", 2012, None, "Wrestling", 1, 0, 0, None),
        (4, "A", 16, "L", 2008, None, "Rowing", 1, 0, 0, 1),
        (5, None, 20, "L", 2008, None, "Rowing", 0, 0, 0, 0),
    ]
    df = spark.createDataFrame(rows, MEDAL_SCHEMA)
    assert rows_of(medals.country_ranking(df)) == [("M", 2), ("L", 1), ("M ", None)]
    assert rows_of(medals.leading_country(df)) == [("M", 2)]
    assert sorted(r.line_no for r in medals.gold_at_minimum_age(df).collect()) == [1, 2]
    assert sorted(r.line_no for r in medals.youngest_gold_per_sport_year(df).collect()) == [1, 2, 4]
    assert rows_of(medals.young_gold_count(df)) == [(4,)]
    ranks = {(r.country, r.sport): r.rank for r in medals.country_ranking_all_events(df).collect()}
    assert ranks[("M", "Wrestling")] == 1 and ranks[("L", "Wrestling")] == 2 and ranks[("M ", "Wrestling")] == 3


def test_hashtag_tokens_and_windows(spark):
    # Made-up messages for the test; \u00a0 is a non-breaking space, which does not split.
    t = dt.datetime(2026, 3, 1, 0, 1, 0)
    rows = [
        (1, t, 1, t, "#Spark: and  #spark a#b #\u00a0x #x\n#y #données"),
        (2, t, 2, t, "Big-Data is here, psychoanalytics #bigdata"),
        (3, t, 2, t + dt.timedelta(seconds=5), "Big-Data is here, psychoanalytics #bigdata"),
        (4, t, 3, None, "#late"),
    ]
    msgs = spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, id bigint, event_time timestamp, text string")
    occ = hashtags.extract_hashtags(msgs)
    assert [(r.seq, r.position, r.hashtag) for r in occ.where("seq = 1").orderBy("position").collect()] == [
        (1, 0, "#Spark:"), (1, 3, "#spark"), (1, 5, "#\u00a0x"), (1, 6, "#x\n#y"), (1, 7, "#données"),
    ]
    assert [r.seq for r in hashtags.tracked_messages(msgs).collect()] == [2, 3]
    counts = hashtags.hashtag_window_counts(occ).where("hashtag = '#bigdata'")
    starts = sorted(r.window_start for r in counts.collect())
    assert starts == [t - dt.timedelta(seconds=s) for s in (90, 60, 30, 0)]
    norm = {r.tag for r in hashtags.normalized_hashtag_window_counts(occ).collect()}
    assert norm == {"spark", "x", "données", "bigdata"}
    dedup = hashtags.trending_hashtags_deduplicated(msgs).where("hashtag = '#bigdata'")
    assert {r.n for r in dedup.collect()} == {1}
    rep = rows_of(hashtags.repeated_deliveries(msgs))
    assert rep == [(2, 2, 2, 3, 0)]
