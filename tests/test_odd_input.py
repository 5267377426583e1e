"""Lines and bodies at the edges of their formats."""

import datetime as dt

from pyspark.sql import functions as F

from skein.operators.hashtags import hashtag_bursts
from skein.operators.posts import answer_latency_quantiles, dangling_accepted_answers, questions_per_month
from skein.sources.medals import parse_medals
from skein.sources.passengers import parse_passengers
from skein.sources.tweets import parse_tweets

UTC = dt.timezone.utc


def test_blank_and_very_long_csv_fields(spark):
    long = "x," * 500_000
    lines = [(1, ",20,Peru,2012,08/12/2012,Judo,1,0,0,1"), (2, "A,20,,2012,08/12/2012,Judo,1,0,0,"), (3, f'"{long}",20,Peru,2012,08/12/2012,Judo,1,0,0,1')]
    good, bad = parse_medals(spark.createDataFrame(lines, "line_no long, line string"))
    rows = {r.line_no: r for r in good.collect()}
    assert bad.count() == 0
    assert (rows[1].athlete, rows[1].age, rows[1].total) == (None, 20, 1)
    assert (rows[2].country, rows[2].year, rows[2].total) == (None, 2012, None)
    assert rows[3].athlete == long and rows[3].total == 1
    line = f'7,1st,1,"{long}",30,,,,,,male'
    found = parse_passengers(spark.createDataFrame([(1, line)], "line_no long, line string"))[0].first()
    assert (found.name, found.embarked, found.sex) == (long, None, "male")


def test_only_whole_objects_are_messages(spark):
    bodies = ['{"id":1,"text":"x"}', '{"id":2,"text":"x"}] junk', '{"id":3}]', '{"id":4},{"id":5}', "7", '{"id":6},']
    feed = spark.createDataFrame([(i, dt.datetime(2026, 3, 1), b) for i, b in enumerate(bodies)], "seq long, arrived_at timestamp, body string")
    good, bad = parse_tweets(feed)
    assert [r.id for r in good.collect()] == [1]
    assert sorted(r.seq for r in bad.collect()) == [1, 2, 3, 4, 5]


def test_months_are_utc_in_any_session(spark):
    posts = spark.createDataFrame([(1, dt.datetime(2015, 2, 1, 3, tzinfo=UTC))], "post_type_id int, creation_date timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [r.month for r in questions_per_month(posts).collect()] == ["2015-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_steady_hashtag_is_no_burst(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [(start + dt.timedelta(seconds=30 * i), start + dt.timedelta(seconds=30 * i + 120), tag, n) for i in range(200) for tag, n in (("steady", 6), ("spike", 40 if i == 150 else 1))]
    counts = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, hashtag string, n long")
    assert [(r.hashtag, r.n, r.baseline) for r in hashtag_bursts(counts).collect()] == [("spike", 40, 1.0)]


def test_answer_latency_quantiles(spark):
    day = dt.datetime(2015, 1, 1)
    asked = [(i, 100 + i, day, ["a"]) for i in range(1, 11)]
    answers = [(100 + i, None, day + dt.timedelta(hours=i), None) for i in range(1, 11)]
    posts = spark.createDataFrame(asked + answers, "id long, accepted_answer_id long, creation_date timestamp, tags array<string>")
    found = answer_latency_quantiles(posts).first()
    assert (found.tag, found.n) == ("a", 10) and 5 <= found.median_hours <= 6 and 9 <= found.p90_hours <= 10


def test_a_hot_missing_answer_is_split(spark):
    posts = spark.range(200_000).select(F.col("id"), F.lit(0).alias("line_no"), F.lit(1).alias("post_type_id"), F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("accepted_answer_id"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = dangling_accepted_answers(posts.repartition(8))
        assert len(found.collect()) == 100_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_body_cannot_pass_for_the_reader_s_own_end(spark):
    """Made-up bodies: one that closes the reader's list itself, one whose field has an odd name."""
    bodies = ['{"id":1},{"end-of-body":"1"}] junk', '{"id":2,"end-of-body":"x"}', '{"id":3}] ', '{"id":4},{"id":5}']
    feed = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "seq long, arrived_at timestamp, body string")
    good, bad = parse_tweets(feed)
    assert [r.id for r in good.collect()] == [2] and sorted(r.seq for r in bad.collect()) == [0, 2, 3]
