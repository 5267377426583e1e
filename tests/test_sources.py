"""Readers on hand-made odd lines: quoting, escapes, blanks, bad values, cut-off records."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from skein.sources.medals import parse_medals
from skein.sources.passengers import parse_passengers
from skein.sources.posts import parse_posts
from skein.sources.tweets import parse_tweets


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")


def test_post_lines(spark):
    # Made-up dump lines for the test; the first starts with a byte-order mark.
    lines = [
        '\ufeff<?xml version="1.0" encoding="utf-8"?>',
        "<posts>",
        '  <row Id="1" PostTypeId="1" CreationDate="2015-01-10T08:00:00.000" Score="7" '
        'Title="a &amp; b &lt;c&gt; &quot;q&quot;&#xA;x" Tags="&lt;hadoop&gt;&lt;c++&gt;" AnswerCount="2" />',
        "\t<row Id='2' PostTypeId='2' ParentId='1' CreationDate='2015-01-10T09:30:00' Score='x' />",
        '  <row Id="3" PostTypeId="1" Tags="|spark|Big Data|" CreationDate="2015-02-30T00:00:00" Title="" />',
        '  <row Id="4" PostTypeId="1" Title="cut off',
        '  <row Id="5" PostTypeId="1" /> trailing',
        "   ",
        "",
        '  <row Id="6" PostTypeId="1" Tags="" Score="" ViewCount="99999999999" AnswerCount="1.0" />',
        '  <row Id="7" PostTypeId="1" Title="a & b" />',
        "</posts>",
    ]
    posts, quarantine = parse_posts(_lines(spark, lines))
    got = {r.id: r for r in posts.collect()}
    assert sorted(got) == [1, 2, 3, 6]
    assert got[1].title == 'a & b <c> "q"\nx'
    assert got[1].tags == ["hadoop", "c++"]
    assert got[1].creation_date == dt.datetime(2015, 1, 10, 8, 0)
    assert got[2].score is None and got[2].parent_id == 1
    assert got[2].creation_date == dt.datetime(2015, 1, 10, 9, 30)
    assert got[3].tags == ["spark", "Big", "Data"]
    assert got[3].creation_date is None and got[3].title == ""
    assert got[6].tags == [] and got[6].score is None and got[6].view_count == 99999999999
    assert got[6].answer_count is None
    assert got[1].body is None and got[1].closed_date is None
    assert sorted(r.line_no for r in quarantine.collect()) == [6, 7, 11]


def test_post_columns_can_be_narrowed(spark):
    lines = ['<row Id="1" PostTypeId="1" Body="x &amp; y" />', '<row Id="2" Body="bad & raw" />']
    posts, quarantine = parse_posts(_lines(spark, lines), ["id"])
    assert rows_of(posts) == [(1, 1)]
    assert rows_of(quarantine.select("line_no")) == [(2,)]


def test_passenger_lines(spark):
    # Made-up passenger lines for the test.
    lines = [
        '"row.names","pclass","survived","name","age","embarked","home.dest","room","ticket","boat","sex"',
        '"1",1st,1,"Doe, Mrs ""Jo""",20.5,"Southampton","Paris, FR","","T 1",,female',
        "2,2nd,1.0,Roe,NA,,,,,,Male",
        "3,3rd,0,Short,12,Cherbourg,x",
        '4,"2nd",0,"Zoë",23.0,Queenstown,,,,, female,extra',
        "x5,1st,1,Bad id,1,,,,,,male",
        "6,1st,,Blank,,,,,,,male",
    ]
    rows, quarantine = parse_passengers(_lines(spark, lines))
    got = {r.passenger_id: r for r in rows.collect()}
    assert sorted(got) == [1, 2, 4, 6]
    assert got[1].name == 'Doe, Mrs "Jo"' and got[1].age == 20.5 and got[1].home_dest == "Paris, FR"
    assert got[1].room is None and got[1].boat is None and got[1].sex == "female"
    assert got[2].survived == 1 and got[2].age is None and got[2].embarked is None and got[2].sex == "Male"
    assert got[4].pclass == "2nd" and got[4].age == 23.0 and got[4].sex == " female" and got[4].name == "Zoë"
    assert got[6].survived is None and got[6].age is None
    assert sorted(r.line_no for r in quarantine.collect()) == [1, 4, 6]


def test_medal_lines(spark):
    # Made-up medal lines for the test.
    lines = [
        "Ann Bee,19,Landia ,2012,8/12/2012,Wrestling,1,0,0,1",
        '"Cee, Jr.",27.0,Landia,2012,08/12/2012,Wrestling,0,1,1,3',
        "Dee,,NA,2008,8/24/2008,Rowing,0,0,0,0",
        "Eve,20,Too,Short",
    ]
    rows, quarantine = parse_medals(_lines(spark, lines))
    got = {r.line_no: r for r in rows.collect()}
    assert got[1].country == "Landia " and got[1].age == 19
    assert got[2].athlete == "Cee, Jr." and got[2].age == 27 and got[2].total == 3
    assert got[3].age is None and got[3].country == "NA"
    assert rows_of(quarantine.select("line_no")) == [(4,)]


def test_feed_bodies(spark):
    # Made-up feed events for the test.
    bodies = [
        '{"id":10,"text":"hi #A","timestamp_ms":"1772323200000"}',
        '{\n "id": 11,\n "text": "pretty #b",\n "timestamp_ms": 1772323201000\n}',
        "",
        "   ",
        '{"delete":{"status":{"id":10},"timestamp_ms":"1772323202000"}}',
        '{"id":12,"text":"raw\nbreak"}',
        '{"id":13,"text":"cut',
        '{"id":14} {"id":15}',
        '{"id":16,"timestamp_ms":"soon"}',
        "[1,2]",
        '{"id":17,"text":NaN}',
        '{"id":18,"text":"far future","timestamp_ms":"99999999999999999"}',
    ]
    feed = spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 1, 0, 0, i), b) for i, b in enumerate(bodies, start=1)],
        "seq bigint, arrived_at timestamp, body string",
    )
    messages, quarantine = parse_tweets(feed)
    got = {r.seq: r for r in messages.collect()}
    assert sorted(got) == [1, 2, 5, 9, 12]
    assert got[12].event_time is None and got[12].id == 18
    assert got[1].id == 10 and got[1].text == "hi #A" and got[1].event_time == dt.datetime(2026, 3, 1)
    assert got[2].event_time == dt.datetime(2026, 3, 1, 0, 0, 1)
    assert got[5].id is None and got[5].event_time is None and got[5].text is None
    assert got[9].event_time is None and got[9].id == 16
    assert sorted(r.seq for r in quarantine.collect()) == [6, 7, 8, 10, 11]


def test_line_terminators_inside_values(spark):
    # Made-up lines: U+0085 and U+2028 are line terminators to some regex engines.
    medals, _ = parse_medals(_lines(spark, ['"A\u0085B",20,"C ",2012,x,S,1,0,0,1']))
    row = medals.first()
    assert row.athlete == "A\u0085B" and row.country == "C "
    posts, _ = parse_posts(_lines(spark, ['<row Id="1" PostTypeId="1" Score="5&#xA;" ViewCount="7" />']))
    got = posts.first()
    assert got.score is None and got.view_count == 7
