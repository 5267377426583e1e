"""Generated values survive being written as CSV, XML or JSON and read back by the Spark readers."""

from __future__ import annotations

import datetime as dt
import json
from xml.sax.saxutils import quoteattr

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skein.sources.medals import parse_medals
from skein.sources.posts import parse_posts
from skein.sources.tweets import parse_tweets

# Text without line breaks or the surrogates a Parquet string cannot hold.
TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r\x00"), min_size=1, max_size=30
)
# Characters XML 1.0 allows: no control characters (even escaped) and no U+FFFE/U+FFFF.
XML_TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\ufffe\uffff"), min_size=1, max_size=30
)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _csv_field(value: str) -> str:
    if any(c in value for c in ',"') or value != value.strip():
        return '"' + value.replace('"', '""') + '"'
    return value


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT, st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=40))
def test_csv_text_fields_round_trip(spark, rows):
    lines = [
        ",".join(_csv_field(v) for v in (athlete, str(age), country, "2012", "8/12/2012", "Sport", str(g), "0", "0", str(g)))
        for athlete, country, age, g in rows
    ]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")
    got = parse_medals(df)[0].orderBy("line_no").collect()
    assert [(r.athlete, r.country, r.age, r.gold) for r in got] == [(a, c, age, g) for a, c, age, g in rows]


@SETTINGS
@given(st.lists(st.tuples(XML_TEXT, st.integers(-(2**40), 2**40)), min_size=1, max_size=40))
def test_xml_attributes_round_trip(spark, rows):
    lines = [
        f"  <row Id=\"{i}\" PostTypeId=\"1\" Score=\"{score % 1000}\" ViewCount=\"{score}\" "
        f"Title={quoteattr(title)} />"
        for i, (title, score) in enumerate(rows, start=1)
    ]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")
    got = parse_posts(df, ["id", "title", "score", "view_count"])[0].orderBy("line_no").collect()
    assert [(r.title, r.view_count) for r in got] == [(t, s) for t, s in rows]


@SETTINGS
@given(st.lists(st.tuples(st.text(max_size=40), st.integers(0, 2**62), st.integers(0, 4 * 10**12)), min_size=1, max_size=40))
def test_json_bodies_round_trip(spark, rows):
    bodies = [json.dumps({"id": i, "text": t, "timestamp_ms": str(ms)}, ensure_ascii=False) for t, i, ms in rows]
    df = spark.createDataFrame(
        [(n, dt.datetime(2026, 1, 1), b) for n, b in enumerate(bodies, start=1)],
        "seq bigint, arrived_at timestamp, body string",
    )
    got = parse_tweets(df)[0].orderBy("seq").collect()
    want = [(i, t, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)) for t, i, ms in rows]
    assert [(r.id, r.text, r.event_time) for r in got] == want
