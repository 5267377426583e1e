"""Raw lines written as plain text files read back through the text readers; sinks read back."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from conftest import rows_of
from skein.plans.ingest import ingest_all, read_quarantine, read_typed
from skein.sources.medals import parse_medals, read_medals
from skein.sources.passengers import parse_passengers, read_passengers
from skein.sources.posts import parse_posts, read_posts
from skein.sources.raw import read_raw
from skein.sources.sinks import write_report
from skein.sources.tweets import parse_tweets


def _as_text_file(base: str, table: str) -> str:
    rows = pq.read_table(f"{base}/{table}.parquet").to_pylist()
    folder = tempfile.mkdtemp(prefix=f"skein-{table}-")
    with open(os.path.join(folder, "part.txt"), "w", encoding="utf-8", newline="\n") as out:
        for r in sorted(rows, key=lambda r: r["line_no"]):
            out.write(r["line"] + "\n")
    return folder


def _without_line_no(df):
    return sorted(rows_of(df.drop("line_no")), key=repr)


def test_text_readers_match_table_readers(spark, data_root):
    base = f"{data_root}/sf0.01"
    cases = [
        ("post_dump", read_posts, parse_posts),
        ("passenger_file", read_passengers, parse_passengers),
        ("medal_file", read_medals, parse_medals),
    ]
    for table, read_text, parse in cases:
        from_text = read_text(spark, _as_text_file(base, table))
        from_table = parse(read_raw(spark, base, table))[0]
        assert _without_line_no(from_text) == _without_line_no(from_table), table


def test_ingest_writes_tables_that_read_back(spark, data_root):
    base = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="skein-ingest-")
    written = ingest_all(spark, base, out)
    assert set(written) == {"posts", "passengers", "medals", "tweets"}
    cases = [
        ("posts", "post_dump", parse_posts),
        ("passengers", "passenger_file", parse_passengers),
        ("medals", "medal_file", parse_medals),
        ("tweets", "tweet_feed", parse_tweets),
    ]
    for name, raw, parse in cases:
        rows, quarantine = parse(read_raw(spark, base, raw))
        typed = read_typed(spark, out, name)
        assert typed.columns == rows.columns, name
        assert sorted(rows_of(typed)) == sorted(rows_of(rows)), name
        assert sorted(rows_of(read_quarantine(spark, out, name))) == sorted(rows_of(quarantine)), name
    report = os.path.join(out, "report")
    write_report(read_typed(spark, out, "passengers"), report)
    assert spark.read.parquet(report).count() == read_typed(spark, out, "passengers").count()


def test_views_answer_sql_with_the_ingest_rows(spark, data_root):
    from skein.plans import catalog, hashtags, medals, passengers, posts

    base = f"{data_root}/sf0.001"
    report = catalog.register_views(spark, base)
    assert [r.view for r in report.select("view").distinct().orderBy("view").collect()] == [
        "medals", "passengers", "posts", "tweets"
    ]
    tags = {(r.column_name, r.data_type) for r in report.where("view = 'posts'").collect()}
    assert ("tags", "array<string>") in tags and ("creation_date", "timestamp") in tags
    for view, job in (("posts", posts.ingest_posts), ("passengers", passengers.ingest_passengers),
                      ("medals", medals.ingest_medals), ("tweets", hashtags.ingest_tweets)):
        assert sorted(rows_of(spark.sql(f"SELECT * FROM {view}"))) == sorted(rows_of(job(spark, base)))


def test_typed_views_match_raw_views(spark, data_root):
    from skein.plans import catalog

    base = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="skein-typed-views-")
    ingest_all(spark, base, out)
    typed_report = rows_of(catalog.register_typed_views(spark, out))
    typed_counts = {v: spark.sql(f"SELECT count(*) FROM {v}").first()[0] for v in ("posts", "passengers", "medals", "tweets")}
    raw_report = rows_of(catalog.register_views(spark, base))
    raw_counts = {v: spark.sql(f"SELECT count(*) FROM {v}").first()[0] for v in ("posts", "passengers", "medals", "tweets")}
    assert typed_report == raw_report and typed_counts == raw_counts
