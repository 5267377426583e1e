"""Streaming jobs on a small made-up feed landed file by file."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from skein.operators import hashtags
from skein.sources.tweets import FEED_SCHEMA, parse_tweets
from skein.streaming.feed import (
    COUNT_COLUMNS,
    MESSAGE_COLUMNS,
    TOP_COLUMNS,
    read_batches,
    read_event_stream,
    read_feed_stream,
    start_message_ingest,
    start_trending,
    write_event_files,
)

T0 = dt.datetime(2026, 3, 1, 1, 0, 0)
NOW = {"availableNow": True}


def _event(i, seconds, text, delay=1.0):
    """A made-up feed event: (seq, arrived_at, body)."""
    ms = int((T0 + dt.timedelta(seconds=seconds) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    body = json.dumps({"id": 1000 + i, "text": text, "timestamp_ms": str(ms)})
    return (i, T0 + dt.timedelta(seconds=seconds + delay), body)


def _feed_chunks():
    """Four arrival files.

    The third holds a message 3 minutes behind the feed and a bad body; the
    last holds a message whose windows were all published batches earlier.
    """
    chunk1 = [_event(i, 10 * i, "#a #b x") for i in range(1, 7)]
    chunk2 = [_event(i, 10 * i, "#a #c") for i in range(7, 20)]
    chunk3 = [_event(20, 10, "#late"), (21, T0, '{"id":1,"text":"cut'), (22, T0, ""), _event(23, 800, "#a")]
    chunk4 = [_event(i, 30 * i, "#d #a") for i in range(24, 40)] + [_event(40, 20, "#a #b")]
    return [chunk1, chunk2, chunk3, chunk4]


def _land(spark, folder, chunk, index):
    spark.createDataFrame(chunk, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/{index:05d}")


def _batch_counts(spark, rows):
    msgs = parse_tweets(spark.createDataFrame(rows, FEED_SCHEMA))[0]
    return {(r.window_start, r.hashtag): r.n for r in hashtags.hashtag_window_counts(hashtags.extract_hashtags(msgs)).collect()}


def _check_bounds(spark, written, rows):
    """Each closed window has timely <= n <= all; no window/hashtag pair twice."""
    keys = [(r.window_start, r.hashtag) for r in written]
    assert len(keys) == len(set(keys))
    everything = _batch_counts(spark, rows)
    timely_rows, top = [], None
    for seq, arrived, body in sorted(rows):
        doc = json.loads(body) if body.startswith("{") and body.endswith("}") else None
        t = int(doc["timestamp_ms"]) if doc else None
        if t is None or top is None or t >= top - 120_000:
            timely_rows.append((seq, arrived, body))
        if t is not None:
            top = t if top is None else max(top, t)
    timely = _batch_counts(spark, timely_rows)
    cutoff = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=top - 120_000)
    got = {(r.window_start, r.hashtag): r.n for r in written}
    closed = [k for k in everything if k[0] + dt.timedelta(seconds=120) <= cutoff]
    assert closed
    for k in closed:
        assert timely.get(k, 0) <= got.get(k, 0) <= everything[k], k
    assert all(got[k] <= everything[k] for k in got)


def test_trending_stream_respects_lateness_and_bounds(spark):
    root = tempfile.mkdtemp(prefix="skein-trend-")
    chunks = _feed_chunks()
    for i, c in enumerate(chunks):
        _land(spark, f"{root}/landing", c, i)
    feed = read_feed_stream(spark, f"{root}/landing/*", files_per_batch=1)
    q = start_trending(feed, f"{root}/counts", f"{root}/top", f"{root}/ckpt", trigger=NOW)
    q.awaitTermination()
    written = read_batches(spark, f"{root}/counts", COUNT_COLUMNS).collect()
    _check_bounds(spark, written, [r for c in chunks for r in c])
    # Windows already published are never published again, even when a
    # message for them turns up later.
    a_windows = [r.window_start for r in written if r.hashtag == "#a"]
    assert len(a_windows) == len(set(a_windows))
    top = read_batches(spark, f"{root}/top", TOP_COLUMNS)
    assert top.where(F.col("rank") > 10).count() == 0
    assert top.groupBy("window_start", "rank").count().where("count > 1").count() == 0


def test_trending_stream_resumes_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="skein-resume-")
    chunks = _feed_chunks()
    for i, c in enumerate(chunks):
        _land(spark, f"{root}/landing", c, i)
        if i in (1, 3):
            feed = read_feed_stream(spark, f"{root}/landing/*", files_per_batch=1)
            start_trending(feed, f"{root}/counts", f"{root}/top", f"{root}/ckpt", trigger=NOW).awaitTermination()
    written = read_batches(spark, f"{root}/counts", COUNT_COLUMNS).collect()
    _check_bounds(spark, written, [r for c in chunks for r in c])


def test_message_ingest_stream_equals_batch_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="skein-ingest-")
    chunks = _feed_chunks()
    for i, c in enumerate(chunks):
        _land(spark, f"{root}/landing", c, i)
        feed = read_feed_stream(spark, f"{root}/landing/*", files_per_batch=1)
        q = start_message_ingest(feed, f"{root}/messages", f"{root}/quarantine", f"{root}/ckpt", NOW)
        q.awaitTermination()
    rows = [r for c in chunks for r in c]
    batch, bad = parse_tweets(spark.createDataFrame(rows, FEED_SCHEMA))
    streamed = read_batches(spark, f"{root}/messages", MESSAGE_COLUMNS)
    assert sorted(rows_of(streamed)) == sorted(rows_of(batch))
    assert sorted(r.seq for r in read_batches(spark, f"{root}/quarantine", ["seq"]).collect()) == [21]


def test_trending_stream_on_arrival_clock_with_tracked_phrases(spark):
    root = tempfile.mkdtemp(prefix="skein-arrival-")
    # Made-up events: only the second mentions a tracked phrase.
    chunk = [_event(1, 0, "plain #x"), _event(2, 5, "Apache Spark #y"), _event(3, 600, "analytics")]
    _land(spark, f"{root}/landing", chunk, 0)
    feed = read_feed_stream(spark, f"{root}/landing/*")
    q = start_trending(feed, f"{root}/counts", f"{root}/top", f"{root}/ckpt", trigger=NOW,
                       clock="arrival", phrases=("apache spark", "analytics"))
    q.awaitTermination()
    written = read_batches(spark, f"{root}/counts", COUNT_COLUMNS).collect()
    assert {r.hashtag for r in written} == {"#y"}
    arrived = T0 + dt.timedelta(seconds=6)
    assert all(r.window_start <= arrived < r.window_end for r in written)
    assert len(written) == 4


def test_trending_stream_counts_repeated_deliveries_once(spark):
    root = tempfile.mkdtemp(prefix="skein-dedup-")
    # Made-up events: message 1000 + 1 is delivered twice, one with no id does not count.
    first = _event(1, 0, "#x #y")
    again = (2, first[1] + dt.timedelta(seconds=3), first[2])
    no_id = (3, first[1], json.dumps({"text": "#x", "timestamp_ms": json.loads(first[2])["timestamp_ms"]}))
    closing = _event(4, 900, "done")
    _land(spark, f"{root}/landing", [first, again, no_id, closing], 0)
    feed = read_feed_stream(spark, f"{root}/landing/*")
    start_trending(feed, f"{root}/counts", f"{root}/top", f"{root}/ckpt", trigger=NOW, deduplicate=True).awaitTermination()
    written = read_batches(spark, f"{root}/counts", COUNT_COLUMNS).collect()
    assert {(r.hashtag, r.n) for r in written} == {("#x", 1), ("#y", 1)}
    assert len(written) == 8


def test_untracked_messages_close_windows(spark):
    root = tempfile.mkdtemp(prefix="skein-tracked-")
    # Made-up events: one tracked message, then half an hour of others.
    chunk = [_event(1, 0, "Apache Spark #y")] + [_event(i, 60 * i, "plain #x") for i in range(2, 32)]
    _land(spark, f"{root}/landing", chunk, 0)
    feed = read_feed_stream(spark, f"{root}/landing/*")
    start_trending(feed, f"{root}/counts", f"{root}/top", f"{root}/ckpt", trigger=NOW, phrases=("apache spark",)).awaitTermination()
    written = read_batches(spark, f"{root}/counts", COUNT_COLUMNS).collect()
    assert [(r.hashtag, r.n) for r in written] == [("#y", 1)] * 4


def test_a_message_without_text_closes_windows(spark):
    root = tempfile.mkdtemp(prefix="skein-stream-")
    for i, event in enumerate([_event(1, 0, "#x"), _event(2, 900, None), _event(3, 901, None)]):
        _land(spark, f"{root}/landing", [event], i)
    feed = read_feed_stream(spark, f"{root}/landing/*", files_per_batch=1)
    start_trending(feed, f"{root}/counts", f"{root}/top", f"{root}/checkpoint", trigger=NOW).awaitTermination()
    assert [(r.hashtag, r.n) for r in read_batches(spark, f"{root}/counts", COUNT_COLUMNS).collect()] == [("#x", 1)] * 4


def test_event_files_that_arrive_during_a_run_and_after_a_stop(spark):
    """Made-up event bodies, some broken on purpose, come through once each, whatever they hold."""
    root = tempfile.mkdtemp(prefix="skein-events-")
    good = [json.dumps({"id": i, "text": f"line\n#{i}", "timestamp_ms": "0"}, indent=i % 3) for i in range(12)]
    bad = ["cut {", "\x1e", "a\x1e\nb", "\x1e.\x1e", "{}\x1e", "\r\n{\r", "{} {}"]
    bodies = [*good, *bad, "", " \n", good[0]]

    def land(part):
        write_event_files(spark.createDataFrame([(b,) for b in part], "body string").coalesce(2), f"{root}/landing")

    def start(trigger):
        return start_message_ingest(read_event_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/bad", f"{root}/checkpoint", trigger)

    land(bodies[:5])
    running = start({"processingTime": "200 milliseconds"})
    running.processAllAvailable()
    land(bodies[5:14])
    running.processAllAvailable()
    running.stop()
    land(bodies[14:])
    start(NOW).awaitTermination()
    messages = read_batches(spark, f"{root}/out", ["id", "text"])
    assert sorted(map(tuple, messages.collect())) == sorted([(i, f"line\n#{i}") for i in range(12)] + [(0, "line\n#0")])
    assert sorted(r.body for r in read_batches(spark, f"{root}/bad", ["body"]).collect()) == sorted(bad)
