"""Continuous jobs over the message feed.

The collector lands events in a folder, in the order they arrive: bare bodies as
text files, or feed rows ``(seq, arrived_at, body)`` as Parquet files.  Two jobs
read it with Structured Streaming:

* ``start_message_ingest`` appends the typed messages (and quarantined
  bodies) of each micro-batch to the messages table;
* ``start_trending`` counts hashtags per 120 s window sliding every 30 s on
  event time (or arrival time), with a lateness allowance, and publishes
  every window once, when the watermark closes it, together with its top-k
  ranking.

Both write each micro-batch to a folder named after its batch id and
overwrite that folder when a batch is replayed after a failure, so a restart
from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.operators.hashtags import (
    blank_untracked,
    TOP_K,
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    extract_hashtags,
    hashtag_window_stream,
    rank_hashtags,
)
from skein.sources.tweets import FEED_SCHEMA, MESSAGE_COLUMNS, parse_tweets, tag_tweets

DEFAULT_TRIGGER = {"processingTime": "1 second"}
LATENESS = "2 minutes"
SEPARATOR = "\x1e"
EVENT_END = f"{SEPARATOR}\n"


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def write_event_files(bodies: DataFrame, folder: str) -> None:
    """Append event bodies to ``folder`` as plain text files.

    Each body ends in a record separator (U+001E) and a line feed, so it may hold
    line breaks.  JSON text cannot hold a record separator; one in a broken body
    is written with a dot behind it, which tells it from an end.
    """
    escaped = F.replace(F.col("body"), F.lit(SEPARATOR), F.lit(f"{SEPARATOR}."))
    bodies.select(escaped.alias("body")).write.mode("append").option("lineSep", EVENT_END).text(folder)


def read_event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Text event files as a stream of bodies, each exactly as it was sent, oldest files first."""
    reader = spark.readStream.option("lineSep", EVENT_END)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).select(F.replace(F.col("value"), F.lit(f"{SEPARATOR}."), F.lit(SEPARATOR)).alias("body"))


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Everything the micro-batches wrote under ``root``, without the batch column."""
    return spark.read.parquet(root).select(*columns)


def start_message_ingest(
    feed: DataFrame, messages_dir: str, quarantine_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each micro-batch's typed messages and quarantined bodies.

    ``feed`` is a stream of event bodies, with or without ``seq`` and ``arrived_at``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Parse the batch once; both outputs read the same tagged rows.
        tagged = tag_tweets(batch).persist()
        try:
            good = F.col("reason").isNull()
            tagged.where(good).drop("reason", "bad_body").write.mode("overwrite").parquet(_batch_folder(messages_dir, batch_id))
            delivery = [c for c in batch.columns if c != "body"]
            bad = tagged.where(~good).select(*delivery, F.col("bad_body").alias("body"))
            bad.write.mode("overwrite").parquet(_batch_folder(quarantine_dir, batch_id))
        finally:
            tagged.unpersist()

    return (
        feed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def windowed_hashtag_counts(
    feed: DataFrame,
    lateness: str = LATENESS,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    clock: str = "event",
    phrases: Sequence[str] | None = None,
    deduplicate: bool = False,
) -> DataFrame:
    """Streaming window counts: occurrences whose window has already closed are dropped.

    ``clock="event"`` places an occurrence by its message's event time;
    ``clock="arrival"`` by when the collector received it, which also counts
    messages without an event time.  ``phrases`` counts only messages that
    mention one of them, as ``tracked_messages`` decides; the others still
    advance the watermark and close windows.  ``deduplicate``
    counts a message delivered again within the lateness allowance once; the
    state it needs is bounded by the watermark.  Messages without an id do
    not count then.
    """
    # A message without a text has no hashtag, but its event time closes windows like any other's.
    messages = parse_tweets(feed)[0].withColumn("text", F.coalesce("text", F.lit("")))
    if phrases:
        messages = blank_untracked(messages, phrases)
    if clock == "arrival":
        messages = messages.withColumn("event_time", F.col("arrived_at"))
    elif clock != "event":
        raise ValueError(f"clock must be 'event' or 'arrival', not {clock!r}")
    timed = messages.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    if deduplicate:
        key = F.coalesce(F.col("id").cast("string"), F.concat(F.lit("seq:"), F.col("seq").cast("string")))
        timed = timed.withColumn("text", F.when(F.col("id").isNotNull(), F.col("text")).otherwise(""))
        timed = timed.withColumn("_message", key).dropDuplicatesWithinWatermark(["_message"]).drop("_message")
    return hashtag_window_stream(extract_hashtags(timed), length, slide)


def start_trending(
    feed: DataFrame,
    counts_dir: str,
    top_dir: str,
    checkpoint_dir: str,
    lateness: str = LATENESS,
    k: int = TOP_K,
    trigger: dict | None = None,
    clock: str = "event",
    phrases: Sequence[str] | None = None,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Publish each closed window's hashtag counts and its top ``k``.

    Append mode emits all of a window's hashtags in the micro-batch in which
    the watermark passes the window's end, so ranking inside that batch ranks
    the whole window.
    """
    counts = windowed_hashtag_counts(feed, lateness, clock=clock, phrases=phrases, deduplicate=deduplicate)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(_batch_folder(counts_dir, batch_id))
            rank_hashtags(batch, k).write.mode("overwrite").parquet(_batch_folder(top_dir, batch_id))
        finally:
            batch.unpersist()

    return (
        counts.writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


COUNT_COLUMNS = ["window_start", "window_end", "hashtag", "n"]
TOP_COLUMNS = ["window_start", "window_end", "rank", "hashtag", "n"]
__all__ = [
    "MESSAGE_COLUMNS", "COUNT_COLUMNS", "TOP_COLUMNS", "read_feed_stream", "read_event_stream", "write_event_files", "read_batches",
    "start_message_ingest", "start_trending", "windowed_hashtag_counts",
]
