"""Ingest a captured social-message feed: one JSON event body per delivery.

Empty or blank bodies are keep-alives and give nothing.  A body that is not
exactly one strict JSON object is quarantined with its ``seq``.  Wrapping the
body in ``[`` ... ``]`` and requiring a one-element array lets Spark's JSON
parser reject trailing content and concatenated values as well, all on the
JVM.  Only top-level fields are read: nested re-shares, entities and user
objects are ignored, so delete and rate-limit notices give NULL id, time and
text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.parsing import strict_integer, with_computed

MESSAGE_COLUMNS = ["seq", "arrived_at", "id", "event_time", "text"]
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Every field is read as text: Spark renders a number or an object as its JSON
# text, so a value of an unexpected type never voids the rest of the record.
TOP_LEVEL = ("id", "text", "timestamp_ms")
# Strict RFC 8259 parsing: no single quotes, NaN, raw control characters,
# leading zeros, comments or unquoted names.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}
KEEP_ALIVE_RE = r"^\s*$"


def tag_tweets(feed: DataFrame) -> DataFrame:
    """Every non-blank event as a typed message plus ``reason`` (NULL when good) and its ``bad_body``.

    ``bad_body`` keeps the raw body of a quarantined event only.  Works the
    same on a batch or a streaming DataFrame.  ``feed`` has ``body``; its other
    columns, such as ``seq`` and ``arrived_at``, pass through.
    """
    events = feed.where(~F.col("body").rlike(KEEP_ALIVE_RE))
    # An event is read as the first of two elements.  Only if the second, whose
    # name no body can know, stands where it was put did the body hold one whole object.
    end = f"end-{uuid.uuid4().hex}"
    schema = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in (*TOP_LEVEL, end)]))
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(f',{{"{end}":"1"}}]')), schema, JSON_OPTIONS)
    parsed = with_computed(events, _doc=wrapped)
    doc = F.col("_doc")
    top, last = F.get(doc, 0), F.get(doc, 1)
    ok = doc.isNotNull() & (F.size(doc) == 2) & top.isNotNull() & last[end].isNotNull()
    millis = strict_integer(top["timestamp_ms"], "bigint")
    return parsed.select(
        *(c for c in feed.columns if c != "body"),
        strict_integer(top["id"], "bigint").alias("id"),
        # Milliseconds to microseconds with an overflow check: an absurd value
        # becomes NULL instead of failing the job.
        F.timestamp_micros(F.try_multiply(millis, F.lit(1000))).alias("event_time"),
        top["text"].alias("text"),
        F.when(~F.coalesce(ok, F.lit(False)), F.lit("not one strict JSON object")).alias("reason"),
        F.when(~F.coalesce(ok, F.lit(False)), F.col("body")).alias("bad_body"),
    )


def parse_tweets(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse feed rows ``(seq, arrived_at, body)`` into ``(messages, quarantine)``."""
    tagged = tag_tweets(feed)
    good = F.col("reason").isNull()
    messages = tagged.where(good).select(*MESSAGE_COLUMNS)
    quarantine = tagged.where(~good).select("seq", "arrived_at", F.col("bad_body").alias("body"))
    return messages, quarantine


def tweets(feed: DataFrame) -> DataFrame:
    return parse_tweets(feed)[0]
