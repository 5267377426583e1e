"""Ingest once, query many times: write the four typed tables with their quarantines.

Parsing raw XML, CSV and JSON lines is the costly part of every job.  At
scale the raw inputs are parsed once into columnar Parquet; later queries
read only the columns they need, and filters reach the scan.

Each raw table is parsed once and written once, partitioned by ``status``
(``ok`` or ``quarantined``): the good rows and the set-aside lines come from
the same pass.  Posts are also partitioned by post type, so the
question-only analytics read the question partition alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import job_folder, pin_utc
from skein.sources.medals import MEDAL_COLUMNS, tag_medals
from skein.sources.passengers import PASSENGER_COLUMNS, tag_passengers
from skein.sources.posts import POST_COLUMNS, tag_posts
from skein.sources.raw import read_raw
from skein.sources.sinks import write_table
from skein.sources.tweets import MESSAGE_COLUMNS, tag_tweets

TYPED_TABLES = {
    "posts": ("post_dump", tag_posts, ("post_type_id",)),
    "passengers": ("passenger_file", tag_passengers, ()),
    "medals": ("medal_file", tag_medals, ()),
    "tweets": ("tweet_feed", tag_tweets, ()),
}
COLUMN_ORDER = {"posts": POST_COLUMNS, "passengers": PASSENGER_COLUMNS, "medals": MEDAL_COLUMNS, "tweets": MESSAGE_COLUMNS}
# Quarantine columns per table, as (stored column, name shown).
QUARANTINE_COLUMNS = {
    "posts": [("line_no", "line_no"), ("reason", "reason")],
    "passengers": [("line_no", "line_no"), ("reason", "reason")],
    "medals": [("line_no", "line_no"), ("reason", "reason")],
    "tweets": [("seq", "seq"), ("arrived_at", "arrived_at"), ("bad_body", "body")],
}


def ingest_table(spark: SparkSession, base_dir: str, out_dir: str, name: str) -> str:
    """Parse one raw table of ``base_dir`` once and write it, good rows and quarantine, under ``out_dir/<name>``."""
    pin_utc(spark)
    raw_name, tag, partition_by = TYPED_TABLES[name]
    status = F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))
    tagged = tag(read_raw(spark, base_dir, raw_name)).withColumn("status", status)
    return write_table(tagged, f"{out_dir}/{name}", partition_by=("status", *partition_by))


def ingest_all(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Parse every raw table of ``base_dir`` once and write it under ``out_dir/<name>``."""
    return {name: ingest_table(spark, base_dir, out_dir, name) for name in TYPED_TABLES}


def ingested(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Write a typed table and its quarantine to a new folder for job state and return the good rows."""
    folder = job_folder(spark, f"ingest-{name}")
    ingest_table(spark, base_dir, folder, name)
    return read_typed(spark, folder, name)


def read_typed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The good rows of a table written by ``ingest_all``, columns in their table order."""
    table = spark.read.parquet(f"{out_dir}/{name}")
    return table.where(F.col("status") == "ok").select(*COLUMN_ORDER[name])


def read_quarantine(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The set-aside lines of a table written by ``ingest_all``."""
    table = spark.read.parquet(f"{out_dir}/{name}")
    columns = [F.col(stored).alias(shown) for stored, shown in QUARANTINE_COLUMNS[name]]
    return table.where(F.col("status") == "quarantined").select(*columns)
