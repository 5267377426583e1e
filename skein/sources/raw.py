"""Read the raw line tables a data set folder holds.

Each raw input is stored as Parquet exactly as the jobs receive it:
``post_dump``, ``passenger_file`` and ``medal_file`` as ``(line_no, line)``
and ``tweet_feed`` as ``(seq, arrived_at, body)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("post_dump", "passenger_file", "medal_file", "tweet_feed")
# The raw layouts are fixed, so reads skip schema inference from file footers.
LINE_SCHEMA = "line_no bigint, line string"
RAW_SCHEMAS = {
    "post_dump": LINE_SCHEMA,
    "passenger_file": LINE_SCHEMA,
    "medal_file": LINE_SCHEMA,
    "tweet_feed": "seq bigint, arrived_at timestamp, body string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """One raw table of the data set in ``base_dir``.

    ``partitions`` deals the lines out evenly over so many tasks before they are
    parsed, which helps with one small file; by default the scan's splits stay.
    """
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.repartition(partitions) if partitions else df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(line_no, line)``, for dumps and lists kept as plain files.

    Spark's text reader splits large files across tasks and knows no line
    numbers, so ``line_no`` here is a unique key that grows along each file,
    not the line's position.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
