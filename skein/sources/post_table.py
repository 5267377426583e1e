"""A posts table that is kept up to date by merging batches into it.

Posts lie in parts by ranges of their id, each in a folder of its own.  A merge
writes new folders for the parts that its batch touches, and then a new version:
a short list that names every part's folder.  Readers take the latest complete
version, so they see all of a merge or nothing of it, and a merge that fails
changes nothing.  Old folders stay until the storage's retention rules expire
them.  One writer at a time: the second to write the same version fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.upsert import latest_versions, merge_posts
from skein.session import materialize
from skein.sources.posts import POST_COLUMNS, POST_SCHEMA

IDS_IN_PART = 1_000_000


def _latest(spark: SparkSession, table: str) -> int:
    """The number of the latest complete version, 0 for a table that does not exist yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/versions/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(f.getPath().getParent().getName()) for f in found or []), default=0)


def _folders(spark: SparkSession, table: str, version: int) -> dict[int, str]:
    """The folder of every part; there are as many as ranges of ``IDS_IN_PART`` ids."""
    return {r.part: r.folder for r in spark.read.parquet(f"{table}/versions/{version}").collect()} if version else {}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(POST_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], POST_SCHEMA)


def current_posts(spark: SparkSession, table: str) -> DataFrame:
    """The table's posts: one row per id, its latest version so far."""
    return _read(spark, list(_folders(spark, table, _latest(spark, table)).values()))


def merge_batch(batch: DataFrame, table: str, ids_in_part: int = IDS_IN_PART) -> None:
    """Merge typed posts into the table at ``table``, rewriting only the parts that hold their ids.

    A stored post gives way to a later version only.  Rows without an id are
    left out.  ``ids_in_part`` must stay the same over a table's life.
    """
    spark = batch.sparkSession
    version = _latest(spark, table)
    folders = _folders(spark, table, version)
    part = F.floor(F.col("id") / ids_in_part)
    news = materialize(latest_versions(batch.select(*POST_COLUMNS)), "posts-batch")
    touched = [r.part for r in news.select(part.alias("part")).distinct().collect()]
    if not touched and version:
        return
    merged = merge_posts(_read(spark, [folders[p] for p in touched if p in folders]), news)
    written = f"{table}/parts/{uuid.uuid4().hex}"
    merged.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(written)
    folders |= {p: f"{written}/part={p}" for p in touched}
    rows = spark.createDataFrame(list(folders.items()), "part long, folder string")
    rows.coalesce(1).write.parquet(f"{table}/versions/{version + 1}")
