"""Register the four typed tables as SQL views and report their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.plans.hashtags import load_messages
from skein.plans.ingest import read_typed
from skein.plans.medals import load_medals
from skein.plans.passengers import load_passengers
from skein.plans.posts import load_posts
from skein.sources.views import register_views as _register
from skein.sources.views import view_schemas


def register_all(spark: SparkSession, base_dir: str) -> list[str]:
    """Make ``posts``, ``passengers``, ``medals`` and ``tweets`` queryable with SQL."""
    return _register(
        spark,
        posts=load_posts(spark, base_dir),
        passengers=load_passengers(spark, base_dir),
        medals=load_medals(spark, base_dir),
        tweets=load_messages(spark, base_dir),
    )


def register_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the views, then report each one's columns and types."""
    return view_schemas(spark, tuple(register_all(spark, base_dir)))


def register_typed_views(spark: SparkSession, typed_dir: str) -> DataFrame:
    """Register the same four views over tables written by ``ingest_all`` and report their schemas.

    SQL against these views reads columnar Parquet, pruned to the columns and
    partitions a query touches, instead of re-parsing the raw lines.
    """
    names = _register(
        spark, **{name: read_typed(spark, typed_dir, name) for name in ("posts", "passengers", "medals", "tweets")}
    )
    return view_schemas(spark, tuple(names))
