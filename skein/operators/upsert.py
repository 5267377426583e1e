"""Keep a current posts table: per post id, only its latest exported version.

A dump may export the same post again with a later last-activity date.  The
latest version is the one with the greatest ``last_activity_date`` (unknown
counts as earliest), then the greatest ``line_no``.  Choosing it is a max
over a struct, a partial aggregate: a post exported many times is reduced on
every partition before the shuffle, never gathered whole into one task.
Because the choice is a max, merging batch after batch gives the same table
as one pass over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.sources.posts import POST_COLUMNS


def _version_key() -> list:
    la = F.col("last_activity_date")
    return [la.isNotNull().alias("_has_la"), la.alias("_la"), F.col("line_no").alias("_line")]


def latest_versions(posts: DataFrame) -> DataFrame:
    """One row per non-null id: its latest version.

    ``posts`` may have fewer columns; ``line_no``, ``id`` and
    ``last_activity_date`` decide which version is the latest.
    """
    keyed = posts.where(F.col("id").isNotNull())
    best = keyed.groupBy("id").agg(F.max(F.struct(*_version_key(), *[F.col(c) for c in posts.columns if c != "id"])).alias("v"))
    return best.select(*[(F.col("id") if c == "id" else F.col(f"v.{c}").alias(c)) for c in posts.columns])


def merge_posts(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The posts table after merging ``batch`` into ``current`` by id.

    A stored version is replaced only by a later one; an earlier version in
    the batch is ignored.
    """
    return latest_versions(current.select(*POST_COLUMNS).unionByName(batch.select(*POST_COLUMNS)))
