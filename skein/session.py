"""Session settings shared by the jobs.

All dates in the data are UTC, so jobs pin the session time zone to UTC:
months are cut and timestamps shown on the UTC calendar.  Durable job state
(stream checkpoints, written tables that cut lineage) lives under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Every run writes to a new
folder there; expire old ones with the storage's own retention rules once no
result that reads them is in use.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state.

    The folder the cluster names in ``spark.checkpoint.dir``, or ``.skein`` in
    the user's home on the cluster's default file system where it names none.
    Where that file system is a local disk, a session that runs in one process
    uses its temporary folder, and any other raises: executors on other machines
    would each write to their own disk, and later reads would miss rows.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    hadoop = spark._jsc.hadoopConfiguration()
    home = spark._jvm.org.apache.hadoop.fs.FileSystem.get(hadoop).getHomeDirectory().toString()
    if not home.startswith("file:"):
        return f"{home.rstrip('/')}/.skein"
    if re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        return f"{tempfile.gettempdir()}/skein"
    raise RuntimeError("spark.checkpoint.dir is not set and the default file system is a local disk; name a shared folder")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    For an input that a job reads twice, such as both sides of a join, this
    replaces a second evaluation (a second parse of raw text) with a read of
    the written columns, and the lineage from then on starts at the written
    table, so a lost executor costs a re-read, not a recomputation.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
