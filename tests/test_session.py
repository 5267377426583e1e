"""Job state lives under the session's checkpoint folder."""

from __future__ import annotations

from conftest import rows_of
from skein.session import checkpoint_root, job_folder, materialize


def test_job_folders_sit_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = job_folder(spark, "x"), job_folder(spark, "x")
    assert a.startswith(root.rstrip("/") + "/x-") and a != b


def test_materialize_round_trips(spark):
    df = spark.range(0, 1000).selectExpr("id", "id % 7 AS k", "cast(id AS string) AS s")
    written = materialize(df, "round-trip")
    assert sorted(rows_of(written)) == sorted(rows_of(df))
    assert written.inputFiles() and all(checkpoint_root(spark).removeprefix("file:") in f for f in written.inputFiles())
