"""The command line: list jobs, run one to a folder, ingest a data set."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from conftest import rows_of
from skein.__main__ import main
from skein.plans import medals
from skein.plans.ingest import read_typed


def test_list_names_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["list"])
    names = out.getvalue().split()
    assert "medal_table" in names and "avg_hours_to_accepted_answer" in names and len(names) > 70


def test_run_writes_the_job_result(spark, data_root):
    base = f"{data_root}/sf0.001"
    target = os.path.join(tempfile.mkdtemp(prefix="skein-cli-"), "medal_table")
    main(["run", "medal_table", base, "--out", target])
    assert sorted(rows_of(spark.read.parquet(target))) == sorted(rows_of(medals.medal_table(spark, base)))


def test_ingest_writes_typed_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="skein-cli-ingest-")
    with contextlib.redirect_stdout(io.StringIO()):
        main(["ingest", base, out])
    assert read_typed(spark, out, "medals").count() == medals.ingest_medals(spark, base).count()
