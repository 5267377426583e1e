"""The kept posts table: any split into batches, untouched parts, failed merges."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from skein.operators.upsert import latest_versions
from skein.sources.post_table import current_posts, merge_batch
from test_operators import T0, _post, _posts


def versions(count: int) -> list[tuple]:
    """Made-up versions of few posts, in the order of their lines."""
    pick = random.Random(3)
    return [
        _post(i, pick.choice([None, *range(-3, 40)]), title=f"v{i}", tags=["a", f"t{i}"], last_activity_date=pick.choice([None, T0 + dt.timedelta(days=pick.randrange(5))]))
        for i in range(count)
    ]


@pytest.mark.parametrize("cuts", [[], [1, 60], [30, 31, 90]])
def test_any_split_into_batches_gives_the_same_table(spark, tmp_path, cuts):
    rows = versions(120)
    for start, end in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        merge_batch(_posts(spark, rows[start:end]), f"{tmp_path}/posts", ids_in_part=10)
    assert_same_rows(current_posts(spark, f"{tmp_path}/posts"), rows_of(latest_versions(_posts(spark, rows))))


def test_only_touched_parts_are_written_and_a_failed_merge_changes_nothing(spark, tmp_path):
    table = f"{tmp_path}/posts"
    assert current_posts(spark, table).collect() == []
    merge_batch(_posts(spark, [_post(1, 5, title="a"), _post(2, 15, title="b")]), table, ids_in_part=10)
    merge_batch(_posts(spark, [_post(3, 15, title="c"), _post(4, None)]), table, ids_in_part=10)
    written = [sorted(os.listdir(f"{table}/parts/{p}")) for p in os.listdir(f"{table}/parts")]
    assert sorted([n for n in names if n.startswith("part=")] for names in written) == [["part=0", "part=1"], ["part=1"]]

    before = rows_of(current_posts(spark, table))
    broken = _posts(spark, [_post(5, 5, title="d"), _post(6, 25)]).withColumn("title", F.when(F.col("id") == 25, F.raise_error(F.lit("broken batch"))).otherwise(F.col("title")))
    with pytest.raises(Exception, match="broken batch"):
        merge_batch(broken, table, ids_in_part=10)
    os.makedirs(f"{table}/versions/3/_temporary")  # what a writer leaves that is lost before its commit
    assert rows_of(current_posts(spark, table)) == before
    assert sorted((r[1], r[13]) for r in before) == [(5, "a"), (15, "c")]
