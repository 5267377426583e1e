"""The medal and passenger jobs equal their DuckDB statements over the same raw tables."""

from __future__ import annotations

import re

import duckdb
import pytest

from conftest import assert_same_rows
from skein.plans import medals, passengers
from skein.plans.medals_sql import MEDAL_SQL
from skein.plans.passengers_sql import PASSENGER_SQL

CASES = [(medals, n, sql) for n, sql in MEDAL_SQL.items()] + [(passengers, n, sql) for n, sql in PASSENGER_SQL.items()]


def _duckdb(base: str, sql: str):
    con = duckdb.connect()
    for name in ("medal_file", "passenger_file"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _is_ordered(sql: str) -> bool:
    """True when the statement ends in an ORDER BY of its own, not one inside OVER (...)."""
    return re.search(r"ORDER BY[^)]*$", sql) is not None


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_root, data_set, module, name, sql):
    base = f"{data_root}/{data_set}"
    assert_same_rows(getattr(module, name)(spark, base), _duckdb(base, sql), ordered=_is_ordered(sql))
