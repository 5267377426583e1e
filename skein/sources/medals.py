"""Ingest a medal list: one CSV record per athlete, games and sport.

Fields: 0 athlete, 1 age, 2 country, 3 games year, 4 closing date, 5 sport,
6 gold, 7 silver, 8 bronze, 9 total; later fields are ignored.  Lines with
fewer than 10 fields are quarantined.  Text keeps its exact spelling, a
trailing space included; an empty field is unknown.  Numbers may be written
with a zero fraction (``27.0``); ``total`` is taken as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.csv import csv_fields, field
from skein.functions.parsing import with_computed, null_if_in, zero_fraction_integer
from skein.sources.raw import read_text_lines

MIN_FIELDS = 10
MEDAL_COLUMNS = [
    "line_no", "athlete", "age", "country", "year", "closing_date", "sport",
    "gold", "silver", "bronze", "total",
]


def tag_medals(lines: DataFrame) -> DataFrame:
    """Every line as a typed medal row plus ``reason``: NULL for a good line."""
    split = with_computed(lines.select("line_no", "line"), f=csv_fields("line")).drop("line")
    f = F.col("f")
    reason = F.when(F.size(f) < MIN_FIELDS, F.lit("too few fields"))

    def text(i: int, name: str):
        return null_if_in(field(f, i), "").alias(name)

    def number(i: int, name: str):
        return zero_fraction_integer(field(f, i), "int").alias(name)

    return split.select(
        "line_no",
        text(0, "athlete"), number(1, "age"), text(2, "country"), number(3, "year"),
        text(4, "closing_date"), text(5, "sport"),
        number(6, "gold"), number(7, "silver"), number(8, "bronze"), number(9, "total"),
        reason.alias("reason"),
    )


def parse_medals(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw medal lines into ``(medals, quarantine)``."""
    tagged = tag_medals(lines)
    good = F.col("reason").isNull()
    return tagged.where(good).drop("reason"), tagged.where(~good).select("line_no", "reason")


def medals(lines: DataFrame) -> DataFrame:
    return parse_medals(lines)[0]


def read_medals(spark, path: str) -> DataFrame:
    """The typed medal rows of CSV files at ``path``."""
    return parse_medals(read_text_lines(spark, path))[0]
