"""Ingest a passenger list: one CSV record per line, positional fields.

Fields: 0 passenger id, 1 class, 2 survived, 3 name, 4 age, 5 port of
embarkation, 6 destination, 7 room, 8 ticket, 9 boat, 10 sex; later fields
are ignored.  Lines with fewer than 11 fields, or whose first field is not an
integer (the header line among them), are quarantined.  Text keeps its exact
spelling; an empty field or ``NA`` is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.csv import csv_fields, field
from skein.functions.parsing import with_computed, decimal_number, null_if_in, strict_integer, zero_fraction_integer
from skein.sources.raw import read_text_lines

MIN_FIELDS = 11
TEXT_FIELDS = {1: "pclass", 3: "name", 5: "embarked", 6: "home_dest", 7: "room", 8: "ticket", 9: "boat", 10: "sex"}
PASSENGER_COLUMNS = [
    "line_no", "passenger_id", "pclass", "survived", "name", "age", "embarked",
    "home_dest", "room", "ticket", "boat", "sex",
]


def tag_passengers(lines: DataFrame) -> DataFrame:
    """Every line as a typed passenger plus ``reason``: NULL for a good line."""
    split = with_computed(lines.select("line_no", "line"), f=csv_fields("line")).drop("line")
    f = F.col("f")
    passenger_id = strict_integer(field(f, 0), "bigint")
    reason = (
        F.when(F.size(f) < MIN_FIELDS, F.lit("too few fields"))
        .when(passenger_id.isNull(), F.lit("passenger id is not an integer"))
    )

    def text(i: int):
        return null_if_in(field(f, i), "", "NA").alias(TEXT_FIELDS[i])

    return split.select(
        "line_no",
        passenger_id.alias("passenger_id"),
        text(1),
        zero_fraction_integer(field(f, 2), "int").alias("survived"),
        text(3),
        decimal_number(field(f, 4)).alias("age"),
        text(5), text(6), text(7), text(8), text(9), text(10),
        reason.alias("reason"),
    )


def parse_passengers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw passenger lines into ``(passengers, quarantine)``."""
    tagged = tag_passengers(lines)
    good = F.col("reason").isNull()
    return tagged.where(good).drop("reason"), tagged.where(~good).select("line_no", "reason")


def passengers(lines: DataFrame) -> DataFrame:
    return parse_passengers(lines)[0]


def read_passengers(spark, path: str) -> DataFrame:
    """The typed passengers of CSV files at ``path``; a header line is quarantined."""
    return parse_passengers(read_text_lines(spark, path))[0]
