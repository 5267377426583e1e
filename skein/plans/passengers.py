"""Passenger-list jobs: each reads the raw list in ``base_dir`` and answers one question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import passengers as ops
from skein.operators.survival import fit_survival, survival_chance
from skein.plans.ingest import ingested
from skein.session import materialize, pin_utc
from skein.sources.passengers import parse_passengers
from skein.sources.raw import read_raw


def load_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    pin_utc(spark)
    return parse_passengers(read_raw(spark, base_dir, "passenger_file"))[0]


def ingest_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passenger line as a typed row."""
    return ingested(spark, base_dir, "passengers")


def passenger_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger lines set aside: the header, short lines, lines without an integer id."""
    pin_utc(spark)
    return parse_passengers(read_raw(spark, base_dir, "passenger_file"))[1]


def avg_age_by_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean known age of those who died (0) and those who survived (1); always two rows."""
    return ops.avg_age_by_survival(load_passengers(spark, base_dir))


def sex_age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Male and female passengers per age band; six rows, empty cells as 0."""
    return ops.sex_age_bands(load_passengers(spark, base_dir))


def survivor_sex_age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Male and female survivors per age band; six rows, empty cells as 0."""
    return ops.survivor_sex_age_bands(load_passengers(spark, base_dir))


def embarkation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers per port of embarkation (unknown is its own group), smallest first."""
    return ops.embarkation_counts(load_passengers(spark, base_dir))


def survivors_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivors per passenger class; a class without survivors gives no row."""
    return ops.survivors_by_class(load_passengers(spark, base_dir))


def young_survivor_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-class survivors of known age under 30."""
    return ops.young_survivor_count(load_passengers(spark, base_dir))


def young_male_survivor_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Male second-class survivors of known age under 30."""
    return ops.young_male_survivor_count(load_passengers(spark, base_dir))


def survival_rate_by_class_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per class and sex (known outcome only)."""
    return ops.survival_rate_by_class_sex(load_passengers(spark, base_dir))


def survival_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance of survival of every fifth passenger, learned from the others."""
    passengers = materialize(load_passengers(spark, base_dir), "passengers")
    held_out = F.col("passenger_id") % 5 == 0
    return survival_chance(fit_survival(passengers.where(~held_out)), passengers.where(held_out))
