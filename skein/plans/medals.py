"""Medal-list jobs: each reads the raw list in ``base_dir`` and answers one question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import medals as ops
from skein.plans.ingest import ingested
from skein.session import materialize, pin_utc
from skein.sources.medals import parse_medals
from skein.sources.raw import read_raw


def load_medals(spark: SparkSession, base_dir: str) -> DataFrame:
    pin_utc(spark)
    return parse_medals(read_raw(spark, base_dir, "medal_file"))[0]


def ingest_medals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every medal line as a typed row."""
    return ingested(spark, base_dir, "medals")


def medal_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medal lines set aside for having fewer than 10 fields."""
    pin_utc(spark)
    return parse_medals(read_raw(spark, base_dir, "medal_file"))[1]


def entries_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medal rows per games year."""
    return ops.entries_per_year(load_medals(spark, base_dir))


def athletes_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct athlete names per games year."""
    return ops.athletes_per_year(load_medals(spark, base_dir))


def medal_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medals per country and year, by year, then most medals first."""
    return ops.medal_table(load_medals(spark, base_dir))


def medal_table_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medals per country and year, fewest first across all years."""
    return ops.medal_table_ascending(load_medals(spark, base_dir))


def athlete_medal_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total medals of every athlete name, most first, no limit."""
    return ops.athlete_medal_totals(load_medals(spark, base_dir))


def top_gold_athletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten athlete names with the most gold medals."""
    return ops.top_gold_athletes(load_medals(spark, base_dir))


def young_gold_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medal rows with a gold won under 20 years of age (age 0 included)."""
    return ops.young_gold_count(load_medals(spark, base_dir))


def young_gold_athlete_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct athletes who won gold under 20 years of age."""
    return ops.young_gold_athlete_count(load_medals(spark, base_dir))


def gold_at_minimum_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows at the lowest positive age found anywhere in the list."""
    # The rows and their minimum come from the same parse: write it once.
    return ops.gold_at_minimum_age(materialize(load_medals(spark, base_dir), "medals"))


def youngest_gold_per_sport_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The youngest gold medallists of each sport and year, ties kept."""
    # The rows and their minimum come from the same parse: write it once.
    return ops.youngest_gold_per_sport_year(materialize(load_medals(spark, base_dir), "medals"))


def entries_by_country_year_sport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medal rows per country, year and sport; by year, then most rows first."""
    return ops.entries_by_country_year_sport(load_medals(spark, base_dir))


def medallists_by_country_year_sport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct medal-winning athletes per country, year and sport."""
    return ops.medallists_by_country_year_sport(load_medals(spark, base_dir))


def entries_per_sport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medal rows per sport, most first."""
    return ops.entries_per_sport(load_medals(spark, base_dir))


def medallists_per_sport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct athletes with a medal per sport, most first."""
    return ops.medallists_per_sport(load_medals(spark, base_dir))


def country_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medal totals of every country in wrestling at the 2012 games, most first."""
    return ops.country_ranking(load_medals(spark, base_dir))


def leading_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country or countries with the most wrestling medals at the 2012 games."""
    # The rows and the best value come from the same parse: write it once.
    return ops.leading_country(materialize(load_medals(spark, base_dir), "medals"))


def athlete_career_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete name: games attended and medals by colour."""
    return ops.athlete_career_totals(load_medals(spark, base_dir))


def country_ranking_all_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of every country within each sport and year by medals won."""
    return ops.country_ranking_all_events(load_medals(spark, base_dir))


def athlete_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each medal row with the birth year that tells its athlete from namesakes of the same country."""
    return ops.athlete_identities(materialize(load_medals(spark, base_dir).select("line_no", "athlete", "country", "year", "age"), "medals-names"))
