"""Medal-table questions over a list of athlete results.

Text values are compared exactly (a trailing space makes a different
country) and namesakes merge into one athlete.  A repeated line counts each
time.  Sums of ``total`` ignore unknown values and are unknown only when
every value of the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.ranking import top_k

# Columns of a medal row as the row-returning questions show it.
ROW_COLUMNS = ["line_no", "athlete", "age", "country", "year", "sport", "gold", "silver", "bronze", "total"]


def _n() -> F.Column:
    return F.count(F.lit(1)).alias("n")


def _distinct_athletes() -> F.Column:
    return F.count_distinct("athlete").alias("n")


def entries_per_year(medals: DataFrame) -> DataFrame:
    """Medal rows per games year."""
    return medals.groupBy("year").agg(_n())


def athletes_per_year(medals: DataFrame) -> DataFrame:
    """Distinct athlete names per games year."""
    return medals.groupBy("year").agg(_distinct_athletes())


def _country_year_totals(medals: DataFrame) -> DataFrame:
    return medals.groupBy("country", "year").agg(F.sum("total").alias("medals"))


def medal_table(medals: DataFrame) -> DataFrame:
    """Medals per country and year, by year, then most medals first."""
    return _country_year_totals(medals).orderBy(
        F.col("year").asc_nulls_last(), F.col("medals").desc_nulls_last(), F.col("country").asc_nulls_last()
    )


def medal_table_ascending(medals: DataFrame) -> DataFrame:
    """Medals per country and year, fewest first across all years."""
    return _country_year_totals(medals).orderBy(
        F.col("medals").asc_nulls_last(), F.col("year").asc_nulls_last(), F.col("country").asc_nulls_last()
    )


def athlete_medal_totals(medals: DataFrame) -> DataFrame:
    """Total medals of every athlete name, most first, no limit."""
    totals = medals.groupBy("athlete").agg(F.sum("total").alias("medals"))
    return totals.orderBy(F.col("medals").desc_nulls_last(), F.col("athlete").asc_nulls_last())


def top_gold_athletes(medals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` athlete names with the most gold medals."""
    golds = medals.where(F.col("athlete").isNotNull()).groupBy("athlete").agg(
        F.coalesce(F.sum("gold"), F.lit(0)).alias("gold")
    )
    ranked = top_k(golds, [F.col("gold").desc(), F.col("athlete").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "athlete", "gold")


def _young_gold(medals: DataFrame, under: int) -> DataFrame:
    return medals.where(F.col("age").isNotNull() & (F.col("age") < under) & (F.col("gold") > 0))


def young_gold_count(medals: DataFrame, under: int = 20) -> DataFrame:
    """Medal rows with a gold won under ``under`` years of age (age 0 included)."""
    return _young_gold(medals, under).agg(_n())


def young_gold_athlete_count(medals: DataFrame, under: int = 20) -> DataFrame:
    """Distinct athletes who won gold under ``under`` years of age."""
    return _young_gold(medals, under).agg(_distinct_athletes())


def gold_at_minimum_age(medals: DataFrame) -> DataFrame:
    """Gold rows at the lowest positive age found anywhere in the list.

    The minimum is one global partial aggregate, evaluated once as a scalar
    subquery; the rows then come from a filtered scan.
    """
    youngest = medals.where(F.col("age") > 0).select(F.min("age"))
    return medals.where((F.col("age") == youngest.scalar()) & (F.col("gold") > 0)).select(*ROW_COLUMNS)


def youngest_gold_per_sport_year(medals: DataFrame) -> DataFrame:
    """The youngest gold medallists of each sport and year, ties kept.

    The per-group minimum is a partial aggregate, then a semi-join keeps the
    rows at that age: no group is ever gathered into one task.
    """
    gold = medals.where(
        (F.col("gold") > 0) & (F.col("age") > 0) & F.col("sport").isNotNull() & F.col("year").isNotNull()
    )
    youngest = gold.groupBy("sport", "year").agg(F.min("age").alias("age"))
    kept = gold.join(youngest, ["sport", "year", "age"], "left_semi")
    return kept.select("line_no", "sport", "year", "athlete", "age", "country", "gold")


def entries_by_country_year_sport(medals: DataFrame) -> DataFrame:
    """Medal rows per country, year and sport; by year, then most rows first."""
    counts = medals.groupBy("country", "year", "sport").agg(_n())
    return counts.orderBy(
        F.col("year").asc_nulls_last(), F.col("n").desc(),
        F.col("country").asc_nulls_last(), F.col("sport").asc_nulls_last(),
    )


def medallists_by_country_year_sport(medals: DataFrame) -> DataFrame:
    """Distinct medal-winning athletes per country, year and sport."""
    return medals.where(F.col("total") > 0).groupBy("country", "year", "sport").agg(_distinct_athletes())


def entries_per_sport(medals: DataFrame) -> DataFrame:
    """Medal rows per sport, most first."""
    return medals.groupBy("sport").agg(_n()).orderBy(F.col("n").desc(), F.col("sport").asc_nulls_last())


def medallists_per_sport(medals: DataFrame) -> DataFrame:
    """Distinct athletes with a medal per sport, most first."""
    counts = medals.where(F.col("total") > 0).groupBy("sport").agg(_distinct_athletes())
    return counts.orderBy(F.col("n").desc(), F.col("sport").asc_nulls_last())


def country_ranking(medals: DataFrame, sport: str = "Wrestling", year: int = 2012) -> DataFrame:
    """Medal totals of every country in one sport and year, most first."""
    rows = medals.where((F.col("sport") == sport) & (F.col("year") == year))
    totals = rows.groupBy("country").agg(F.sum("total").alias("medals"))
    return totals.orderBy(F.col("medals").desc_nulls_last(), F.col("country").asc_nulls_last())


def leading_country(medals: DataFrame, sport: str = "Wrestling", year: int = 2012) -> DataFrame:
    """The country or countries with the most medals in one sport and year."""
    ranking = country_ranking(medals, sport, year)
    best = ranking.agg(F.max("medals").alias("best"))
    return ranking.join(best, F.col("medals") == F.col("best")).select("country", "medals")


def athlete_career_totals(medals: DataFrame) -> DataFrame:
    """Per athlete name: games attended and medals by colour."""
    known = medals.where(F.col("athlete").isNotNull())
    return known.groupBy("athlete").agg(
        F.count_distinct("year").alias("games"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("gold", "silver", "bronze", "total")],
    )


def country_ranking_all_events(medals: DataFrame) -> DataFrame:
    """Rank of every country within each sport and year by medals won.

    A country's rank is one more than the number of countries with more
    medals in the same event.  The window partitions by sport and year, so
    each task ranks the countries of its own events only.
    """
    known = medals.where(F.col("sport").isNotNull() & F.col("year").isNotNull() & F.col("country").isNotNull())
    totals = known.groupBy("sport", "year", "country").agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("medals")
    )
    w = Window.partitionBy("sport", "year").orderBy(F.col("medals").desc())
    return totals.withColumn("rank", F.rank().over(w).cast("int"))


def athlete_identities(medals: DataFrame) -> DataFrame:
    """Each medal row with ``born``, which tells apart athletes of one name and country.

    An athlete's birth year follows from a row's age up to one year.  So rows
    belong together while their birth years, in order, rise by no more than one;
    ``born`` is the first of them.  Rows without name, country, year or age have
    none.  Only the different birth years of a name are put in order, however
    many rows it has.
    """
    rows = medals.select("line_no", F.trim("athlete").alias("athlete"), F.trim("country").alias("country"), (F.col("year") - F.col("age")).alias("_year"))
    years = rows.where("athlete is not null and country is not null and _year is not null").select("athlete", "country", "_year").distinct()
    in_order = Window.partitionBy("athlete", "country").orderBy("_year")
    starts = F.when(F.coalesce(F.col("_year") - F.lag("_year").over(in_order) > 1, F.lit(True)), F.col("_year"))
    people = years.withColumn("_start", starts).withColumn("born", F.last("_start", ignorenulls=True).over(in_order)).drop("_start")
    return rows.join(people, ["athlete", "country", "_year"], "left").select("line_no", "athlete", "country", "born")
