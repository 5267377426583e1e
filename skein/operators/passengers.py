"""Survival questions over a passenger list.

Text values are compared exactly: ``Male`` is not ``male``.  Fixed-shape
answers (two survival rows, six sex-by-band cells) come from a single pass
of conditional aggregates, one partial aggregate per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def avg_age_by_survival(passengers: DataFrame) -> DataFrame:
    """Mean known age of those who died (0) and those who survived (1); always two rows."""
    s, age = F.col("survived"), F.col("age")
    agg = passengers.agg(
        F.avg(F.when(s == 0, age)).alias("a0"),
        F.avg(F.when(s == 1, age)).alias("a1"),
    )
    return agg.select(F.expr("stack(2, 0, a0, 1, a1) AS (survived, avg_age)")).select(
        F.col("survived").cast("int"), F.col("avg_age").cast("double")
    )


def age_band(age: str = "age", edges: Sequence[float] = (20, 50)):
    """Band 1 up to the first edge, band 2 up to the second, band 3 above or unknown."""
    a = F.col(age)
    return F.when(a <= edges[0], 1).when(a <= edges[1], 2).otherwise(3)


def sex_age_bands(passengers: DataFrame, edges: Sequence[float] = (20, 50)) -> DataFrame:
    """Male and female passengers per age band; six rows, empty cells as 0."""
    band = age_band("age", edges)
    cells = []
    for sex in ("male", "female"):
        for b in (1, 2, 3):
            cells.append(F.count_if((F.col("sex") == sex) & (band == b)).alias(f"{sex}_{b}"))
    agg = passengers.agg(*cells)
    stack = ", ".join(f"'{sex}', {b}, {sex}_{b}" for sex in ("male", "female") for b in (1, 2, 3))
    return agg.select(F.expr(f"stack(6, {stack}) AS (sex, band, n)")).select(
        "sex", F.col("band").cast("int"), F.col("n").cast("bigint")
    )


def survivor_sex_age_bands(passengers: DataFrame, edges: Sequence[float] = (20, 50)) -> DataFrame:
    """As ``sex_age_bands`` over survivors only."""
    return sex_age_bands(passengers.where(F.col("survived") == 1), edges)


def embarkation_counts(passengers: DataFrame) -> DataFrame:
    """Passengers per port of embarkation (unknown is its own group), smallest first."""
    counts = passengers.groupBy("embarked").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").asc(), F.col("embarked").asc_nulls_first())


def survivors_by_class(passengers: DataFrame) -> DataFrame:
    """Survivors per passenger class; a class without survivors gives no row."""
    return passengers.where(F.col("survived") == 1).groupBy("pclass").agg(F.count(F.lit(1)).alias("n"))


def young_survivor_count(passengers: DataFrame, pclass: str = "2nd", under: float = 30) -> DataFrame:
    """Survivors of the given class with a known age under ``under``."""
    cond = (F.col("survived") == 1) & (F.col("pclass") == pclass) & F.col("age").isNotNull() & (F.col("age") < under)
    return _count(passengers.where(cond))


def young_male_survivor_count(passengers: DataFrame, pclass: str = "2nd", under: float = 30) -> DataFrame:
    """As ``young_survivor_count`` for males only."""
    return young_survivor_count(passengers.where(F.col("sex") == "male"), pclass, under)


def survival_rate_by_class_sex(passengers: DataFrame) -> DataFrame:
    """Passengers, survivors and survival rate per class and sex (known outcome only)."""
    known = passengers.where(F.col("survived").isNotNull())
    agg = known.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("passengers"), F.count_if(F.col("survived") == 1).alias("survivors")
    )
    return agg.withColumn("rate", F.col("survivors") / F.col("passengers"))
