"""Estimate a passenger's chance of survival from those whose fate is known."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Class and sex as one value: what sex means for survival differs by class.
GROUPS = ("class_sex", "embarked")
NUMBERS = ("age_known", "child", "years")


def _features(passengers: DataFrame) -> DataFrame:
    """What a prediction may use.  The boat tells who was saved, so it is left out."""
    text = {"class_sex": F.concat_ws(" ", F.coalesce("pclass", F.lit("?")), F.coalesce(F.lower(F.trim("sex")), F.lit("?"))), "embarked": F.coalesce("embarked", F.lit("?"))}
    known = F.col("age").between(0, 120)
    numbers = {"age_known": known, "child": known & (F.col("age") < 15), "years": F.when(known, F.col("age") / 100)}
    return passengers.withColumns(text | {n: F.coalesce(c.cast("double"), F.lit(0.0)) for n, c in numbers.items()})


def fit_survival(passengers: DataFrame) -> PipelineModel | None:
    """A logistic regression over the rows with ``survived`` 0 or 1; none if there are no such rows."""
    known = _features(passengers.where(F.col("survived").isin(0, 1))).select(*GROUPS, *NUMBERS, "survived")
    if known.isEmpty():
        return None
    index = StringIndexer(inputCols=list(GROUPS), outputCols=[f"{g}_index" for g in GROUPS], handleInvalid="keep")
    encode = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{g}_vector" for g in GROUPS], handleInvalid="keep")
    gather = VectorAssembler(inputCols=[*encode.getOutputCols(), *NUMBERS], outputCol="features")
    fit = LogisticRegression(labelCol="survived", regParam=0.0005, maxIter=50)
    return Pipeline(stages=[index, encode, gather, fit]).fit(known)


def survival_chance(model: PipelineModel | None, passengers: DataFrame) -> DataFrame:
    """``line_no``, ``passenger_id``, ``survived`` and the predicted ``probability`` of every row.

    Unknown and unseen values have a place of their own in the model.  Without a
    model every chance is one half.
    """
    columns = ("line_no", "passenger_id", "survived")
    if model is None:
        return passengers.select(*columns, F.lit(0.5).alias("probability"))
    # Only what is predicted from goes in: the pipeline must not meet the rows' own fate.
    found = model.transform(_features(passengers).select(*columns, *GROUPS, *NUMBERS))
    return found.select(*columns, vector_to_array("probability")[1].alias("probability"))
