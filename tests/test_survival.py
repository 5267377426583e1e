"""The survival model against survival rates by class and sex, and on odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from skein.operators.survival import fit_survival, survival_chance
from skein.plans.passengers import load_passengers, survival_prediction


def ranked_right(pairs: list[tuple[float, int]]) -> float:
    """The share of pairs of a survivor and a victim in which the survivor has the higher value."""
    saved, lost = [p for p, s in pairs if s == 1], [p for p, s in pairs if s == 0]
    return sum((a > b) + (a == b) / 2 for a in saved for b in lost) / (len(saved) * len(lost))


def test_prediction_is_as_good_as_rates_and_calibrated(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = load_passengers(spark, base).collect()
    rates, everyone = defaultdict(list), []
    for r in rows:
        if r.passenger_id % 5 and r.survived in (0, 1):
            rates[r.pclass, r.sex].append(r.survived)
            everyone.append(r.survived)
    found = {r.line_no: r for r in survival_prediction(spark, base).collect()}
    assert set(found) == {r.line_no for r in rows if r.passenger_id % 5 == 0}
    known = [r for r in rows if r.line_no in found and r.survived in (0, 1)]
    by_rate = [(sum(x := rates.get((r.pclass, r.sex), everyone)) / len(x), r.survived) for r in known]
    got = [(found[r.line_no].probability, r.survived) for r in known]
    assert ranked_right(got[:3000]) >= ranked_right(by_rate[:3000]) - 0.02
    assert abs(sum(p - s for p, s in got) / len(got)) < 0.05


def test_nulls_unseen_values_and_what_must_not_matter(spark):
    schema = "line_no long, passenger_id long, pclass string, survived int, age double, embarked string, sex string, boat string"
    pick = random.Random(1)
    learned = [(i, i, pick.choice(["1st", "3rd", None]), pick.randrange(2), pick.choice([None, 30.0, 4.0]), None, pick.choice(["male", "female"]), "2") for i in range(200)]
    model = fit_survival(spark.createDataFrame(learned, schema))
    asked = spark.createDataFrame([(1, 5, None, None, None, None, None, None), (2, 10, "9th", 1, float("nan"), "Mars", "?", "1"), (2, 10, "9th", 0, -3.0, "Mars", "?", None)], schema)
    found = survival_chance(model, asked).collect()
    assert len(found) == 3 and all(0 <= r.probability <= 1 for r in found) and found[1].probability == found[2].probability
    none = spark.createDataFrame([], schema)
    assert [r.probability for r in survival_chance(fit_survival(none), asked).collect()] == [0.5] * 3
    assert survival_chance(model, none).collect() == []
    same = survival_chance(fit_survival(spark.createDataFrame([r for r in learned if r[3]], schema)), asked.withColumn("survived", F.lit(None).cast("int")))
    assert len(same.collect()) == 3
