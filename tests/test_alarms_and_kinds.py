"""Alarm thresholds, names of attacks, and clusters found without labels."""

import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from flowlens.operators import models
from flowlens.operators.alarms import BUDGETS, alarm_thresholds
from tests.conftest import rows


def thresholds(labelled, live):
    """Every budget tried at every probability."""
    labelled, live = [(round(p, 6), y) for p, y in labelled], [round(p, 6) for p in live]
    share = lambda label, t: (sum(p >= t for p, y in labelled if y == label) / n
                              if (n := sum(y == label for _, y in labelled)) else None)
    for budget in BUDGETS:
        fits = [p for p, _ in labelled if share(0, p) is not None and share(0, p) <= budget]
        at = min(fits, default=None)
        limit = 2 if at is None else at
        yield budget, at, share(0, limit), share(1, limit), len(live), sum(p >= limit for p in live)


@pytest.mark.parametrize("case", ["both", "no harmless", "no attacks", "all alike", "none"])
def test_thresholds_equal_definition(spark, case):
    rng = random.Random(6)
    labelled = [(rng.betavariate(1, 9), 0) for _ in range(700)] + [(rng.betavariate(5, 2), 1) for _ in range(300)]
    labelled = {"both": labelled, "no harmless": labelled[700:], "no attacks": labelled[:700],
                "all alike": [(0.5000001, 0), (0.4999999, 1)], "none": []}[case]
    live = [rng.choice([0.5, rng.random()]) for _ in range(200)] if case != "none" else []
    found = alarm_thresholds(spark.createDataFrame(labelled, "probability_attack double, label int"),
                             spark.createDataFrame([(p,) for p in live], "probability_attack double"))
    assert rows(found.collect()) == rows(thresholds(labelled, live))


def test_a_single_kind_can_be_learned(spark):
    df = spark.createDataFrame([([float(i)], "smurf") for i in range(9)], "x array<double>, kind string")
    df = df.select("kind", array_to_vector("x").alias("features"))
    assert {r.attack_kind for r in models.fit_namer(df, "kind").transform(df).collect()} == {"smurf"}
