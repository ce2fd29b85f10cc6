"""Evaluation metrics, ROC area and the metrics documents."""

import json
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from flowlens.operators import evaluation as ev


def scored(spark, rows):
    return spark.createDataFrame(rows, "model string, label int, prediction double, score double")


def cells_rows(tp, fp, tn, fn):
    return ([("m", 1, 1.0, 0.9)] * tp + [("m", 0, 1.0, 0.8)] * fp
            + [("m", 0, 0.0, 0.1)] * tn + [("m", 1, 0.0, 0.2)] * fn)


def test_weighted_metrics_example(spark):
    r = ev.evaluation_report(scored(spark, cells_rows(3, 1, 4, 2)), score=F.col("score")).first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (3, 1, 4, 2)
    assert r["accuracy"] == pytest.approx(0.7)
    assert r["weightedRecall"] == pytest.approx(0.7)
    assert r["weightedPrecision"] == pytest.approx(0.708333, abs=1e-6)
    assert r["f1"] == pytest.approx(0.696970, abs=1e-6)


def test_labels_outside_zero_one_count_nowhere(spark):
    rows = cells_rows(1, 1, 1, 1) + [("m", 2, 1.0, 0.5), ("m", None, 0.0, 0.5), ("m", 1, 2.0, 0.5)]
    r = ev.confusion_matrix(scored(spark, rows)).first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (1, 1, 1, 1)


def test_metrics_agree_with_mllib(spark):
    rng = random.Random(7)
    rows = [("m", lab, float(pred), rng.random()) for lab, pred in
            ((rng.randint(0, 1), rng.randint(0, 1)) for _ in range(400))]
    df = scored(spark, rows)
    r = ev.evaluation_report(df, score=F.col("score")).first()
    d = df.withColumn("label", F.col("label").cast("double"))
    for name in ["accuracy", "f1", "weightedPrecision", "weightedRecall"]:
        want = MulticlassClassificationEvaluator(metricName=name).evaluate(d)
        assert r[name] == pytest.approx(want, abs=1e-12)
    exact = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(d)
    assert r["auc"] == pytest.approx(exact, abs=1e-12)


def test_auc_examples(spark):
    df = scored(spark, [("m", 1, 1.0, 0.9), ("m", 1, 1.0, 0.5), ("m", 0, 0.0, 0.5), ("m", 0, 0.0, 0.1),
                        ("ties", 1, 1.0, 0.3), ("ties", 0, 0.0, 0.3), ("ties", 1, 1.0, 0.3),
                        ("one_class", 1, 1.0, 0.4), ("one_class", 1, 1.0, 0.6)])
    got = {r["model"]: r["auc"] for r in ev.roc_auc(df, score=F.col("score")).collect()}
    assert got == {"m": 0.875, "ties": 0.5, "one_class": None}


def test_auc_with_scores_outside_unit_interval(spark):
    rng = random.Random(3)
    rows = [("m", rng.randint(0, 1), 0.0, rng.choice([-5.0, -1e-9, 0.0, 1.0, 1.5, 1e6]) + rng.random())
            for _ in range(300)]
    df = scored(spark, rows)
    mine = ev.roc_auc(df, score=F.col("score")).first()["auc"]
    d = df.withColumn("label", F.col("label").cast("double"))
    assert mine == pytest.approx(BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(d))


def test_binned_auc(spark):
    rng = random.Random(11)
    rows = [("m", lab, 0.0, min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * lab, 0.2)))) for lab in
            (rng.randint(0, 1) for _ in range(5000))]
    rows += [("coarse", rng.randint(0, 1), 0.0, round(rng.random(), 2)) for _ in range(3000)]
    df = scored(spark, rows)
    exact = {r["model"]: r["auc"] for r in ev.roc_auc(df, score=F.col("score")).collect()}
    binned = {r["model"]: r["auc"] for r in ev.roc_auc_binned(df, score=F.col("score"), bins=1000).collect()}
    assert abs(binned["m"] - exact["m"]) <= 0.005
    assert binned["coarse"] == pytest.approx(exact["coarse"], abs=1e-12)
