"""Accuracy on documents kept out of training, and odd texts."""

import os

from pyspark.sql import functions as F

from flowlens.llm.language import document_languages, learn, learn_from_documents, predictor
from flowlens.llm.shared import table


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder).where("held_out").join(table(spark, folder, "documents"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_odd_texts(spark, small_dir):
    network = learn_from_documents(table(spark, small_dir, "documents"), 500)
    texts = [None, "", "123 --", "é", "the " * 60_000, "\x00\n", "😀", "² ½ ① Ⅷ"]
    df = spark.createDataFrame([(t, "zz") for t in texts], "text string, lang string")
    found = df.select(predictor(spark, network)("text").alias("p"), F.lit(1).alias("score")).collect()
    assert [r.p.lang == "und" for r in found] == [True, True, True, False, False, True, True, True]
    assert all(0 <= r.p.score <= 1 for r in found) and found[4].p.lang == "en"


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    network = learn(df)
    assert [r.p.lang for r in df.select(predictor(spark, network)("text").alias("p")).collect()] == ["und", "und"]
