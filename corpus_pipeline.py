"""Turn raw documents into training text: each stage works on all that the one before has kept.

A stage is a function of (spark, docs, data_dir).  All but the last return the columns of
``documents``; the last returns token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import decontamination, language, near_duplicates, pieces, pii
from flowlens.llm.shared import table, written


def keep_recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without text in any language go; without labels to learn languages from, those without a letter."""
    network = language.learn_from_documents(docs)
    if not network.languages:
        return docs.where(language.has_letter("text"))
    predict = language.predictor(spark, network)
    return docs.where(predict("text")["lang"] != language.UNDETERMINED)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near-duplicates, the document with the smallest id stays."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a twentieth or more of their words from benchmark items go."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data becomes pseudonyms of the same format."""
    return pii.replace_personal_data(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def cut_into_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, as token ids."""
    return pieces.sample_pieces(docs)


STAGES = [
    ("language", keep_recognised_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", pseudonymise),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
