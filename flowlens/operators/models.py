"""Classifiers: training, scoring, and saving preprocessing with the model.

A saved model is one ``PipelineModel`` whose stages are the fitted
preprocessing followed by the classifier, so a single artefact turns raw
flow records into verdicts, in batch and on streams alike.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Forest settings of the live scorer.
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 15, "seed": 42}
# Execution settings that change speed, not the fitted trees: node ids are
# cached (and checkpointed to the shared checkpoint folder every 10
# iterations) instead of re-walking every tree for every row, and more nodes
# are split per pass over the data.
FOREST_EXECUTION = {"cacheNodeIds": True, "checkpointInterval": 10, "maxMemoryInMB": 1024}


def random_forest(features_col: str = "features", label_col: str = "label", **params) -> RandomForestClassifier:
    """Random forest with Gini impurity, 32 bins, bootstrap and automatic feature subsets."""
    p = {**FOREST_PARAMS, **FOREST_EXECUTION, **params}
    return RandomForestClassifier(featuresCol=features_col, labelCol=label_col, **p)


def logistic_regression(features_col: str = "features", label_col: str = "label", **params) -> LogisticRegression:
    """Binomial logistic regression: intercept, no penalty, 100 iterations, threshold 0.5."""
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, family="binomial", **params)


def fit_namer(rows: DataFrame, kind: str) -> PipelineModel:
    """A forest that tells the ``kind`` of a record from its features.

    It adds ``attack_kind`` and ``kind_probability``, and leaves the columns of other classifiers alone."""
    # One more index, which no row has, lets the forest also learn from a single kind.
    indexer = StringIndexer(inputCol=kind, outputCol="kind_label", handleInvalid="keep").fit(rows)
    forest = random_forest(label_col="kind_label", predictionCol="kind_index", probabilityCol="kind_probability",
                           rawPredictionCol="kind_votes").fit(indexer.transform(rows))
    return PipelineModel(stages=[forest, IndexToString(inputCol="kind_index", outputCol="attack_kind", labels=indexer.labels)])


def combine(preprocessing: PipelineModel, classifier_model) -> PipelineModel:
    """One artefact: the fitted preprocessing stages followed by the classifier."""
    return PipelineModel(stages=[*preprocessing.stages, classifier_model])


def scored_columns(scored: DataFrame) -> DataFrame:
    """Add ``probability_attack`` (class-1 probability) to MLlib output."""
    return scored.withColumn("probability_attack", F.element_at(vector_to_array(F.col("probability")), 2))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
