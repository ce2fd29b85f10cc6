"""Training jobs over labelled connection records.

The training entry point reads the train file, quarantines bad lines, splits
80/20 by a hash of the line id, fits the preprocessing on the training split
only, trains a random forest and a logistic regression, evaluates both on the
hold-out rows, and saves the metrics document and the models.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import evaluation as ev
from flowlens.operators import features as feat
from flowlens.operators import models
from flowlens.schemas import CATEGORICAL, NUMERIC
from flowlens.session import newest, path_signature, publish, run_folder, shared_root, table_path
from flowlens.sources import connections as conn_io
from flowlens.sources import metric_docs as docs_io

log = logging.getLogger("flowlens")

FOREST, LOGISTIC = "random_forest", "logistic_regression"
# A forest draws its samples partition by partition.  So the number of partitions follows from the number
# of records alone, never from the cluster: one for every 250,000 records, and at least 32.
LEAST_PARTITIONS, RECORDS_PER_PARTITION = 32, 250_000

# SQL statement (DuckDB) for the CSV layout, split and category indices.
CONNECTION_FIELDS_SQL = """
WITH f AS (
  SELECT line_id, source_file, line,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN nullif(replace(x[2:length(x) - 1], '""', '"'), '')
                                  ELSE nullif(x, '') END) AS v
  FROM connection_lines WHERE line <> ''
)
SELECT *, len(v) AS fields,
       len(list_filter(list_transform(range(1, 44), lambda i: CASE
              WHEN i IN (7, 8, 9, 43) THEN v[i] IS NOT NULL AND NOT regexp_full_match(v[i], '[+-]?[0-9]+')
              WHEN i IN (1, 5, 6) OR (i >= 10 AND i <= 41)
                THEN v[i] IS NOT NULL AND NOT regexp_full_match(v[i], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              ELSE false END), lambda b: b)) > 0 AS bad
FROM f
"""
CONNECTION_CSV_SCAN_SQL = f"""
SELECT line_id, CAST(v[1] AS DOUBLE) AS duration, v[2] AS protocol_type, v[3] AS service, v[4] AS flag,
       CAST(v[5] AS DOUBLE) AS src_bytes, CAST(v[6] AS DOUBLE) AS dst_bytes, CAST(v[7] AS INTEGER) AS land,
       CAST(v[8] AS INTEGER) AS wrong_fragment, CAST(v[9] AS INTEGER) AS urgent, v[42] AS raw_label,
       CASE WHEN v[42] IS NOT DISTINCT FROM 'normal' THEN 0 ELSE 1 END AS label
FROM ({CONNECTION_FIELDS_SQL}) WHERE fields = 43 AND NOT bad AND source_file = 'train'
"""
CONNECTION_LINE_REJECTS_SQL = f"""
SELECT line_id, source_file, CAST(fields AS INTEGER) AS fields,
       CASE WHEN fields <> 43 THEN 'field_count' ELSE 'bad_value' END AS reason, line
FROM ({CONNECTION_FIELDS_SQL}) WHERE fields <> 43 OR bad
"""
TRAIN_TEST_SPLIT_SQL = f"""
SELECT line_id, CASE WHEN ('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 80
                     THEN 'train' ELSE 'holdout' END AS split
FROM ({CONNECTION_CSV_SCAN_SQL})
"""
CATEGORY_INDEX_SQL = f"""
WITH t AS (
  SELECT c.* FROM ({CONNECTION_CSV_SCAN_SQL}) c JOIN ({TRAIN_TEST_SPLIT_SQL}) s USING (line_id)
  WHERE s.split = 'train'
), u AS (
  SELECT 'protocol_type' AS feature, protocol_type AS value FROM t
  UNION ALL SELECT 'service', service FROM t UNION ALL SELECT 'flag', flag FROM t
), c AS (SELECT feature, value, count(*) AS count FROM u WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY count DESC, value COLLATE "C") - 1 AS DOUBLE) AS index,
       count
FROM c
"""


@dataclass
class ModelPaths:
    """Where one training run keeps its artefacts."""
    root: str

    @property
    def forest(self) -> str:
        return f"{self.root}/forest_pipeline"

    @property
    def logistic(self) -> str:
        return f"{self.root}/logistic_pipeline"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics.json"

    @property
    def features(self) -> str:
        return f"{self.root}/features"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return conn_io.read_connection_lines(spark, table_path(data_dir, "connection_lines"))


def connection_csv_scan(spark: SparkSession, data_dir: str, source_file: str = "train") -> DataFrame:
    """Valid records of one connection file with the nine basic features and the label."""
    return conn_io.parse_connections(_lines(spark, data_dir), source_file)


def connection_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection lines of either file that do not fit the 43-field layout."""
    return conn_io.connection_rejects(_lines(spark, data_dir))


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.assign_split(connection_csv_scan(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or holdout for every valid train-file record."""
    return split_records(spark, data_dir).select("line_id", "split")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indices learned from the training split."""
    rows = split_records(spark, data_dir)
    return feat.category_index_table(rows.filter(F.col("split") == feat.TRAIN))


def fit_preprocessing(rows: DataFrame, numeric: list[str] = NUMERIC) -> PipelineModel:
    """Fit indices on every training-split row and the scaler on the complete ones.

    The vector holds the three category indices and the ``numeric`` features.
    Only training-split rows reach the fit, so hold-out rows never influence
    indices or scales."""
    train = rows.filter(F.col("split") == feat.TRAIN)
    indices = [f"{c}_idx" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=indices,
                            handleInvalid="keep", stringOrderType="frequencyDesc").fit(train)
    assembler = VectorAssembler(inputCols=indices + numeric, outputCol="unscaled_features", handleInvalid="keep")
    complete = assembler.transform(indexer.transform(feat.complete_rows(train, numeric)))
    scaler = StandardScaler(inputCol="unscaled_features", outputCol="features",
                            withStd=True, withMean=False).fit(complete)
    return PipelineModel(stages=[indexer, assembler, scaler])


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of each vector position over the training split."""
    rows = split_records(spark, data_dir)
    prep = fit_preprocessing(rows)
    indexed = prep.stages[0].transform(feat.complete_rows(rows.filter(F.col("split") == feat.TRAIN)))
    return feat.scaler_statistics(indexed)


def _prepared(prep: PipelineModel, rows: DataFrame, numeric: list[str] = NUMERIC) -> DataFrame:
    return prep.transform(feat.complete_rows(rows, numeric)).select("line_id", "split", "label", "features")


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled nine-value feature vectors of every complete train-file record."""
    rows = split_records(spark, data_dir)
    prep = fit_preprocessing(rows)
    return _prepared(prep, rows).select("line_id", "split", "label",
                                        vector_to_array(F.col("features")).alias("features"))


def _holdout_predictions(model, prepared: DataFrame) -> DataFrame:
    holdout = prepared.filter(F.col("split") == feat.HOLDOUT)
    return models.scored_columns(model.transform(holdout)).select(
        "line_id", "label", "prediction", "probability_attack")


def training_partitions(records: int) -> int:
    return max(LEAST_PARTITIONS, -(-records // RECORDS_PER_PARTITION))


def in_training_layout(rows: DataFrame, partitions: int = LEAST_PARTITIONS) -> DataFrame:
    """``rows`` in an order and partitioning that depend on nothing but their line ids and number."""
    return rows.repartition(partitions, "line_id").sortWithinPartitions("line_id")


def prepare_features(spark: SparkSession, records: DataFrame, path: str,
                     numeric: list[str] = NUMERIC) -> tuple[PipelineModel, DataFrame]:
    """The fitted preprocessing and the feature table of all complete records, in the training layout.

    The records are parsed once and kept for the three passes of the
    preprocessing fit and transform.  The feature table is written
    to the shared folder and read back, which cuts the lineage before the
    many passes of a model fit."""
    partitions = training_partitions(records.count())
    rows = in_training_layout(feat.assign_split(records), partitions).persist()
    try:
        prep = fit_preprocessing(rows, numeric)
        _prepared(prep, rows, numeric).write.parquet(path)
    finally:
        rows.unpersist()
    return prep, in_training_layout(spark.read.parquet(path), partitions).persist()


def train_all(spark: SparkSession, records: DataFrame, home: str, numeric: list[str] = NUMERIC) -> ModelPaths:
    """Fit preprocessing, forest and logistic regression; evaluate and save them in a new folder of ``home``.

    The folder is published last: readers go on with the models before it until then, and a run
    that breaks off changes nothing for them."""
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    paths = ModelPaths(f"{home}/{run}")
    prep, prepared = prepare_features(spark, records, paths.features, numeric)
    try:
        train = prepared.filter(F.col("split") == feat.TRAIN)
        forest = models.random_forest().fit(train)
        logistic = models.logistic_regression().fit(train)
        forest_out = _holdout_predictions(forest, prepared).withColumn("model", F.lit(FOREST))
        logistic_out = _holdout_predictions(logistic, prepared).withColumn("model", F.lit(LOGISTIC))
        report = ev.evaluation_report(forest_out.unionByName(logistic_out), score=F.col("probability_attack"))
        docs_io.write_document(report, paths.metrics)
        models.save(models.combine(prep, forest), paths.forest)
        models.save(models.combine(prep, logistic), paths.logistic)
    finally:
        prepared.unpersist()
    publish(spark, f"{home}/published", run)
    log.info("models saved under %s", paths.root)
    return paths


def model_home(spark: SparkSession, data_dir: str, feature_set: str = "") -> str:
    """The folder for the training runs of a connection table: keyed by its location, size and
    modification time, so a changed table gets new models.  Each feature set has its own."""
    source = table_path(data_dir, "connection_lines")
    key = "|".join(filter(None, [source, path_signature(spark, source), str(models.FOREST_PARAMS), feature_set]))
    return f"{shared_root(spark)}/flowlens/models/{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def connection_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training entry point: always trains, then returns the hold-out metrics per model."""
    paths = train_all(spark, connection_csv_scan(spark, data_dir), model_home(spark, data_dir))
    return docs_io.read_document(spark, paths.metrics)


def published_models(spark: SparkSession, home: str) -> ModelPaths | None:
    """The newest models of ``home``, if any are published."""
    run = newest(spark, f"{home}/published")
    return ModelPaths(f"{home}/{run}") if run else None


def ensure_models(spark: SparkSession, data_dir: str) -> ModelPaths:
    """The newest models of this connection table, training them first if none are published."""
    home = model_home(spark, data_dir)
    return published_models(spark, home) or train_all(spark, connection_csv_scan(spark, data_dir), home)


def _train_and_score(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    """Fit one classifier on the training split and score the hold-out rows."""
    _, prepared = prepare_features(spark, connection_csv_scan(spark, data_dir), run_folder(spark, "features"))
    model = estimator.fit(prepared.filter(F.col("split") == feat.TRAIN))
    return _holdout_predictions(model, prepared)


def random_forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of a random forest trained on the training split."""
    return _train_and_score(spark, data_dir, models.random_forest())


def logistic_regression_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the logistic-regression baseline."""
    return _train_and_score(spark, data_dir, models.logistic_regression())


_MODEL_COLUMNS = ["protocol_type_idx", "service_idx", "flag_idx", "unscaled_features", "features",
                  "rawPrediction", "probability", "prediction", "probability_attack"]


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing and forest, save them as one artefact, reload, and
    score the hold-out rows with both in the same pass."""
    folder = run_folder(spark, "round-trip")
    prep, prepared = prepare_features(spark, connection_csv_scan(spark, data_dir), f"{folder}/features")
    fitted = models.combine(prep, models.random_forest().fit(prepared.filter(F.col("split") == feat.TRAIN)))
    path = f"{folder}/forest_pipeline"
    models.save(fitted, path)
    reloaded = models.load(path)
    holdout = split_records(spark, data_dir).filter(F.col("split") == feat.HOLDOUT)
    before = (models.scored_columns(fitted.transform(holdout))
              .withColumn("prediction_before", F.col("prediction"))
              .withColumn("probability_before", F.col("probability_attack"))
              .drop(*_MODEL_COLUMNS))
    after = models.scored_columns(reloaded.transform(before))
    return after.select("line_id", "prediction_before", "probability_before",
                        F.col("prediction").alias("prediction_after"),
                        F.col("probability_attack").alias("probability_after"))


def holdout_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid test-file record with the saved forest and report metrics.

    The 20 scored rows with the smallest line ids are logged as a sample."""
    model = models.load(ensure_models(spark, data_dir).forest)
    test = conn_io.parse_connections(_lines(spark, data_dir), "test")
    out = run_folder(spark, "test-file-check")
    models.scored_columns(model.transform(test)).select(
        "line_id", "label", "prediction", vector_to_array("probability").alias("probability"), "probability_attack",
        F.lit(FOREST).alias("model")).write.parquet(out)
    scored = spark.read.parquet(out)
    for row in scored.orderBy("line_id").limit(20).select("line_id", "label", "prediction", "probability").collect():
        log.info("holdout sample: %s", row.asDict())
    return ev.evaluation_report(scored, score=F.col("probability_attack"))
