"""Evaluation documents: one JSON object per training run, keyed by model name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import json_type, with_json_object
from flowlens.schemas import CONFUSION_CELLS, METRIC_NAMES

_TOP_SCHEMA = T.MapType(T.StringType(), T.StringType())
_OPTIONS = {"mode": "PERMISSIVE"}

METRIC_ROW_COLUMNS = ["model", *METRIC_NAMES, *CONFUSION_CELLS]


def explode_document(docs: DataFrame, body: str = "body") -> DataFrame:
    """One row per model of each metrics document.

    A body that is not one complete JSON object gives no rows; so does an
    empty object.  Top-level members whose value is not an object are
    skipped.  Members that are missing, null or not numbers read as null."""
    other = [c for c in docs.columns if c != body]
    objects = with_json_object(docs, F.col(body), "_top").filter(F.col("_top").isNotNull())
    exploded = objects.select(*other, F.explode(F.from_json(F.col(body), _TOP_SCHEMA, _OPTIONS)).alias("model", "_v"))
    parsed = with_json_object(exploded, F.col("_v"), "_m").filter(F.col("_m").isNotNull())

    def number(path: str, types: str, kind: str) -> Column:
        return F.when(json_type(F.col("_m"), path).rlike(types), F.try_variant_get("_m", path, kind))

    return parsed.select(
        *other, "model", *[number(f"$.{m}", "^(BIGINT|DOUBLE|FLOAT|DECIMAL)", "double").alias(m) for m in METRIC_NAMES],
        *[number(f"$.confusion_matrix.{c}", "^BIGINT", "long").alias(c) for c in CONFUSION_CELLS])


def read_metric_docs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("doc_id", "model_dir", "written_at", "body")


def document_column(report: DataFrame) -> DataFrame:
    """Fold per-model evaluation rows into one indented JSON document.

    The report holds one row per model, so the document is bounded by the
    number of models."""
    value = F.struct(*[F.col(m) for m in METRIC_NAMES],
                     F.struct(*[F.col(c) for c in CONFUSION_CELLS]).alias("confusion_matrix"))
    entries = F.map_from_entries(F.collect_list(F.struct(F.col("model"), value)))
    return report.agg(F.to_json(entries, {"pretty": "true", "ignoreNullFields": "false"}).alias("value"))


def write_document(report: DataFrame, path: str) -> None:
    """Write the evaluation of every model as one JSON document, replacing any earlier one."""
    document_column(report).coalesce(1).write.mode("overwrite").text(path)


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics document back as one row per model; missing document: no rows."""
    try:
        raw = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("model", T.StringType())]
            + [T.StructField(m, T.DoubleType()) for m in METRIC_NAMES]
            + [T.StructField(c, T.LongType()) for c in CONFUSION_CELLS]))
    return explode_document(raw, body="value").select(*METRIC_ROW_COLUMNS)
