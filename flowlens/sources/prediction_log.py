"""The append-only verdict log: one JSON object per scored flow.

The log is read defensively: blank lines and lines that are not one complete
JSON object are skipped, times are parsed from ISO-8601 text, and integer
fields that are missing or not integers become null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import json_type, parse_iso_time, strip_ws, verdict_label, with_json_object
from flowlens.schemas import LOG_COLUMNS, LOG_SCHEMA


def _integer(value: Column, field: str) -> Column:
    """Integer member of a JSON object; null when missing, null or not an integer."""
    return F.when(json_type(value, f"$.{field}") == "BIGINT", F.try_variant_get(value, f"$.{field}", "int"))


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Tag every log line as ``blank``, ``broken`` or ``row`` and parse the rows.

    Input columns: ``line_id``, ``line``.  Output: the log columns plus ``line``
    and ``status``."""
    df = with_json_object(lines.select("line_id", "line"), F.col("line"), "_j")
    value = F.col("_j")
    text = lambda field: F.try_variant_get(value, f"$.{field}", "string").alias(field)
    blank = F.coalesce(strip_ws(F.col("line")) == F.lit(""), F.lit(True))
    prediction = _integer(value, "prediction")
    return df.select(
        "line_id", parse_iso_time(text("captured_at")).alias("captured_at"), text("src_ip"), text("dst_ip"),
        _integer(value, "sport").alias("sport"), _integer(value, "dport").alias("dport"),
        text("protocol_type"), text("service"), text("flag"),
        prediction.alias("prediction"), verdict_label(prediction).alias("verdict"), "line",
        F.when(blank, F.lit("blank")).when(value.isNull(), F.lit("broken")).otherwise(F.lit("row")).alias("status"),
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parsed log rows (see ``LOG_COLUMNS``) of the usable lines."""
    return classify_log_lines(lines).filter(F.col("status") == "row").select(*LOG_COLUMNS)


def log_quality(lines: DataFrame) -> DataFrame:
    """One row of log health counts: lines, blank, broken, rows, null_verdict,
    null_time and repeated (rows minus distinct line texts among them)."""
    c = classify_log_lines(lines)
    is_row = F.col("status") == "row"
    return c.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "blank").alias("blank"),
        F.count_if(F.col("status") == "broken").alias("broken"),
        F.count_if(is_row).alias("rows"),
        F.count_if(is_row & F.col("verdict").isNull()).alias("null_verdict"),
        F.count_if(is_row & F.col("captured_at").isNull()).alias("null_time"),
        (F.count_if(is_row) - F.count_distinct(F.when(is_row, F.unhex(F.md5("line"))))).alias("repeated"),
    )


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Log lines stored as a table of (line_id, line)."""
    return spark.read.parquet(path).select("line_id", "line")


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOG_SCHEMA)


def read_json_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a verdict log written as JSON-lines files (for example by the
    scoring stream); broken lines are skipped.  A missing or empty log gives an empty typed frame."""
    if not paths:
        return empty_log(spark)
    try:
        raw = spark.read.option("recursiveFileLookup", "true").text(list(paths))
    except AnalysisException:
        return empty_log(spark)
    line_id = F.get_json_object("value", "$.line_id").try_cast("long")
    return parse_log_lines(raw.select(line_id.alias("line_id"), F.col("value").alias("line")))
