"""Streaming views of the verdict log while it grows.

* ``run_verdict_buckets``: tumbling-window verdict counts with a watermark on
  the capture time; a bucket's count is appended once, when it can no longer
  change.  Rows behind the watermark are dropped and counted.
* ``run_verdicts_by_protocol``: running counts per (protocol, verdict) over
  the whole log, in update mode.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.session import write_single_parquet
from flowlens.sources import prediction_log as plog
from flowlens.streaming.runner import dropped_by_watermark, run_to_end, start

log = logging.getLogger("flowlens")

LOG_LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])
END_OF_LOG_LINE_ID = -1
# A log line dated far ahead: it moves the watermark past every real bucket
# and sits alone in a bucket that never closes, so it is never counted.
END_OF_LOG_LINE = '{"captured_at": "9000-01-01T00:00:00+00:00", "prediction": 0, "protocol_type": null}'


def read_log_line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOG_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def write_end_of_log(spark: SparkSession, folder: str) -> str:
    """Add the end-of-log line to a log source folder as one file (finite replays only)."""
    return write_single_parquet(spark, spark.createDataFrame([(END_OF_LOG_LINE_ID, END_OF_LOG_LINE)], LOG_LINE_SCHEMA),
                                f"{folder.rstrip('/')}/zz-end-of-log.parquet")


def verdict_bucket_stream(lines: DataFrame, bucket_seconds: int = 10, lateness: str = "6 hours") -> DataFrame:
    # Rows without a verdict are not counted, but their times move the watermark too.
    rows = plog.parse_log_lines(lines).filter(F.col("captured_at").isNotNull())
    counts = (rows.withWatermark("captured_at", lateness).filter(F.col("verdict").isNotNull())
              .groupBy(F.window("captured_at", f"{bucket_seconds} seconds"), "verdict")
              .agg(F.count(F.lit(1)).alias("count")))
    return counts.select(F.col("window.start").alias("captured_at"), "verdict", "count")


def run_verdict_buckets(spark: SparkSession, source: str, output: str, checkpoint: str,
                        bucket_seconds: int = 10, lateness: str = "6 hours",
                        files_per_trigger: int | None = 1, trigger_seconds: float | None = None) -> dict:
    """Append each closed (bucket, verdict) count to a Parquet folder (exactly-once file sink)."""
    counts = verdict_bucket_stream(read_log_line_stream(spark, source, files_per_trigger), bucket_seconds, lateness)
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    query = start(writer, trigger_seconds)
    if trigger_seconds:
        return {"query": query}
    progress = run_to_end(query)
    report = {"batches": len(progress), "dropped_late": dropped_by_watermark(progress)}
    log.info("verdict bucket stream: %s", report)
    return report


def protocol_count_stream(lines: DataFrame) -> DataFrame:
    rows = plog.parse_log_lines(lines).filter(F.col("protocol_type").isNotNull() & F.col("verdict").isNotNull())
    return rows.groupBy("protocol_type", "verdict").agg(F.count(F.lit(1)).alias("count"))


def run_verdicts_by_protocol(spark: SparkSession, source: str, output: str, checkpoint: str,
                             files_per_trigger: int | None = 1, trigger_seconds: float | None = None) -> dict:
    """Keep running counts per (protocol, verdict); each batch's updated counts
    go to a folder of their own, so a replayed batch rewrites rather than adds."""
    counts = protocol_count_stream(read_log_line_stream(spark, source, files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    query = start(writer, trigger_seconds)
    if trigger_seconds:
        return {"query": query}
    progress = run_to_end(query)
    report = {"batches": len(progress)}
    log.info("verdicts by protocol stream: %s", report)
    return report


def current_protocol_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest running count of every (protocol, verdict)."""
    return (spark.read.parquet(output).groupBy("protocol_type", "verdict")
            .agg(F.max_by("count", "batch_id").cast("long").alias("count")))
