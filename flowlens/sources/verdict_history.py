"""The lasting history of verdicts: a table by date, free of replays and broken lines.

The verdict log only grows, and a replayed batch repeats its rows.  The history holds every
record once, however often and however late the log repeats it.  Its folder has

* ``records/run=<run>/log_date=<date>``: the records that a run has added,
* ``rejects/run=<run>``: the broken lines that it has met,
* ``published/<run>``: an empty file for each finished run.

A run compares its lines with the records of their dates alone, writes what is new, and publishes
itself last.  Readers only look at published runs, so all dates of a run appear in one step, and
a run that breaks off leaves nothing behind that anyone reads.  ``compact`` writes the records of all
runs in few files for readers to use from then on; it does not delete the folders it replaces.

One writer at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schemas import LOG_COLUMNS, LOG_SCHEMA
from flowlens.session import entries, publish, remove_run_folder
from flowlens.sources.prediction_log import classify_log_lines

# Two log rows that agree in all of these are one record.
RECORD = [c for c in LOG_COLUMNS if c not in ("line_id", "verdict")]
_TYPES = {field.name: field.dataType.simpleString() for field in LOG_SCHEMA}
_RECORDS = ", ".join(f"{c} {_TYPES[c]}" for c in [*RECORD, "verdict"]) + ", run string, log_date date"
_REJECTS = "line_id long, line string, run string"
_COMPACT = "-compact"


def published_runs(spark: SparkSession, home: str) -> list[str]:
    """The runs that make up the history, oldest first: the latest compact one and all after it."""
    runs = sorted(entries(spark, f"{home}/published"))
    compact = [i for i, run in enumerate(runs) if run.endswith(_COMPACT)]
    return runs[compact[-1]:] if compact else runs


def _read(spark: SparkSession, home: str, kind: str, schema: str, runs: list[str]) -> DataFrame:
    folders = [f"{home}/{kind}/run={run}" for run in runs]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{home}/{kind}").parquet(*folders)


def read_history(spark: SparkSession, home: str) -> DataFrame:
    """Every record once, with its verdict and UTC date; no rows before the first run."""
    return _read(spark, home, "records", _RECORDS, published_runs(spark, home)).select(*RECORD, "verdict", "log_date")


def read_rejects(spark: SparkSession, home: str) -> DataFrame:
    """Broken lines (line_id, line) met by any run."""
    return _read(spark, home, "rejects", _REJECTS, sorted(entries(spark, f"{home}/published"))).select("line_id", "line")


def _unknown(found: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``found`` that ``known`` lacks, once each; null agrees with null."""
    both = found.select(*key, F.lit(False).alias("_known")).unionByName(known.select(*key, F.lit(True).alias("_known")))
    return both.groupBy(*key).agg(F.bool_or("_known").alias("_known")).where("not _known").drop("_known")


def _write_run(spark: SparkSession, home: str, kind: str, run: str, rows: DataFrame, by: list[str]) -> int:
    path = f"{home}/{kind}/run={run}"
    rows.write.partitionBy(*by).parquet(path)
    schema = _RECORDS if kind == "records" else _REJECTS
    return _read(spark, home, kind, schema, [run]).count()


def _new_run() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def add_log_lines(lines: DataFrame, home: str) -> int:
    """Add what ``lines`` (line_id, line) hold beyond the history; returns the number of new records.

    Lines may be old ones again, in any order.  Nothing changes if none is new."""
    spark, run = lines.sparkSession, _new_run()
    classified = classify_log_lines(lines)
    # log_date is the date in UTC, whatever the time zone of the session.
    day = F.date_from_unix_date(F.floor(F.unix_micros("captured_at") / F.lit(86_400_000_000)).cast("int"))
    rows = classified.where("status = 'row'").select(*RECORD, "verdict", day.alias("log_date"))
    known = read_history(spark, home)
    if published_runs(spark, home):
        days = [r[0] for r in rows.select("log_date").distinct().collect()]
        known = known.where(F.col("log_date").isin([d for d in days if d]) | (F.col("log_date").isNull() & F.lit(None in days)))
    new = _unknown(rows, known, [*RECORD, "verdict", "log_date"])
    # The rows of a date lie together, so that a date gets few files.
    added = _write_run(spark, home, "records", run, new.repartition("log_date", F.pmod(F.hash(*RECORD), F.lit(8))), ["log_date"])
    broken = _unknown(classified.where("status = 'broken'").select("line_id", "line"), read_rejects(spark, home),
                      ["line_id", "line"])
    rejected = _write_run(spark, home, "rejects", run, broken, [])
    if added or rejected:
        publish(spark, f"{home}/published", run)
    else:
        for kind in ("records", "rejects"):
            remove_run_folder(spark, f"{home}/{kind}/run={run}")
    return added


def compact(spark: SparkSession, home: str) -> None:
    """Write the history anew in few files for each date; readers change over in one step."""
    run = _new_run() + _COMPACT
    _write_run(spark, home, "records", run, read_history(spark, home).repartition("log_date"), ["log_date"])
    _write_run(spark, home, "rejects", run, spark.createDataFrame([], "line_id long, line string"), [])
    publish(spark, f"{home}/published", run)


def follow_log(spark: SparkSession, log_folder: str, home: str, checkpoint: str) -> None:
    """Add all files (line_id, line) that have come into ``log_folder`` since the last call.

    The checkpoint remembers the files done.  A batch that is done again after a stop adds nothing twice."""
    (spark.readStream.schema("line_id long, line string").parquet(log_folder)
     .writeStream.foreachBatch(lambda lines, _: add_log_lines(lines, home) and None)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
