"""Running streaming queries, continuously or to the end of their available input.

``start`` starts a query either way.  ``run_to_end`` waits for one that ends and gathers the progress of every micro-batch so
that drop counters such as ``numRowsDroppedByWatermark`` are reported for the
whole run, not only for the most recent batches.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger("flowlens")


# By default Spark judges late rows by the watermark of the batch before the previous one, which operators
# that pass late results on to each other need.  None do here, so that the previous batch can decide.
LATE_ROWS_SETTING = "spark.sql.streaming.statefulOperator.allowMultiple"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def start(writer: DataStreamWriter, trigger_seconds: float | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start a query that looks for new files every ``trigger_seconds`` until it is
    stopped; without an interval it ends when the current files are done.

    Rows later than the watermark that earlier micro-batches have reached are dropped.  A query keeps this rule
    in its checkpoint; the session's own settings stay as they were.

    ``partitions`` is for streams whose micro-batches are too large for the session's number of shuffle partitions.
    The query then gets that many, if these are more, and keeps them in its checkpoint too."""
    conf = SparkSession.active().conf
    settings = {LATE_ROWS_SETTING: "false",
                PARTITIONS_SETTING: str(max(partitions or 1, int(conf.get(PARTITIONS_SETTING))))}
    before = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        if trigger_seconds:
            return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
        return writer.trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def run_to_end(query: StreamingQuery, poll_seconds: float = 0.5) -> list[dict]:
    """Wait until the query stops and return the progress of every batch it ran."""
    seen: dict[int, dict] = {}

    def collect():
        for p in query.recentProgress:
            d = p if isinstance(p, dict) else json.loads(p.json)
            seen[d["batchId"]] = d

    while query.isActive:
        query.awaitTermination(poll_seconds)
        collect()
    collect()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return [seen[k] for k in sorted(seen)]


def run_all_to_end(queries: list[StreamingQuery]) -> list[list[dict]]:
    """Wait until all queries stop and return the progress of each, as ``run_to_end`` does.

    If one fails, the others still go on to their end before the failure is raised."""
    with ThreadPoolExecutor(max(1, len(queries))) as pool:
        return list(pool.map(run_to_end, queries))


def dropped_by_watermark(progress: list[dict]) -> int:
    """Rows the stateful operators dropped as later than the watermark."""
    total = 0
    for p in progress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


def batch_report(spark, progress: list[dict]):
    """One row per micro-batch of a run: input rows, rows dropped as later than
    the watermark, and the watermark in force.  The rows come from the query's
    own progress, one per batch."""
    from pyspark.sql import functions as F

    rows = []
    for p in progress:
        dropped = sum(int(op.get("numRowsDroppedByWatermark", 0) or 0) for op in p.get("stateOperators", []) or [])
        watermark = (p.get("eventTime") or {}).get("watermark")
        rows.append((int(p["batchId"]), int(p.get("numInputRows", 0) or 0), dropped, watermark))
    df = spark.createDataFrame(rows, "batch_id long, input_rows long, dropped_late long, watermark_text string")
    return df.select("batch_id", "input_rows", "dropped_late",
                     F.try_to_timestamp("watermark_text", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")).alias("watermark"))
