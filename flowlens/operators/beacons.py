"""Machines that contact the same service at regular intervals.

Malware that waits for orders reports to its server every so often.  Each of these flows looks
harmless; the even time between them does not.

A channel is all flows from one machine to one service of another.  A channel may hold a large share of
all flows, so the time since the flow before is found within stretches of time, and only the bounds of
stretches are put together by channel.  Medians come from counts of equal intervals: the intervals of a
channel add up to the time it spans, so that even in a year there can't be more than eight million different
ones (in microseconds), however many flows there are.

All steps sort their rows.  ``partitions`` says in how many parts, if these are more than the session's
number of shuffle partitions, so that the memory of a task does not grow with the capture."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.flows import spread

CHANNEL = ["src_ip", "dst_ip", "dport", "protocol_type"]
MIN_FLOWS = 5
MAX_JITTER = 0.1
STRETCH_SECONDS = 3600


def _counted_intervals(flows: DataFrame, store: Callable[[DataFrame], DataFrame], stretch_seconds: int,
                       partitions: int) -> DataFrame:
    """How many flows of each channel came how long after the flow before, and the bounds of their starts.

    The interval is null for the first flow of a channel."""
    stretch = [*CHANNEL, "stretch"]
    before = F.lag("first_us").over(Window.partitionBy(*stretch).orderBy("first_us"))
    rows = flows.select(*CHANNEL, "first_us", F.floor(F.col("first_us") / F.lit(stretch_seconds * 1_000_000)).alias("stretch"))
    rows = spread(rows, partitions, stretch).withColumn("interval", F.col("first_us") - before)
    # Counted within stretches first, equal intervals of a busy channel are few rows when they meet.
    rows = store(rows.groupBy(*stretch, "interval").agg(
        F.count(F.lit(1)).alias("flows"), F.min("first_us").alias("first_us"), F.max("first_us").alias("last_us")))
    bounds = spread(rows, partitions, stretch).groupBy(*stretch).agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("_end"))
    before = F.lag("_end").over(Window.partitionBy(*CHANNEL).orderBy("stretch"))
    firsts = spread(bounds, partitions, CHANNEL).select(
        *CHANNEL, (F.col("first_us") - before).alias("interval"), F.lit(1).cast("long").alias("flows"),
        "first_us", F.col("first_us").alias("last_us"))
    counted = rows.where("interval IS NOT NULL").select(*firsts.columns).unionByName(firsts)
    return spread(counted, partitions, [*CHANNEL, "interval"]).groupBy(*CHANNEL, "interval").agg(
        F.sum("flows").alias("flows"), F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))


def _with_median(counted: DataFrame, value: Column, name: str) -> DataFrame:
    """Add twice the median of ``value`` in each channel, where every row stands for ``intervals`` equal ones."""
    channel = Window.partitionBy(*CHANNEL)
    upto = channel.orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = counted.withColumn("_value", value).withColumns(
        {"_upto": F.sum("intervals").over(upto), "_all": F.sum("intervals").over(channel)})
    holds = lambda rank: ((rank <= F.col("_upto")) & (rank > F.col("_upto") - F.col("intervals"))).cast("int")
    middle = holds(F.floor((F.col("_all") + 1) / 2)) + holds(F.floor(F.col("_all") / 2) + 1)
    return rows.withColumn(name, F.sum(F.col("_value") * middle).over(channel)).drop("_value", "_upto", "_all")


def beacons(flows: DataFrame, store: Callable[[DataFrame], DataFrame], min_flows: int = MIN_FLOWS,
            max_jitter: float = MAX_JITTER, stretch_seconds: int = STRETCH_SECONDS, partitions: int = 1) -> DataFrame:
    """One row per channel of at least ``min_flows`` flows, with the median time between flows and its jitter.

    Jitter is the median distance of these times from their median, as a share of it; it is null where
    the median is 0.  A channel with a jitter of at most ``max_jitter`` is a beacon.  ``flows`` has the
    channel's columns and first_us, the start in epoch microseconds.  ``store`` writes a DataFrame to a
    table and returns it; what it is given is read twice."""
    counted = spread(_counted_intervals(flows, store, stretch_seconds, partitions), partitions, CHANNEL).withColumn(
        "intervals", F.when(F.col("interval").isNotNull(), F.col("flows")).otherwise(F.lit(0)))
    counted = counted.withColumn("_flows", F.sum("flows").over(Window.partitionBy(*CHANNEL))).where(F.col("_flows") >= min_flows)
    counted = _with_median(counted, F.col("interval"), "twice")
    counted = _with_median(counted, F.abs(2 * F.col("interval") - F.col("twice")), "off")  # four times the distance
    found = counted.groupBy(*CHANNEL).agg(
        F.sum("flows").alias("flows"), F.timestamp_micros(F.min("first_us")).alias("first_start"),
        F.timestamp_micros(F.max("last_us")).alias("last_start"),
        (F.max("twice") / F.lit(2_000_000.0)).alias("interval_seconds"),
        F.try_divide(F.max("off"), 2 * F.max("twice")).alias("jitter"))
    return found.withColumn("beacon", F.coalesce(F.col("jitter") <= max_jitter, F.lit(False)))
