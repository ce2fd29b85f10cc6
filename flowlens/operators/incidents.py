"""Attack verdicts of one source condensed into incidents.

An incident goes on as long as the next attack comes at most ``quiet_seconds`` after the one before.
A source may hold a large share of all attacks, so its attacks are first ordered within stretches
of time; only the bounds of what each stretch holds are then put together by source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUIET_SECONDS = 3600
STRETCH_SECONDS = 6 * 3600


def _numbered_groups(rows: DataFrame, key: list[str], start: str, end: str, quiet: int, name: str) -> DataFrame:
    """Number the groups of rows that lie at most ``quiet`` apart, in order of ``start``, within each key."""
    order = Window.partitionBy(*key).orderBy(start, end)
    new = F.coalesce(F.col(start) - F.lag(end).over(order) > quiet, F.lit(True)).cast("int")
    return rows.withColumn("_new", new).withColumn(
        name, F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_new")


def attack_incidents(records: DataFrame, quiet_seconds: int = QUIET_SECONDS,
                     stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """One row per incident: src_ip, started_at, ended_at, flows, and the different targets and ports.

    ``records`` has distinct verdicts; those that are no attack, or lack a time or a source, take no part."""
    quiet = quiet_seconds * 1_000_000
    attacks = (records.where((F.col("verdict") == "attack") & F.col("captured_at").isNotNull() & F.col("src_ip").isNotNull())
               .select("src_ip", "dst_ip", "dport", F.unix_micros("captured_at").alias("us"))
               .withColumn("stretch", F.floor(F.col("us") / (stretch_seconds * 1_000_000))))
    part = ["src_ip", "stretch", "part"]
    attacks = _numbered_groups(attacks, part[:2], "us", "us", quiet, "part")
    bounds = attacks.groupBy(*part).agg(F.min("us").alias("first"), F.max("us").alias("last"))
    incidents = _numbered_groups(bounds, ["src_ip"], "first", "last", quiet, "incident").select(*part, "incident")
    # Distinct values are counted by value first, so no task gathers the targets of a whole scan.
    return (attacks.join(incidents, part).groupBy("src_ip", "incident").agg(
        F.timestamp_micros(F.min("us")).alias("started_at"), F.timestamp_micros(F.max("us")).alias("ended_at"),
        F.count(F.lit(1)).alias("flows"), F.count_distinct("dst_ip").alias("targets"),
        F.count_distinct("dport").alias("ports")).drop("incident"))
