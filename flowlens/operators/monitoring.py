"""Monitoring queries over parsed verdict-log rows.

The live views work on the newest N rows of the log (``latest``), taken
before any filter or count, so an attack older than the window counts
nowhere.  Top-N is a ``TakeOrderedAndProject``: each task keeps its own N
best rows and only those reach the final merge, so the window costs one scan
and no full sort at any log size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import floor_time

LIVE_WINDOW = 1000
HISTORY_WINDOW = 5000
RECENT_ROWS = 50
DEFAULT_PATTERN = "1.0"
BREAKDOWN_COLUMNS = ("service", "protocol_type", "flag", "src_ip", "dst_ip", "dport")



def newest_first():
    """Sort order of the log windows: capture time descending (nulls last), then line id."""
    return [F.col("captured_at").desc_nulls_last(), F.col("line_id").desc()]


def latest(rows: DataFrame, n: int | None = LIVE_WINDOW) -> DataFrame:
    """The newest ``n`` rows by capture time (null times last), later lines
    first on ties; ``n=None`` keeps the whole history."""
    ordered = rows.orderBy(*newest_first())
    return ordered if n is None else ordered.limit(n)


def attack_summary(window: DataFrame) -> DataFrame:
    """One row: total rows, attacks and the unrounded attack percentage
    (null when there are no rows)."""
    return window.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == 1).alias("attacks"),
    ).withColumn("attack_rate_pct",
                 F.try_divide(F.col("attacks") * F.lit(100.0), F.col("total")).cast("double"))


def verdict_counts_per_bucket(rows: DataFrame, bucket_seconds: int, time_name: str = "captured_at") -> DataFrame:
    """Rows per (epoch-aligned time bucket, verdict); null times and verdicts left out."""
    return (rows.filter(F.col("captured_at").isNotNull() & F.col("verdict").isNotNull())
            .groupBy(floor_time(F.col("captured_at"), bucket_seconds).alias(time_name), "verdict")
            .agg(F.count(F.lit(1)).alias("count")))


def verdicts_by_protocol(rows: DataFrame) -> DataFrame:
    """Rows per (protocol, verdict); null protocols and verdicts left out."""
    return (rows.filter(F.col("protocol_type").isNotNull() & F.col("verdict").isNotNull())
            .groupBy("protocol_type", "verdict").agg(F.count(F.lit(1)).alias("count")))


def recent_flows(rows: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The newest ``n`` rows with the verdict in words, newest first."""
    return latest(rows, n).select("line_id", "captured_at", "src_ip", "dst_ip", "sport", "dport",
                                  "protocol_type", "service", "flag", "verdict")


def attack_breakdown(rows: DataFrame, column: str = "service") -> DataFrame:
    """Attack rows counted by one column, largest first, ties by value."""
    return (rows.filter((F.col("verdict") == "attack") & F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(column).asc()))


def top_attack_sources(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` source addresses with most attack rows, with their distinct targets.

    The distinct count is planned as a partial aggregate over (source,
    target) pairs, so a dominant source never funnels its raw rows into one
    task."""
    per_source = (rows.filter((F.col("verdict") == "attack") & F.col("src_ip").isNotNull())
                  .groupBy("src_ip")
                  .agg(F.count(F.lit(1)).alias("attacks"),
                       F.count_distinct("dst_ip").alias("distinct_targets")))
    order = [F.col("attacks").desc(), F.col("src_ip").asc()]
    top = per_source.orderBy(*order).limit(n)
    # The ranking window runs over at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "src_ip", "attacks", "distinct_targets")


def distinct_protocols(window: DataFrame) -> DataFrame:
    """Distinct non-null protocols, sorted by code point."""
    return (window.select("protocol_type").filter(F.col("protocol_type").isNotNull())
            .distinct().orderBy(F.col("protocol_type").asc()))


def _in_set(column: str, values: Iterable[str] | None):
    if values is None:
        return F.col(column).isNotNull()
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(F.col(column).isin(values), F.lit(False))


def history_predicate(verdicts: Iterable[str] | None = ("normal", "attack"),
                      protocols: Iterable[str] | None = None):
    """Verdict in ``verdicts`` and protocol in ``protocols`` (None: any present protocol)."""
    return _in_set("verdict", verdicts) & _in_set("protocol_type", protocols)


def address_predicate(pattern: str = DEFAULT_PATTERN, literal: bool = False):
    """Source or destination address contains a match of ``pattern`` (Java regex,
    unanchored) or, with ``literal``, contains it as plain text.  Empty pattern: all."""
    if pattern == "":
        return F.lit(True)

    def hit(c):
        m = F.col(c).contains(pattern) if literal else F.col(c).rlike(pattern)
        return F.coalesce(m, F.lit(False))
    return hit("src_ip") | hit("dst_ip")


def history_filter(window: DataFrame, verdicts=("normal", "attack"), protocols=None) -> DataFrame:
    return window.filter(history_predicate(verdicts, protocols))


def ip_search(window: DataFrame, pattern: str = DEFAULT_PATTERN, literal: bool = False,
              verdicts=("normal", "attack"), protocols=None) -> DataFrame:
    return window.filter(history_predicate(verdicts, protocols) & address_predicate(pattern, literal))


def history_match_count(window: DataFrame, pattern: str = DEFAULT_PATTERN, literal: bool = False,
                        verdicts=("normal", "attack"), protocols=None) -> DataFrame:
    """One row: rows passing the history filters and search, and rows in scope."""
    hit = history_predicate(verdicts, protocols) & address_predicate(pattern, literal)
    return window.agg(F.count_if(hit).alias("matched"), F.count(F.lit(1)).alias("total"))


def attack_rate_timeline(rows: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per epoch-aligned bucket: rows, attacks, normal rows and attack percentage."""
    return (rows.filter(F.col("captured_at").isNotNull())
            .groupBy(floor_time(F.col("captured_at"), bucket_seconds).alias("hour"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("prediction") == 1).alias("attacks"),
                 F.count_if(F.col("prediction") == 0).alias("normal"))
            .withColumn("attack_rate_pct", F.col("attacks") * F.lit(100.0) / F.col("total")))


def service_attack_rates(rows: DataFrame) -> DataFrame:
    """Per service over the whole log: rows with a verdict, attacks and the
    attack percentage, services with most attacks first (ties by service)."""
    return (rows.filter(F.col("service").isNotNull() & F.col("verdict").isNotNull())
            .groupBy("service")
            .agg(F.count(F.lit(1)).alias("flows"), F.count_if(F.col("verdict") == "attack").alias("attacks"))
            .withColumn("attack_rate_pct", F.col("attacks") * F.lit(100.0) / F.col("flows"))
            .orderBy(F.col("attacks").desc(), F.col("service").asc()))
