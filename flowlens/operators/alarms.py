"""The attack probability from which on a flow raises an alarm.

Analysts can only follow up so many false alarms.  For each bearable share of false alarms, labelled
records tell the lowest threshold that keeps to it, how many attacks it finds, and live flows how
many alarms it means.

Probabilities are rounded to six decimals, so that no more than a million and one counts are ever put in order,
however many rows there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUDGETS = (0.001, 0.01, 0.05)
DECIMALS = 6


def alarm_thresholds(labelled: DataFrame, live: DataFrame, budgets: tuple[float, ...] = BUDGETS) -> DataFrame:
    """One row per budget, the largest bearable share of harmless records that raise an alarm.

    ``labelled`` has label (1: attack) and probability_attack, ``live`` has probability_attack.  A row raises an alarm if its
    probability is at least the threshold.  The threshold is the smallest probability of a labelled
    record that keeps to the budget.  It is null, and nothing raises an alarm, if there is none or no
    record is harmless."""
    score = F.round("probability_attack", DECIMALS).alias("score")
    rows = labelled.select(score, "label").unionByName(live.select(score, F.lit(None).cast("int").alias("label")))
    kinds = {"harmless": F.col("label") == 0, "attacks": F.col("label") == 1, "live": F.col("label").isNull()}
    counted = rows.groupBy("score").agg(*[F.count_if(is_kind).alias(kind) for kind, is_kind in kinds.items()])
    every = Window.partitionBy(F.lit(0))
    above = every.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counted.select(
        "score", (F.col("harmless") + F.col("attacks") > 0).alias("known"), *kinds,
        *[F.sum(kind).over(above).alias(f"{kind}_above") for kind in kinds], F.sum("harmless").over(every).alias("all_harmless"))
    alarms = F.struct("score", *[f"{kind}_above" for kind in kinds])
    share = F.try_divide("harmless_above", "all_harmless")
    # One row even where there are no counts at all.
    found = reached.agg(*[F.coalesce(F.sum(kind), F.lit(0)).alias(kind) for kind in kinds], F.array(*[
        F.struct(F.lit(budget).alias("budget"), F.min(F.when(F.col("known") & (share <= budget), alarms)).alias("at"))
        for budget in budgets]).alias("found"))
    raised = lambda kind: F.coalesce(F.col(f"found.at.{kind}_above"), F.lit(0))
    return found.withColumn("found", F.explode("found")).select(
        "found.budget", F.col("found.at.score").alias("threshold"),
        F.try_divide(raised("harmless"), F.col("harmless")).alias("false_alarm_share"),
        F.try_divide(raised("attacks"), F.col("attacks")).alias("detection_share"),
        F.col("live").alias("live_flows"), raised("live").alias("live_alarms"))
