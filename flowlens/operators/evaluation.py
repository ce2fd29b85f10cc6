"""Classifier evaluation: confusion cells, ROC area and weighted metrics.

Class 1 (attack) is the positive class.  Every metric is computed per group
(normally per model) in one distributed pass; nothing is collected.

ROC area needs, for every score, how many negatives score lower: a prefix sum
over the score order.  A single ordered window would put each model into one
task, so the prefix sum is split in two levels: inside ranges of scores, and
over the totals of the ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schemas import CONFUSION_CELLS

# Log-odds buckets per unit, and the clamp of the log-odds range.
_BUCKETS_PER_UNIT = 8
_LOGIT_LIMIT = 40


def _bucket(score: Column) -> Column:
    """A monotone bucket number of a score: steps of the log-odds inside (0, 1),
    one bucket below 0 and one above 1."""
    lim = _LOGIT_LIMIT * _BUCKETS_PER_UNIT
    logit = F.log(score / (F.lit(1.0) - score))
    inner = F.greatest(F.lit(-lim), F.least(F.lit(lim), F.floor(logit * F.lit(_BUCKETS_PER_UNIT))))
    return (F.when(score <= 0, F.lit(-lim - 1)).when(score >= 1, F.lit(lim + 1))
            .otherwise(inner).cast("int"))


def _cells(label: str, prediction: str) -> dict[str, Column]:
    y, p = F.col(label), F.col(prediction)
    return {"tp": (y == 1) & (p == 1), "fp": (y == 0) & (p == 1), "tn": (y == 0) & (p == 0), "fn": (y == 1) & (p == 0)}


def confusion_matrix(scored: DataFrame, group: Sequence[str] = ("model",), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn per group; rows with a label or prediction outside {0, 1} count nowhere."""
    return scored.groupBy(*group).agg(
        *[F.count_if(condition).alias(name) for name, condition in _cells(label, prediction).items()])


def _score_points(scored: DataFrame, group: Sequence[str], label: str, score: Column) -> DataFrame:
    """Positives and negatives per (group, distinct score), with the score bucket."""
    y = F.col(label)
    return (scored.filter(y.isin(0, 1)).withColumn("_s", score.cast("double"))
            .filter(F.col("_s").isNotNull() & ~F.isnan("_s"))
            .groupBy(*group, "_s")
            .agg(F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
            .withColumn("_b", _bucket(F.col("_s"))))


def _with_offsets(points: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add per-point prefix sums over the score order: ``_neg_below``
    (negatives scoring lower), ``_distinct_above`` (distinct scores higher),
    ``_rows_above`` (rows scoring higher) and the group totals ``_P``, ``_N``,
    ``_D`` (distinct scores)."""
    totals = points.groupBy(*group, "_b").agg(F.sum("_neg").alias("_bneg"), F.sum("_pos").alias("_bpos"),
                                             F.count(F.lit(1)).alias("_bd"),
                                             F.sum(F.col("_pos") + F.col("_neg")).alias("_bn"))
    wb = Window.partitionBy(*group).orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    after = wb.rowsBetween(1, Window.unboundedFollowing)
    whole = Window.partitionBy(*group)
    totals = totals.select(
        *group, "_b",
        F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_neg_before"),
        F.coalesce(F.sum("_bd").over(after), F.lit(0)).alias("_d_after"),
        F.coalesce(F.sum("_bn").over(after), F.lit(0)).alias("_n_after"),
        F.sum("_bpos").over(whole).alias("_P"),
        F.sum("_bneg").over(whole).alias("_N"),
        F.sum("_bd").over(whole).alias("_D"))
    wi = Window.partitionBy(*group, "_b").orderBy("_s")
    return (points.join(totals, on=[*group, "_b"])
            .withColumn("_neg_below", F.col("_neg_before")
                        + F.coalesce(F.sum("_neg").over(wi.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_distinct_above", F.col("_d_after")
                        + F.row_number().over(Window.partitionBy(*group, "_b").orderBy(F.col("_s").desc())) - 1)
            .withColumn("_rows_above", F.col("_n_after") + F.coalesce(F.sum(F.col("_pos") + F.col("_neg")).over(
                Window.partitionBy(*group, "_b").orderBy(F.col("_s").desc())
                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))


def _curve_totals(scored: DataFrame, group: Sequence[str], label: str, score: Column,
                  cells: dict[str, Column]) -> DataFrame:
    """ROC area and the number of rows of each of ``cells`` per group, from one scan.

    Rows are first counted per distinct score; only these counts are sorted.
    Ranges of scores, split evenly over the tasks, sum their ranked pairs on
    their own, and each range then adds the negatives of the ranges below it."""
    y, s = F.col(label), score.cast("double")
    ranked = F.col("_s").isNotNull()
    points = (scored.withColumn("_s", F.when(~F.isnan(s), s)).groupBy(*group, "_s")
              .agg(F.count_if(ranked & (y == 1)).alias("_pos"), F.count_if(ranked & (y == 0)).alias("_neg"),
                   *[F.count_if(condition).alias(name) for name, condition in cells.items()])
              .repartitionByRange(*group, "_s").withColumn("_range", F.spark_partition_id()))
    counts = ["_pos", "_neg", *cells]

    def below(order: str, *keys: str) -> Column:
        lower = Window.partitionBy(*group, *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_neg").over(lower), F.lit(0))

    ranges = (points.withColumn("_pairs", F.col("_pos") * (below("_s", "_range") + F.col("_neg") * F.lit(0.5)))
              .groupBy(*group, "_range").agg(*[F.sum(c).alias(c) for c in ["_pairs", *counts]]))
    pairs = F.col("_pairs") + F.col("_pos") * below("_range")
    totals = ranges.withColumn("_pairs", pairs).groupBy(*group).agg(*[F.sum(c).alias(c) for c in ["_pairs", *counts]])
    area = F.try_divide("_pairs", F.col("_pos").cast("double") * F.col("_neg"))
    return totals.select(*group, area.alias("auc"), *cells)


def roc_auc(scored: DataFrame, group: Sequence[str] = ("model",), label: str = "label",
            score: Column | None = None) -> DataFrame:
    """Exact area under the ROC curve per group: the share of (positive,
    negative) pairs ranked correctly, ties counting one half.  Null when a
    group has no positive or no negative row."""
    return _curve_totals(scored, group, label, F.col("score") if score is None else score, {})


def _every_group(scored: DataFrame, group: Sequence[str], result: DataFrame) -> DataFrame:
    """One row per group of the input (one per model): groups without a
    usable row get a null area.  Both sides hold one row per group."""
    return scored.select(*group).distinct().join(result, on=list(group), how="left")


def roc_auc_binned(scored: DataFrame, group: Sequence[str] = ("model",), label: str = "label",
                   score: Column | None = None, bins: int = 1000) -> DataFrame:
    """ROC area from a curve of at most ``bins`` points.

    When a group has more than ``bins`` distinct scores, neighbouring distinct
    scores merge into groups of roughly equal row count: a score joins group
    floor(rows scoring higher / ceil(rows / bins)), so there are at most
    ``bins`` groups and a score is never split.  The area is the trapezoid
    area of the curve through the group ends.  With at most ``bins`` distinct
    scores every score is its own point and the result is exact."""
    score = F.col("score") if score is None else score
    pts = _with_offsets(_score_points(scored, group, label, score), group)
    rows_per_group = F.ceil((F.col("_P") + F.col("_N")) / F.lit(bins))
    group_of = F.when(F.col("_D") > bins, F.floor(F.col("_rows_above") / rows_per_group)) \
        .otherwise(F.col("_distinct_above"))
    chunks = (pts.withColumn("_k", group_of)
              .groupBy(*group, "_k")
              .agg(F.sum("_pos").alias("_kp"), F.sum("_neg").alias("_kn"),
                   F.first("_P").alias("_P"), F.first("_N").alias("_N")))
    # At most `bins` chunk rows per group reach this window.
    wk = Window.partitionBy(*group).orderBy("_k")
    run = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = (chunks.withColumn("_tp", F.sum("_kp").over(run)).withColumn("_fp", F.sum("_kn").over(run))
             .withColumn("_tp0", F.coalesce(F.lag("_tp").over(wk), F.lit(0)))
             .withColumn("_fp0", F.coalesce(F.lag("_fp").over(wk), F.lit(0))))
    area = (F.col("_fp") - F.col("_fp0")) * (F.col("_tp") + F.col("_tp0")) * F.lit(0.5)
    auc = (curve.groupBy(*group)
           .agg(F.sum(area).alias("_a"), F.first("_P").alias("_P"), F.first("_N").alias("_N"))
           .select(*group, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                  F.col("_a") / (F.col("_P").cast("double") * F.col("_N"))).alias("auc")))
    return _every_group(scored, group, auc)


def metrics_from_cells(cells: DataFrame) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 from tp, fp, tn, fn.

    For class c: w_c is its share of true labels, P_c its precision (0 when
    never predicted), R_c its recall, F_c their harmonic mean (0 when both are
    0).  Weighted recall always equals accuracy."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in CONFUSION_CELLS)
    n = tp + fp + tn + fn

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)

    def f(p, r):
        return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))

    w1, w0 = ratio(tp + fn, n), ratio(tn + fp, n)
    return cells.select(
        "*",
        F.when(n > 0, (tp + tn) / n).alias("accuracy"),
        F.when(n > 0, w0 * f(p0, r0) + w1 * f(p1, r1)).alias("f1"),
        F.when(n > 0, w0 * p0 + w1 * p1).alias("weightedPrecision"),
        F.when(n > 0, w0 * r0 + w1 * r1).alias("weightedRecall"))


REPORT_COLUMNS = ["auc", "accuracy", "f1", "weightedPrecision", "weightedRecall", "tp", "fp", "tn", "fn"]


def evaluation_report(scored: DataFrame, group: Sequence[str] = ("model",), label: str = "label",
                      prediction: str = "prediction", score: Column | None = None) -> DataFrame:
    """ROC area, accuracy, weighted precision, recall and F1, and the
    confusion cells per group, over rows whose label and prediction are 0 or 1."""
    rows = scored.filter(F.col(label).isin(0, 1) & F.col(prediction).isin(0, 1))
    score = F.col("score") if score is None else score
    totals = _curve_totals(rows, group, label, score, _cells(label, prediction))
    return metrics_from_cells(totals).select(*group, *REPORT_COLUMNS)
