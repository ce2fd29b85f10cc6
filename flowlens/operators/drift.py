"""How far each day's traffic lies from the data that a model has learned from.

For a category the distance is half the sum of the differences between the two shares of every
value, which is what the day has of some values beyond their share in the training data; for a number it is the largest difference between the two cumulative distributions.  Both lie
between 0 (equal) and 1 (nothing in common).

The largest difference of two step functions lies at a step of the day's own, or right before it.
So only cumulative counts at the values of the day are needed.  Values are counted
first, and the counts are summed up within ranges of values, each of which gets the total of the
ranges before it: no task sorts all values of a feature.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256


def _counted(rows: DataFrame, features: list[str], kind: str) -> DataFrame:
    """How often each value of each feature occurs on each ``day`` (null: in the training data)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in features]))
    return rows.select("day", pairs.alias("_p")).groupBy("day", "_p.feature", "_p.value").agg(F.count(F.lit(1)).alias("n"))


def category_drift(rows: DataFrame, features: list[str]) -> DataFrame:
    """(day, feature, live_rows, distance, unseen_share); null counts as a value."""
    counted = _counted(rows, features, "string")
    value, of_day = Window.partitionBy("feature", "value"), Window.partitionBy("feature", "day")
    # A value has one row for each day, so its window is small; so is that of a day, which has a row for each value.
    shares = (counted.withColumn("share", F.col("n") / F.sum("n").over(of_day))
              .withColumn("learned", F.max(F.when(F.col("day").isNull(), F.col("share"))).over(value))
              .where(F.col("day").isNotNull()))
    more = F.col("share") - F.coalesce("learned", F.lit(0.0))
    return shares.groupBy("day", "feature").agg(
        F.sum("n").alias("live_rows"), F.sum(F.greatest(more, F.lit(0.0))).alias("distance"),
        (F.coalesce(F.sum(F.when(F.col("learned").isNull(), F.col("n"))), F.lit(0)) / F.sum("n")).alias("unseen_share"))


def number_drift(rows: DataFrame, features: list[str], store: Callable[[DataFrame], DataFrame],
                 ranges: int = RANGES) -> DataFrame:
    """(day, feature, live_rows, distance, unseen_share); nulls are left out, and unseen_share is null."""
    counted = store(_counted(rows, features, "double").where(F.col("value").isNotNull()))
    edges = counted.groupBy("feature").agg(
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("edges"))
    placed = (counted.join(F.broadcast(edges), "feature")
              .withColumn("range", F.size(F.filter("edges", lambda edge: edge <= F.col("value")))).drop("edges"))

    # Totals of all earlier ranges, for the training data (day is null) and for each day.
    every_range = Window.partitionBy("feature", "day").orderBy("range")
    totals = placed.groupBy("feature", "day", "range").agg(F.sum("n").alias("held")).withColumns({
        "before": F.sum("held").over(every_range) - F.col("held"),
        "total": F.sum("held").over(Window.partitionBy("feature", "day"))})
    learned = totals.where("day is null").groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("range", F.col("before") + F.col("held")))).alias("upto"),
        F.max("total").alias("learned_total"))
    live = totals.where("day is not null").select("feature", "day", "range", "before", "total")

    here = Window.partitionBy("feature", "range").orderBy("value")
    of_day = Window.partitionBy("feature", "range", "day").orderBy("value")
    from_training = F.when(F.col("day").isNull(), F.col("n")).otherwise(0)
    steps = placed.withColumns({
        "learned_to": F.sum(from_training).over(here), "learned_at": F.sum(from_training).over(here.rangeBetween(0, 0)),
        "live_to": F.sum("n").over(of_day)}).where("day is not null")
    steps = steps.join(live, ["feature", "day", "range"]).join(F.broadcast(learned), "feature", "left")
    # What the training data hold in earlier ranges; they may have nothing in some.
    earlier = F.coalesce(F.array_max(F.transform(
        F.filter(F.map_entries("upto"), lambda e: e["key"] < F.col("range")), lambda e: e["value"])), F.lit(0))
    learned_to, live_to = earlier + F.col("learned_to"), F.col("before") + F.col("live_to")
    gap = lambda live_count, learned_count: F.abs(live_count / F.col("total") - learned_count / F.col("learned_total"))
    return steps.groupBy("day", "feature").agg(
        F.sum("n").alias("live_rows"),
        F.max(F.greatest(gap(live_to, learned_to), gap(live_to - F.col("n"), learned_to - F.col("learned_at")))).alias("distance"),
        F.lit(None).cast("double").alias("unseen_share"))


def feature_drift(live: DataFrame, training: DataFrame, categories: list[str], numbers: list[str],
                  store: Callable[[DataFrame], DataFrame], ranges: int = RANGES) -> DataFrame:
    """One row for each day and feature of ``live`` (which has a non-null ``day``), compared with all of ``training``.

    ``store`` writes a DataFrame to a table and returns it, so that what is read several times is
    computed once.  Without training data, distances are null for numbers and 1 for categories."""
    columns = [*categories, *numbers]
    rows = live.select("day", *columns).unionByName(training.select(F.lit(None).cast("date").alias("day"), *columns))
    return category_drift(rows, categories).unionByName(number_drift(rows, numbers, store, ranges))
