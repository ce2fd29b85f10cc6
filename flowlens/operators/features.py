"""Feature preparation: reproducible split, category indices, scaling.

The fitted preprocessing is an MLlib ``PipelineModel`` (one multi-column
``StringIndexer``, a ``VectorAssembler`` and a ``StandardScaler``), so batch
jobs and streaming queries apply exactly the same transformation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schemas import CATEGORICAL, NUMERIC, VECTOR_ORDER

TRAIN, HOLDOUT = "train", "holdout"


def split_bucket(key: Column, seed: int = 42) -> Column:
    """A number in [0, 100) from the MD5 of '<seed>:<key>' (first eight hex digits)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def assign_split(df: DataFrame, key: str = "line_id", seed: int = 42, train_share: int = 80) -> DataFrame:
    """Add ``split`` (train or holdout).  It depends only on the key and the
    seed, never on partitioning or row order."""
    return df.withColumn("split", F.when(split_bucket(F.col(key), seed) < train_share, F.lit(TRAIN))
                         .otherwise(F.lit(HOLDOUT)))


def complete_rows(df: DataFrame, numeric: list[str] = NUMERIC) -> DataFrame:
    """Rows whose numeric features are all present and not NaN."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.filter(cond)


def category_index_table(train: DataFrame, features: list[str] = CATEGORICAL) -> DataFrame:
    """Index of each category value: most frequent first, ties by value.

    One row per (feature, value) with the index (double) and the count.  The
    ranking window holds one feature's distinct values, never the rows."""
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features
    ])).alias("_e")).select("_e.*").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select("feature", "value", (F.row_number().over(w) - 1).cast("double").alias("index"), "count")


def scaler_statistics(indexed_train: DataFrame) -> DataFrame:
    """Sample standard deviation of each vector position over the training rows.

    Input: training rows carrying the index columns.  One aggregate pass."""
    stats = indexed_train.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in VECTOR_ORDER])
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                               F.coalesce(F.col(c), F.lit(0.0)).alias("std"))
                      for i, c in enumerate(VECTOR_ORDER)])
    return stats.select(F.explode(pairs).alias("_p")).select("_p.*")
