"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of the edges (a, b); a component is named by its smallest id.

    Every round hangs the larger neighbours of each point, and then its smaller
    ones, on the smallest.  Each step keeps the components and no point ever gathers its
    neighbours, so the number of edges does not grow; a few rounds leave one star for
    each component."""
    distinct = lambda df: df.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = written(distinct(edges), "components")
    before, after = None, digest(edges)
    while before != after:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = distinct(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(distinct(smaller.unionByName(least.withColumnRenamed("least", "b"))), "components")
        before, after = after, digest(edges)
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
