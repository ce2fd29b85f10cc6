"""Nearest vectors by inner product, over lists of near vectors scanned a few dimensions at a time.

Vectors are parted into bands of similar length, so that one very long vector changes nothing for the
others.  Within a band every vector is scaled to the length of the longest and gets one more coordinate
that makes all lengths equal; the largest inner product is then the smallest distance.
Centres fitted on a bounded sample cut a band into lists, and a query is compared with the lists of
every band whose centres are nearest.  The sample also tells how many lists that takes for
the wanted share of neighbours.  A query that finds too few vectors there is compared with all lists.

Inside a list the vectors are turned by a random rotation, which spreads every
difference evenly over the columns.  Columns are added up block by block.  After each
block a test on the distance so far drops the candidates that are too far away to
reach the best ones found yet, so most are given up after a fraction of the columns.
What is left is ranked by the exact product of the original vectors in double precision.

Large lists, and lists that many queries ask for, are split over several tasks.
Vectors that are null or zero, hold null or non-finite numbers, or have another length
than most, take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.shared import table, written

NEAREST = 20
SAMPLE = 20_000          # vectors that the centres are fitted on
LIST_SIZE = 200          # sample vectors for each centre
TARGET = 0.985           # share of true neighbours wanted in the searched lists
COLUMNS = 16             # columns added up between two tests
SLACK = 2.1              # standard errors that a candidate may lie beyond the best before it is dropped
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000   # most that meet in one task


@dataclass
class Index:
    """The lists of one band."""

    centres: np.ndarray
    rotation: np.ndarray
    length: float            # of the longest vector
    searched: int            # lists for each query
    first: int = 0           # the number of its first list among those of all bands

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors in units of the longest, with the coordinate that makes their length 1."""
        scaled = vectors.astype(np.float64) / self.length
        rest = np.maximum(1 - (scaled ** 2).sum(1), 0)
        return np.column_stack([scaled, np.sqrt(rest)]).astype(np.float32)

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        """Queries scaled to length 1; their added coordinate is 0."""
        size = np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
        return np.column_stack([queries / size, np.zeros(len(queries))]).astype(np.float32)


def nearest_centres(points: np.ndarray, centres: np.ndarray, number: int = 1) -> np.ndarray:
    """The ``number`` nearest centres of each point, nearest first."""
    distance = (centres ** 2).sum(1) - 2 * points @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :number]


def fit(sample: np.ndarray, length: float, total: int = 0, target: float = TARGET, nearest: int = NEAREST,
        seed: int = 3) -> Index:
    """Centres by k-means on ``sample``, and the number of lists to search.

    There is one centre for ``LIST_SIZE`` vectors of the sample, and more if the ``total``
    number of vectors would make lists too large, but at least ten vectors for each."""
    rng = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.float32)
    index = Index(np.zeros((1, size), np.float32), rotation, length, 1)
    points = index.lift(sample)
    if len(points) < LIST_SIZE:
        return index
    number = max(len(points) // LIST_SIZE, min(len(points) // 10, total // BLOCK_VECTORS))
    centres = points[rng.choice(len(points), number, replace=False)]
    for _ in range(10):
        near = nearest_centres(points, centres)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    asked = rng.choice(len(points), min(300, len(points)), replace=False)
    queries = index.lift_queries(sample[asked])
    products = queries @ points.T
    products[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-products, axis=1)[:, :min(nearest, len(points) - 1)]
    near = nearest_centres(points, centres)[:, 0]
    ranks = np.argsort(nearest_centres(queries, centres, len(centres)), axis=1)
    needed = np.sort(np.take_along_axis(ranks, near[true], 1).ravel())
    searched = int(needed[int(target * (len(needed) - 1))]) + 1 if len(needed) else 1
    return Index(centres.astype(np.float32), rotation, length, searched)


def scan(columns: np.ndarray, query: np.ndarray, nearest: int) -> np.ndarray:
    """Candidates that may be among the ``nearest``; ``columns`` holds rotated vectors, one row per dimension."""
    size, total = columns.shape
    # Distances to the first vectors, in full, tell what a candidate has to reach.
    head = min(total, 4 * nearest)
    known = ((columns[:, :head] - query[:, None]) ** 2).sum(0)
    if head == total:
        return np.arange(total)
    best = np.argpartition(known, nearest - 1)[:nearest]
    limit = known[best].max()
    left, distance = np.arange(total), np.zeros(total, np.float32)
    for at in range(0, size, COLUMNS):
        block = columns[at:at + COLUMNS] if len(left) == total else columns[at:at + COLUMNS, left]
        distance += ((block - query[at:at + COLUMNS, None]) ** 2).sum(0)
        done = min(size, at + COLUMNS)
        slack = 1 + SLACK / np.sqrt(done) if done < size else 1 + 1e-4  # the last only allows for rounding
        keep = distance * (size / done) <= limit * slack ** 2 + 1e-6
        left, distance = left[keep], distance[keep]
    if len(left) > nearest:
        limit = np.partition(distance, nearest - 1)[nearest - 1]
        left = left[distance <= limit * (1 + 1e-4) + 1e-6]
    return left if len(left) >= nearest else np.union1d(left, best)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(index, nearest: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """Best vectors of one block for each of its queries."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(vectors):
            own, stored = _matrix(queries["vector"]), _matrix(vectors["vector"])
            ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            of_list = vectors["list"][0].as_py()
            fitted = max((i for i in index.value.values() if i.first <= of_list), key=lambda i: i.first)
            columns = np.ascontiguousarray((fitted.lift(stored) @ fitted.rotation).T)
            for query, turned, asker in zip(own, fitted.lift_queries(own) @ fitted.rotation, asked):
                near = scan(columns, turned, nearest + 1)  # one more: the query itself may be among them
                near = near[ids[near] != asker]
                score = (stored[near].astype(np.float64) * query.astype(np.float64)).sum(1)
                best = np.lexsort([ids[near], -score])[:nearest]
                found.append((np.full(len(best), asker), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def is_usable(vector: Column) -> Column:
    """No null or non-finite number, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _assign(index):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The list of every stored vector."""
        for batch in batches:
            if len(batch):
                vectors, bands = _matrix(batch.column("vector")), batch.column("band").to_numpy()
                lists = np.zeros(len(batch), np.int32)
                for band in np.unique(bands):
                    own, fitted = bands == band, index.value[int(band)]
                    lists[own] = fitted.first + nearest_centres(fitted.lift(vectors[own]), fitted.centres)[:, 0]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(lists)],
                                                 ["vec_id", "vector", "list"])

    return assign


def _ask(index, everywhere: bool):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists of all bands that each query has to search."""
        for batch in batches:
            if len(batch):
                queries = _matrix(batch.column("vector"))
                lists = np.hstack([fitted.first + nearest_centres(
                    fitted.lift_queries(queries), fitted.centres, len(fitted.centres) if everywhere else fitted.searched)
                    for fitted in index.value.values()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(lists.tolist(), pa.list_(pa.int32()))],
                    ["vec_id", "vector", "lists"])

    return ask


def _neighbours(stored: DataFrame, asked: DataFrame, index, nearest: int, everywhere: bool) -> DataFrame:
    """(query_id, best): the best vectors of the lists that each query has to search."""
    asked = written(asked.mapInArrow(_ask(index, everywhere), "vec_id long, vector array<float>, lists array<int>")
                    .withColumn("list", F.explode("lists")).drop("lists"), "vector-queries")
    # A list is cut into blocks of vectors and of queries, each pair of which meets in one task.
    count = lambda df, most, name: df.groupBy("list").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    blocks = count(stored, BLOCK_VECTORS, "stored_blocks").join(count(asked, BLOCK_QUERIES, "asked_blocks"), "list")
    block = lambda name: F.pmod(F.hash("vec_id"), F.col(name)).alias(name[:-1])
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1)).alias(name[:-1])
    cells = ["list", "stored_block", "asked_block"]
    left = asked.join(blocks, "list").select("vec_id", "vector", "list", block("asked_blocks"), every("stored_blocks"))
    right = stored.join(blocks, "list").select("vec_id", "vector", "list", block("stored_blocks"), every("asked_blocks"))
    found = left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInArrow(
        _search(index, nearest), "query_id long, vec_id long, score double")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("score"), "vec_id"))), 1, nearest)
    return found.groupBy("query_id").agg(best.alias("best"))


def nearest_neighbours(vectors: DataFrame, queries: Column, nearest: int = NEAREST, sample: int = SAMPLE,
                       target: float = TARGET) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of (vec_id, vector) where ``queries`` holds."""
    spark = vectors.sparkSession
    vectors = vectors.where(F.col("vec_id").isNotNull() & is_usable(F.col("vector"))).select("vec_id", "vector")
    # Lengths within a band differ by a factor of two at most.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    vectors = vectors.withColumn("length", length).withColumn("band", F.floor(F.log2("length")).cast("int"))
    sizes = vectors.groupBy(F.size("vector").alias("size"), "band").agg(F.count("*").alias("n"), F.max("length").alias("length"))
    bands = sizes.collect()
    if not bands:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = {size: sum(b.n for b in bands if b["size"] == size) for size in {b["size"] for b in bands}}
    common = min(total, key=lambda size: (-total[size], size))
    vectors = vectors.where(F.size("vector") == common).drop("length")
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30) < sample / total[common]
    rows = vectors.where(share).limit(2 * sample).toArrow() if total[common] > sample else vectors.toArrow()
    rows = rows.sort_by("vec_id")
    index, lists = {}, 0
    for band in sorted((b for b in bands if b["size"] == common), key=lambda b: b.band):
        own = _matrix(rows.filter(pc.field("band") == band.band)["vector"]).reshape(-1, common)
        index[band.band] = fit(own, band.length, band.n, target, nearest)
        index[band.band].first, lists = lists, lists + len(index[band.band].centres)
    index = spark.sparkContext.broadcast(index)

    stored = written(vectors.mapInArrow(_assign(index), "vec_id long, vector array<float>, list int"), "vector-lists")
    asked = vectors.where(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found = written(_neighbours(stored, asked, index, nearest, False), "neighbours")
    # Queries whose lists held too few vectors search all of them.
    full = found.where(F.size("best") >= min(nearest, total[common] - 1)).select(F.col("query_id").alias("vec_id"))
    short = asked.join(full, "vec_id", "left_anti")
    if not short.isEmpty():
        found = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(
            _neighbours(stored, short, index, nearest, True))
    return (found.select("query_id", F.posexplode("best").alias("rank", "row"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "row.vec_id", (-F.col("row.score")).alias("score")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
