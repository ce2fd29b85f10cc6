"""Rank documents for short query texts by the words they share, in whole numbers.

Terms are runs of ASCII letters and digits and of any characters beyond ASCII, with A-Z in
lower case.  With N documents that have terms, L terms in all of them, n terms in the document,
df documents holding the term and tf of its occurrences in the document (``//`` rounds down):

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = 10**9 * tf // (1000 * tf + 8 * (10 + 90 * n * N // L))

A document's score is the sum of weight * impact over the item's distinct terms.

The terms belong to owners: rare terms to the first, the most common to the last.  Bundles
of items pass from owner to owner.  A bundle holds, for one block of documents, the scores so far
of the documents found, item by item; each owner adds what its own terms contribute.
Before a bundle goes on, documents leave it that cannot reach the best ones of their block any more,
even with everything that later owners could add.  That keeps bundles small and loses no result.

Items go through in groups of bounded size, each with one pass over the documents.  Rows
that share an item id are one item.  Every row of documents is a document; rows without a
document id or item id take no part, null and wordless texts match nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.shared import table, written
from flowlens.llm.words import byte_strings, slices, split_words

BEST = 10
OWNERS = (0.01, 0.1, 1.0)        # each owner has the terms that up to this share of the documents hold
BLOCK = 4096                     # documents
ITEM_CHARACTERS = 8 << 20        # of items that are searched for at once

_BYTES = np.arange(256)
SEPARATORS = (_BYTES < 0x80) & ~np.isin(_BYTES, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTED = "block long, docs array<long>, sizes array<long>, terms array<int>, at array<int>, counts array<int>"
POSTINGS = "block long, owner int, terms array<int>, at array<int>, impacts array<int>"
BUNDLES = "block long, docs array<long>, items array<int>, at array<int>, scores array<long>"


def distinct_terms(text: Column) -> Column:
    """The different terms of a text, in any order; none for null."""
    return F.coalesce(F.array_distinct(F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(TERM), 0)),
                      F.array().cast("array<string>"))


@dataclass
class Items:
    """Items of one group: ``terms[first[i]:first[i + 1]]`` are the numbers of item ``i``'s terms."""

    ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        lists = rows["terms"].combine_chunks()
        coded = lists.flatten().cast(pa.large_binary()).dictionary_encode()
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        return cls(rows["item_id"].combine_chunks(), coded.dictionary, coded.indices.to_numpy(),
                   np.append(0, np.cumsum(sizes)).astype(np.int64))


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One row with all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _batch(schema: dict[str, pa.DataType], **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [_lists(columns[name], kind) if isinstance(columns[name], np.ndarray) else pa.array([columns[name]], kind)
         for name, kind in schema.items()], list(schema))


_LONG, _INT = pa.int64(), pa.int32()


def _count_terms(items: Broadcast, block: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of documents with the counts of the items' terms, ordered by term."""
        vocabulary = items.value.vocabulary
        # Task numbers keep the blocks of different tasks apart.
        number, held, rows = TaskContext.get().partitionId() << 32, [], 0

        def packed() -> pa.RecordBatch:
            docs, sizes, text, terms, counts = map(np.concatenate, zip(*held))
            order = np.lexsort([text, terms])
            return _batch({"block": _LONG, "docs": _LONG, "sizes": _LONG, "terms": _INT, "at": _INT, "counts": _INT},
                          block=number, docs=docs, sizes=sizes, terms=terms[order], at=text[order], counts=counts[order])

        for whole in slices(batches, "text"):
            for start in range(0, len(whole), block):
                batch = whole.slice(start, block)
                if rows + len(batch) > block:
                    yield packed()
                    number, held, rows = number + 1, [], 0
                words = split_words(batch.column("text"), SEPARATORS, lower=True)
                coded = byte_strings(words.data, words.start, words.end).dictionary_encode()
                known = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy()
                terms = known[coded.indices.to_numpy()].astype(np.int64)
                pairs, counts = np.unique((words.text_of * len(vocabulary) + terms)[terms >= 0], return_counts=True)
                held.append((batch.column("doc_id").to_numpy(), np.diff(words.first),
                             pairs // max(1, len(vocabulary)) + rows, pairs % max(1, len(vocabulary)), counts))
                rows += len(batch)
        if held:
            yield packed()

    return count


def _weigh(owner_of: Broadcast, documents: int, length: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The impact of every term on every document of a block, apart for each owner."""
        for batch in batches:
            for row in range(len(batch)):
                column = lambda name: batch.column(name)[row].values.to_numpy().astype(np.int64)
                terms, at, counts = column("terms"), column("at"), column("counts")
                size = 10 + 90 * column("sizes") * documents // length
                impacts = 10**9 * counts // (1000 * counts + 8 * size[at])
                owners = owner_of.value[terms]
                for owner in range(len(OWNERS)):
                    own = owners == owner
                    yield _batch({"block": _LONG, "owner": _INT, "terms": _INT, "at": _INT, "impacts": _INT},
                                 block=batch.column("block")[row].as_py(), owner=owner, terms=terms[own], at=at[own],
                                 impacts=impacts[own])

    return weigh


def _add_owner(items: Broadcast, weights: Broadcast, owner_of: Broadcast, owner: int, best: int):
    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        """The bundle of one block after this owner has added its terms."""
        values = lambda rows, name: rows[name].combine_chunks().flatten().to_numpy()
        docs, held = values(bundles, "docs"), values(bundles, "items")
        held_at, held_scores = values(bundles, "at"), values(bundles, "scores")
        terms, at, impacts = (values(postings, name) for name in ("terms", "at", "impacts"))
        of_item, first, weight = items.value.terms, items.value.first, weights.value
        owners = owner_of.value[of_item]
        begin, end = (np.searchsorted(terms, of_item, side) for side in ("left", "right"))
        # An impact is below a million, which bounds what later owners can add.
        later = np.append(0, np.cumsum(np.where(owners > owner, weight[of_item] * 10**6, 0)))
        later = later[first[1:]] - later[first[:-1]]
        bundle = np.searchsorted(held, np.arange(len(first)))
        here = np.flatnonzero((owners == owner) & (end > begin))
        mine = np.searchsorted(here, first)
        found = []
        for item in np.flatnonzero((np.diff(bundle) > 0) | (np.diff(mine) > 0)):
            scores = np.zeros(len(docs), np.int64)
            old = slice(bundle[item], bundle[item + 1])
            scores[held_at[old]] = held_scores[old]
            for place in here[mine[item]:mine[item + 1]]:
                own = slice(begin[place], end[place])
                scores[at[own]] += weight[of_item[place]] * impacts[own].astype(np.int64)
            left = np.flatnonzero(scores)
            if len(left) > best:
                enough = np.partition(scores[left], -best)[-best]
                left = left[scores[left] + later[item] >= enough]
            if owner == len(OWNERS) - 1:
                left = left[np.lexsort([docs[left], -scores[left]])[:best]]
            found.append((np.full(len(left), item), left, scores[left]))
        held, held_at, held_scores = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.Table.from_batches([_batch(
            {"block": _LONG, "docs": _LONG, "items": _INT, "at": _INT, "scores": _LONG},
            block=bundles["block"][0].as_py(), docs=docs, items=held, at=held_at, scores=held_scores)])

    return add


def _search_group(docs: DataFrame, rows: pa.Table, best: int, block: int) -> DataFrame | None:
    """The ``best`` documents of every block for each of the items; none without documents that have terms."""
    share = docs.sparkSession.sparkContext.broadcast
    items = share(Items.of(rows))
    counted = written(docs.select("doc_id", "text").mapInArrow(_count_terms(items, block), COUNTED), "counted-terms")
    total = counted.select(F.explode("sizes").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not total[0]:
        return None
    held_by = np.zeros(len(items.value.vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held_by[row["term"]] = row["count"]
    weights = share(np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in held_by.tolist()],
                             np.int64))
    owner_of = share(np.searchsorted(np.array(OWNERS) * total[0], held_by).clip(0, len(OWNERS) - 1))
    postings = written(counted.mapInArrow(_weigh(owner_of, *total), POSTINGS), "postings")
    empty = [F.array().cast(kind).alias(name) for name, kind in
             (("items", "array<int>"), ("at", "array<int>"), ("scores", "array<long>"))]
    bundles = counted.select("block", "docs", *empty)
    for owner in range(len(OWNERS)):
        own = postings.where(F.col("owner") == owner).drop("owner")
        bundles = bundles.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(
            _add_owner(items, weights, owner_of, owner, best), BUNDLES)
    names = docs.sparkSession.createDataFrame(pa.table({"item": pa.array(range(len(rows)), _INT), "item_id": rows["item_id"]}))
    found = bundles.select("docs", F.explode(F.arrays_zip("items", "at", "scores")).alias("row"))
    return (found.select(F.col("row.items").alias("item"), F.get("docs", F.col("row.at")).alias("doc_id"),
                         F.col("row.scores").alias("score"))
            .join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block: int = BLOCK,
                     item_characters: int = ITEM_CHARACTERS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents with a score above 0 for every item.

    ``docs`` has (doc_id long, text), ``items`` (item_id, text).  Equal scores go by document id."""
    docs = docs.where(F.col("doc_id").isNotNull())
    terms = items.where(F.col("item_id").isNotNull()).select("item_id", distinct_terms(F.col("text")).alias("terms"))
    terms = terms.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    size = terms.agg(F.sum(F.length(F.array_join("terms", " ")))).first()[0] or 0
    groups = size // item_characters + 1
    found = [_search_group(docs, rows, best, block) for group in range(groups)
             if len(rows := terms.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow())]
    found = [part for part in found if part is not None]
    if not found:
        item_id = items.schema["item_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"item_id {item_id}, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
