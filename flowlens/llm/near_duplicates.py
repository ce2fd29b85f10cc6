"""Group documents whose word sequences are nearly the same.

Two texts are linked when the sets of their runs of five words have a Jaccard
similarity of 0.8 or more.  Equal texts are one class from the start, so that copies
cost nothing more.

Candidates come from a forest of MinHash tries.  A trie sorts the texts by a label of
``DEPTH`` minimum hashes.  Texts match in it when their labels share a prefix; the
prefix is shortened from the whole label until the chance that two texts at the
threshold match in some trie reaches the wanted recall.  Matching texts are joined to
their trie node's first text, and the connected groups are compared exactly: every pair
of a group, not only those that matched.  Large groups are cut into blocks, and
each pair of blocks is one unit of work, counted by matrix products.  So links are
counted without ever being listed.

Words are runs of anything but ASCII white space.  A text of fewer than five words is
one run; texts without words link to nothing.  Texts are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.graphs import connected_components
from flowlens.llm.shared import range_bits, table, written
from flowlens.llm.words import mix, run_hashes, slices, split_words, word_hashes

RUN = 5
SIMILARITY = 0.8
TRIES, DEPTH = 32, 8
RECALL = 0.9999
BLOCK = 1000         # texts of a large group on each side of one comparison
TEXT_AT_ONCE = 2 << 20
COLUMNS = 4096       # word runs compared at once

_SEEDS = mix(np.arange(1, TRIES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def prefix_length(similarity: float, recall: float, tries: int = TRIES, depth: int = DEPTH) -> int:
    """The longest prefix at which texts of this similarity match in some trie with the wanted chance."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** tries < recall:
        depth -= 1
    return depth


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of consecutive texts, and the first run of every text."""
    words = split_words(texts)
    hashes, number = word_hashes(words), np.diff(words.first)
    runs = np.maximum(number - RUN + 1, np.minimum(number, 1))
    first = np.append(0, np.cumsum(runs))
    found = np.zeros(first[-1], np.uint64)
    long = number >= RUN
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    is_long = np.repeat(long, runs)
    found[is_long] = run_hashes(hashes, RUN)[at[is_long]]
    for i in np.flatnonzero(~long & (number > 0)):
        found[first[i]] = run_hashes(hashes[words.first[i]:words.first[i + 1]], int(number[i]))[0]
    return found, first


def _label(prefix: int):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One hash for every trie: the trie and the prefix of the text's label in it."""
        for batch in slices(batches, "text", TEXT_AT_ONCE):
            runs, first = word_runs(batch.column("text"))
            has = np.diff(first) > 0
            batch, start = batch.filter(pa.array(has)), first[:-1][has]
            if not len(batch):
                continue
            runs = (runs >> np.uint64(32)).astype(np.uint32)
            labels = np.empty((len(batch), TRIES), np.uint64)
            for trie in range(TRIES):
                value = np.full(len(batch), trie, np.uint64)
                for seed in _SEEDS[trie * DEPTH:trie * DEPTH + prefix]:
                    value = mix(value + np.minimum.reduceat(runs * seed, start))
                labels[:, trie] = value
            labels = pa.ListArray.from_arrays(np.arange(0, labels.size + 1, TRIES, dtype=np.int32),
                                              pa.array(labels.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), labels], ["id", "labels"])

    return label


def _incidence(columns: np.ndarray, text: np.ndarray, texts: int, width: int) -> np.ndarray:
    matrix = np.zeros((texts, width), np.float32)
    matrix[text, columns] = 1
    return matrix


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of the pairs of distinct sorted sets whose Jaccard similarity is at least ``similarity``."""
    n, size = len(sets), np.array([len(s) for s in sets])
    text = np.repeat(np.arange(n), size)
    runs = np.concatenate(sets)
    order = np.argsort(runs, kind="stable")
    runs, text = runs[order], text[order]
    column = np.cumsum(np.concatenate([[False], runs[1:] != runs[:-1]]))
    shared = np.bincount(column)[column] > 1
    column, text = column[shared], text[shared]
    common = np.zeros((n, n), np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[False], column[1:] != column[:-1]]))
        for at in range(0, int(column[-1]) + 1, COLUMNS):
            a, b = np.searchsorted(column, [at, at + COLUMNS])
            part = _incidence(column[a:b] - at, text[a:b], n, min(COLUMNS, int(column[-1]) + 1 - at))
            common += part @ part.T
    either = size[:, None] + size[None, :] - common
    found = common >= similarity * either - 1e-6
    np.fill_diagonal(found, False)
    return found


def _groups_of(found: np.ndarray) -> np.ndarray:
    """The smallest point that each point is connected with."""
    group = np.arange(len(found))
    while True:
        new = np.minimum(group, np.where(found, group, len(group)).min(1))
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _compare(similarity: float):
    def compare(rows: pa.Table) -> pa.Table:
        """Links of every text within its unit, and the first text it is connected with."""
        rows = rows.sort_by([("unit", "ascending"), ("id", "ascending")])
        unit, ids, side = (rows[c].to_numpy() for c in ("unit", "id", "side"))
        new = np.ones(len(rows), bool)
        new[1:] = (unit[1:] != unit[:-1]) | (ids[1:] != ids[:-1])  # equal rows of the input
        rows, unit, ids, side = rows.filter(pa.array(new)), unit[new], ids[new], side[new]
        first = np.append(np.flatnonzero(np.diff(unit, prepend=unit[0] - 1)), len(unit))
        out = []
        for a, b in zip(first, first[1:]):
            sets = []
            for batch in slices(iter(rows.select(["text"]).slice(a, b - a).combine_chunks().to_batches()), "text"):
                runs, start = word_runs(batch.column("text"))
                sets += [np.unique(runs[i:j]) for i, j in zip(start, start[1:])]
            found = linked(sets, similarity)
            if side[a:b].any():  # two blocks: pairs within one are counted elsewhere
                found &= side[a:b, None] != side[None, a:b]
            out.append((ids[a:b], found.sum(1), ids[a:b][_groups_of(found)]))
        return pa.table(dict(zip(("id", "links", "joined"), map(np.concatenate, zip(*out)))))

    return compare


def _candidate_groups(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(id, component) of texts that match others in the forest."""
    labels = texts.mapInArrow(_label(prefix_length(similarity, recall)), "id long, labels array<long>")
    entries = written(labels.select("id", F.explode("labels").alias("label")), "trie-entries")
    nodes = entries.groupBy("label").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    edges = entries.join(nodes, "label").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_components(edges)


def _comparisons(groups: DataFrame) -> DataFrame:
    """(id, unit, side): which texts are compared together."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.select("id", "component", "block", other)
    pair = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    return rows.select("id", pair.alias("unit"), (F.col("block") > F.col("other")).cast("int").alias("side"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """``docs`` with class_id, the smallest key in the document's group; n_links, the number of
    other texts linked with its own; and is_first, whether it is the one to keep."""
    spark = docs.sparkSession
    docs = docs.drop("class_id", "n_links", "is_first").withColumn("_text_id", F.xxhash64(text))
    has_words = F.col(text).rlike(r"[^\x20\x09-\x0D]")
    texts = docs.where(has_words).select(F.col("_text_id").alias("id"), F.col(text).alias("text"))
    groups = written(_candidate_groups(texts, similarity, recall), "candidate-groups")
    # One document stands for each text, so that copies are not compared again.
    first = docs.where(has_words).groupBy(F.col("_text_id").alias("id")).agg(F.min(key).alias("key"))
    chosen = _comparisons(groups).join(first, "id")
    bodies = docs.where(has_words).select(F.col("_text_id").alias("id"), F.col(key).alias("key"), F.col(text).alias("text"))
    # Rows without a key are not told apart by it, so one of each text is taken before the join.
    unnamed = bodies.where("key is null").groupBy("id").agg(F.first("key").alias("key"), F.first("text").alias("text"))
    bodies = bodies.where("key is not null").unionByName(unnamed).withColumnsRenamed({"id": "body_id", "key": "body_key"})
    same = (F.col("id") == F.col("body_id")) & F.col("key").eqNullSafe(F.col("body_key"))
    units = (chosen.join(bodies, same).select("id", "unit", "side", "text")
             .withColumn("part", F.pmod(F.xxhash64("unit"), F.lit(4 << range_bits(spark)))))
    compared = written(units.groupBy("part").applyInArrow(_compare(similarity), "id long, links long, joined long"),
                       "text-links")
    links = compared.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    grouped = (first.join(components, "id", "left").join(links, "id", "left")
               .select("id", "key", F.coalesce("component", "id").alias("component"), "n_links"))
    chosen = F.min(F.struct(F.col("key").isNull(), "key", "id"))  # a missing key comes last
    names = grouped.groupBy("component").agg(chosen.alias("kept"))
    classes = grouped.join(names, "component").select(
        F.col("id").alias("_text_id"), F.col("kept.key").alias("class_id"), "n_links",
        (F.col("kept.id") == F.col("id")).alias("is_first"))
    own = F.col(key).eqNullSafe(F.col("class_id"))
    return (docs.join(classes, "_text_id", "left").drop("_text_id")
            .withColumns({"class_id": F.when(F.col("is_first").isNull(), F.col(key)).otherwise(F.col("class_id")),
                          "n_links": F.coalesce("n_links", F.lit(0)),
                          "is_first": F.col("is_first").isNull() | (F.col("is_first") & own)}))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """One document of every group, the one with the smallest key; texts without words stay."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    found = near_duplicates(docs.select(F.struct(*columns).alias("row"), F.col(key).alias("key"),
                                        F.col(text).alias("text")), "key", "text", similarity).where("is_first")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # Rows may be repeated with their key.
    one = found.where(has_words).groupBy("class_id", F.xxhash64("text")).agg(F.first("row").alias("row"))
    return one.select("row.*").unionByName(found.where(~has_words).select("row.*"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its near-duplicate class and the number of other texts that its text is linked with."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "class_id", "n_links")
