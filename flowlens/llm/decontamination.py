"""Find benchmark questions and answers that leaked into documents.

An item occurs where ``window`` consecutive words of it stand in a document
(items of fewer words: all of them).  Words are runs of ASCII letters and digits
and of any characters beyond ASCII, with A-Z in lower case.  All windows go into
one Aho-Corasick automaton, which reads every normalised text once; the matches
are mapped back to word numbers and to offsets in the original text.

The automaton is broadcast, so its size is checked: a benchmark of more than
``block_bytes`` of text is matched in several passes over the documents, with
the findings of the passes before kept in a written table, of which only the newest stays.

Null or wordless texts have no words and no findings.  Items without words match
nothing; items without an id count as hits but are not listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.shared import NewestTable, kept, table
from flowlens.llm.words import release_memory, split_words

WINDOW = 13
# An automaton takes about 1.2 KB for each byte of benchmark text: 13 windows cover it, at some 90 bytes a node.
BLOCK_BYTES = 200_000

FOUND = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
         "word_spans: array<struct<first: bigint, last: bigint>>, "
         "text_spans: array<struct<start: bigint, end: bigint>>>")

_BYTES = np.arange(256)
SEPARATORS = (_BYTES < 0x80) & ~np.isin(_BYTES, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
_NORMAL = bytes(0x20 if SEPARATORS[b] else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def normalise(text: str | None) -> tuple[str, int]:
    """The words of ``text`` with one space around each, and their number.

    Every UTF-8 byte is one character of the result, so that matches can be
    placed by byte."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1"), len(words)


def windows(text: str | None, size: int) -> set[tuple[str, int]]:
    """Each normalised window of an item, with its number of words."""
    words = normalise(text)[0].split(" ")[1:-1]
    words = [w for w in words if w]
    return {(f" {' '.join(part)} ", len(part))
            for i in range(max(1, len(words) - size + 1)) if (part := words[i:i + size])}


def build_automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """Automaton over the windows of ``(item id, text)`` pairs; each window knows its items."""
    owners: dict[tuple[str, int], set] = {}
    for item, text in items:
        for part in windows(text, window):
            owners.setdefault(part, set()).add(item)
    automaton = ahocorasick.Automaton()
    for (part, n), ids in owners.items():
        automaton.add_word(part, (n, tuple(ids)))
    if owners:
        automaton.make_automaton()
    return automaton


def find_windows(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, merged runs of hit words (first, last) and the items found."""
    normal, n_words = normalise(text)
    found = list(automaton.iter(normal)) if len(automaton) and n_words else []
    if not found:
        return n_words, [], set()
    spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 0x20)
    last = np.searchsorted(spaces, [end for end, _ in found]) - 1
    runs = merge_runs([(int(w) - n + 1, int(w)) for w, (_, (n, _)) in zip(last, found)])
    return n_words, runs, {item for _, (_, ids) in found for item in ids if item is not None}


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (first, last) runs joined into one each."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(set(runs)):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def text_spans(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    """Character offsets of word runs in the original text."""
    if not runs:
        return []
    words = split_words(pa.array([text]), SEPARATORS)
    data = words.data.tobytes()
    spans, at, chars = [], 0, 0
    for first, last in runs:
        start, end = int(words.start[first]), int(words.end[last])
        begin = chars + len(data[at:start].decode("utf-8", "replace"))
        chars = begin + len(data[start:end].decode("utf-8", "replace"))
        at = end
        spans.append({"start": begin, "end": chars})
    return spans


def _scanner(spark: SparkSession, items: list[tuple[str | None, str | None]], window: int):
    shared, key = spark.sparkContext.broadcast(items), uuid.uuid4().hex

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = kept("benchmark", key, lambda: build_automaton(shared.value, window))
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                          ("word_spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                          ("text_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        for texts, earlier in batches:
            rows = []
            for text, before in zip(texts, earlier):
                text = text.as_py()
                n_words, runs, ids = find_windows(automaton, text)
                if before.is_valid:
                    past = before.as_py()
                    runs = merge_runs(runs + [(s["first"], s["last"]) for s in past["word_spans"]])
                    ids |= set(past["items"])
                rows.append({"n_words": n_words, "n_hit": sum(b - a + 1 for a, b in runs), "items": sorted(ids),
                             "word_spans": [{"first": a, "last": b} for a, b in runs],
                             "text_spans": text_spans(text, runs)})
            yield pa.array(rows, kind)
            del rows
            release_memory()

    return scan


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", column: str = "found",
                        window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``column``: words, hit words, item ids and the hit spans.

    ``benchmark`` has ``item_id`` and ``text``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    docs = docs.withColumn(column, F.lit(None).cast(FOUND))
    passes = NewestTable("benchmark-findings")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        scan = _scanner(docs.sparkSession, [tuple(r) for r in rows], window)
        docs = docs.withColumn(column, scan(F.col(text), F.col(column)))
        if block < blocks - 1:
            docs = passes.written(docs)
    return docs


def is_contaminated(found: str = "found", share: int = 20):
    """At least one word in ``share`` is hit."""
    hit = F.col(f"{found}.n_hit")
    return (hit > 0) & (share * hit >= F.col(f"{found}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    column = "_benchmark_" + uuid.uuid4().hex[:8]
    return find_benchmark_text(docs, benchmark, column=column).where(~is_contaminated(column)).drop(column)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it is benchmark text, from which items, and the verdict."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), F.col("found.text_spans").alias("spans"))
