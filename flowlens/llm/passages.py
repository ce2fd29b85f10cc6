"""Remove passages that stand earlier in the corpus, word for word.

A window is ``WINDOW`` consecutive words of one document.  A word goes if any window
over it also starts earlier: in a document with a smaller id, or further up in the
same one.  So the first copy of a passage stays and every later one goes.

Comparing every document with every other would take time that grows with the
square of the corpus.  Instead each window is sent, as a 56-bit fingerprint, to the
task that owns its *anchor*, the smallest hash among the runs of ``ANCHOR`` words in
it.  Equal windows have equal anchors and so always meet; neighbouring windows mostly
share theirs, so they travel together with one position for all of them.
Windows that repeat within the text a task holds are settled there and not sent, which
keeps very common passages from piling up.

Words are runs of anything but ASCII white space.  A null text has no words.  Rows
equal in id and text are one document; rows with one id and different texts are
different documents, neither earlier.  A null id comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.shared import range_bits, table
from flowlens.llm.words import mix, run_hashes, slices, split_words, word_hashes

WINDOW = 20
ANCHOR = 6
PRINT_BYTES = 7

# Runs of consecutive windows: document, position of the first, their number (negative: already
# known to be repeats), and the fingerprints of those that are not.
_COLUMNS = {"doc": np.int64, "version": np.int32, "start": np.int32, "number": np.int32}
_PACKED = "part int, doc binary, version binary, start binary, number binary, prints binary"
SPANS = "doc long, version int, first int, last int"


def smallest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def repeats(prints: np.ndarray, doc: np.ndarray, version: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows also start earlier.  The windows come ordered by document, version and start."""
    order = np.argsort(prints, kind="stable")
    if not len(order):
        return np.zeros(0, bool)
    prints, doc, version, start = prints[order], doc[order], version[order], start[order]
    new_print = np.concatenate([[True], prints[1:] != prints[:-1]])
    new_doc = new_print | np.concatenate([[True], (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])])
    first_of = lambda new: np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    found = np.zeros(len(order), bool)
    found[order] = (doc > doc[first_of(new_print)]) | (start > start[first_of(new_doc)])
    return found


def _windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Fingerprint, anchor, document, version and start of every window, in document order."""
    order = np.lexsort([batch.column("version").to_numpy(), batch.column("doc").to_numpy()])
    batch = batch.take(pa.array(order))
    words = split_words(batch.column("text"))
    hashes, text = word_hashes(words), words.text_of
    n = max(0, len(hashes) - window + 1)
    at = np.flatnonzero(text[:n] == text[window - 1:]) if n else np.zeros(0, np.int64)
    anchor = min(ANCHOR, window)
    anchors = smallest_in_window(run_hashes(hashes, anchor), window - anchor + 1) if n else hashes[:0]
    text = text[at]
    return (run_hashes(hashes, window)[at] >> np.uint64(64 - 8 * PRINT_BYTES), mix(anchors[at]),
            batch.column("doc").to_numpy()[text], batch.column("version").to_numpy()[text],
            (at - words.first[text]).astype(np.int32))


def _send_windows(window: int, bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints, anchors, doc, version, start = _windows(batch, window)
            if not len(prints):
                continue
            known = repeats(prints, doc, version, start)
            # Known repeats are only passed on; they go by document, so that they stay in one run.
            part = (np.where(known, mix(doc.astype(np.uint64)), anchors) >> np.uint64(64 - bits)).astype(np.int32)
            new = np.ones(len(part), bool)
            new[1:] = ((part[1:] != part[:-1]) | (known[1:] != known[:-1]) | (start[1:] != start[:-1] + 1)
                       | (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]))
            first = np.flatnonzero(new)
            number = np.diff(np.append(first, len(part))).astype(np.int32)
            runs = np.argsort(part[first], kind="stable")
            windows = np.argsort(part, kind="stable")
            windows = windows[~known[windows]]
            packed = prints[windows].view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES]
            columns = {"doc": doc[first], "version": version[first], "start": start[first],
                       "number": np.where(known[first], -number, number)}
            parts, from_run = np.unique(part[first][runs], return_index=True)
            from_window = np.searchsorted(part[windows], parts)
            cut = lambda values, edges: [values[a:b].tobytes() for a, b in zip(edges, [*edges[1:], len(values)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts)] + [pa.array(cut(c[runs].astype(_COLUMNS[k]), from_run), pa.binary())
                                     for k, c in columns.items()]
                + [pa.array(cut(packed, from_window), pa.binary())], ["part", *columns, "prints"])

    return send


def _unpack(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows[name]])


def _find_repeats(rows: pa.Table) -> pa.Table:
    """Word spans of one part's windows that also start earlier."""
    doc, version, start, number = (_unpack(rows, name, kind) for name, kind in _COLUMNS.items())
    raw = _unpack(rows, "prints", np.uint8).reshape(-1, PRINT_BYTES)
    prints = np.zeros((len(raw), 8), np.uint8)
    prints[:, :PRINT_BYTES] = raw
    sent = np.maximum(number, 0)
    at = np.cumsum(sent) - sent
    order = np.lexsort([start, version, doc])
    order = order[sent[order] > 0]
    size = sent[order]
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    run = np.repeat(order, size)
    where = start[run] + step
    found = repeats(prints.view(np.uint64).ravel()[at[run] + step], doc[run], version[run], where)
    run, where = run[found], where[found]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (where[1:] != where[:-1] + 1)
    first = np.flatnonzero(new)
    last = where[np.append(first[1:], len(run))[:len(first)] - 1] if len(first) else where
    known = np.flatnonzero(number < 0)
    return pa.table({
        "doc": np.append(doc[run[first]], doc[known]), "version": np.append(version[run[first]], version[known]),
        "first": np.append(where[first], start[known]).astype(np.int32),
        "last": np.append(last, start[known] - number[known] - 1).astype(np.int32)})


@F.arrow_udf(T.StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string"))
def _keep_words(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans, windows in batches:
        rows = []
        for text, gone, window in zip(texts, spans, windows):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            total = len(words)
            if gone.is_valid:
                edges = np.zeros(total + 1, np.int32)
                pairs = gone.values
                np.add.at(edges, pairs.field("first").to_numpy(), 1)
                np.add.at(edges, pairs.field("last").to_numpy() + window.as_py(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            rows.append((total, total - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        total, removed, kept = zip(*rows) if rows else ((), (), ())
        yield pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept"])


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """First words of windows that also start earlier, as spans, from (doc, version, text)."""
    bits = range_bits(docs.sparkSession)
    return docs.mapInArrow(_send_windows(window, bits), _PACKED).groupBy("part").applyInArrow(_find_repeats, SPANS)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", column: str = "passages",
                             window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct: n_words, n_removed and ``kept``, the words left, joined by one space."""
    identity = {"_doc": F.coalesce(F.col(key).cast("long"), F.lit(-2**63)),
                "_version": F.hash(text)}
    docs = docs.withColumns(identity)
    spans = repeated_spans(docs.select(F.col("_doc").alias("doc"), F.col("_version").alias("version"),
                                       F.col(text).alias("text")), window)
    gone = (spans.distinct().groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
            .agg(F.collect_list(F.struct("first", "last")).alias("_gone")))
    return (docs.join(gone, ["_doc", "_version"], "left")
            .withColumn(column, _keep_words(text, "_gone", F.lit(window))).drop("_doc", "_version", "_gone"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))
