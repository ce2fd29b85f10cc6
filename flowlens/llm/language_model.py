"""Score texts with a bigram model whose counts lie in a log-frequency Bloom filter.

Tokens are the words between ASCII white space, with A-Z in lower case, and one end
mark per text.  Word counts are exact.  A word pair of count c is entered in the
filter once for every level up to log2(c), so its count is read back by asking for
one level after the other until an answer is no.  The filter has no keys, only
some bits for each pair and level.  The probability of a word after another is

    (count(pair) + PRIOR * p(word)) / (count(previous) + PRIOR)

with the add-one estimate p(word).

Both parts are gathered by hash ranges, each range merged by one task, and
broadcast.  Every range of the filter has the room that its pairs need, so the filter is
as exact for a large corpus as for a small one.  Word counts go out ``words_at_once``
at a time and the filter ``filter_bytes`` at a time, with one pass over the documents
for each such part.

A null text is empty: it consists of its end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.shared import NewestTable, table, written
from flowlens.llm.words import HashIndex, add_counts, hash_ranges, mix, slices, split_words, word_hashes

END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
PAIR = np.uint64(0xD1342543DE82EF95)
TOKENS_AT_ONCE = 2_000_000       # tokens counted in memory before they are sent on
SCORED_BYTES = 1 << 20           # text scored at once
WORDS_AT_ONCE = 16_000_000       # 12 bytes each
FILTER_BYTES = 256 << 20         # of the pair filter at once
RANGE_BITS = 10                  # 1,024 hash ranges on any cluster: scores depend on the texts alone
BITS, PROBES = 16, 6             # for each pair and level: about one false answer in 1,000
PRIOR = 50.0

COUNTS = "part int, kind string, hashes binary, counts binary"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of consecutive texts, each closed by its end mark, and the first token of every text."""
    words = split_words(texts, lower=True)
    ends = np.arange(len(texts)) + words.first[1:]
    found = np.empty(len(words.start) + len(texts), np.uint64)
    is_end = np.zeros(len(found), bool)
    is_end[ends] = True
    found[is_end], found[~is_end] = END, word_hashes(words)
    return found, np.append(0, ends + 1)


def pairs(found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token, and a hash of both."""
    before = np.roll(found, 1)
    before[first[:-1]] = START
    return before, mix(before * PAIR + found)


def _count(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, list[np.ndarray]] = {"word": [], "pair": []}

        def packed() -> pa.RecordBatch:
            rows = []
            for kind, found in gathered.items():
                hashes = np.concatenate(found)
                hashes, counts = add_counts(hashes, np.ones(len(hashes), np.int64))
                rows += [(part, kind, hashes[a:b].tobytes(), counts[a:b].tobytes())
                         for part, a, b in hash_ranges(hashes, bits)]
                found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.binary(), pa.binary()))],
                ["part", "kind", "hashes", "counts"])

        size = 0
        for batch in slices(batches, "text"):
            found, first = tokens(batch.column("text"))
            gathered["word"].append(found)
            gathered["pair"].append(pairs(found, first)[1])
            size += len(found)
            if size >= TOKENS_AT_ONCE:
                yield packed()
                size = 0
        if size:
            yield packed()

    return count


def _merge(rows: pa.Table) -> pa.Table:
    """One row for a hash range: its distinct words with their counts, or the filter of its pairs."""
    kind = rows["kind"][0].as_py()
    hashes, counts = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in rows[name]])
                      for name, t in (("hashes", np.uint64), ("counts", np.int64)))
    hashes, counts = add_counts(hashes, counts)
    held = [hashes.tobytes(), counts.tobytes(), None] if kind == "word" else [None, None, _pair_filter(hashes, counts)]
    size = len(hashes) if kind == "word" else len(held[2])
    return pa.table({"part": rows["part"][:1], "kind": [kind], "size": [size], "total": [int(counts.sum())]}
                    | {name: pa.array([x], pa.binary()) for name, x in zip(("hashes", "counts", "filter"), held)})


def _pair_filter(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """The bits of distinct pairs at all their levels."""
    levels = int(np.frexp(counts.astype(float))[1].sum())
    size = levels * BITS // 8 + 1
    held, level = np.zeros(size * 8, bool), 0
    while len(hashes):
        for place in _places(hashes, level, size * 8):
            held[place] = True
        level += 1
        more = counts >> level > 0
        hashes, counts = hashes[more], counts[more]
    return np.packbits(held, bitorder="little").tobytes()


def _places(hashes: np.ndarray, level: int, size: int | np.ndarray) -> Iterator[np.ndarray]:
    """Where filter parts of ``size`` bits hold the hashes at a level."""
    value = mix(hashes + np.uint64(level + 1) * PAIR)
    step = mix(value) | np.uint64(1)
    size = np.asarray(size).astype(np.uint64)
    for _ in range(PROBES):
        # The upper half of the product of a 32-bit number and the size: even over the whole part.
        yield ((value >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64)
        value = value + step


@dataclass
class WordCounts:
    """Word counts of some hash ranges, and the corpus totals."""

    words: HashIndex
    counts: np.ndarray
    total: int               # tokens
    distinct: int

    def of(self, found: np.ndarray) -> np.ndarray:
        """Count of every word; 0 for unknown ones."""
        if not len(self.counts):
            return np.zeros(len(found), np.int64)
        at = self.words.find(found)
        return np.where(at >= 0, self.counts[at], 0)


@dataclass
class PairFilter:
    """The filter of consecutive hash ranges: ``first[i]:first[i + 1]`` are the bytes of range ``start + i``."""

    start: int
    first: np.ndarray
    held: np.ndarray
    bits: int

    def covered(self, hashes: np.ndarray) -> np.ndarray:
        """The places of the pairs that belong to these ranges."""
        part = (hashes >> np.uint64(64 - self.bits)).astype(np.int64) - self.start
        return np.flatnonzero((part >= 0) & (part < len(self.first) - 1))

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """About the count of every pair of these ranges, by asking for one level after the other."""
        part = (hashes >> np.uint64(64 - self.bits)).astype(np.int64) - self.start
        size = np.diff(self.first)[part]
        counts, rows, level = np.zeros(len(hashes)), np.flatnonzero(size), 0
        while len(rows):
            begin, yes = self.first[part[rows]], np.ones(len(rows), bool)
            for place in _places(hashes[rows], level, size[rows] * 8):
                left = np.flatnonzero(yes)
                place = place[left]
                yes[left] = self.held[begin[left] + (place >> 3)] >> (place & 7).astype(np.uint8) & 1 > 0
            rows = rows[yes]
            counts[rows] = 1.5 * 2.0 ** level - 0.5  # the middle of the level
            level += 1
        return counts


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Word counts and pair filters of a ``text`` column, one row for each kind and hash range, as a written table."""
    counted = texts.select("text").mapInArrow(_count(RANGE_BITS), COUNTS)
    merged = counted.groupBy("part", "kind").applyInArrow(
        _merge, "part int, kind string, size long, total long, hashes binary, counts binary, filter binary")
    return written(merged, "ngram-counts")


def _groups(sizes: list[int], limit: int) -> list[range]:
    """Consecutive parts that have at most ``limit`` together; a larger part stands alone."""
    starts, held = [0], 0
    for part, size in enumerate(sizes):
        if part > starts[-1] and held + size > limit:
            starts.append(part)
            held = 0
        held += size
    return [range(a, b) for a, b in zip(starts, starts[1:] + [len(sizes)])]


def _sizes(ngrams: DataFrame) -> list[int]:
    found = {r.part: r["size"] for r in ngrams.select("part", "size").collect()}
    return [found.get(part, 0) for part in range(1 << RANGE_BITS)]


def word_counts(ngrams: DataFrame, words_at_once: int = WORDS_AT_ONCE) -> Iterator[WordCounts]:
    """Word counts in parts of at most about ``words_at_once`` words; usually one."""
    words = ngrams.where("kind = 'word'")
    sizes = _sizes(words)
    total, distinct = words.agg(F.sum("total")).first()[0] or 0, sum(sizes)
    for group in _groups(sizes, words_at_once):
        rows = sorted(words.where(F.col("part").between(group[0], group[-1])).select("part", "hashes", "counts")
                      .toLocalIterator())
        hashes = np.concatenate([np.zeros(0, np.uint64)] + [np.frombuffer(r.hashes, np.uint64) for r in rows])
        counts = np.concatenate([np.zeros(0, np.int64)] + [np.frombuffer(r.counts, np.int64) for r in rows])
        counts = counts.astype(np.uint32 if total < 2**32 else np.int64)
        yield WordCounts(HashIndex(hashes), counts, total, distinct)


def pair_filters(ngrams: DataFrame, filter_bytes: int = FILTER_BYTES) -> Iterator[PairFilter]:
    """The pair filter in parts of at most about ``filter_bytes``, which cover all hash ranges."""
    pairs = ngrams.where("kind = 'pair'")
    sizes = _sizes(pairs)
    for group in _groups(sizes, filter_bytes):
        first = np.append(0, np.cumsum(sizes[group[0]:group[-1] + 1]))
        held = np.zeros(first[-1], np.uint8)
        for row in pairs.where(F.col("part").between(group[0], group[-1])).select("part", "filter").toLocalIterator():
            at = row.part - group[0]
            held[first[at]:first[at + 1]] = np.frombuffer(row["filter"], np.uint8)
        yield PairFilter(group[0], first, held, RANGE_BITS)


def score_texts(words: WordCounts, pair_filter: PairFilter, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    """struct of the token numbers and log10 probabilities of every text; ``score`` adds up only the
    pairs that the filter part covers."""
    found, first = tokens(texts)
    known = _known_counts(words, found, earlier)
    own = (known + 1) / (words.total + words.distinct + 1)
    before, both = pairs(found, first)
    previous = np.roll(known, 1)
    previous[first[:-1]] = known[first[1:] - 1]  # a text begins as often as it ends
    here = pair_filter.covered(both)
    together = np.minimum(pair_filter.counts(both[here]), np.minimum(known, previous)[here])
    score = np.zeros(len(found))
    score[here] = np.log10((together + PRIOR * own[here]) / (previous[here] + PRIOR))
    over = lambda values: np.add.reduceat(values, first[:-1]) if len(first) > 1 else values[:0]
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first)), pa.array(over((known > 0).astype(np.int64))), pa.array(over(np.log10(own))),
         pa.array(over(score))], ["n_tokens", "n_known", "base_score", "score"])


def _known_counts(words: WordCounts, found: np.ndarray, earlier: pa.Array) -> np.ndarray:
    """Counts of tokens, with those that earlier parts of the word counts have found."""
    counts = words.of(found).astype(np.int64)
    if earlier.null_count < len(earlier):
        counts += np.frombuffer(b"".join(x.as_py() for x in earlier), np.int64)
    return counts


def _pieces(texts: pa.Array, earlier: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    for part in slices(iter([pa.RecordBatch.from_arrays([texts, earlier], ["text", "earlier"])]), "text", SCORED_BYTES):
        yield part.column("text"), part.column("earlier")


def _finder(words: Broadcast):
    """A column function: the known counts of a text's tokens after one more part of the word counts."""
    @F.arrow_udf(T.BinaryType())
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            done = []
            for part, before in _pieces(texts, earlier):
                found, first = tokens(part)
                counts = _known_counts(words.value, found, before)
                done.append(pa.array([counts[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()))
            yield pa.concat_arrays(done)

    return find


def _scorer(words: Broadcast, pair_filter: Broadcast):
    @F.arrow_udf(T.StructType().add("n_tokens", "long").add("n_known", "long").add("base_score", "double")
                 .add("score", "double"))
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            yield pa.concat_arrays([score_texts(words.value, pair_filter.value, *part)
                                    for part in _pieces(texts, earlier)])

    return score


def add_scores(docs: DataFrame, ngrams: DataFrame, text: str = "text", column: str = "lm",
               words_at_once: int = WORDS_AT_ONCE, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``docs`` with a struct: n_tokens, n_known, base_score, score, and train_tokens."""
    share = docs.sparkSession.sparkContext.broadcast
    passes = NewestTable("scored-texts")
    # Until the last pass, the column holds what the passes so far have found.
    docs = docs.withColumn(column, F.lit(None).cast("struct<known: binary, score: double>"))
    known, so_far = F.col(column)["known"], F.coalesce(F.col(column)["score"], F.lit(0.0))

    parts = word_counts(ngrams, words_at_once)
    model, following = next(parts), next(parts, None)
    while following is not None:
        words = share(model)
        found = F.struct(_finder(words)(text, known).alias("known"), so_far.alias("score"))
        docs = passes.written(docs.withColumn(column, found))
        words.destroy()
        model, following = following, next(parts, None)
    words, total = share(model), model.total
    del model

    filters = pair_filters(ngrams, filter_bytes)
    pair_filter, following = share(next(filters)), next(filters, None)
    while following is not None:
        found = _scorer(words, pair_filter)(text, known)
        docs = passes.written(docs.withColumn(
            column, F.struct(known.alias("known"), (so_far + found["score"]).alias("score"))))
        pair_filter.destroy()
        pair_filter, following = share(following), next(filters, None)
    found = _scorer(words, pair_filter)(text, known)
    return docs.withColumn(column, F.struct(
        found["n_tokens"].alias("n_tokens"), found["n_known"].alias("n_known"),
        found["base_score"].alias("base_score"), (so_far + found["score"]).alias("score"),
        F.lit(total).cast("long").alias("train_tokens")))


def held_out(key: str = "doc_id") -> Column:
    """One document in seven, which the model does not see."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the word and the pair model of the training documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = add_scores(docs, count_ngrams(docs.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "lm.n_tokens", "lm.n_known", "lm.train_tokens",
                         "lm.base_score", "lm.score")
