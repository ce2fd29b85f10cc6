"""Sample different segmentations of a text into the pieces of a SentencePiece vocabulary.

The ways to cut a text form a lattice; a segmentation is a path through it, as likely as
the product of its pieces.  ``samples`` different paths are drawn without replacement, as
the paths with the largest likelihoods after adding Gumbel noise.  They are found best
first, as in an A-star search whose estimate is exact: the summed likelihood of everything
behind a node tells the best noisy value in it.  So after the first path, the search always
goes on in the unexplored branch with the highest value, and no other branch is opened.

Each sample has its log-probability and an inclusion score: the log-probability that it is
drawn at all, given where the next best path lies.  Dividing by it makes averages over
the samples unbiased.

No piece reaches across the start of a word, so equal words share one small lattice.  All
random numbers follow from the row's key: a document is cut alike in every run.

A space is written before the text, and bytes that no piece covers stand for
themselves, so the pieces give back the text exactly.  A null text has no segmentation;
an empty one is cut like the space before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.shared import table
from flowlens.llm.words import HashIndex, Words, mix, release_memory, slices, text_bytes, word_hashes

SAMPLES = 2
MODEL = "piece_bpe_32k.model"
# The vocabulary is ranked but has no probabilities: a piece is taken to be as frequent as Zipf's law has it.
ZIPF_SHIFT = 10.0
SPACE = 0x20
TEXT_AT_ONCE = 1 << 20   # bytes; a lattice takes some 200 times as much as its distinct words
RELEASE_EVERY = 4        # slices; memory given back has to be fetched again

_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class Vocabulary:
    """Pieces as bytes, their log-probabilities, and an index of all their beginnings."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces: dict[int, bytes] = {}
        self.bytes = np.zeros(256, np.int32)
        for i in range(processor.get_piece_size()):
            text = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(text[3:5], 16)] = i
                self.pieces[i] = bytes([int(text[3:5], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.pieces[i] = text.replace("▁", " ").encode()
        plain = [i for i in self.pieces if i not in set(self.bytes.tolist())]
        score = -np.log(np.arange(len(plain)) + ZIPF_SHIFT)
        self.score = np.full(processor.get_piece_size(), score.min() - 2)
        self.score[plain] = score
        self.score -= np.log(np.exp(self.score[list(self.pieces)]).sum())
        whole = {self._hash(self.pieces[i]): i for i in plain}
        beginnings = {self._hash(self.pieces[i][:n]) for i in plain for n in range(1, len(self.pieces[i]) + 1)}
        hashes = np.sort(np.array(list(beginnings), np.uint64))
        self.index = HashIndex(hashes, more_bits=2)
        self.piece_at = np.array([whole.get(int(h), -1) for h in hashes], np.int32)

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * 0x9E3779B97F4A7C15 + int(_CODES[byte])) % 2**64
        return value

    def decode(self, ids: list[int]) -> str:
        """The text that was cut into these pieces."""
        return b"".join(self.pieces[i] for i in ids)[1:].decode("utf-8", "surrogatepass")


@dataclass
class Lattice:
    """Edges of the lattices of distinct words; ``first[node]:first[node + 1]`` leave a node.

    ``chance`` is the probability of taking an edge, over all ways to go on behind it, and ``log_chance`` its log;
    ``upto`` sums the chances of a node's edges and ``others`` those of the node's other
    edges.  The last node is the end of every word."""

    first: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    log_chance: np.ndarray
    upto: np.ndarray
    others: np.ndarray


def build_lattice(vocabulary: Vocabulary, data: np.ndarray, end: np.ndarray) -> tuple[Lattice, np.ndarray]:
    """The lattice of words that stand one after the other in ``data``, and the node of every byte.

    ``end[i]`` is where the word of byte ``i`` ends."""
    distance = end - np.arange(len(data))
    longest = int(distance.max()) if len(data) else 0
    order = np.argsort(distance.astype(np.uint16 if longest < 2**16 else np.int64), kind="stable")
    node = np.empty(len(data) + 1, np.int64)
    node[order] = np.arange(len(data))
    at, value, length, found = np.arange(len(data)), np.zeros(len(data), np.uint64), 0, []
    while len(at):
        value = value * np.uint64(0x9E3779B97F4A7C15) + _CODES[data[at + length]]
        length += 1
        place = vocabulary.index.find(value)
        at, value, place = at[place >= 0], value[place >= 0], place[place >= 0]
        piece = vocabulary.piece_at[place]
        found.append((at[piece >= 0], length, piece[piece >= 0]))
        inside = at + length < end[at]
        at, value = at[inside], value[inside]
    # A character without a piece of its own may be cut into its bytes.
    is_start = (data & 0xC0) != 0x80
    character = np.maximum.accumulate(np.where(is_start, np.arange(len(data)), 0))
    width = np.bincount(character, minlength=len(data))
    covered = np.zeros(len(data), bool)
    for source, size, _ in found[:4]:
        covered[source[width[source] == size]] = True
    alone = np.flatnonzero(~covered[character] | ~is_start)
    found.append((alone, 1, vocabulary.bytes[data[alone]]))

    leaving = np.zeros(len(data), np.int64)
    for at, _, _ in found:
        leaving[node[at]] += 1
    first = np.append(0, np.cumsum(leaving))
    source = np.repeat(np.arange(len(data), dtype=np.int32), leaving)
    target, piece, free = np.empty(first[-1], np.int32), np.empty(first[-1], np.int32), first[:-1].copy()
    for at, size, pieces in reversed(found):  # long pieces are likelier, so a walk finds its edge sooner
        edge = free[node[at]]
        free[node[at]] += 1
        target[edge] = np.where(at + size == end[at], len(data), node[at + size])
        piece[edge] = pieces

    behind = np.zeros(len(data) + 1)     # log of the summed likelihood behind each node
    value, chance = vocabulary.score[piece], np.empty(len(piece))
    levels = np.searchsorted(distance[order], np.arange(1, longest + 2))
    for a, b in zip(levels, levels[1:]):
        if a == b:
            continue
        edges, starts = slice(first[a], first[b]), first[a:b] - first[a]
        value[edges] += behind[target[edges]]
        best = np.maximum.reduceat(value[edges], starts)
        value[edges] -= np.repeat(best, leaving[a:b])
        likelihood = np.exp(value[edges])
        total = np.add.reduceat(likelihood, starts)
        behind[a:b] = best + np.log(total)
        value[edges] -= np.repeat(np.log(total), leaving[a:b])
        chance[edges] = likelihood / np.repeat(total, leaving[a:b])
    upto = np.cumsum(chance)
    upto -= np.repeat(np.append(0, upto)[first[:-1]], leaving)
    upto[first[1:] - 1] = np.inf
    others = np.where(np.repeat(leaving > 1, leaving), np.maximum(1 - chance, 1e-300), 0)
    return Lattice(first, source, target, piece, chance, value, upto, others), node


def _chances(seeds: np.ndarray) -> np.ndarray:
    """Random numbers above 0 and below 1 that follow from 64-bit integers."""
    return ((mix(seeds) >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def walk(lattice: Lattice, start: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Random edges from each start node to the end of its word, one after the other, and their number."""
    end, steps = len(lattice.first) - 1, []
    word, node, number = np.arange(len(start)), start, np.zeros(len(start), np.int64)
    while True:
        going = node != end
        word, node = word[going], node[going]
        if not len(word):
            break
        chance = _chances(seed[word] + np.uint64(len(steps) + 1))
        edge = lattice.first[node]
        later = np.flatnonzero(lattice.upto[edge] < chance)
        while len(later):
            edge[later] += 1
            later = later[lattice.upto[edge[later]] < chance[later]]
        steps.append((word, edge))
        number[word] += 1
        node = lattice.target[edge]
    first, path = np.cumsum(number) - number, np.zeros(number.sum(), np.int64)
    for step, (word, edge) in enumerate(steps):
        path[first[word] + step] = edge
    return path, number


class Search:
    """Best-first search for the paths of one text.

    ``open`` holds for each path, and each of its steps that no earlier path shares, the
    likelihood of turning off there into an edge that no path has taken."""

    def __init__(self, lattice: Lattice, key: int):
        self.lattice, self.key = lattice, key
        self.value = float("inf")
        self.paths: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []      # edges up to the end of each word
        self.own: list[int] = []
        self.before: list[np.ndarray] = []
        self.open: list[np.ndarray] = []

    def chance(self, purpose: int) -> float:
        """A random number above 0 and below 1 for one decision of this text."""
        text = f"{self.key}/{len(self.paths)}/{purpose}".encode()
        return (int.from_bytes(blake2b(text, digest_size=6).digest()) + 0.5) / 2.0**48

    def next_value(self) -> float:
        """The highest noisy log-likelihood among all unexplored paths: a Gumbel value below the last one."""
        mass = sum(float(o.sum()) for o in self.open) if self.paths else 1.0
        if mass <= 0:
            return -float("inf")
        return -float(np.log(np.exp(-self.value) - np.log(self.chance(0)) / mass))

    def add(self, path: np.ndarray, ends: np.ndarray, own: int, value: float) -> None:
        before = np.zeros(len(path) + 1)
        np.cumsum(self.lattice.log_chance[path], out=before[1:])
        self.paths.append(path)
        self.ends.append(ends)
        self.own.append(own)
        self.before.append(before)
        self.open.append(np.exp(before[own:-1]) * self.lattice.others[path[own:]])
        self.value = value

    def turn_off(self) -> tuple[int, int, int]:
        """Open the best branch: the path that it leaves, the step, and the edge that it takes."""
        masses = np.cumsum([o.sum() for o in self.open])
        at = self.chance(1) * masses[-1]
        parent = min(int(np.searchsorted(masses, at)), len(masses) - 1)
        steps = np.cumsum(self.open[parent])
        place = int(np.searchsorted(steps, at - (masses[parent - 1] if parent else 0)))
        place = min(place, int(np.flatnonzero(self.open[parent])[-1]))
        step = self.own[parent] + place
        path = self.paths[parent]
        node = self.lattice.source[path[step]]
        edges = np.arange(self.lattice.first[node], self.lattice.first[node + 1])
        taken = [p[step] for p in self.paths if len(p) > step and np.array_equal(p[:step], path[:step])]
        edges = edges[~np.isin(edges, taken)]
        upto = np.cumsum(self.lattice.chance[edges])
        choice = min(int(np.searchsorted(upto, self.chance(2) * upto[-1])), len(edges) - 1)
        rest = np.delete(self.lattice.chance[edges], choice).sum()
        self.open[parent][place] = np.exp(self.before[parent][step]) * rest
        return parent, step, int(edges[choice])


def split_at_spaces(texts: pa.Array) -> Words:
    """Texts with a space before each, cut where a run of spaces begins."""
    data, offsets = text_bytes(texts)
    offsets = offsets + np.arange(len(offsets))
    added = np.zeros(offsets[-1], bool)
    added[offsets[:-1]] = True
    spaced = np.full(len(added), SPACE, np.uint8)
    spaced[~added] = data
    is_space = spaced == SPACE
    start = np.flatnonzero(added | (is_space & ~np.append(False, is_space[:-1])))
    return Words(spaced, start, np.append(start[1:], len(spaced)), np.searchsorted(start, offsets))


def sample_segmentations(vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, samples: int
                         ) -> tuple[list[Search], list[float], Lattice]:
    """The finished search of every text, the noisy value of its next best path, and their lattice."""
    words = split_at_spaces(texts)
    _, example, kind = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    length = words.end[example] - words.start[example]
    first = np.cumsum(length) - length
    flat = np.arange(length.sum()) - np.repeat(first - words.start[example], length)
    lattice, node = build_lattice(vocabulary, words.data[flat], np.repeat(first + length, length))
    start, text = node[first][kind], words.text_of
    seed = mix(keys.astype(np.uint64)[text] + mix((np.arange(len(text)) - words.first[text]).astype(np.uint64)))

    path, number = walk(lattice, start, seed)
    ends = np.append(0, np.cumsum(number))
    searches = [Search(lattice, int(key)) for key in keys.astype(np.uint64)]
    for i, search in enumerate(searches):
        a, b = words.first[i], words.first[i + 1]
        search.add(path[ends[a]:ends[b]], ends[a + 1:b + 1] - ends[a], 0, search.next_value())
    for sample in range(1, samples):
        turns = []
        for i, search in enumerate(searches):
            value = search.next_value()
            if value == -float("inf"):
                continue
            parent, step, edge = search.turn_off()
            word = int(np.searchsorted(search.ends[parent], step, "right"))
            turns.append((search, value, parent, step, edge, word, words.first[i] + word, words.first[i + 1]))
        if not turns:
            break
        rest = np.concatenate([np.arange(a, b) for *_, a, b in turns])
        begin = start[rest]
        heads = np.cumsum([0] + [b - a for *_, a, b in turns])
        begin[heads[:-1]] = lattice.target[[t[4] for t in turns]]
        path, number = walk(lattice, begin, mix(seed[rest] + np.uint64(sample)))
        ends = np.append(0, np.cumsum(number))
        for (search, value, parent, step, edge, word, _, _), a, b in zip(turns, heads, heads[1:]):
            new = np.concatenate([search.paths[parent][:step], [edge], path[ends[a]:ends[b]]])
            search.add(new, np.append(search.ends[parent][:word], ends[a + 1:b + 1] - ends[a] + step + 1),
                       step + 1, value)
    return searches, [search.next_value() for search in searches], lattice


@lru_cache(1)
def _vocabulary(model: bytes) -> Vocabulary:
    """A worker builds its index once for all its tasks."""
    return Vocabulary(model)


def _sampler(model, samples: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, "text", TEXT_AT_ONCE), 1):
            vocabulary = _vocabulary(model.value)
            keys = batch.column("key").to_numpy().view(np.uint64)
            searches, following, lattice = sample_segmentations(vocabulary, batch.column("text"), keys, samples)
            row, rank, score, inclusion, paths = [], [], [], [], []
            for i, (search, after) in enumerate(zip(searches, following)):
                for n, path in enumerate(search.paths):
                    row.append(i)
                    rank.append(n + 1)
                    score.append(search.before[n][-1])
                    inclusion.append(_inclusion(search.before[n][-1], after))
                    paths.append(path)
            pieces = pa.ListArray.from_arrays(np.cumsum([0] + [len(p) for p in paths]).astype(np.int32),
                                              pa.array(lattice.piece[np.concatenate(paths)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(row)), pa.array(rank, pa.int32()), pieces,
                 pa.array(score, pa.float64()), pa.array(inclusion, pa.float64())],
                ["row", "sample", "pieces", "log_prob", "log_inclusion"])
            del searches, lattice, paths, pieces
            if number % RELEASE_EVERY == 0:
                release_memory()

    return sample


def _inclusion(log_prob: float, after: float) -> float:
    """Log-probability that a path's noisy value exceeds ``after``."""
    if after == -float("inf"):
        return 0.0
    rate = log_prob - after
    return float(np.log(-np.expm1(-np.exp(rate)))) if rate > -30 else rate


def read_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def sample_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES,
                  model: bytes | None = None) -> DataFrame:
    """(key, sample, pieces, log_prob, log_inclusion): up to ``samples`` different segmentations of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model or read_model())
    rows = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("row"), F.col(text).alias("text"), F.xxhash64(key).alias("key"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_sampler(shared, samples), f"row {kind}, sample int, pieces array<int>, log_prob double, "
                           "log_inclusion double").withColumnRenamed("row", key)


def _decoder(model):
    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pieces in batches:
            vocabulary = _vocabulary(model.value)
            yield pa.array([None if ids is None else vocabulary.decode(ids) for ids in pieces.to_pylist()], pa.string())

    return decode


def read_pieces(rows: DataFrame, pieces: str = "pieces", text: str = "text", model: bytes | None = None) -> DataFrame:
    """``rows`` with a column ``text`` of what their ``pieces`` were cut from; null stays null."""
    shared = rows.sparkSession.sparkContext.broadcast(model or read_model())
    return rows.withColumn(text, _decoder(shared)(pieces))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different segmentations of every document."""
    return sample_pieces(table(spark, data_dir, "documents"))
