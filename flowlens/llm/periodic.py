"""Find stretches of text that repeat themselves word by word, and cut each to its first round.

A run is a stretch in which every word equals the one ``period`` words before it, for the
smallest such period, over at least ``SHORTEST`` words and ``ROUNDS`` rounds, and which no
neighbouring word continues.  Loops of a text generator and rows of copied lines are runs.

Within a run, long pieces of text recur exactly one period apart.  So the pieces of a fixed
number of words are indexed by content, and each two neighbouring places of one piece in
a document are a seed on the diagonal of their distance.  A seed is extended
to both sides as far as words a period apart agree.  A table of the furthest word
covered on each diagonal skips all further seeds of the same run.

How long the pieces are follows from the period: they have to fit into what even the shortest run
repeats, and have to be no shorter than the period, or a piece could recur within one round.
Periods up to 16 take pieces of 16 words, and every doubling of the period one of the pieces.

Words are runs of anything but ASCII white space, compared exactly.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.words import byte_strings, mix, run_hashes, slices, split_words

SHORTEST, ROUNDS = 24, 3

RUNS = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _recurring(codes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Which texts may hold some ``size`` words in a row twice (by hash, so a few too many)."""
    hashes = run_hashes(mix(codes.astype(np.uint64)), size)
    inside = text[:len(hashes)] == text[size - 1:]
    hashes, owner = mix(hashes[inside] + text[:len(hashes)][inside].astype(np.uint64)), text[:len(hashes)][inside]
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.unique(owner[np.isin(hashes, twice)]) if len(twice) else owner[:0]


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair, equal for equal pairs only."""
    return np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1]


def _extended(codes: np.ndarray, at: int, period: int, first: int, end: int) -> tuple[int, int]:
    """The stretch around ``at`` whose words equal those ``period`` further on, within ``first`` and ``end``."""
    def agreeing(places: range) -> int:
        done, size = 0, 64
        while done < len(places):
            part = places[done:done + size]
            low, high = min(part[0], part[-1]), max(part[0], part[-1]) + 1
            same = (codes[low:high] == codes[low + period:high + period])[::places.step]
            if not same.all():
                return done + int(np.argmin(same))
            done, size = done + len(part), 2 * size
        return done

    return at - agreeing(range(at - 1, first - 1, -1)), at + agreeing(range(at, end - period))


def find_runs(codes: np.ndarray, first: np.ndarray, shortest: int = SHORTEST, rounds: int = ROUNDS) -> np.ndarray:
    """Rows of (text, start, length, period), in that order.

    ``codes`` are the words of consecutive texts, text ``i`` being ``codes[first[i]:first[i + 1]]``.
    Starts are counted from the first word of the text."""
    if rounds < 3 or shortest < 3:
        raise ValueError("runs have at least three rounds and words")
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    size = (rounds - 1) * shortest // rounds  # words that even the shortest run repeats
    found: list[tuple[int, int, int, int]] = []
    if len(codes) > size:
        places = np.flatnonzero(np.isin(text, _recurring(codes, text, size)))
        end = first[text + 1]
        # names[i] tells apart all pieces of ``length`` words; they grow by joining two that overlap or touch.
        names, length = np.zeros(len(codes), np.int64), 1
        names[places] = _named(text[places], codes[places].astype(np.int64))
        above = 0
        while len(places):
            while length < size:
                step = min(length, size - length)
                places = places[places + length + step <= end[places]]
                names[places] = _named(names[places], names[places + step])
                length += step
            order = places[np.argsort(names[places], kind="stable")]
            again = np.flatnonzero(names[order[1:]] == names[order[:-1]])
            seed, period = order[again], order[again + 1] - order[again]
            places = places[np.isin(text[places], text[seed])]
            near = (period > above) & (period <= size)
            found += _runs_of_seeds(codes, first, text, seed[near], period[near], shortest, rounds)
            above, size = size, 2 * size
    return np.array(sorted(found), np.int64).reshape(-1, 4)


def _runs_of_seeds(codes: np.ndarray, first: np.ndarray, text: np.ndarray, seed: np.ndarray, period: np.ndarray,
                   shortest: int, rounds: int) -> Iterator[tuple[int, int, int, int]]:
    order = np.lexsort([seed, period])
    seed, period = seed[order], period[order]
    covered: dict[int, int] = {}
    # A seed right behind another one on the same diagonal lies in the same run.
    new = (np.diff(seed, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0)
    for at, lag in zip(seed[new].tolist(), period[new].tolist()):
        if at >= covered.get(lag, 0):
            own = text[at]
            start, stop = _extended(codes, at, lag, first[own], first[own + 1])
            covered[lag] = stop
            if stop - start + lag >= max(shortest, rounds * lag):
                yield int(own), int(start - first[own]), int(stop - start + lag), lag


def collapse(texts: pa.Array, shortest: int = SHORTEST, rounds: int = ROUNDS) -> pa.StructArray:
    """Words, runs and the words outside later rounds, joined by one space, of every text."""
    words = split_words(texts)
    strings = byte_strings(words.data, words.start, words.end)
    runs = find_runs(strings.dictionary_encode().indices.to_numpy(), words.first, shortest, rounds)
    text, start, length, period = runs.T
    change = np.zeros(len(strings) + 1, np.int64)
    np.add.at(change, words.first[text] + start + period, 1)
    np.add.at(change, words.first[text] + start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(kept))[words.first], strings.filter(pa.array(kept)))
    columns = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)),
         pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), columns),
         pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())],
        ["n_words", "runs", "collapsed"])


def _collapser(shortest: int, rounds: int):
    @F.arrow_udf(T.DataType.fromDDL(RUNS))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
            yield pa.concat_arrays([collapse(part.column("text"), shortest, rounds) for part in parts])

    return apply


def find_periodic_runs(docs: DataFrame, text: str = "text", column: str = "periodic", shortest: int = SHORTEST,
                       rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with a struct ``column``: n_words, the runs by start and period, and the collapsed text.

    In the collapsed text each run is cut to its first round and words are one space apart."""
    return docs.withColumn(column, _collapser(shortest, rounds)(text))


def strongest(runs: Column) -> Column:
    """The run with the most rounds, counted in fractions; of equal ones the first, then that of smallest period."""
    def more(a: Column, b: Column) -> Column:
        rest = (a["length"] * b["period"]) - (b["length"] * a["period"])
        return F.when(rest != 0, -F.signum(rest)).otherwise(F.signum(F.when(
            a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]))).cast("int")

    return F.try_element_at(F.array_sort(runs, more), F.lit(1))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its runs counted, the strongest one, and digests of all runs and of the
    collapsed text."""
    found = find_periodic_runs(docs.select("doc_id", "text"))
    runs = F.col("periodic.runs")
    lines = F.transform(runs, lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    return found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), strongest(runs).alias("top"),
                        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256)
                        .alias("runs_sha256"),
                        F.sha2(F.col("periodic.collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
