"""Recognise the language of texts with a small convolutional network over bytes.

The network reads fixed windows of 256 bytes: every byte becomes a short vector,
filters of several widths slide over them, each filter keeps its largest
response, and a softmax layer turns the responses into language probabilities.
It is trained in numpy on the driver from a bounded sample of labelled text;
prediction runs on the executors over windows that cover the whole text, whose
probabilities are averaged.

Text that is null or has no letter is ``und`` (undetermined) with score 0, and so
is every text when there is nothing to learn from.  Only the text decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.shared import table
from flowlens.llm.words import release_memory, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
BYTE_SIZE = 8
# 1 where a filter of some width reaches, for every filter.
REACH = (np.arange(max(WIDTHS) * BYTE_SIZE)[:, None] < np.repeat(WIDTHS, FILTERS) * BYTE_SIZE).astype(np.float32)
# Windows of labelled text that the driver learns from, over all languages (256 bytes each).
SAMPLE_WINDOWS = 6000
EPOCHS = 6
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")


def holds_letter(text: str) -> bool:
    """Whether any character is a letter; the pattern also finds numbers such as ½ and Ⅷ."""
    return any(found[0].isalpha() for found in LETTER.finditer(text))


@dataclass
class ByteNetwork:
    """``filters`` has one column per filter over the widest span; narrower filters are zero beyond their width."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def random(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        filters = len(WIDTHS) * FILTERS
        return cls(languages, {
            "bytes": draw(256, BYTE_SIZE) * 8, "filters": draw(max(WIDTHS) * BYTE_SIZE, filters) * REACH,
            "bias": np.zeros(filters, np.float32), "out": draw(filters, len(languages)),
            "out_bias": np.zeros(len(languages), np.float32)})

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The byte vectors under each filter position, and what every filter answers there."""
        vectors = self.weights["bytes"][windows].reshape(len(windows), -1)
        patches = np.ascontiguousarray(
            sliding_window_view(vectors, max(WIDTHS) * BYTE_SIZE, axis=1)[:, ::BYTE_SIZE])
        flat = patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        return patches, flat.reshape(len(windows), -1, flat.shape[1])

    def _output(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(best + self.weights["bias"], 0)
        scores = pooled @ self.weights["out"] + self.weights["out_bias"]
        chances = np.exp(scores - scores.max(1, keepdims=True))
        return pooled, chances / chances.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._output(self._responses(windows)[1].max(1))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; only each filter's best position has one."""
        patches, responses = self._responses(windows)
        place = responses.argmax(1)
        pooled, error = self._output(responses.max(1))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights["out"].T) * (pooled > 0)
        rows = np.arange(len(windows))[:, None]
        to_vectors = np.einsum("nf,pf->nfp", back, self.weights["filters"]).reshape(-1, BYTE_SIZE)
        codes = windows[rows[:, :, None], place[:, :, None] + np.arange(max(WIDTHS))].ravel()
        to_bytes = np.zeros_like(self.weights["bytes"])
        np.add.at(to_bytes, codes, to_vectors)
        return {"out": pooled.T @ error, "out_bias": error.sum(0), "bias": back.sum(0), "bytes": to_bytes,
                "filters": np.einsum("nfp,nf->pf", patches[rows, place], back) * REACH}


def train(windows: np.ndarray, labels: list[str], epochs: int = EPOCHS, batch: int = 64, rate: float = 0.01,
          seed: int = 7) -> ByteNetwork:
    """Fit a network with Adam steps; languages weigh the same however many windows they have."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(languages, rng)
    target = np.searchsorted(languages, labels)
    share = 1 / np.bincount(target)[target]
    mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
    square = {k: np.zeros_like(w) for k, w in network.weights.items()}
    steps = max(1, epochs * len(labels) // batch)
    for step in range(1, steps + 1):
        rows = rng.choice(len(labels), batch, p=share / share.sum())
        now = rate * (1 - step / (steps + 1))
        for name, gradient in network.gradients(windows[rows], target[rows]).items():
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient ** 2
            network.weights[name] -= (now * mean[name] / (1 - 0.9 ** step)
                                      / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return network


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover every byte of each text, and their number per text.

    The last window ends where the text ends; a shorter text is filled up with zero bytes."""
    data, offsets = text_bytes(texts)
    length = np.diff(offsets)
    number = np.maximum(1, -(-length // WINDOW))
    nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    length, begin = np.repeat(length, number), np.repeat(offsets[:-1], number)
    start = begin + np.minimum(nth * WINDOW, np.maximum(length - WINDOW, 0))
    places = start[:, None] + np.arange(WINDOW)
    inside = places < (begin + length)[:, None]
    windows = np.concatenate([data, np.zeros(1, np.uint8)])[np.where(inside, places, len(data))]
    return windows, number


def classify(network: ByteNetwork, texts: pa.Array, at_once: int = 256) -> tuple[list[str], np.ndarray]:
    """Language and its mean probability for every text of a column."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    rows = [i for i, t in enumerate(texts) if t.is_valid and holds_letter(t.as_py())]
    if not rows or not network.languages:
        return names, scores
    group: list[int] = []
    size = 0
    for i in rows + [-1]:  # some hundred windows at a time, so that memory stays small
        if i >= 0:
            group.append(i)
            size += texts[i].as_buffer().size
        if group and (i < 0 or size >= at_once * WINDOW):
            windows, number = cut_windows(texts.take(pa.array(group)))
            chances = np.concatenate([network.probabilities(windows[j:j + at_once])
                                      for j in range(0, len(windows), at_once)])
            mean = np.add.reduceat(chances, np.cumsum(number) - number) / number[:, None]
            for row, best, value in zip(group, mean.argmax(1), mean.max(1)):
                names[row], scores[row] = network.languages[best], min(1.0, float(value))
            group, size = [], 0
    return names, scores


def sample_windows(labelled: DataFrame, sample: int = SAMPLE_WINDOWS) -> tuple[np.ndarray, list[str]]:
    """About ``sample`` windows of (doc_id, text, lang), spread evenly over the languages and over the texts."""
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return np.zeros((0, WINDOW), np.uint8), []
    wanted = sample / len(sizes)
    chance = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, wanted / n)])[F.col("lang")]
    place = lambda seed: F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 30))
    picked = labelled.where(place(0) / (1 << 30) < chance).select(
        "lang", F.expr(f"substring(text, 1 + {_place_in_text()}, {WINDOW})").alias("part")).limit(2 * sample)
    rows = sorted((r.lang, r.part) for r in picked.collect() if holds_letter(r.part))
    if not rows:
        return np.zeros((0, WINDOW), np.uint8), []
    parts = pa.array([part.encode()[:WINDOW].decode(errors="ignore") for _, part in rows])
    return cut_windows(parts)[0], [lang for lang, _ in rows]


def _place_in_text() -> str:
    return f"cast(pmod(xxhash64(doc_id, text, 1), greatest(1, length(text) - {WINDOW} + 1)) as int)"


def learn(labelled: DataFrame, sample: int = SAMPLE_WINDOWS) -> ByteNetwork:
    """A network for the languages of (doc_id, text, lang)."""
    windows, labels = sample_windows(labelled, sample)
    return train(windows, labels) if labels else ByteNetwork([], {})


def predictor(spark: SparkSession, network: ByteNetwork):
    """A column function: text to struct<lang, score>."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf(T.StructType().add("lang", "string").add("score", "double"))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = classify(shared.value, texts)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])
        release_memory()

    return predict


@F.arrow_udf(T.BooleanType())
def has_letter(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Whether a text has a letter, so that it can be in some language; a null text has none."""
    for texts in batches:
        yield pa.array([t.is_valid and holds_letter(t.as_py()) for t in texts], pa.bool_())


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def learn_from_documents(docs: DataFrame, sample: int = SAMPLE_WINDOWS) -> ByteNetwork:
    return learn(docs.where(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "text", "lang"), sample)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the documents kept out of training marked."""
    docs = table(spark, data_dir, "documents")
    predict = predictor(spark, learn_from_documents(docs))
    found = docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
