"""Sampled segmentations give the text back and follow the lattice's probabilities."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flowlens.llm.pieces import Vocabulary, read_model, read_pieces, sample_pieces, sample_segmentations

VOCABULARY = Vocabulary(read_model())


def all_paths(text):
    """Every segmentation of a short text with its likelihood among all."""
    pieces = {p: VOCABULARY.score[i] for i, p in VOCABULARY.pieces.items() if i not in set(VOCABULARY.bytes.tolist())}
    whole, found = (" " + text).encode(), {}

    def extend(at, path, score):
        if at == len(whole):
            found[path] = math.exp(score)
        for end in range(at + 1, len(whole) + 1):
            if whole[at:end] in pieces:
                extend(end, path + (whole[at:end],), score + pieces[whole[at:end]])

    extend(0, (), 0.0)
    total = sum(found.values())
    return {path: p / total for path, p in found.items()}


def test_samples_follow_the_probabilities():
    text, n = "a bit", 20_000
    chance = all_paths(text)
    searches, following, lattice = sample_segmentations(VOCABULARY, pa.array([text] * n), np.arange(n), 3)
    drawn = [[tuple(VOCABULARY.pieces[int(i)] for i in lattice.piece[p]) for p in s.paths] for s in searches]
    assert all(len(set(d)) == 3 for d in drawn)
    for search, paths in zip(searches[:200], drawn):
        assert all(math.isclose(math.exp(b[-1]), chance[p], rel_tol=1e-9) for b, p in zip(search.before, paths))
    second = {b: sum(p * chance[b] / (1 - p) for a, p in chance.items() if a != b) for b in chance}
    for at, expected in ((0, chance), (1, second)):
        counts = Counter(d[at] for d in drawn)
        for path, p in expected.items():
            assert abs(counts[path] / n - p) < 5 * math.sqrt(p * (1 - p) / n) + 1e-4


def test_documents(spark):
    texts = ["", " ", "a", "Hello  world \n\t x", "▁é😀\x00", "the " * 30_000, "x" * 20_000, None, "same", "same"]
    df = spark.createDataFrame([(i // 2, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    rows = sample_pieces(df).collect()
    assert sorted(map(str, rows)) == sorted(map(str, sample_pieces(df.repartition(3)).collect()))
    read = Counter((r.doc_id, VOCABULARY.decode(r.pieces)) for r in rows if r["sample"] == 1)
    assert read == Counter((i // 2, t) for i, t in enumerate(texts) if t is not None)
    cuts = {}
    for r in rows:
        cuts.setdefault((r.doc_id, VOCABULARY.decode(r.pieces)), []).append((r["sample"], tuple(r.pieces)))
        assert r.log_prob <= 1e-9 and r.log_inclusion <= 1e-9
    assert all(len({c for _, c in found}) == max(n for n, _ in found) for found in cuts.values())
    assert len(cuts[0, ""]) == 1 and len(cuts[2, texts[5]]) == 2
    assert sample_pieces(df.where(F.lit(False))).count() == 0


def test_a_table_of_pieces_reads_back(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    read = read_pieces(sample_pieces(docs)).groupBy("doc_id").agg(F.collect_set("text").alias("texts"))
    joined = docs.where("text is not null").join(read, "doc_id", "left").collect()
    assert joined and all(r.texts == [r.text] for r in joined)
    odd = spark.createDataFrame([(None, 1), ([], 2)], "pieces array<int>, text int")
    assert [r.text for r in read_pieces(odd).collect()] == [None, ""]
