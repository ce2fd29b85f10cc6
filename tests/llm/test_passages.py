"""Repeated passages against a search that keeps every window of every document."""

import random

import pytest
from pyspark.sql import functions as F

from flowlens.llm.passages import remove_repeated_passages


def brute_force(docs, window):
    """Kept words by (id, text)."""
    texts = sorted({(d if d is not None else -10**9, t or "") for d, t in docs})
    seen = {}
    for doc, text in texts:
        words = text.split()
        for i in range(len(words) - window + 1):
            seen.setdefault(tuple(words[i:i + window]), []).append((doc, text, i))
    kept = {}
    for doc, text in texts:
        words, gone = text.split(), set()
        for i in range(len(words) - window + 1):
            if any(d < doc or (d, t) == (doc, text) and s < i for d, t, s in seen[tuple(words[i:i + window])]):
                gone.update(range(i, i + window))
        kept[doc, text] = [w for i, w in enumerate(words) if i not in gone]
    return kept


@pytest.mark.parametrize("window", [20, 3])
def test_equals_brute_force(spark, window):
    rng = random.Random(window)
    text = lambda n: " ".join(rng.choice(["a", "b", "é", "dd"]) + str(rng.randrange(40)) for _ in range(n))
    shared = [text(n) for n in (19, 20, 21, 50, 200)]
    docs = [(i, "\n".join(rng.choice([text(rng.randrange(30)), rng.choice(shared)]) for _ in range(rng.randrange(6))))
            for i in rng.sample(range(1000), 150)]
    docs += [(5000, docs[0][1]), (5000, docs[0][1]), (5001, None), (5002, ""), (None, shared[3]), (5003, "x " * 40),
             (5003, "y " + "x " * 30), (5004, shared[4] * 50)]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, first int").repartition(5)
    expected, found = brute_force(docs, window), remove_repeated_passages(df, window=window).collect()
    assert len(found) == len(docs)
    for row in found:
        kept = expected[row.doc_id if row.doc_id is not None else -10**9, row.text or ""]
        assert row.passages.kept == " ".join(kept)
        assert (row.passages.n_words, row.passages.n_removed) == (
            len((row.text or "").split()), len((row.text or "").split()) - len(kept))
    assert remove_repeated_passages(df.where(F.lit(False))).count() == 0
