"""Classes and links against the similarity of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from flowlens.llm import near_duplicates as nd


def runs(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    """(class, links) by document, from the similarity of every two texts."""
    texts = sorted({t for _, t in docs if runs(t)})
    sets = {t: runs(t) for t in texts}
    near = {t: {o for o in texts if o != t and len(sets[t] & sets[o]) >= 0.8 * len(sets[t] | sets[o])} for t in texts}
    group = {}
    for text in texts:
        todo = [text]
        while todo:
            if (t := todo.pop()) not in group:
                group[t] = text
                todo += near[t]
    first = {}
    for doc, text in docs:
        if text in group:
            first[group[text]] = min(doc, first.get(group[text], doc))
    return {(d, t): (first[group[t]], len(near[t])) if t in group else (d, 0) for d, t in docs}


@pytest.mark.parametrize("block", [1000, 20])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rng = random.Random(2)
    text = lambda n: [rng.choice("abcdé") + str(rng.randrange(50)) for _ in range(n)]
    docs, at = [], 0
    for size in [1] * 40 + [2] * 10 + [5] * 6 + [90]:
        base = text(rng.choice([3, 8, 60, 120, 400]) if size < 90 else 150)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(1000))
            docs.append((at := at + 1, " ".join(copy)))
    docs += [(900 + i, docs[60][1]) for i in range(30)] + [(901, docs[60][1]), (1000, None), (1001, ""), (1002, "\n"), (1003, "one"), (1004, "one")]
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, id string")
    expected = brute_force(docs)
    found = nd.near_duplicates(df).collect()
    assert len(found) == len(docs)
    wrong = [r for r in found if (r.class_id, r.n_links) != expected[r.doc_id, r.text]]
    assert not wrong
    kept = nd.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in expected.values()})


def test_near_copies_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(100))
    other = " ".join(f"v{i}" for i in range(100))
    rows = [(None, text), (None, text), (None, text + " end"), (None, other), (7, other + " end")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_links for r in nd.near_duplicates(df).collect()] == [1] * 5
    kept = nd.drop_near_duplicates(df).collect()
    assert len(kept) == 2 and (7, other + " end") in [tuple(r) for r in kept]


def test_empty(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert nd.drop_near_duplicates(df).count() == 2
    assert nd.near_duplicates(df.where(F.lit(False))).count() == 0


def test_prefix_is_shortened_to_the_recall():
    assert nd.prefix_length(0.8, 0.5) == nd.DEPTH
    depth = nd.prefix_length(0.8, 0.9999)
    assert 1 - (1 - 0.8 ** depth) ** nd.TRIES >= 0.9999 > 1 - (1 - 0.8 ** (depth + 1)) ** nd.TRIES
