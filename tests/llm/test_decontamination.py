"""Benchmark findings against a search that compares every window with every position."""

import random
import re

import pytest
from pyspark.sql import functions as F

from flowlens.llm.decontamination import drop_contaminated, find_benchmark_text, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        whole = words(body)
        n = min(13, len(whole))
        for i in range(len(whole) - n + 1 if n else 0):
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == whole[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    some = ["a", "B", "é", "Ünd", "x1", "the", "of"]
    text = lambda n: "".join(rng.choice(some) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(1, text(40)), (2, text(13)), (3, "the OF the"), (4, ""), (5, None), (10, text(20)), (11, "é x1 é x1 B")]
    docs = [(0, None), (1, ""), (2, "..."), (3, items[0][1].upper() + text(5)), (4, text(600) + items[1][1] + text(9)),
            (5, "the.of?THE"), (5, "the.of?THE"), (None, text(30)), (7, "word " * 5000 + items[5][1]),
            (8, "😀 " + items[1][1])] + [(20 + i, text(60)) for i in range(30)]
    return docs, items


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_findings_equal_brute_force(spark, rows, block_bytes):
    docs, items = rows
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    found = find_benchmark_text(df, spark.createDataFrame(items, "item_id long, text string"),
                                block_bytes=block_bytes).collect()
    got = sorted((str(r.doc_id), r.text or "", r.found.n_words, r.found.n_hit, r.found["items"]) for r in found)
    assert got == sorted((str(i), t or "", *brute_force(t, items)) for i, t in docs)
    for r in found:
        for span, run in zip(r.found.text_spans, r.found.word_spans):
            assert words(r.text[span.start:span.end]) == words(r.text)[run.first:run.last + 1]


def test_only_contaminated_documents_go(spark, rows):
    docs, items = rows
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    kept = drop_contaminated(df, bench)
    assert kept.columns == df.columns
    bad = find_benchmark_text(df, bench).where(is_contaminated()).count()
    assert 0 < bad and kept.count() == len(docs) - bad
    assert drop_contaminated(df, bench.where(F.lit(False))).count() == len(docs)
    assert drop_contaminated(df.where(F.lit(False)), bench).count() == 0
