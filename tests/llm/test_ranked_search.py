"""Ranked documents against scores worked out for every pair of item and document."""

import math
import re
from collections import Counter

import pytest

from flowlens.llm.ranked_search import TERM, benchmark_matches, ranked_documents


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(docs, items, best=10):
    counted = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    number, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held_by = Counter(term for _, c in counted for term in c)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    for item, own in wanted.items():
        scores = []
        for doc, counts in counted:
            size = 8 * (10 + 90 * sum(counts.values()) * number // length) if length else 0
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held_by[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + size)) for t in own & counts.keys())
            if score > 0:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1))


@pytest.mark.parametrize("block, characters", [(4096, 1 << 20), (30, 2000)])
def test_equals_all_scores(spark, small_dir, block, characters):
    docs, items = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = ranked_documents(docs, items, block=block, item_characters=characters)
    expected = list(all_scores(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect()))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sorted(map(tuple, benchmark_matches(spark, small_dir).collect())) == sorted(expected)


def test_odd_rows(spark):
    docs = [(i, "common word number " + "x " * (i % 5) + str(i % 9)) for i in range(300)]
    docs += [(7, "copy of seven"), (7, "copy of seven"), (None, "seven"), (400, None), (401, ""), (402, "..."),
             (403, "LONG long " * 20_000), (404, "ÉTÉ été Été")]
    items = [("a", "Common WORD 3"), ("b", None), ("c", ""), ("d", "seven"), ("d", "copy"), (None, "word"), ("e", "été LONG"),
             ("f", "no such terms")]
    found = ranked_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                             spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, rank int"), block=64)
    assert sorted(map(tuple, found.collect())) == sorted(all_scores(docs, items))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "a"), ("b", None)], "item_id string, text string")
    assert [tuple(r)[:3] for r in ranked_documents(docs, items).collect()] == [("a", 1, 1)]
    for left, right in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("text is null"), items)):
        assert ranked_documents(left, right).collect() == []
