"""Word scores against plain counting; pair scores beat them on text like the training text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowlens.llm.language_model import add_scores, count_ngrams, document_scores, pair_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("words_at_once", [10**6, 20])
def test_scores(spark, words_at_once):
    rng = random.Random(5)
    chain = {w: rng.sample(range(60), 3) for w in range(60)}

    def text(n):
        out = [rng.randrange(60)]
        while len(out) < n:
            out.append(rng.choice(chain[out[-1]]))
        return " ".join(f"Wé{w}" if w % 7 else f"w{w} \t" for w in out)

    train = [text(rng.randrange(1, 80)) for _ in range(300)] + ["", None, "\n ", "once"]
    new = [text(50) for _ in range(20)] + [None, "", "never seen", "w0 " * 30_000]
    frame = lambda texts: spark.createDataFrame([(t, 1) for t in texts], "text string, part int")
    found = add_scores(frame(new), count_ngrams(frame(train)), words_at_once=words_at_once).collect()
    counts = Counter(w for t in train for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(new)
    for row in found:
        own = words(row.text)
        assert (row.lm.n_tokens, row.lm.n_known) == (len(own), sum(w in counts for w in own))
        assert row.lm.train_tokens == total
        expected = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert math.isclose(row.lm.base_score, expected, rel_tol=1e-9)
    like = [r.lm for r in found if r.text in new[:20]]
    assert sum(m.score for m in like) > 0.8 * sum(m.base_score for m in like)


def test_pairs_of_every_count_are_known(spark):
    words = [f"w{i}" for i in range(400)]
    random.Random(3).shuffle(words)
    train = spark.createDataFrame([(" ".join(words),)], "text string")
    row = add_scores(train, count_ngrams(train)).first().lm
    p = 2 / (401 + 401 + 1)  # every word, pair and the end mark stand once
    assert math.isclose(row.score, 401 * math.log10((1 + 50 * p) / (1 + 50)), rel_tol=1e-6)


def test_filter_in_parts_gives_the_same_scores(spark):
    rng = random.Random(4)
    text = lambda: " ".join(f"w{rng.randrange(300)}" for _ in range(200))
    train = spark.createDataFrame([(text(),) for _ in range(50)], "text string")
    new = spark.createDataFrame([(i, text()) for i in range(20)] + [(20, None)], "id int, text string")
    ngrams = count_ngrams(train)
    scores = lambda **limits: [r.lm for r in add_scores(new, ngrams, **limits).orderBy("id").collect()]
    whole, parts = scores(), scores(filter_bytes=4000, words_at_once=100)
    assert len(list(pair_filters(ngrams, 4000))) > 2
    for a, b in zip(whole, parts, strict=True):
        assert a[:3] == b[:3] and math.isclose(a.score, b.score, rel_tol=1e-9)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([("a b",), (None,)], "text string")
    rows = add_scores(df, count_ngrams(df.where(F.lit(False)))).collect()
    assert [(r.lm.n_tokens, r.lm.n_known, r.lm.base_score) for r in rows] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert all(math.isfinite(r.lm.score) for r in rows)


def test_scores_do_not_depend_on_the_cluster(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        found = []
        for partitions in ("4", "64"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append({r.doc_id: r.score for r in document_scores(spark, small_dir).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == pytest.approx(found[1], rel=1e-12)


def test_score_by_plain_counting(spark):
    """The filter tells pairs apart well enough for scores close to those from exact counts by level."""
    rng = random.Random(8)
    text = lambda: " ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(300))
    train, new = [text() for _ in range(60)], [text() for _ in range(10)]
    singles, both, total = Counter(), Counter(), 0
    for t in train:
        own = words(t)
        singles.update(own)
        both.update(zip([None, *own], own))
    total, distinct = sum(singles.values()), len(singles)
    rows = add_scores(spark.createDataFrame([(t,) for t in new], "text string"),
                      count_ngrams(spark.createDataFrame([(t,) for t in train], "text string"))).collect()
    for row in rows:
        expected, own = 0, words(row.text)
        for before, word in zip([None, *own], own):
            count = both[before, word]
            count = min(1.5 * 2 ** (count.bit_length() - 1) - 0.5 if count else 0, singles[before], singles[word])
            expected += math.log10((count + 50 * (singles[word] + 1) / (total + distinct + 1)) / (singles[before] + 50))
        assert row.lm.score == pytest.approx(expected, rel=0.01)
