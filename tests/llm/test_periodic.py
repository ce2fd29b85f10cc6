"""Periodic runs against a search over all periods and starts."""

import hashlib
import random

import pyarrow as pa

from flowlens.llm.periodic import collapse, find_periodic_runs, run_digests


def runs_of(words, shortest=24, rounds=3):
    found = []
    for period in range(1, len(words) // rounds + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(shortest, rounds * period) and not any(
                    words[at:at + length - p] == words[at + p:at + length] for p in range(1, period)):
                found.append((at, length, period))
            at = end + 1
    return sorted(found)


def collapsed(words, runs):
    later = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in later)


def random_texts(number, seed=1):
    """Stretches without order between loops of many periods, some of which are made of smaller loops."""
    rng = random.Random(seed)
    some = lambda size: [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(size)]
    for _ in range(number):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += some(rng.randint(0, 30))
            block = some(rng.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 20, 33, 40]))
            block = block * 2 + block[:1] if rng.random() < 0.3 else block
            words += block * rng.randint(0, 5) + block[:rng.randint(0, len(block))]
        yield words


def test_equals_search_over_all_periods():
    texts = list(random_texts(500))
    for shortest, rounds in ((24, 3), (9, 3), (20, 4)):
        found = collapse(pa.array([" \n".join(w) for w in texts]), shortest, rounds).to_pylist()
        for words, row in zip(texts, found):
            expected = runs_of(words, shortest, rounds)
            assert [tuple(r.values()) for r in row["runs"]] == expected
            assert (row["n_words"], row["collapsed"]) == (len(words), collapsed(words, expected))


def test_odd_rows(spark):
    long = ["x"] * 50 + [str(i % 7000) for i in range(30_000)]
    rows = [(1, None, 1), (2, "", 2), (3, " \t\n", 3), (3, "é é", 3), (None, " ".join(long), 4), (None, " ".join(long), 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted((r.runs, [tuple(x) for x in r.periodic.runs], r.periodic.collapsed)
                   for r in find_periodic_runs(docs).collect())
    expected = " ".join(["x"] + [str(i) for i in range(7000)])
    assert found == [(1, [], ""), (2, [], ""), (3, [], ""), (3, [], "é é")] + 2 * [
        (4, [(0, 50, 1), (50, 30_000, 7000)], expected)]
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    texts = [w for w in random_texts(300, seed=2) if w] + [["a"] * 24 + ["b"] * 24]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in run_digests(docs).collect():
        runs = runs_of(texts[row.doc_id])
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert tuple(row)[1:] == (len(runs), *top, top[1] and 1000 * top[1] // top[2],
                                  digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                                  digest(collapsed(texts[row.doc_id], runs)))
