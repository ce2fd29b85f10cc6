"""Token counts against those of the vocabulary's own library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from flowlens.llm import token_counts
from flowlens.llm.token_counts import PairMerges, TokenCounter, count_tokens

# Made up to meet every rule for cutting and joining.
ODD = ["", " ", "it's '' 's'sabc '''re 'tis y'all've 'r 've 'd", "a<|endoftext|>b <|startoftext|><|endoftext|>",
       "<|ENDOFTEXT|>", "İSTANBUL ΑΣ ὈΔΥΣΣΕΎΣ", "éé ́a", "你好世界" * 50, "ก็ได้" * 40, "a" * 5000,
       "1234½²③Ⅷ", "🙂🙂‍↔️ !!??..", "'S 'RE IT'LL", "x\xa0y　z​q", "".join(map(chr, range(1200))),
       "".join(chr(i) + "a" for i in range(128))]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_equals_the_library(library):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("'stmdrevl19 .!A<|é") for _ in range(60)) for _ in range(2000)]
    texts.append("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(20_000)))
    counts = TokenCounter(token_counts.read_vocabulary()).count(pa.array(texts))
    assert counts.tolist() == [library(t) for t in texts]


def test_any_merge_list():
    """Made-up merge lists, also such that a merge gives what an earlier rank takes up."""
    rng, in_turn = random.Random(0), 0
    for _ in range(1000):
        tokens, merges = ["a", "b", "c"], []
        while len(merges) < 8:
            pair = rng.choice(tokens), rng.choice(tokens)
            if pair not in merges and len("".join(pair)) < 7:
                merges.append(pair)
                tokens.append("".join(pair))
        names = dict.fromkeys(tokens + ["a</w>", "b</w>", "c</w>"])
        library = Tokenizer(models.BPE(vocab={t: i for i, t in enumerate(names)}, merges=merges, end_of_word_suffix="</w>"))
        ours = PairMerges(merges, "</w>")
        in_turn += ours.in_turn.any()
        text = "".join(rng.choice("abc") for _ in range(30))
        symbols, last = np.array([ord(c) for c in text], np.int64), np.arange(30) == 29
        assert ours.token_counts(symbols + 256 * last, last).tolist() == [len(library.encode(text).ids)]
    assert in_turn


def test_columns(spark, library):
    rows = [(1, None, 5), (1, "", 5), (None, "It's 3 o'clock <|endoftext|>", 5), (2, "the end " * 3000, 5), (2, "the end " * 3000, 5)]
    docs = spark.createDataFrame(rows, "id long, text string, n_tokens int")
    found = count_tokens(docs).collect()
    assert sorted((r.size.n_bytes, r.size.n_tokens) for r in found) == sorted(
        (len((t or "").encode()), library(t)) for _, t, _ in rows)
    assert {r.n_tokens for r in found} == {5}
    assert count_tokens(docs.limit(0)).count() == 0


def test_registered_table(spark, small_dir, library):
    found = {r.doc_id: r for r in token_counts.document_sizes(spark, small_dir).collect()}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    assert len(found) == len(docs)
    for doc in docs:
        tokens = library(doc.text)
        assert (found[doc.doc_id].n_tokens, found[doc.doc_id].over_limit) == (tokens, tokens > 2048)
