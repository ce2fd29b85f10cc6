"""Count the tokens that a byte-pair vocabulary with word ends makes of every text.

The vocabulary file fixes how a text is normalised and cut into pre-tokens, and the
order in which pairs of symbols merge.  Merging is done here for many pre-tokens at once:
their symbols lie end to end in one array, and in each step every sequence merges its
pair of lowest rank wherever it stands, all sequences at the same time.  A sequence is
finished when none of its pairs can merge; the symbols left are its tokens.

Equal words of a slice of texts are counted once.  A sequence is cut in advance where no
token holds the two neighbours side by side, so long runs without white space fall into short ones.

A null text is empty and has no tokens.  Special tokens written out in a text count as one
token each; none are added.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from flowlens.llm.shared import kept, table
from flowlens.llm.words import HashIndex, byte_strings, mix, slices, split_words, sums_by_text, text_bytes

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048               # tokens that fit the context of a model

_NEVER = np.iinfo(np.int32).max
_OTHER, _LETTER, _DIGIT = 0, 1, 2
_CLASS = np.array([_LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _OTHER for b in range(128)])
# Letters that an apostrophe takes along: one, or two of a kind.
_APOSTROPHE = ord("'")
_SHORT_ENDINGS = [ord(x) for x in "stmd"]
_LONG_ENDINGS = [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairMerges:
    """The merge list of a vocabulary.  Symbols 0 to 255 are bytes, 256 to 511 bytes that end a pre-token."""

    def __init__(self, merges: list[tuple[str, str]], word_end: str):
        byte_of = _byte_characters()
        number = dict(byte_of) | {c + word_end: b + 256 for c, b in byte_of.items()}
        edges = {name: (symbol, symbol) for name, symbol in number.items()}
        pairs = np.zeros((len(merges), 2), np.int64)
        self.result = np.zeros(len(merges), np.int64)
        self.touching = np.zeros((512, 512), bool)
        for rank, (left, right) in enumerate(merges):
            pairs[rank] = number[left], number[right]
            self.result[rank] = number.setdefault(left + right, len(number))
            self.touching[edges[left][1], edges[right][0]] = True
            edges[left + right] = edges[left][0], edges[right][1]
        self.symbols = len(number)
        # If an earlier rank takes up what a merge gives, its places in a sequence have to merge one after the other.
        used = np.full(self.symbols, _NEVER, np.int64)
        for column in (0, 1):
            np.minimum.at(used, pairs[:, column], np.arange(len(pairs)))
        self.in_turn = used[self.result] < np.arange(len(pairs))
        keys = mix((pairs[:, 0] * self.symbols + pairs[:, 1]).astype(np.uint64))
        order = np.argsort(keys)
        self.index, self.rank_at = HashIndex(keys[order], 1), order.astype(np.int32)

    def ranks(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pairs that begin at the places ``at``; ``_NEVER`` for those that do not merge."""
        found = self.index.find(mix((symbols[at] * self.symbols + symbols[at + 1]).astype(np.uint64)))
        return np.where(found >= 0, self.rank_at[found], _NEVER)

    def token_counts(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """How many tokens the symbols of each sequence give; ``last`` marks where a sequence ends."""
        owner = np.cumsum(last) - last
        counts = np.zeros(int(last.sum()), np.int64)
        last = last.copy()
        last[:-1] |= ~self.touching[symbols[:-1], symbols[1:]]
        rank = np.full(len(symbols), _NEVER, np.int32)
        inner = np.flatnonzero(~last)
        rank[inner] = self.ranks(symbols, inner)
        while len(symbols):
            ends = np.flatnonzero(last)
            size = np.diff(ends, prepend=-1)
            lowest = np.minimum.reduceat(rank, ends - size + 1)
            live = lowest < _NEVER
            if not live.all():
                np.add.at(counts, owner[ends[~live]], size[~live])
                keep = np.repeat(live, size)
                symbols, last, rank, owner = symbols[keep], last[keep], rank[keep], owner[keep]
                lowest, size = lowest[live], size[live]
            lowest = np.repeat(lowest, size)
            chosen = self._places(np.flatnonzero(rank == lowest), rank, last)
            symbols[chosen] = self.result[rank[chosen]]
            last[chosen] = last[chosen + 1]
            left = np.ones(len(symbols), bool)
            left[chosen + 1] = False
            symbols, last, rank, owner = symbols[left], last[left], rank[left], owner[left]
            # Pairs with a new symbol on either side get a new rank.
            new = np.zeros(len(symbols) + 1, bool)
            new[chosen - np.arange(len(chosen))] = True
            new = np.flatnonzero(new[:-1] | new[1:])
            rank[new] = _NEVER
            new = new[~last[new]]
            rank[new] = self.ranks(symbols, new)
        return counts

    def _places(self, chosen: np.ndarray, rank: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The places of lowest rank that merge in this step, from the left and without overlaps."""
        if not len(chosen):
            return chosen
        new = np.diff(chosen, prepend=-2) > 1
        run = np.maximum.accumulate(np.where(new, np.arange(len(chosen)), 0))
        places = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
        if self.in_turn[rank[places]].any():
            sequence = (np.cumsum(last) - last)[places]
            places = places[~self.in_turn[rank[places]] | (np.diff(sequence, prepend=-1) > 0)]
        return places


class TokenCounter:
    """Token counts of texts as the library of the vocabulary file gives them."""

    def __init__(self, vocabulary: bytes):
        rules = json.loads(vocabulary)
        model = rules["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError("the vocabulary has to be byte-pair encoding with word ends")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = PairMerges(merges, model["end_of_word_suffix"])
        tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.normaliser, self.cutter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = [t["content"] for t in sorted(rules["added_tokens"], key=lambda t: -len(t["content"]))]
        self.at_special = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.byte_of = np.zeros(512, np.uint8)
        for character, byte in _byte_characters().items():
            self.byte_of[ord(character)] = byte

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of every text."""
        words = split_words(texts)
        if not len(words.start):
            return np.zeros(len(texts), np.int64)
        distinct = byte_strings(words.data, words.start, words.end).dictionary_encode()
        return sums_by_text(self._of_words(distinct.dictionary)[distinct.indices.to_numpy()], words.first)

    def _of_words(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """The number of tokens of every word; words hold no ASCII white space."""
        data, offsets = text_bytes(words.cast(pa.large_string()))
        plain = np.ones(len(words), bool)
        plain[np.repeat(np.arange(len(words)), np.diff(offsets))[data >= 0x80]] = False
        for content in self.special:
            plain &= ~pc.match_substring(words, content).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(words), np.int64)
        parts = []
        for at, cut in ((np.flatnonzero(plain), cut_plain_words), (np.flatnonzero(~plain), self._cut)):
            pieces, owner, others = cut(words.take(pa.array(at)))
            parts.append((pieces, at[owner]))
            counts[at] += others
        distinct = pa.concat_arrays([p for p, _ in parts]).dictionary_encode()
        if len(distinct):
            data, offsets = text_bytes(distinct.dictionary.cast(pa.large_string(), safe=False))
            last = np.zeros(len(data), bool)
            last[offsets[1:] - 1] = True
            of_piece = self.merges.token_counts(data + np.int64(256) * last, last)
            of_piece = of_piece[distinct.indices.to_numpy()]
            counts += np.bincount(np.concatenate([o for _, o in parts]), of_piece, len(words)).astype(np.int64)
        return counts

    def _cut(self, words: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
        """The pre-tokens of words of any characters, the word of each, and the special tokens in every word."""
        found, owner, special = [], [], np.zeros(len(words), np.int64)
        for at, word in enumerate(words.cast(pa.large_string()).to_pylist()):
            texts = self.at_special.split(word)
            special[at] = len(texts) - 1
            pieces = [p for t in texts for p, _ in self.cutter.pre_tokenize_str(self.normaliser.normalize_str(t))]
            found += pieces
            owner += [at] * len(pieces)
        data = self.byte_of[np.frombuffer("".join(found).encode("utf-32-le"), np.uint32)]
        end = np.cumsum([len(p) for p in found], dtype=np.int64)
        return byte_strings(data, np.append(0, end)[:-1], end), np.array(owner, np.int64), special


def cut_plain_words(words: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray, int]:
    """The pre-tokens of ASCII words, in lower case, and the word of each: runs of letters, single digits,
    runs of other characters, and an apostrophe with the ending that it takes along."""
    data, offsets = text_bytes(words.cast(pa.large_string()))
    size = len(data)
    data = np.append(np.where((data >= 65) & (data <= 90), data + 32, data), [0, 0, 0]).astype(np.uint8)
    kind = _CLASS[data]
    new_word = np.zeros(size + 3, bool)
    new_word[offsets] = True
    new = new_word | (kind == _DIGIT)
    new[1:] |= kind[1:] != kind[:-1]
    at = np.flatnonzero(new[:size] & (data[:size] == _APOSTROPHE))
    at = at[(kind[at + 1] == _LETTER) & ~new_word[at + 1]]
    short = np.isin(data[at + 1], _SHORT_ENDINGS)
    long = np.isin(data[at + 1].astype(np.int64) << 8 | data[at + 2], _LONG_ENDINGS) & ~new_word[at + 2]
    new[at[short | long] + 1] = False
    new[at[short] + 2] = True
    new[at[long] + 3] = True
    start = np.flatnonzero(new[:size])
    owner = np.searchsorted(offsets, start, "right") - 1
    return byte_strings(data[:size], start, np.append(start[1:], size)[:len(start)]), owner, 0


def read_vocabulary(path: str | None = None) -> bytes:
    """The bytes of a tokenizer file; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def _counter(vocabulary: Broadcast, key: str):
    @F.arrow_udf(T.StructType().add("n_bytes", "long").add("n_tokens", "long"))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = kept("token counter", key, lambda: TokenCounter(vocabulary.value))
        for texts in batches:
            done = [pa.array([], pa.struct([("n_bytes", pa.int64()), ("n_tokens", pa.int64())]))]
            for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
                column = part.column("text")
                sizes = np.diff(text_bytes(column)[1])
                done.append(pa.StructArray.from_arrays([pa.array(sizes), pa.array(counter.count(column))],
                                                       ["n_bytes", "n_tokens"]))
            yield pa.concat_arrays(done)

    return count


def count_tokens(docs: DataFrame, text: str = "text", column: str = "size", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with a struct ``column``: the UTF-8 bytes and tokens of the whole text (0 for null).

    ``vocabulary`` is the path of a tokenizer file that this process can read."""
    rules = read_vocabulary(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(rules)
    return docs.withColumn(column, _counter(shared, hashlib.sha256(rules).hexdigest())(text))


def document_sizes(spark: SparkSession, data_dir: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a model's context holds."""
    sized = count_tokens(table(spark, data_dir, "documents").select("doc_id", "text"))
    return sized.select("doc_id", "size.*", (F.col("size.n_tokens") > limit).alias("over_limit"))
