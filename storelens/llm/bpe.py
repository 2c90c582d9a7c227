"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are cut into pre-tokens; each distinct one of a batch is encoded once.
The byte symbols of all of them lie in one flat array.  A round looks up every
neighbouring pair by binary search over the sorted pair keys, finds each word's
lowest rank, and merges it everywhere in that word; words without a pair left
drop out.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pre-tokens of byte-level BPE: contractions, letters, digits and other marks,
# each with one leading space, and white space.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same for texts without characters that Python's own classes see otherwise,
# in half the time.
PLAIN_PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+"
                   r"|\s+(?!\S)|\s+")
NOT_PLAIN = "[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]"
NO_PAIR = np.iinfo(np.int32).max
# Longer words would need very many rounds; a heap merges them one by one.
LONG_WORD = 2_000
# Pre-tokens remembered between batches of a task.
REMEMBERED = 500_000


class Vocabulary:
    """Merge ranks and token bytes, read from a tokenizer's JSON text."""

    def __init__(self, source: str):
        model = json.loads(source)
        ids = model["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in model["model"]["merges"]]
        letters = _byte_letters()
        self.size = max([*ids.values(), *(t["id"] for t in model["added_tokens"])]) + 1
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.byte_ids = np.array([ids[c] for c in letters], np.int64)
        back = {c: b for b, c in enumerate(letters)}
        self.bytes = [b""] * self.size
        for token, i in ids.items():
            self.bytes[i] = bytes(back[c] for c in token) if set(token) <= back.keys() else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.by_pair = dict(zip(keys.tolist(), range(len(keys))))


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if it is printable Latin-1, else the next one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def merge_rounds(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The token ids of each word, as little-endian 32-bit integers."""
    out = [b""] * len(words)
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    rank = _ranks(symbols, owner, np.arange(len(symbols)), vocabulary)
    while len(symbols):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        counts = np.diff(starts, append=len(symbols))
        lowest = np.minimum.reduceat(rank, starts)
        over = lowest == NO_PAIR
        done = np.repeat(over, counts)
        ids, ends = symbols[done].astype("<u4").tobytes(), np.cumsum(4 * counts[over])
        for word, end, size in zip(*(x.tolist() for x in (
                owner[starts[over]], ends, 4 * counts[over]))):
            out[word] = ids[end - size:end]
        # In a run of equal symbols only every other pair merges, from the left.
        where = np.flatnonzero((rank == np.repeat(lowest, counts)) & ~done)
        run = np.flatnonzero(np.diff(where, prepend=-2) != 1)
        nth = np.arange(len(where)) - np.repeat(run, np.diff(run, append=len(where)))
        where = where[nth % 2 == 0]
        symbols[where] = vocabulary.merged[rank[where]]
        keep = ~done
        keep[where + 1] = False
        place = np.cumsum(keep) - 1
        symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
        merged = place[where]
        for changed in (merged, merged[merged > 0] - 1):
            rank[changed] = _ranks(symbols, owner, changed, vocabulary)
    return out


def _ranks(symbols: np.ndarray, owner: np.ndarray, at: np.ndarray,
           vocabulary: Vocabulary) -> np.ndarray:
    """Merge ranks of the symbols at ``at`` with the next one of the same word."""
    after = np.minimum(at + 1, len(symbols) - 1)
    pair = symbols[at] * vocabulary.size + symbols[after]
    found = np.minimum(np.searchsorted(vocabulary.keys, pair), len(vocabulary.keys) - 1)
    known = (vocabulary.keys[found] == pair) & (owner[at] == owner[after]) & (after > at)
    return np.where(known, vocabulary.ranks[found], NO_PAIR)


def merge_long(word: bytes, vocabulary: Vocabulary) -> bytes:
    """As ``merge_rounds`` for one long word, in time that grows as n log n."""
    symbols = vocabulary.byte_ids[np.frombuffer(word, np.uint8)].tolist()
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(symbols):
            key = symbols[i] * vocabulary.size + symbols[after[i]]
            if (rank := vocabulary.by_pair.get(key)) is not None:
                heapq.heappush(heap, (rank, i, key))

    for i in range(len(symbols)):
        offer(i)
    while heap:
        rank, i, key = heapq.heappop(heap)
        j = after[i]
        if symbols[i] < 0 or j >= len(symbols) or symbols[i] * vocabulary.size + symbols[j] != key:
            continue
        symbols[i], symbols[j], after[i] = int(vocabulary.merged[rank]), -1, after[j]
        if after[j] < len(symbols):
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return np.array([s for s in symbols if s >= 0], "<u4").tobytes()


class Encoder:
    """Encodes texts to little-endian 32-bit token ids, and back."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.pre_token, self.plain = regex.compile(PRE_TOKEN), re.compile(PLAIN_PRE_TOKEN)
        self.not_plain = re.compile(NOT_PLAIN)
        self.special = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(vocabulary.special, key=len, reverse=True)) + ")") \
            if vocabulary.special else None

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; special tokens in a text become their own id."""
        cut = [self._pre_tokens(t or "") for t in texts]
        new = list({w for words in cut for w in words if w not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list({w for words in cut for w in words})
        raw = [w.encode("utf-8") for w in new]
        short = [i for i, w in enumerate(raw) if len(w) <= LONG_WORD]
        for i, ids in zip(short, merge_rounds([raw[i] for i in short], self.vocabulary)):
            self.known[new[i]] = ids
        for i, w in enumerate(raw):
            if len(w) > LONG_WORD:
                self.known[new[i]] = merge_long(w, self.vocabulary)
        for token, i in self.vocabulary.special.items():
            self.known[token] = np.uint32(i).tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def _pre_tokens(self, text: str) -> list[str]:
        find = (self.pre_token if self.not_plain.search(text) else self.plain).findall
        if not any(token in text for token in self.vocabulary.special):
            return find(text)
        return [w for part in self.special.split(text) for w in (
            [part] if part in self.vocabulary.special else find(part))]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.vocabulary.bytes.__getitem__, tokens)).decode("utf-8", "replace")


class Tokenizer:
    """Column functions for one tokenizer; ``source`` is the text of its JSON file."""

    def __init__(self, docs: DataFrame, source: str):
        vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(source))

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = Encoder(vocabulary.value)
            for texts in batches:
                parts = [texts[k:k + 200] for k in range(0, len(texts), 200)]
                yield pd.Series([x for p in parts for x in encoder.encode(p.tolist())], dtype=object)

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = Encoder(vocabulary.value)
            for ids in batches:
                yield pd.Series([encoder.decode(i or b"") for i in ids], dtype=object)

        self.encode, self.decode = encode, decode
