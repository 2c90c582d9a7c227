"""Benchmark passages in training documents.

The benchmark's word windows go to every executor as a sorted hash table.  A
document's words become benchmark word numbers; only windows made of benchmark
words alone are hashed, looked up, and then verified word by word.  A benchmark
over the size bound is taken in slices, one table at a time, so an executor's
memory stays bounded whatever the benchmark's size.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Benchmark text, in characters, of one table: some 50 MB once indexed.
SLICE_CHARS = 4_000_000
FOUND = "n_words long, hits array<int>, items array<string>"

# Lower-cases A-Z and blanks every other ASCII character but digits and a-z, so
# that words are what split() gives.  Letters beyond ASCII stay as they are.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_FOLD).split()


@dataclass
class Windows:
    """All benchmark windows of one length: sorted hashes, words, and items."""

    hashes: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[tuple[int, ...], int]]) -> Windows:
        words = np.array([w for w, _ in rows], np.int32)
        items = np.array([i for _, i in rows], np.int32)
        words, inverse = np.unique(words, axis=0, return_inverse=True)
        hashes = _hash(words)
        order = np.argsort(hashes, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        of_row = rank[inverse.reshape(-1)]
        by_window = np.argsort(of_row, kind="stable")
        starts = np.searchsorted(of_row[by_window], np.arange(len(order) + 1))
        return cls(hashes[order], words[order], starts, items[by_window])

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``numbers`` where a window begins, and which window."""
        size = self.words.shape[1]
        if len(numbers) < size:
            return np.zeros(0, int), np.zeros(0, int)
        known = np.concatenate([[0], np.cumsum(numbers > 0)])
        at = np.flatnonzero(known[size:] - known[:-size] == size)
        seen = numbers[at[:, None] + np.arange(size)]
        hashes = _hash(seen)
        first = np.searchsorted(self.hashes, hashes)
        last = np.searchsorted(self.hashes, hashes, "right")
        hits = [(np.zeros(0, int), np.zeros(0, int))]
        for step in range(int((last - first).max(initial=0))):  # over 1 only if hashes collide
            on = np.flatnonzero(first + step < last)
            same = on[(self.words[first[on] + step] == seen[on]).all(axis=1)]
            hits.append((at[same], first[same] + step))
        return tuple(np.concatenate(x) for x in zip(*hits))


def _hash(words: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words), np.uint64)
    for column in words.T:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Index:
    """The windows of benchmark items: every run of ``size`` words of an item, or
    the whole item if it has fewer."""

    def __init__(self, items: list[tuple[str, str | None]], size: int = WINDOW):
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        rows: dict[int, set] = {}
        for i, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            width = min(size, len(words))
            if width:
                rows.setdefault(width, set()).update(
                    (tuple(words[k:k + width]), i) for k in range(len(words) - width + 1))
        self.windows = [Windows.of(sorted(r)) for _, r in sorted(rows.items())]

    def scan(self, text: str | None) -> tuple[int, np.ndarray, list[str]]:
        """Word count, positions of words inside windows found, and ids of their items."""
        words = words_of(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        hit = np.zeros(len(words), bool)
        items: set[int] = set()
        for table in self.windows:
            at, which = table.find(numbers)
            for k in range(table.words.shape[1] if len(at) else 0):
                hit[at + k] = True
            for w in np.unique(which):
                items.update(table.items[table.starts[w]:table.starts[w + 1]].tolist())
        names = {self.names[i] for i in items} - {None}
        return len(words), np.flatnonzero(hit).astype(np.int32), sorted(names)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item: str = "item_id", item_text: str = "text", size: int = WINDOW,
                  found: str = "found", slice_chars: int = SLICE_CHARS) -> DataFrame:
    """``docs`` with a struct ``found``: ``n_words``, the positions ``hits`` of words
    inside any window of the benchmark, and the ``items`` (ids as strings) whose
    windows occur.  A column already called ``found`` is replaced.

    Words are runs of ASCII letters and digits, A-Z lower-cased, and of all
    characters beyond ASCII.  Null and empty texts have no words and match
    nothing, on either side.  Hits of an item without an id count, but name none.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = -(-chars // slice_chars) or 1
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == k)
        index = spark.sparkContext.broadcast(Index([tuple(r) for r in part.collect()], size))
        now = _scanner(index)(F.col(text))
        if k == 0:
            docs = docs.withColumn(found, now)
        else:
            both = docs.checkpoint().withColumn("_now", now)
            docs = both.withColumn(found, F.struct(
                F.col("_now.n_words").alias("n_words"), *[
                    F.array_sort(F.array_union(f"{found}.{c}", f"_now.{c}")).alias(c)
                    for c in ("hits", "items")])).drop("_now")
    return docs


def _scanner(index: Broadcast):
    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.value.scan(t) for t in texts],
                            columns=["n_words", "hits", "items"])

    return scan


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                     drop_share: float = 0.0, **options) -> DataFrame:
    """``docs`` without benchmark passages.

    A document goes if more than ``drop_share`` of its words were hit; from the
    others only the hit words are cut, with what stands between them.
    ``drop_share`` 0 removes every document with a hit, 1 only cuts.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, h) if h is not None and len(h) else t
                          for t, h in zip(texts, hits)], dtype=object)

    found = find_passages(docs, benchmark, text, found="_found", **options)
    kept = found.where(F.size("_found.hits") <= drop_share * F.col("_found.n_words"))
    if drop_share > 0:
        kept = kept.withColumn(text, cut(F.col(text), F.col("_found.hits")))
    return kept.drop("_found")


def cut_words(text: str, hits: np.ndarray) -> str:
    """``text`` without the words at positions ``hits`` and what separates neighbours."""
    raw = text.encode("utf-8")
    spans = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_FOLD))]
    out, at = [], 0
    for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1):
        out.append(raw[at:spans[run[0]][0]])
        at = spans[run[-1]][1]
    return b"".join([*out, raw[at:]]).decode("utf-8")
