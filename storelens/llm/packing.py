"""Packing tokenized documents into training sequences with next to no padding.

Only the number of pieces of each length decides how to pack, and there are no
more lengths than a sequence has tokens, so the plan is made from that small
table whatever the corpus's size.  Longest first, a piece's gap is looked up
among the sums of one, two and three lengths still in stock; a combination that
fills it exactly is used as often as the stock allows.  What has no such
complement goes to the fullest sequences that still take it.

Spark numbers the pieces of each length, and the plan says where the n-th piece
of a length lies.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm import bpe
from storelens.llm.encoding import QuickEncoder
from storelens.operators.settle import settle

CAPACITY = 1024
PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint, ids: binary>>"
# Pieces numbered together: one task sorts at most this many.
BLOCK_BITS = 16
# A piece's length and number share one 64-bit key.
NUMBER_BITS = 48


class Stock:
    """How many pieces of each length are left, with an index of the sums of two."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        has = np.flatnonzero(self.left)
        self.pairs = np.bincount((has[:, None] + has).ravel(), minlength=2 * capacity + 2)

    def take(self, combination: tuple[int, ...]) -> int:
        """Use a combination as often as possible; returns how often."""
        uses = Counter(combination)
        times = min(int(self.left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            self.left[length] -= n * times
            if times and not self.left[length]:
                others = np.flatnonzero(self.left)
                self.pairs[others + length] -= 2
                self.pairs[2 * length] -= 1
        return times

    def fill(self, first: int, gap: int, most: int) -> tuple[int, ...]:
        """Lengths in stock, beside one piece of length ``first``, that fill ``gap``.

        Up to ``most`` lengths that fill it exactly are best, the fewest of all;
        where there are none, the longest piece that fits goes in, and the rest of
        the gap is looked up again.
        """
        taken = [first]
        self.left[first] -= 1
        while (fits := np.flatnonzero(self.left[:gap + 1])).size:
            exact = ((gap,) if self.left[gap] else None) or (
                most > 1 and self._pair(gap)) or (most > 2 and self._triple(gap))
            for length in exact or (int(fits[-1]),):
                taken.append(length)
                self.left[length] -= 1
                gap -= length
        np.add.at(self.left, taken, 1)
        return tuple(taken[1:])

    def _pair(self, total: int) -> tuple[int, ...] | None:
        """Two lengths of this sum, as equal as possible, to save the short ones."""
        if total < 2 or not self.pairs[total]:
            return None
        longer = np.arange((total + 1) // 2, total)
        fits = (self.left[longer] > 0) & (self.left[total - longer] > (2 * longer == total))
        at = int(fits.argmax())
        return (int(longer[at]), total - int(longer[at])) if fits[at] else None

    def _triple(self, total: int) -> tuple[int, ...] | None:
        longest = np.arange(total - 2, 0, -1)
        for length in longest[(self.left[longest] > 0) & (self.pairs[total - longest] > 0)].tolist():
            self.left[length] -= 1
            rest = self._pair(total - length)
            self.left[length] += 1
            if rest:
                return (length, *rest)
        return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """Which lengths lie together in a sequence, and in how many sequences they do.

    Looking for longer sums at once leaves fewer gaps in large corpora, more in
    small ones, so all three depths are planned and the one with the fewest
    sequences counts.
    """
    return min((_plan(counts, capacity, most) for most in (3, 2, 1)),
               key=lambda plan: sum(times for _, times in plan))


def _plan(counts: dict[int, int], capacity: int, most: int) -> list[tuple[Counter, int]]:
    stock, plan = Stock(counts, capacity), []
    for length in range(capacity, 0, -1):
        while stock.left[length]:
            lengths = (length, *stock.fill(length, capacity - length, most))
            plan.append((Counter(lengths), stock.take(lengths)))
    return plan


class Places:
    """Where the n-th piece (from 0) of each length lies under a plan."""

    def __init__(self, plan: list[tuple[Counter, int]]):
        rows, numbered, sequence = [(0, 0, 1, 0, 0)], Counter(), 0
        for content, times in plan:
            offset = 0
            for length, each in sorted(content.items(), reverse=True):
                rows.append(((length << NUMBER_BITS) + numbered[length], sequence, each, offset, length))
                numbered[length] += each * times
                offset += each * length
            sequence += times
        self.first, self.sequence, self.each, self.offset, self.length = np.array(sorted(rows), np.int64).T

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << NUMBER_BITS) + number
        at = np.searchsorted(self.first, key, "right") - 1
        nth = key - self.first[at]
        return (self.sequence[at] + nth // self.each[at],
                self.offset[at] + nth % self.each[at] * self.length[at])


def cut_into_pieces(docs: DataFrame, source: str, end: int, text: str = "text",
                    capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document, with the document's other columns.

    A document's tokens are its text's ids under the tokenizer whose JSON text is
    ``source``, and the id ``end``; a null text counts as empty.  Only documents
    over ``capacity`` are cut, so that all pieces but the first are full.  New
    columns, which replace any of the same names: ``piece`` (from 0), ``start``,
    ``length``, ``ids_crc32``, and with ``keep_ids`` also ``ids`` (little-endian,
    32 bits each).
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(bpe.Vocabulary(source))
    last = np.uint32(end).tobytes()

    @F.pandas_udf(PIECES)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = QuickEncoder(vocabulary.value)
        for texts in batches:
            yield pd.Series([_pieces(ids + last, capacity, keep_ids) for ids in encoder.encode(texts.tolist())],
                            dtype=object)

    new = ["piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    others = [c for c in docs.columns if c not in (text, *new)]
    return docs.select(*others, F.explode(cut(F.col(text))).alias("_cut")).select(
        *others, *[f"_cut.{c}" for c in new])


def _pieces(ids: bytes, capacity: int, keep_ids: bool) -> list[dict]:
    total = len(ids) // 4
    ends = range((total - 1) % capacity + 1, total + 1, capacity)
    out, start = [], 0
    for piece, end in enumerate(ends):
        part = ids[4 * start:4 * end]
        out.append({"piece": piece, "start": start, "length": end - start,
                    "ids_crc32": zlib.crc32(part), "ids": part if keep_ids else None})
        start = end
    return out


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each lies in and its ``offset`` there.

    Lengths must lie between 1 and ``capacity``.  Sequences are numbered from 0 and
    filled from offset 0 without gaps.  Equal rows are separate pieces; an empty
    table gives an empty one.
    """
    rows = settle(pieces.drop("sequence_id", "offset").withColumn(
        "_row", F.monotonically_increasing_id()), "pieces")
    counts = {int(n): c for n, c in rows.groupBy(length).count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths from {min(counts)} to {max(counts)} don't fit sequences of {capacity}")
    places = Places(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        found = places.find(lengths.to_numpy(np.int64), numbers.to_numpy(np.int64))
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), found)))

    block = rows.withColumn("_block", F.shiftright("_row", BLOCK_BITS))
    before = block.groupBy("_block", length).count().select(
        "_block", length, (F.sum("count").over(
            Window.partitionBy(length).orderBy("_block")) - F.col("count")).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("_block", length).orderBy("_row"))
    return block.withColumn("_nth", nth).join(before, ["_block", length]).select(
        *[c for c in rows.columns if c != "_row"],
        place(F.col(length), F.col("_before") + F.col("_nth") - 1).alias("_place")).select(
        "*", "_place.*").drop("_place")


def token_sequences(packed: DataFrame) -> DataFrame:
    """The tokens of each sequence (``sequence_id``, ``ids``), from packed pieces with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p.ids)).alias("ids"))
