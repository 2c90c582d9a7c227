"""Which tokens of two tokenizers cover the same text, and how often in a corpus.

Both tokenizations of a text are sorted lists of byte offsets where tokens end,
so aligning them is a merge.  The merge's path is cut into pieces of equal work:
a binary search along a diagonal finds how far either list has come there, and
all pieces are then walked at once, one numpy step for each position in a
piece.  Every piece emits the overlaps it passes; the tokens between two common
ends form a group, which may begin in one piece and end in a later one.

Counting pairs over a whole corpus needs all documents twice.  The first pass
writes each document's overlaps, numbered within a parcel of documents, and
each parcel's distinct pairs.  The pairs are summed and sent back to the parcels
that asked for them, so no task ever holds the counts of the whole corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm import bpe
from storelens.llm.encoding import QuickEncoder
from storelens.operators.settle import settle

# Ends merged by one piece of the path.
PIECE = 32
# Texts aligned together, and documents counted together, in characters.
CHUNK_CHARS = 500_000
PARCEL_CHARS = 8_000_000


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, ...]:
    """Overlapping tokens of two tokenizations of the same bytes.

    ``a`` and ``b`` are the tokens' ends, rising, with the same last end.  Returns
    the overlaps in order, as positions in ``a`` and in ``b``, and whether both
    tokens end together there.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    past_a, past_b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    while (low < high).any():  # of equal ends, that of ``a`` comes first
        middle = (low + high) // 2
        first = past_a[middle] <= past_b[diagonal - middle - 1]
        open_ = low < high
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, diagonal - low
    steps = np.empty((3, piece, len(diagonal)), np.int64)
    for step in range(piece):
        end_a, end_b = past_a[i], past_b[j]
        from_a = end_a <= end_b
        # An end of ``b`` that has just closed a group covers nothing more.
        seen = ~from_a & (i > 0) & (a[i - 1] == end_b)
        steps[:, step] = i, j, np.where(seen, -1, end_a == end_b)
        i, j = np.minimum(i + from_a, len(a)), np.minimum(j + ~from_a, len(b))
    i, j, together = steps.transpose(0, 2, 1).reshape(3, -1)[:, :total]
    real = together >= 0
    return i[real], j[real], together[real] > 0


@dataclass
class Aligned:
    """The alignment of several texts: numbers of each, and all overlaps in a row."""

    counts: np.ndarray  # for each text: tokens of A, tokens of B, groups, overlaps
    groups: list[str]  # digest of each text's groups
    pairs: np.ndarray  # distinct overlaps as id of A * size of B + id of B
    holders: np.ndarray  # how many of the texts hold each pair
    overlaps: np.ndarray  # all overlaps, as positions in ``pairs``


class Aligner:
    """Tokenizes texts twice and aligns the results."""

    def __init__(self, a: bpe.Vocabulary, b: bytes):
        self.a, self.a_bytes = QuickEncoder(a, special=False), a.bytes
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        self.size = self.b.get_piece_size()
        self.b_bytes = [self._piece(k) for k in range(self.size)]
        self.a_length = np.array(list(map(len, self.a_bytes)))
        self.b_length = np.array(list(map(len, self.b_bytes)))
        # Each id as text with what follows it: in A "," or "|", in B "," or ";".
        self.shown = [f"{k}{mark}".encode() for size, marks in ((len(self.a_bytes), ",|"), (self.size, ",;"))
                      for mark in marks for k in range(size)]

    def _piece(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str | None]) -> Aligned:
        texts = [" " + t if t else "" for t in texts]
        ids_a = [np.frombuffer(x, "<u4").astype(np.int64) for x in self.a.encode(texts)]
        ids_b = [np.array(x, np.int64) for x in self.b.encode([t[1:] for t in texts], num_threads=1)]
        none = np.zeros(0, np.int64)
        for k, text in enumerate(texts):  # byte-level BPE keeps every byte; pieces may not
            if b"".join(map(self.b_bytes.__getitem__, ids_b[k].tolist())) != text.encode():
                ids_a[k] = ids_b[k] = none
        n_a, n_b = (np.array(list(map(len, ids)), np.int64) for ids in (ids_a, ids_b))
        a, b = np.concatenate([none, *ids_a]), np.concatenate([none, *ids_b])
        i, j, together = merge_path(np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b]))
        counts = np.stack([n_a, n_b, _per_text(i[together], n_a), _per_text(i, n_a)])
        overlaps, pairs = pd.factorize(a[i] * self.size + b[j])
        held = pd.unique(np.repeat(np.arange(len(texts)), counts[3]) * len(pairs) + overlaps)
        holders = np.bincount(held % max(len(pairs), 1), minlength=len(pairs))
        return Aligned(counts, self._digests(a, b, i[together], j[together], n_a + n_b),
                       pairs, holders, overlaps.astype(np.uint32))

    def _digests(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                 lengths: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[last_a] = ends_b[last_b] = 1
        before = np.concatenate([[-1], last_a]), np.concatenate([[-1], last_b])
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before[1][group_a] + 1] = a + ends_a * len(self.a_bytes)
        order[np.arange(len(b)) + before[0][group_b + 1] + 1] = (
            b + ends_b * self.size + 2 * len(self.a_bytes))
        out, start = [], 0
        for end in np.cumsum(lengths).tolist():
            text = b"".join(map(self.shown.__getitem__, order[start:end].tolist()))
            out.append(hashlib.sha256(text[:-1]).hexdigest() if text else "")
            start = end
        return out


def _per_text(at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many of the rising positions ``at`` fall to each text."""
    return np.diff(np.searchsorted(at, np.cumsum(lengths)), prepend=0)


def align(docs: DataFrame, a: str, b: bytes, id: str = "doc_id", text: str = "text",
          parcel_chars: int = PARCEL_CHARS) -> DataFrame:
    """Align all texts under a byte-level BPE tokenizer (A, the text of its JSON file)
    and a sentencepiece model (B, the file's bytes); both see a space before the text.

    The result holds documents in parcels, for ``pair_counts`` and ``documents``.
    Null and empty texts, and those that either tokenizer doesn't give back byte for
    byte, have no tokens.  Repeated rows count as separate documents.
    """
    models = docs.sparkSession.sparkContext.broadcast((bpe.Vocabulary(a), b))

    def parcels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, parcel = Aligner(*models.value), TaskContext.get().partitionId() << 32
        parts: list[tuple[list, Aligned]] = []
        chars = 0
        for batch in batches:
            sizes = np.cumsum(batch.text.str.len().fillna(0).to_numpy(np.int64))
            for _, chunk in batch.groupby(sizes // CHUNK_CHARS):
                parts.append((chunk.id.tolist(), aligner.align(chunk.text.tolist())))
                chars += int(chunk.text.str.len().sum())
                if chars >= parcel_chars:
                    yield _parcel(parcel, parts)
                    parcel, parts, chars = parcel + 1, [], 0
        if parts:
            yield _parcel(parcel, parts)

    rows = docs.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"))
    made = rows.mapInPandas(parcels, "parcel long, ids array<string>, counts array<array<long>>, "
                            "groups array<string>, overlaps binary, pairs array<long>, holders array<int>")
    return settle(made.withColumn("size_b", F.lit(_size(b))), "alignment").withColumn(
        "ids", F.col("ids").cast(f"array<{docs.schema[id].dataType.simpleString()}>"))


def _size(model: bytes) -> int:
    return sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()


def _parcel(parcel: int, parts: list[tuple[list, Aligned]]) -> pd.DataFrame:
    """One row: the documents' numbers, their overlaps as positions in the list of
    distinct pairs, and how many of these documents hold each pair."""
    aligned = [x for _, x in parts]
    counts = np.concatenate([x.counts for x in aligned], axis=1)
    which, pairs = pd.factorize(np.concatenate([x.pairs for x in aligned]))
    holders = np.bincount(which, np.concatenate([x.holders for x in aligned]), len(pairs))
    at = np.cumsum([0, *[len(x.pairs) for x in aligned]])
    overlaps = b"".join(which[start:][x.overlaps].astype("<u4").tobytes() for start, x in zip(at, aligned))
    return pd.DataFrame({
        "parcel": [parcel], "ids": [[k for ids, _ in parts for k in ids]], "counts": [list(counts)],
        "groups": [[g for x in aligned for g in x.groups]], "overlaps": [zstandard.compress(overlaps, 1)],
        "pairs": [pairs], "holders": [holders.astype(np.int32)]})


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each overlapping pair of token ids (``a``, ``b``)."""
    each = aligned.select("size_b", F.arrays_zip("pairs", "holders").alias("p")).select(
        "size_b", F.inline("p"))
    return each.groupBy("pairs", "size_b").agg(F.sum("holders").alias("documents")).select(
        F.expr("pairs div size_b").alias("a"), (F.col("pairs") % F.col("size_b")).alias("b"), "documents")


def documents(aligned: DataFrame, id: str = "doc_id") -> DataFrame:
    """One row per document: its tokens (``n_a``, ``n_b``), groups and overlaps
    (``n_links``), overlaps whose pair no other pair of the same A token surpasses in
    the corpus (``n_best``), the summed counts of all its overlaps (``count_sum``),
    and the digest of its groups ('' without tokens)."""
    counts = settle(pair_counts(aligned), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    known = counts.join(highest, "a").select(
        "a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    asked = aligned.select("parcel", "size_b", F.posexplode("pairs").alias("at", "pair")).select(
        "parcel", "at", F.expr("pair div size_b").alias("a"), (F.col("pair") % F.col("size_b")).alias("b"))
    answers = asked.join(known, ["a", "b"]).groupBy("parcel").agg(
        F.collect_list(F.struct("at", "documents", "best")).alias("answers"))
    told = aligned.join(answers, "parcel", "left").select(
        F.col("ids").cast("array<string>").alias("ids"), "counts", "groups", "overlaps",
        *[F.col(f"answers.{c}").alias(c) for c in ("at", "documents", "best")])
    result = told.mapInPandas(_totals, "id string, n_a long, n_b long, n_groups long, n_links long, "
                              "n_best long, count_sum long, groups_sha256 string")
    return result.withColumnRenamed("id", id).withColumn(
        id, F.col(id).cast(aligned.schema["ids"].dataType.elementType))


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            counts = np.stack(row.counts)
            out = pd.DataFrame({"id": row.ids, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts))})
            which = np.frombuffer(zstandard.decompress(row.overlaps), "<u4")
            ends = np.cumsum(counts[3])
            for name, values in (("n_best", row.best), ("count_sum", row.documents)):
                by_pair = np.zeros(len(row.at) if row.at is not None else 0, np.int64)
                if len(by_pair):
                    by_pair[row.at] = values
                running = np.concatenate([[0], np.cumsum(by_pair[which])])
                out[name] = running[ends] - running[ends - counts[3]]
            out["groups_sha256"] = row.groups
            yield out
