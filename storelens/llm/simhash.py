"""Near duplicates by SimHash: fingerprints, linked within a few differing bits.

Links are found by a self-join of a binary trie over the distinct fingerprints.
Two subtrees are visited together, the bits in which their prefixes differ are
added up, and the pair is dropped as soon as the sum exceeds the budget.  Two
fingerprints that differ in at most ``d`` bits differ in at most ``d // 2`` of
the first or of the last 32, so the join runs once on the fingerprints and once
on their halves swapped, each time with half the budget for the first 32 bits,
which keeps the number of node pairs near the number of fingerprints.

Top subtrees are dealt out as tasks: a fingerprint goes to its own subtree and
to those whose prefix differs within the budget.  The prefix gets longer until
no subtree is too large for one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.components import connected_components
from storelens.operators.settle import settle

HALF = 32
# Distinct fingerprints that one task joins at once, and pairs of subtrees (or
# of fingerprints) that it holds at once: some 100 MB.
SUBTREE_MAX = 50_000
PAIRS_AT_ONCE = 1_000_000
# Subtrees with so few pairs of leaves are compared leaf by leaf.
FEW_PAIRS = 8


def fingerprint_text(text: str | None, shingle: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(length) - length
    last = min(shingle, len(words)) - 1
    ends = (starts + length - 1)[last:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), 65_536):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(
            starts[at:at + 65_536].tolist(), ends[at:at + 65_536].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(``id``, ``fingerprint`` long) per document.

    A bit is set if it is set in the XXH64 (seed 42) of over half the shingles
    of ``shingle`` lower-cased words.  A shorter text is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id).alias("id"), simhash(F.col(text)).alias("fingerprint"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(``id``, ``fingerprint`` long, ``component_id``) per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links lead to.  Texts without words
    share fingerprint 0 and are linked like any others.  A null id never names a
    component; repeated rows are kept.
    """
    marked = settle(fingerprints(docs, id, text, shingle), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = settle(trie_links(first.select("fingerprint"), max_bits), "near-links")
    groups = connected_components(links, "a", "b")
    # The smallest id of a component, as fingerprints stood for documents so far.
    grouped = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = settle(grouped.join(lowest, "component").select(
        "fingerprint", "component_id"), "near-classes")
    return marked.join(classes, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text",
                     shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without those that a near duplicate of smaller id stands for.

    Rows that share an id are one document and stay or go together; rows without
    an id stay.
    """
    found = near_duplicates(docs, id, text, shingle, max_bits)
    extra = found.where("id <> component_id").select(F.col("id").alias(id)).distinct()
    return docs.join(settle(extra, "near-extra"), id, "left_anti")


def trie_links(codes: DataFrame, max_bits: int = 3, subtree_max: int = SUBTREE_MAX) -> DataFrame:
    """Links (``a``, ``b``) that join the distinct longs of ``codes``, a table of
    one column, into groups as all pairs within ``max_bits`` differing bits would.

    A task reports a spanning tree of the pairs it finds, not the pairs.
    """
    code = F.col(codes.columns[0])
    swapped = F.shiftleft(code, HALF).bitwiseOR(F.shiftrightunsigned(code, HALF))
    near = max_bits // 2
    both = codes.select(F.explode(F.array(
        F.struct(F.lit(0).alias("turn"), code.alias("code")),
        F.struct(F.lit(1).alias("turn"), swapped.alias("code")))).alias("c")).select("c.*")
    depth = _prefix_length(both, subtree_max)
    flips = [sum(1 << b for b in bits) for n in range(near + 1)
             for bits in combinations(range(depth), n)]
    prefix = F.shiftrightunsigned("code", 64 - depth) if depth else F.lit(0).cast("long")
    other = F.col("prefix").bitwiseXOR(F.col("flip"))
    dealt = both.select("turn", "code", prefix.alias("prefix"), F.explode(
        F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip")).select(
        "turn", F.least("prefix", other).alias("low"), F.greatest("prefix", other).alias("high"),
        "code")
    key = ["turn", "low", "high"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(
        lambda batches: _join_subtrees(batches, depth, near, max_bits), "a long, b long")


def _prefix_length(both: DataFrame, subtree_max: int) -> int:
    """The least prefix length at which every subtree has at most ``subtree_max``
    fingerprints, or all 32 bits."""
    for depth in range(0, HALF, 4):
        prefix = F.shiftrightunsigned("code", 64 - depth) if depth else F.lit(0)
        largest = both.groupBy("turn", prefix.alias("p")).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= subtree_max:
            return depth
    return HALF


def _join_subtrees(batches: Iterator[pd.DataFrame], depth: int, near: int,
                   max_bits: int) -> Iterator[pd.DataFrame]:
    """Join whole blocks, many small ones or one large one at a time."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        kept.append(batch)
        if sum(map(len, kept)) >= SUBTREE_MAX:
            rows = pd.concat(kept, ignore_index=True)
            changes = np.flatnonzero(np.diff(_block_numbers(rows)))
            if len(changes):
                cut = int(changes[-1]) + 1
                yield _links(rows[:cut], depth, near, max_bits)
                rows = rows[cut:]
            kept = [rows]
    if kept:
        yield _links(pd.concat(kept, ignore_index=True), depth, near, max_bits)


def _block_numbers(rows: pd.DataFrame) -> np.ndarray:
    keys = rows[["turn", "low", "high"]].to_numpy()
    return np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])


def _links(rows: pd.DataFrame, depth: int, near: int, max_bits: int) -> pd.DataFrame:
    codes = rows["code"].to_numpy().view(np.uint64)
    blocks = _block_numbers(rows)
    order = np.lexsort([codes, blocks])
    codes, blocks = codes[order], blocks[order]
    low, high = (rows[c].to_numpy()[order] for c in ("low", "high"))
    # A block holds one subtree, joined with itself, or two, whose prefixes differ.
    own = np.flatnonzero(np.diff(blocks, prepend=-1))
    ends = np.append(own[1:], len(codes))
    top = (codes >> np.uint64(64 - depth)).view(np.int64) if depth else np.zeros(len(codes), int)
    second = own + np.add.reduceat(top == low, own)
    two = low[own] != high[own]
    pair = np.stack([own, np.where(two, second, ends), np.where(two, second, own), ends,
                     np.bitwise_count(low[own] ^ high[own]).astype(np.int64)])
    a, b = _trie_join(codes, pair, depth, near, max_bits)
    root = _spanning(len(codes), a, b)
    linked = np.flatnonzero(root != np.arange(len(codes)))
    turned = rows["turn"].to_numpy()[order].astype(bool)
    back = np.where(turned, codes << np.uint64(HALF) | codes >> np.uint64(HALF), codes).view(np.int64)
    return pd.DataFrame({"a": back[linked], "b": back[root[linked]]})


def _trie_join(codes: np.ndarray, pairs: np.ndarray, depth: int, near: int,
               max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``max_bits`` below the given node pairs.

    A node is a range of the sorted ``codes``; ``pairs`` has rows (start and end
    of one node, start and end of the other, differing bits so far).
    """
    found, todo = [], [(depth, pairs)]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a1, b0, b1, bits = pairs
        small = ((a1 - a0) * (b1 - b0) <= FEW_PAIRS) | (depth == 64)
        found.append(_compare(codes, pairs[:, small], max_bits))
        a0, a1, b0, b1, bits = pairs[:, ~small]
        if not len(a0):
            continue
        ones = np.concatenate([[0], np.cumsum(codes >> np.uint64(63 - depth) & np.uint64(1))]).astype(np.int64)
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        twice = a0 != b0  # a node joined with itself meets its mixed halves once
        below = np.concatenate([
            np.stack([a0, am, b0, bm, bits]), np.stack([am, a1, bm, b1, bits]),
            np.stack([a0, am, bm, b1, bits + 1]),
            np.stack([am, a1, b0, bm, bits + 1])[:, twice]], axis=1)
        budget = near if depth < HALF else max_bits
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
        todo.append((depth + 1, below))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2


def _compare(codes: np.ndarray, pairs: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of leaves below small node pairs, checked bit by bit."""
    a0, a1, b0, b1, _ = pairs
    width = b1 - b0
    count = (a1 - a0) * width
    which = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    a, b = a0[which] + nth // width[which], b0[which] + nth % width[which]
    close = (a != b) & (np.bitwise_count(codes[a] ^ codes[b]) <= max_bits)
    return a[close], b[close]


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest position that the pairs lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root
