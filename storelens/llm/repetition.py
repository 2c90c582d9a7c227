"""Quality rules on repetition within a text, from its suffix array.

The suffixes of many texts are sorted at once by prefix doubling over word
numbers: ranks by the first 1, 2, 4, ... words, where only suffixes whose prefix
still recurs are ranked again.  Texts never share a rank.  Neighbours in the
order give, from the same ranks, the longest repeat that starts at each word;
the union of these repeats is what a text says more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"
# Words whose suffixes are sorted at once; a longer text is taken alone.
WORDS_AT_ONCE = 200_000
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
            "n_copied_words long, longest_repeat long")


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on occur elsewhere in the same text.

    ``words`` are numbers, ``text`` says which text each belongs to, ascending.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    _, first, rank, count = np.unique(
        text.astype(np.int64) << 32 | words, return_index=True, return_inverse=True, return_counts=True)
    starts = np.cumsum(count) - count  # a rank is the place of its group in the order
    active = np.flatnonzero(count[rank] > 1)
    rank = starts[rank].astype(np.int32)
    ranks, width = [rank], 1
    while len(active):
        after = active + width
        inside = after < n
        inside[inside] = text[after[inside]] == text[active[inside]]
        following = np.where(inside, rank[np.minimum(after, n - 1)], -1).astype(np.int64)
        key = rank[active].astype(np.int64) << 32 | following + 1
        order = np.argsort(key)
        active, key = active[order], key[order]
        group, place = key >> 32, np.arange(len(key))
        old = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, place, 0))
        new = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, place, 0))
        rank = rank.copy()
        rank[active] = group + new - old
        size = np.bincount(new, minlength=len(key))[new]
        active = np.sort(active[size > 1])
        ranks.append(rank)
        width *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    near = np.flatnonzero(ranks[0][order[:-1]] == ranks[0][order[1:]])
    a, b = order[near], order[near + 1]
    common = np.zeros(len(near), np.int64)  # first words that neighbours share
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        same = (x < n) & (y < n)
        same[same] = ranks[level][x[same]] == ranks[level][y[same]]
        common += same.astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(longest: np.ndarray, least: int, width: int | None = None) -> np.ndarray:
    """Words inside a repeat of at least ``least`` words, or inside its first ``width``."""
    at = np.arange(len(longest))
    reach = np.where(longest >= least, at + (longest if width is None else width), 0)
    return np.maximum.accumulate(reach) > at if len(at) else reach.astype(bool)


def measure(texts: list[str | None], min_repeat: int) -> list[tuple]:
    """The ``MEASURES`` of each text."""
    numbers: dict[bytes, int] = {}
    flat, plain = [], []
    for text in texts:
        raw = (text or "").encode("utf-8")
        words = raw.split()
        flat.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
        lines = [line for line in raw.split(b"\n") if line.strip()]
        spaces = len(raw) - len(raw.translate(None, SPACE))
        plain.append((len(words), len(text or "") - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
                      len(lines) - len(set(lines))))
    sizes = np.array([len(w) for w in flat])
    longest = longest_repeats(np.concatenate(flat), np.repeat(np.arange(len(flat)), sizes))
    triples, copied = covered(longest, 3, 3), covered(longest, min_repeat)
    ends = np.cumsum(sizes)
    return [(*p, int(triples[e - n:e].sum()), int(copied[e - n:e].sum()), int(longest[e - n:e].max(initial=0)))
            for p, n, e in zip(plain, sizes.tolist(), ends.tolist())]


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Runs of texts of some ``WORDS_AT_ONCE`` words (taken as six characters)."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size > 6 * WORDS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def judge_repetition(docs: DataFrame, text: str = "text", to: str = "repetition",
                     min_repeat: int = 10, max_copied: float = 0.3,
                     max_repeat: int = 100) -> DataFrame:
    """``docs`` with a struct ``to`` of ``MEASURES`` and ``varied``.

    ``varied`` is false if repeats of ``min_repeat`` words or more cover over
    ``max_copied`` of the text, or if one is longer than ``max_repeat`` words.
    Words are what ASCII white space separates, in their own case.  A null or
    empty text has no words and is varied.  A column called ``to`` is replaced.
    """
    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([row for group in _groups(texts.tolist()) for row in measure(group, min_repeat)],
                            columns=[m.split()[0] for m in MEASURES.split(",")])

    found = docs.withColumn(to, measured(F.col(text)))
    return found.withColumn(to, F.col(to).withField("varied", (
        F.col(f"{to}.n_copied_words") <= max_copied * F.col(f"{to}.n_words")) & (
        F.col(f"{to}.longest_repeat") <= max_repeat)))
