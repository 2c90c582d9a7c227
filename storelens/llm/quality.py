"""Quality classifier: a factorisation machine over words and text structure.

Inputs are hashed words, measures of a text's structure and its size.  The
machine adds to a linear model an interaction for every pair of inputs, whose
weight is the product of two short vectors.  The sum over all pairs equals half
the difference between the square of the sum and the sum of squares, so a text
is scored in time linear in its distinct words.  Training uses a bounded sample
of the labelled texts; scoring covers every text in full.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.settle import settle

WORD_BUCKETS = 8192
MAX_TRAINING_TEXTS = 4_000
RANK = 4
MEASURES = ("upper", "digit", "mark", "symbol", "space", "variety", "commonest", "repeats",
            "word_length", "line_length", "size")

_UPPER = bytes(range(65, 91))
_DIGIT = b"0123456789"
_SYMBOL = b"#*$%&|<>!@^~={}[]\\_+"
_MARK = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_SPACE = b" \t\n\r\x0b\x0c"
_BARE = bytes(32 if c in _MARK or c in _DIGIT else c for c in range(256))


def inputs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words (buckets and weights) and the measures of one text."""
    raw = (text or "").encode("utf-8")
    size = max(len(raw), 1)
    words = raw.lower().translate(_BARE).split()
    counts = Counter(words)
    n = max(len(words), 1)
    pairs = len(set(zip(words, words[1:])))

    def share(kind: bytes) -> float:
        return (len(raw) - len(raw.translate(None, kind))) / size

    measures = np.array([
        share(_UPPER), share(_DIGIT), share(_MARK), share(_SYMBOL), share(_SPACE),
        len(counts) / n ** 0.8, max(counts.values(), default=0) / n, pairs / n,
        min(sum(map(len, words)) / n, 40) / 10, np.log10(size / (raw.count(b"\n") + 1) + 1),
        np.log10(size)], np.float32)
    buckets = np.fromiter((zlib.crc32(w) % WORD_BUCKETS for w in counts), np.int32, len(counts))
    weights = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
    return buckets, weights / max(float(np.sqrt((weights ** 2).sum())), 1e-9), measures


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray  # weight of each input
    factors: np.ndarray  # a short vector for each input
    mean: np.ndarray
    spread: np.ndarray  # of the measures, which are standardised

    def flat(self, rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All rows' inputs and weights in flat arrays, and where each row starts."""
        own = np.arange(WORD_BUCKETS, WORD_BUCKETS + len(MEASURES))
        which = np.concatenate([x for b, _, _ in rows for x in (b, own)])
        value = np.concatenate([x for _, w, m in rows for x in (
            w, np.clip((m - self.mean) / self.spread, -4, 4))]).astype(np.float32)
        starts = np.cumsum([0] + [len(b) + len(own) for b, _, _ in rows])[:-1]
        return which, value, starts

    def margins(self, which: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple:
        """Log-odds of each row, and its sums of factors."""
        weighted = self.factors[which] * value[:, None]
        sums = np.add.reduceat(weighted, starts)
        squares = np.add.reduceat(weighted ** 2, starts)
        straight = np.add.reduceat(self.linear[which] * value, starts)
        return self.bias + straight + (sums ** 2 - squares).sum(axis=1) / 2, sums

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        if not texts:
            return np.zeros(0)
        return _logistic(self.margins(*self.flat([inputs(t) for t in texts]))[0])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(np.float64), -30, 30)))


def fit(rows: list[tuple], labels: np.ndarray, steps: int = 50, rate: float = 0.05,
        decay: float = 2e-4) -> FactorisationMachine:
    """Train on ``inputs`` rows with Adam on the mean logistic loss.

    With one label only, or none, every text gets the labels' smoothed share.
    """
    total = WORD_BUCKETS + len(MEASURES)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(
        float(np.log(prior / (1 - prior))), np.zeros(total, np.float32),
        np.zeros((total, RANK), np.float32), np.zeros(len(MEASURES)), np.ones(len(MEASURES)))
    if len(set(labels.tolist())) < 2:
        return model
    measures = np.stack([m for _, _, m in rows])
    model.mean, model.spread = measures.mean(axis=0), measures.std(axis=0) + 1e-3
    model.factors = np.random.default_rng(0).normal(0, 0.02, (total, RANK)).astype(np.float32)
    which, value, starts = model.flat(rows)
    row = np.repeat(np.arange(len(rows)), np.diff(starts, append=len(which)))
    by_input = np.argsort(which, kind="stable")  # gradients are sums over each input's rows
    seen, first = np.unique(which[by_input], return_index=True)
    weights = np.concatenate([model.linear[:, None], model.factors], axis=1)
    slope, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        model.linear, model.factors = weights[:, 0], weights[:, 1:]
        margin, sums = model.margins(which, value, starts)
        error = ((_logistic(margin) - labels) / len(labels)).astype(np.float32)
        model.bias -= rate * float(error.sum())
        pull = (error[row] * value)[:, None]
        each = np.concatenate([pull, pull * (
            sums[row] - model.factors[which] * value[:, None])], axis=1)
        gradient = decay * weights
        gradient[seen] += np.add.reduceat(each[by_input], first)
        slope += 0.1 * (gradient - slope)
        square += 0.01 * (gradient ** 2 - square)
        weights -= rate * (slope / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    model.linear, model.factors = weights[:, 0].copy(), weights[:, 1:].copy()
    return model


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
          label: str = "quality", max_texts: int = MAX_TRAINING_TEXTS) -> FactorisationMachine:
    """Fit on the texts of ``labels`` (``id``, ``label`` 0 or 1).

    At most ``max_texts`` labelled ids are used, chosen by a hash of the id, so
    the same rows give the same model.  Null ids and labels are left out.
    """
    chosen = settle(labels.select(F.col(id).alias("id"), F.col(label).cast("double").alias("label"))
                    .dropna().orderBy(F.xxhash64("id"), "id").limit(max_texts), "quality-labels")
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), "id")  # at most max_texts pairs of numbers

    @F.pandas_udf("struct<buckets:binary,weights:binary,measures:binary>")
    def packed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([tuple(x.tobytes() for x in inputs(t)) for t in texts],
                            columns=["buckets", "weights", "measures"])

    got = rows.select("id", "label", packed("text").alias("x")).orderBy("id").select(
        "label", "x.*").collect()
    return fit([(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.weights, np.float32),
                 np.frombuffer(r.measures, np.float32)) for r in got],
               np.array([r.label for r in got]))


def score(docs: DataFrame, model: FactorisationMachine, text: str = "text",
          to: str = "score") -> DataFrame:
    """``docs`` with the probability ``to`` that a text has label 1.

    Only the text counts.  Null and empty texts get the score of a text without
    words.  A column already called ``to`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        parts = [texts[k:k + 100].tolist() for k in range(0, len(texts), 100)]
        return pd.Series([x for p in parts for x in shared.value.scores(p)], dtype="float64")

    return docs.withColumn(to, scored(F.col(text)))
