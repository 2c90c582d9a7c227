"""The language model against plain counting; all texts are made up."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from storelens.llm import language_model as lm


def test_pointers_and_packed_values():
    rng = np.random.default_rng(1)
    for n, top in ((1, 0), (1, 9), (70, 3), (500, 10**6), (3000, 2999)):
        values = np.sort(rng.integers(0, top + 1, n))
        coded = lm.encode_pointers(values)
        assert (lm.pointers_at(coded, np.arange(n)) == values).all()
        packed = lm.pack(values, 23)
        assert (lm.unpack(packed, 23, np.arange(n)) == values).all()


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.mark.parametrize("piece_tokens, part_bits", [(50, 20), (10, 4), (10**6, 20)])
def test_scores_match_plain_counts(spark, monkeypatch, piece_tokens, part_bits):
    monkeypatch.setattr(lm, "PIECE_TOKENS", piece_tokens)
    monkeypatch.setattr(lm, "PART_BITS", part_bits)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["Oak", "elm", "ash", "É", *map(str, range(30))], [9, 9, 9, 9] + [1] * 30,
                                  k=rng.randrange(60))) for _ in range(120)] + [None, "", " \n"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lm string")
    model = lm.train(docs.where("doc_id % 3 <> 1"))
    learned = [tokens(t) for i, t in enumerate(texts) if i % 3 != 1]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip(["end", *t], t))
    triples = Counter(p for t in learned for p in zip(["end", *t], t, t[1:]))
    kept = {p: (n - lm.DISCOUNT) / words[p[0]] for p, n in pairs.items()}
    longer = {p: (n - lm.DISCOUNT) / pairs[p[:2]] for p, n in triples.items()}
    left, left_longer = Counter(), Counter()
    for p, share in kept.items():
        left[p[0]] += share
    for p, share in longer.items():
        left_longer[p[:2]] += share
    total = sum(words.values())
    assert (model.tokens, model.words) == (total, len(words))
    for row in lm.score(docs, model).collect():
        text = tokens(texts[row.doc_id])
        own = [(words[w] + 1) / (total + len(words) + 1) for w in text]
        assert row.lm.n_tokens == len(text) and row.lm.n_known == sum(w in words for w in text)
        assert row.lm.base_score == pytest.approx(sum(map(math.log10, own)))
        want = 0
        for earlier, before, word, p in zip([None, "end", *text], ["end", *text], text, own):
            chance = kept.get((before, word), 0) + (1 - left[before]) * p
            want += math.log10(longer.get((earlier, before, word), 0) + (1 - left_longer[earlier, before]) * chance)
        assert row.lm.score == pytest.approx(want, abs=0.02 * len(text))


def test_opened_pieces_stay_in_their_files(tmp_path):
    lm.save(tmp_path.as_uri(), "piece", {"a": np.arange(100_000), "b": np.zeros(3, np.uint8)})
    before = pa.total_allocated_bytes()
    with lm.opened(tmp_path.as_uri(), "piece") as arrays:
        assert (arrays["a"] == np.arange(100_000)).all() and len(arrays["b"]) == 3
        file = np.frombuffer(lm._mapped(tmp_path.as_uri())["piece"][0], np.uint8)
        assert all(np.may_share_memory(file, a) for a in arrays.values())
    assert pa.total_allocated_bytes() == before


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string")
    model = lm.train(docs)
    assert (model.tokens, model.words) == (0, 0)
    one = spark.createDataFrame([("a b",)], "text string")
    assert lm.score(one, model).first().lm.score == 0


def test_a_pair_seen_once_counts(spark):
    model = lm.train(spark.createDataFrame([("red fox",), ("blue jay",)], "text string"))
    seen, mixed = lm.score(spark.createDataFrame([("red fox",), ("red jay",)], "text string"), model).collect()
    assert seen.lm.base_score == pytest.approx(mixed.lm.base_score)
    assert seen.lm.score > mixed.lm.score + 0.3


def test_successors_of_a_frequent_word_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(lm, "PIECE_TOKENS", 200)
    model = lm.train(spark.createDataFrame([(f"the {i}",) for i in range(2000)], "text string"))
    sizes = []
    for file in Path(model.folder.removeprefix("file:")).glob("successors-*"):
        with lm.opened(model.folder, file.name) as entries:
            sizes.append(len(entries["seen"]))
    assert sum(sizes) == 1 + 2000 + 2000 + 2000 + 2000 and max(sizes) < 1000


def test_two_words_before_count(spark):
    model = lm.train(spark.createDataFrame([("big red fox",), ("small red jay",)], "text string"))
    seen, mixed = lm.score(spark.createDataFrame([("big red fox",), ("big red jay",)], "text string"), model).collect()
    assert seen.lm.base_score == pytest.approx(mixed.lm.base_score)
    assert seen.lm.score > mixed.lm.score + 0.3


def test_only_empty_texts(spark):
    model = lm.train(spark.createDataFrame([(None,), ("",)], "text string"))
    assert (model.tokens, model.words) == (2, 1)


def test_counts_travel_in_few_bytes():
    rng = np.random.default_rng(3)
    rows = np.stack([np.sort(rng.integers(0, 2**16, 5000)), rng.integers(0, 2**16, 5000), rng.integers(1, 9, 5000)])
    data = lm._to_bytes(rows)
    assert (lm._from_bytes(data) == rows).all() and len(data) < 6 * 5000
    for rows in (np.zeros((3, 4), np.int64), np.array([[2**40], [2**62], [2**33]])):
        assert (lm._from_bytes(lm._to_bytes(rows)) == rows).all()


def test_long_texts_are_looked_up_apart(monkeypatch):
    monkeypatch.setattr(lm, "CHUNK", 20)
    texts = [None, "a" * 8, "b" * 8, "c" * 50, "", "d"]
    assert lm._chunks(pd.Series(texts, dtype=object)) == [texts[:3], texts[3:4], texts[4:]]
    assert lm._chunks(pd.Series([], dtype=object)) == [[]]
