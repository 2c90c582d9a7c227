"""Alignments against overlaps found byte by byte."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from storelens.llm import alignment, bpe, queries
from storelens.llm.encoding import QuickEncoder


def pieces_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.mark.parametrize("piece", [1, 3, 32])
def test_merge_path_finds_all_overlaps(piece):
    dice = random.Random(piece)
    for _ in range(200):
        last = dice.randint(1, 60)
        a, b = ([*sorted(dice.sample(range(1, last), dice.randint(0, last - 1))), last] for _ in "ab")
        found = alignment.merge_path(np.array(a), np.array(b), piece)
        assert list(zip(*(x.tolist() for x in found))) == [
            (i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b))
            if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])]


def plain(texts: list[str | None]) -> list[tuple]:
    """The same numbers, from the two libraries and an owner for every byte."""
    source = queries.tokenizer_source()
    a, b = Tokenizer.from_str(source), sentencepiece.SentencePieceProcessor(model_proto=pieces_model())
    a.encode_special_tokens = True
    letters = bpe.Vocabulary(source).bytes
    links, numbers = [], []
    for text in texts:
        ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        other = b.encode(text) if text else []
        names = [b.id_to_piece(k) for k in other]
        parts = [letters[k] for k in ids], [
            bytes([int(n[3:5], 16)]) if b.is_byte(k) else n.replace("▁", " ").encode() for k, n in zip(other, names)]
        raw = f" {text}".encode() if text else b""
        if any(b"".join(p) != raw for p in parts):
            ids, other, parts, raw = [], [], ([], []), b""
        owner = [[k for k, token in enumerate(p) for _ in token] for p in parts]
        overlaps = sorted(set(zip(*owner)))
        groups, open_ = [], ([], [])
        for at, (i, j) in enumerate(zip(*owner)):
            last = [at + 1 == len(raw) or o[at] != o[at + 1] for o in owner]
            for side, k, source_ids in ((0, i, ids), (1, j, other)):
                if last[side]:
                    open_[side].append(str(source_ids[k]))
            if all(last):
                groups.append("|".join(map(",".join, open_)))
                open_ = ([], [])
        links.append([(ids[i], other[j]) for i, j in overlaps])
        numbers.append((len(ids), len(other), len(groups), len(overlaps),
                        hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    held = Counter(pair for pairs in links for pair in set(pairs))
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [(*n[:4], sum(held[p] == best[p[0]] for p in pairs), sum(held[p] for p in pairs), n[4])
            for n, pairs in zip(numbers, links)]


def aligned(spark, rows, **options) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string")
    made = alignment.align(docs, queries.tokenizer_source(), pieces_model(), **options)
    return sorted((tuple(r) for r in alignment.documents(made).collect()), key=str)


def test_odd_texts(spark):
    dice = random.Random(5)
    letters = "aeinrst  \n\t.,'12é漢🙂ﬁ​ ▁"
    texts = [None, "", " ", "the <|endoftext|> and </s> marks", "same", "same", "x" * 5000, "a b" * 4000,
             *["".join(dice.choices(letters, k=dice.randint(1, 60))) for _ in range(60)]]
    want = sorted(((k, *row) for k, row in enumerate(plain(texts))), key=str)
    for parcel in (50, 10**6):
        assert aligned(spark, [(k, t, "clash") for k, t in enumerate(texts)], parcel_chars=parcel) == want


def test_no_documents_and_null_ids(spark):
    assert aligned(spark, []) == []
    assert [r[0] for r in aligned(spark, [(None, "text", ""), (2**60 + 1, "text", "")])] == [2**60 + 1, None]


def test_quick_encoder_equals_the_exact_one():
    vocabulary = bpe.Vocabulary(queries.tokenizer_source())
    texts = [None, "", " " * 1_000_000, "it's <|endoftext|>", "  x\u0085\n", *map(chr, range(0x20, 0x3000))]
    assert QuickEncoder(vocabulary).encode(texts) == bpe.Encoder(vocabulary).encode(texts)


def test_pair_counts(spark):
    docs = spark.createDataFrame([(1, "tea"), (2, "tea tea"), (3, None)], "doc_id long, text string")
    pairs = alignment.pair_counts(alignment.align(docs, queries.tokenizer_source(), pieces_model())).collect()
    assert [r.documents for r in pairs] == [2] * len(pairs) and pairs
