"""Packed pieces against the tokenizers library, and plans against simple bounds."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from storelens.llm import packing, queries

LONG = "many words, 12 numbers " * 1500


def test_plan_uses_every_piece_once_and_nearly_fills_sequences():
    dice = random.Random(3)
    for _ in range(200):
        capacity = dice.randint(1, 40)
        counts = Counter(dice.randint(1, capacity) for _ in range(dice.randint(0, 60)))
        used = Counter()
        for lengths, times in packing.plan_sequences(counts, capacity):
            assert sum(n * k for n, k in lengths.items()) <= capacity and times > 0
            used.update({n: k * times for n, k in lengths.items()})
        assert used == counts


def test_exact_complements_are_found():
    # 600+424, 700+200+124, 500+300+150+74: each sequence is full.
    counts = {600: 7, 424: 7, 700: 5, 200: 5, 124: 5, 500: 3, 300: 3, 150: 3, 74: 3}
    assert sum(times for _, times in packing.plan_sequences(counts)) == 15


def test_a_huge_stock_is_planned_at_once():
    plan = packing.plan_sequences({600: 10**12, 424: 10**12 + 1})
    assert sum(times for _, times in plan) == 10**12 + 1


def test_packed_texts_keep_their_tokens(spark):
    source = queries.tokenizer_source()
    texts = ["one", None, "", "one", LONG, "<|endoftext|> stays special", "a" * 30_000, *["short text"] * 50]
    docs = spark.createDataFrame(
        [(k, t, "x", 7) for k, t in enumerate(texts)], "doc_id long, text string, piece string, offset int")
    packed = packing.pack(packing.cut_into_pieces(docs, source, 2, keep_ids=True)).cache()
    rows = packed.collect()
    tokenizer = Tokenizer.from_str(source)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    total = 0
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        total += len(ids)
        parts = sorted(pieces[k], key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(-(-len(ids) // 1024)))
        assert b"".join(r.ids for r in parts) == struct.pack(f"<{len(ids)}I", *ids)
        assert all(r.length == 1024 for r in parts[1:])
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.start == sum(
            p.length for p in parts[:r.piece]) for r in parts)
    for parts in sequences.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert len(sequences) <= -(-total // 1024) + 1
    whole = {r.sequence_id: bytes(r.ids) for r in packing.token_sequences(packed).collect()}
    assert whole == {k: b"".join(r.ids for r in sorted(parts, key=lambda r: r.offset))
                     for k, parts in sequences.items()}


def test_equal_lengths_are_told_apart_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BITS", 2)
    rows = packing.pack(spark.range(0, 1000, 1, 7).selectExpr("1 + id % 3 AS length"), capacity=3).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 1000
    assert len({r.sequence_id for r in rows}) == 667


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut_into_pieces(docs, queries.tokenizer_source(), 2)).collect() == []


def test_documents_of_the_odd_tables(spark, odd):
    rows = queries.packed_documents(spark, odd).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert os.environ["TOKENIZER_DIR"] and len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
