"""WARC archives, personal data and repetition rules on small rows.

All pages, addresses and numbers are made up for the tests.
"""

import gzip
import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import personal_data, repetition, warc
from storelens.session import new_work_folder

PAGES = [(1, "http://a.example/x y\n", "é" * 600, "s"), (2, None, "é" * 600, "s"), (3, "u", "é" * 600, "s"),
         (4, "u", "short", "s"), (5, "u", "short", "s"), (6, "u", None, "s"), (7, "u", "", "s"),
         (8, "u", "\r\n\r\nWARC/1.1\r\n" * 100, "s"), (8, "u", "\r\n\r\nWARC/1.1\r\n" * 100, "s"),
         (9, "u", "x" * 999, "s"), (10, "u", "x" * 999, "s"), *[(n, "u", f"{n} " * n, "s") for n in range(11, 90)]]


def written(spark, rows, **limits):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, shard string")
    folder = new_work_folder(spark, "test-warc")
    manifest = warc.write_archives(pages, folder, **limits)
    return folder.removeprefix("file://"), manifest, warc.read_archives(manifest, folder)


def test_archives_round_trip(spark):
    folder, manifest, records = written(spark, PAGES, shard_bytes=5000, file_bytes=500)
    got = sorted((int(r.id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records.collect())
    raw = [(i, (t or "").encode()) for i, _, t, _ in PAGES]
    assert got == sorted((i, len(t), hashlib.sha1(t).hexdigest(), "revisit" if i in (1, 2) else "response",
                          "3" if i in (1, 2) else None) for i, t in raw)
    files = sorted(r.file for r in manifest.collect())
    assert len({f[:12] for f in files}) > 2 and len(files) > len({f[:12] for f in files})
    ids, stored = [], {}
    for name in files:
        with gzip.open(f"{folder}/{name}") as file:
            for head, block in warc.read_records(file):
                ids.append(int(head["WARC-Record-ID"][10:-1]))
                stored[ids[-1]] = block.partition(b"\r\n\r\n")[2]
    assert ids == sorted(i for i, _ in raw)
    assert all(stored[i] == (b"" if i in (1, 2) else t) for i, t in raw)
    again, _, _ = written(spark, PAGES[::-1], shard_bytes=5000, file_bytes=500)
    assert all(open(f"{folder}/{f}", "rb").read() == open(f"{again}/{f}", "rb").read() for f in files)


def test_shards_hold_equal_payload_though_pages_differ(spark):
    rows = [(n, "u", f"{n} " * (500 if n % 1000 < 100 else 5), "s") for n in range(3000)]
    folder, manifest, records = written(spark, rows, shard_bytes=100_000)
    held = {}
    for name in (r.file for r in manifest.collect()):
        with gzip.open(f"{folder}/{name}") as file:
            held[name[:12]] = held.get(name[:12], 0) + sum(
                len(block.partition(b"\r\n\r\n")[2]) for _, block in warc.read_records(file))
    assert records.count() == 3000 and len(held) == -(-sum(held.values()) // 100_000)
    assert max(held.values()) < 150_000


def test_no_pages(spark):
    assert written(spark, [])[2].count() == 0


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, span):
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(int(p) <= 255 for p in span.split("."))
    if kind == "card":
        value = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and value % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_base_spans_equal_plain_patterns():
    rng = random.Random(1)
    for n in range(30_000):
        text = "".join(rng.choices(["ab@@..-_+01234 9é(١", "0123456789 -+."][n % 2], k=rng.randrange(30)))
        want = sorted((m.start(), list(BASE).index(kind), m.end()) for kind, pattern in BASE.items()
                      for m in re.finditer(pattern, text) if valid(kind, m[0]))
        assert [(s, personal_data.KINDS.index(k), e) for s, e, k in personal_data.base_spans(text)] == want


def test_long_runs_of_digits_are_no_trouble():
    zeros = "0" * 6000
    assert personal_data.base_spans(f"{zeros}.1.1.1") == [(0, 6006, "ip")]
    assert personal_data.base_spans(f"{zeros}300.1.1.1 {'9' * 6000}.1.1.1") == []


def test_labelers_add_names_but_not_order_numbers(spark):
    texts = [None, "", "no data", "x" * 100_000, "1" * 100_000]
    texts += [f"mail a{i}@b.example or call +49 30 123 45{i:03d}" for i in range(60)]
    texts += [f"order 77.{i}4455667 was sent, hash a{i}12345678f" for i in range(60)]
    texts += ["Ask Dr. Anna Vogel, phone 030 5566778"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: [(s.kind, texts[r.id][s.start:s.end]) for s in r.spans]
           for r in personal_data.find_personal_data(docs).collect()}
    assert [got[i] for i in range(4)] == [[]] * 4
    assert got[5] == [("email", "a0@b.example"), ("phone", "+49 30 123 45000")]
    assert got[65] == []
    assert got[130] == [("name", "Dr. Anna Vogel"), ("number", "030 5566778")]


def test_longest_repeats_match_all_pairs():
    rng = random.Random(2)
    for _ in range(100):
        texts = [[rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randrange(30))] for _ in range(4)]
        want = []
        for w in texts:
            for i in range(len(w)):
                common = [next((k for k in range(len(w)) if max(i, j) + k >= len(w) or w[i + k] != w[j + k]), 0)
                          for j in range(len(w)) if j != i]
                want.append(max(common, default=0))
        got = repetition.longest_repeats(np.array(sum(texts, []), np.int64), np.repeat(range(4), list(map(len, texts))))
        assert got.tolist() == want


def test_repetition_measures(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    other = " ".join(f"v{i}" for i in range(60))
    texts = [None, "", " \n\n", "a b c a b c", "é# $\né# $\n\n \n", f"{passage} {other} {passage}",
             " ".join(f"u{i}" for i in range(500)), "x " * 30_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, repetition string")
    got = [tuple(r.repetition) for r in repetition.judge_repetition(docs).orderBy("doc_id").collect()]
    assert got == [
        (0, 0, 0, 0, 0, 0, 0, True), (0, 0, 0, 0, 0, 0, 0, True), (0, 0, 0, 0, 0, 0, 0, True),
        (6, 6, 0, 0, 6, 0, 3, True), (4, 6, 4, 1, 0, 0, 2, True),
        (140, len((passage + other + passage).replace(" ", "")), 0, 0, 80, 80, 40, False),
        (500, sum(len(f"u{i}") for i in range(500)), 0, 0, 0, 0, 0, True),
        (30_000, 30_000, 0, 0, 30_000, 30_000, 29_999, False)]
