"""Each ready-made job, column by column, against a plain version over the odd tables."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from storelens.llm import queries

WHITE = " \t\n\x0b\x0c\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def held_out(doc_id: int, of: int, rest: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % of == rest


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(n // 10 + n % 10 for n in doubled) % 10 == 0


def test_personal_data(spark, odd, texts):
    got = by_id(queries.personal_data_spans(spark, odd))
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 10 <= len(d) <= 15)}
    assert got.keys() == texts.keys()
    for k, text in texts.items():
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, fits)) in enumerate(
            kinds.items()) for m in re.finditer(pattern, text) if fits(m[0], re.sub("[^0-9]", "", m[0]))]
        shown = [s for *_, s in sorted(spans)]
        counts = Counter(s.split(":")[0] for s in shown)
        assert tuple(got[k])[1:6] == (*[counts[kind] for kind in kinds], sha256(",".join(shown))), k
        assert set(shown) <= set(got[k].spans.split(","))


def test_archived_pages(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    latest = {}
    for k, payload in pages.items():
        latest[payload] = max(k, latest.get(payload, k))
    want = set()
    for k, payload in pages.items():
        first = latest[payload] if len(payload) >= 1000 else k
        want.add((k, len(payload), hashlib.sha1(payload).hexdigest(), *(
            ("response", None) if first == k else ("revisit", first))))
    assert {tuple(r) for r in queries.archived_pages(spark, odd).collect()} == want


def test_language_model(spark, odd, texts):
    got = by_id(queries.language_model_scores(spark, odd))
    tokens = {k: [*words(lower(t)), ""] for k, t in texts.items()}
    counts = Counter(w for k, t in tokens.items() if not held_out(k, 7, 2) for w in t)
    total = sum(counts.values())
    for k, t in tokens.items():
        row = got[k]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out(k, 7, 2), len(t), sum(w in counts for w in t), total)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
    rows = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_quality(spark, odd, texts):
    got = by_id(queries.quality_scores(spark, odd))
    assert {k: r.held_out for k, r in got.items()} == {k: held_out(k, 3, 1) for k in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    labels = [r for r in spark.read.parquet(f"{odd}/labels.parquet").collect()
              if r.quality is not None and r.doc_id in got and held_out(r.doc_id, 3, 1)]
    assert sum(got[r.doc_id].predicted == r.quality for r in labels) > 0.9 * len(labels) > 0


def test_boilerplate(spark, odd):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    pages, carrying = defaultdict(set), defaultdict(set)

    def key(line: str) -> str:
        return re.sub(r"\s+", " ", line, flags=re.ASCII).strip(" ").lower()

    for r in docs.values():
        pages[r.source].add(r.text)
        for line in (r.text or "").split("\n"):
            carrying[r.source, key(line)].add(r.text)
    for k, row in by_id(queries.boilerplate_removed(spark, odd)).items():
        source, text = docs[k].source, docs[k].text
        kept = [line for line in (text or "").split("\n") if source is None or not key(line) or len(
            with_line := carrying[source, key(line)]) < 5 or len(with_line) <= 0.1 * len(pages[source])]
        assert row.text == (None if text is None else "\n".join(kept)), k


def test_tokens(spark, odd, texts):
    tokenizer = Tokenizer.from_str(queries.tokenizer_source())
    for k, row in by_id(queries.token_digests(spark, odd)).items():
        ids = tokenizer.encode(texts[k], add_special_tokens=False).ids
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(raw).hexdigest(), sha256(
            tokenizer.decode(ids, skip_special_tokens=False))), k


def test_repetition(spark, odd, texts):
    for k, row in by_id(queries.repetition_rules(spark, odd)).items():
        found, lines = words(texts[k]), [line for line in texts[k].split("\n") if words(line)]
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        assert tuple(row)[1:7] == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", texts[k])),
                                   len(lines) - len(set(lines)), len(repeated), failed), k
        assert not (failed and row.kept)


def test_contamination(spark, odd, texts):
    def runs(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        item = runs(r.text or "")
        for i in range(max(1, len(item) - 9) if item else 0):
            windows[tuple(item[i:i + 10])].add(r.item_id)
    sizes = {len(w) for w in windows}
    for k, row in by_id(queries.contamination_report(spark, odd)).items():
        found, hit, items = runs(texts[k]), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if (window := tuple(found[i:i + size])) in windows:
                    hit |= set(range(i, i + size))
                    items |= windows[window]
        names = sorted(str(i) for i in items if i is not None)
        assert tuple(row)[1:] == (len(found), len(hit), len(names), sha256(",".join(names)), bool(hit)), k


def test_near_duplicates(spark, odd, texts):
    groups = by_id(queries.near_duplicate_groups(spark, odd))
    prints = {k: int(r.fingerprint, 16) for k, r in groups.items()}
    smallest = {k: k for k in texts}
    links = [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    while any(smallest[a] != smallest[b] for a, b in links):
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert {k: r.component_id for k, r in groups.items()} == smallest


def test_pipeline_keeps_most_documents_and_their_text(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert 0.5 * documents < len(rows) < documents
    assert all(r.exact for r in rows)


def test_pipeline_over_nulls_and_over_nothing(spark, odd, tmp_path):
    assert corpus_pipeline.run(spark, odd).count() > 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
