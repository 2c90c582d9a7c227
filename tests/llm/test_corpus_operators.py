"""Corpus operators against brute force on small rows, odd ones included.

All texts are made up for the tests.
"""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storelens.llm import boilerplate, bpe, contamination, quality, simhash
from storelens.llm.queries import tokenizer_source

SCHEMA = "doc_id long, text string, lang string, found string, fingerprint string, id string"


def frame(spark, texts):
    """Documents 1, 2, ... with spare columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, None, "x", "y", "z") for i, t in enumerate(texts, 1)], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice(["oak", "elm", "ash", "fir", "yew", "bay"]) + str(rng.randrange(90))
            for _ in range(n)]


def changed(words, at, word="changed"):
    return " ".join([*words[:at], word, *words[at + 1:]])


def simhash_by_hand(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    long = prose(1, 900)
    texts = [None, "", " \n", "one", "ONE", "Éa b", "éa b", *[" ".join(prose(k, 80)) for k in range(5, 15)],
             " ".join(long), " ".join(long), *[changed(long, k) for k in range(0, 900, 60)]]
    got = {r.id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    codes = {i: simhash_by_hand(t) for i, t in enumerate(texts, 1)}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in got.items()} == codes
    group = {i: i for i in codes}
    for _ in codes:
        for i in codes:
            group[i] = min(group[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == group
    assert len(set(group.values())) < len(texts) - 8
    kept = simhash.keep_one_of_each(frame(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(group.values())


@pytest.mark.parametrize("subtree_max", [50, 10_000])
def test_trie_join_at_any_prefix_length(spark, subtree_max):
    rng = np.random.default_rng(2)
    base = rng.integers(-2**63, 2**63 - 1, 150)
    codes = np.unique(np.concatenate([base, *[
        base ^ (np.int64(1) << rng.integers(0, 64, 150)) ^ (np.int64(1) << rng.integers(0, 64, 150))
        for _ in range(3)]]))
    links = simhash.trie_links(
        spark.createDataFrame([(int(c),) for c in codes], "code long"), 3, subtree_max).collect()
    close = np.bitwise_count((codes[:, None] ^ codes[None]).view(np.uint64)) <= 3
    want = simhash._spanning(len(codes), *np.nonzero(close))
    place = {int(c): i for i, c in enumerate(codes)}
    got = simhash._spanning(len(codes), np.array([place[r.a] for r in links]),
                            np.array([place[r.b] for r in links]))
    assert (got == want).all()


def test_no_documents(spark):
    none = frame(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert simhash.keep_one_of_each(none).count() == 0
    assert contamination.without_passages(none, items).count() == 0
    assert boilerplate.drop_boilerplate(none, F.col("lang")).count() == 0
    model = quality.train(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score(frame(spark, [None, "x"]), model).collect()] == [0.5, 0.5]


def passages_by_hand(text, items):
    words, hit, found = contamination.words_of(text), set(), set()
    for name, item in items:
        w = contamination.words_of(item)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            window = w[k:k + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {name}
    return len(words), sorted(hit), sorted(found - {None})


@pytest.mark.parametrize("slice_chars", [60, 10**6])
def test_passages_match_a_plain_search(spark, slice_chars):
    a, b = prose(3, 30), prose(4, 12)
    items = [("1", " ".join(a)), ("10", " ".join(b)), ("2", "Oak, elm!"), ("2", "ash"), ("3", None),
             ("4", " .. "), (None, " ".join(a[5:20])), ("5", " ".join(a))]
    texts = [None, "", "...", " ".join(a), ", ".join(a[3:14]).upper(), " ".join(a[:9]), "x oak-ELM y ash",
             "ö " + " ".join(b[1:]) + " ö", " ".join(prose(9, 3000) + a + a + b), "oak elmö"]
    docs = frame(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r.found for r in contamination.find_passages(
        docs, benchmark, slice_chars=slice_chars).collect()}
    for i, text in enumerate(texts, 1):
        assert (got[i].n_words, list(got[i].hits), list(got[i].items)) == passages_by_hand(text, items)
    clean = contamination.without_passages(docs, benchmark)
    assert [r.doc_id for r in clean.collect()] == [1, 2, 3, 6, 10]
    assert clean.columns == docs.columns


def test_cutting_passages_keeps_the_rest(spark):
    item = " ".join(prose(5, 12))
    docs = frame(spark, [f"Über all, {item}; the end.", None, item])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    cut = contamination.without_passages(docs, benchmark, drop_share=0.9)
    assert [r.text for r in cut.collect()] == ["Über all, ; the end.", None]


def test_lines_common_on_one_host_go(spark):
    pages = [("a", f"Menu \nstory {i}\n\n menu") for i in range(20)] + [("a", "menu"), ("a", None)]
    pages += [("b", "menu\nonly here")] * 50 + [(None, "menu"), ("a", "rare\nrare\nnotice")]
    docs = spark.createDataFrame(
        [(i, h, t, "x") for i, (h, t) in enumerate(pages)], "id long, site string, text string, host string")
    got = [r.text for r in boilerplate.drop_boilerplate(docs, F.col("site")).orderBy("id").collect()]
    assert got == [f"story {i}\n" for i in range(20)] + [
        "", None] + ["menu\nonly here"] * 50 + ["menu", "rare\nrare\nnotice"]


def test_blank_lines_stay_whatever_white_space_they_hold(spark):
    texts = [f"menu\r\n\r\nstory {i}\r\n\t\r\n{'long ' * 20_000 if i == 3 else ''}end {i}\n \n" for i in range(9)]
    docs = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "id long, site string, text string")
    got = [r.text for r in boilerplate.drop_boilerplate(docs, F.col("site")).orderBy("id").collect()]
    assert got == [t.removeprefix("menu\r\n") for t in texts]


def test_host_of_a_url(spark):
    urls = spark.createDataFrame([("https://WWW.Shop.example/a?b",), ("http://m.x.example",), (None,), ("?",)], "u string")
    assert [r[0] for r in urls.select(boilerplate.host_of(F.col("u"))).collect()] == [
        "shop.example", "x.example", None, None]


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    source, rng = tokenizer_source(), random.Random(6)
    library = Tokenizer.from_str(source)
    letters = [*map(chr, range(0x250)), "　", "​", "́", "一", "😀", "Ⅰ", *" \n" * 40,
               *["<|endoftext|>", "'s", "'re"] * 5]
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", "a" * 5001, "".join(rng.choices("abcdefgh", k=9000)), " ".join(prose(7, 20_000))]
    docs = frame(spark, texts)
    tokenizer = bpe.Tokenizer(docs, source)
    rows = docs.select("doc_id", tokenizer.encode("text").alias("ids")).withColumn(
        "back", tokenizer.decode("ids")).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_long_words_merge_as_short_ones_do():
    vocabulary = bpe.Vocabulary(tokenizer_source())
    word = "".join(random.Random(8).choices("thereaon", k=1500)).encode()
    assert bpe.merge_rounds([word], vocabulary) == [bpe.merge_long(word, vocabulary)]


def test_machine_learns_an_interaction_and_scores_every_text(spark):
    rng = random.Random(9)
    # Label 1 if both or neither of two words occur: no linear model can tell.
    rows = []
    for i in range(900):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [*"abcdef"] + ["oak"] * a + ["elm"] * b + ["pad"] * (2 - a - b)
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(a == b)))
    inputs = [quality.inputs(t) for _, t, _ in rows]
    labels = np.array([y for *_, y in rows], float)
    model = quality.fit(inputs[:600], labels[:600], steps=300)
    held = model.scores([t for _, t, _ in rows[600:]])
    assert ((held >= 0.5) == labels[600:]).mean() > 0.95
    scores = [r.score for r in quality.score(frame(spark, [None, "", "oak " * 50_000]), model).collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)


def test_sum_of_squares_equals_all_pairs():
    rows = [quality.inputs("oak elm ash"), quality.inputs("")]
    model = quality.fit([quality.inputs(t) for t in ("a b", "c d", "a d")], np.array([0., 1., 1.]))
    margins, _ = model.margins(*model.flat(rows))
    for row, margin in zip(rows, margins):
        which, value, _ = model.flat([row])
        want = model.bias + (model.linear[which] * value).sum() + sum(
            model.factors[which[i]] @ model.factors[which[j]] * value[i] * value[j]
            for i in range(len(which)) for j in range(i))
        assert margin == pytest.approx(want, abs=1e-4)
