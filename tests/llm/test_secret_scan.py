"""The secret scan on tokens made up for the test; none of them was ever live."""

import hashlib
import random

from pyspark.sql import functions as F

from storelens.llm import secret_scan


def findings(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        value = hashlib.sha256(f"{seed}-{i}".encode()).hexdigest()[:rng.choice([32, 40])]
        label = rng.random() < 0.5
        key = rng.choice(["api_key", "token", "secret"] if label else ["commit", "sha1", "the"])
        if not label and rng.random() < 0.3:
            key, value = "token", "example_" + rng.choice(["token_default", "password_name"])
        rows.append((rng.choice(["a.py", None]), key, value, "", int(label), "x"))
    return spark.createDataFrame(rows, "path string, key string, value string, after string, label int, probability string")


def test_held_out_findings_are_told_apart(spark):
    model = secret_scan.train(findings(spark, 600, 1))
    judged = secret_scan.judge(findings(spark, 300, 2), model)
    right = judged.where((F.col("probability") >= 0.5) == (F.col("label") == 1)).count()
    assert right > 285
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_tokens_and_their_surroundings(spark):
    value = "0123456789abcdef" * 2
    texts = [None, "", "x" * 15, f'the token = "{value}", then', f"api_key={value}", f'{{"secret":"{value}"}} {value}',
             "w" * 200_000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {(r.id, r.key, r.value, r.after) for r in secret_scan.find_tokens(docs).collect()}
    behind = f'{{"secret":"{value}"}}'
    assert got == {(3, "token", value, "then"), (4, "api_key", value, ""), (5, "secret", value, value),
                   (5, behind, value, ""), (6, "", "w" * 200_000, "")}


def test_every_token_of_a_word_and_short_credentials(spark):
    one, two = "0123456789abcdefghij", "Zyxwvutsrqponmlkji98"  # made up for the test, like the passwords below
    texts = [f'{{"id":"{one}","secret":"{two}"}}', f"https://host.example.com/callback?token={two}&n=1",
             "password=Tr0ubad0ur9 colour=green", '"password": "Tr0ubad0ur9", the secret garden', f"{one}==:{two}",
             "Server=db;Password=Tr0ub;Port=1", "pwd = Tr0ub"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {(r.id, r.key, r.value) for r in secret_scan.find_tokens(docs).collect()}
    assert got == {
        (0, "id", one), (0, "secret", two), (1, "https", "//host.example.com/callback"), (1, "token", two),
        (2, "password", "Tr0ubad0ur9"), (3, "password", "Tr0ubad0ur9"), (4, "", f"{one}=="), (4, f"{one}==", two),
        (5, "Password", "Tr0ub"), (6, "pwd", "Tr0ub")}


def test_dictionary_reaches_z(spark):
    values = spark.createDataFrame([("test_session_user_value",), ("zone_write_string_query",)], "value string")
    assert all(r.share > 0.8 for r in values.select(secret_scan._measures()["dictionary"].alias("share")).collect())


def test_one_label_only(spark):
    model = secret_scan.train(findings(spark, 40, 3).where("label = 1"))
    assert model.forest is None
    assert secret_scan.judge(findings(spark, 5, 4), model).where("probability > 0.9").count() == 5
    assert secret_scan.train(findings(spark, 5, 4).where("false")).prior == 0.5


def test_a_long_name_is_whole(spark):
    name, value = "service_" * 40 + "token", "0123456789abcdef" * 2
    docs = spark.createDataFrame([(1, f'x {name}: "{value}"', None)], "doc_id long, text string, source string")
    assert (name, value) in [(r.key, r.value) for r in secret_scan.find_tokens(docs).collect()]
