"""One job per corpus operator: (spark, folder of Parquet tables) -> DataFrame.

Results carry ids, counts and digests, small enough to keep beside any corpus;
the operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    alignment, boilerplate, bpe, contamination, conversations, language_model, packing, personal_data, quality,
    repetition, simhash, warc)
from storelens.session import new_work_folder

# Rows that Python workers hold at once; whole texts can be long.
TEXTS_PER_BATCH = "1000"
# The token that ends a document in a packed sequence.
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(id: Column, of: int) -> Column:
    """A fixed pseudo-random number below ``of`` for each id, to hold rows out."""
    return F.pmod(F.crc32(id.cast("string")), F.lit(of))


def tokenizer_source(path: str | None = None) -> str:
    """The text of a tokenizer's JSON file, by default from the folder TOKENIZER_DIR."""
    return Path(path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").read_text("utf-8")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    """Fitted on the two thirds of the labels that aren't held out."""
    return quality.train(docs, labels.where(remainder(F.col("doc_id"), 3) != 1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = table(spark, folder, "documents")
    model = quality_model(docs, table(spark, folder, "labels"))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (F.coalesce(remainder(F.col("doc_id"), 3), F.lit(0)) == 1).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its source's boilerplate lines, and how many went."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    lines = F.size(F.split("text", "\n"))
    clean = boilerplate.drop_boilerplate(
        docs.withColumn("n_lines", lines), F.col("source"))
    return clean.select("doc_id", "source", "n_lines", (F.col("n_lines") - F.when(
        F.col("text") == "", 0).otherwise(lines)).alias("n_dropped"), "text")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its tokens and of the text they give back."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    tokenizer = bpe.Tokenizer(docs, tokenizer_source())
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    return encoded.withColumn("decoded", tokenizer.decode("ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document, and how many of its words they cover."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, table(spark, folder, "benchmark"))
    hit = F.size("found.hits").cast("long")
    return found.select(
        "doc_id", "found.n_words", hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    docs = table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs)
    base = F.filter("spans", lambda s: s.base)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(count, personal_data.BASE_KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back."""
    out = new_work_folder(spark, "warc")
    manifest = warc.write_archives(table(spark, folder, "pages"), out)
    return warc.read_archives(manifest, out).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are long and varied enough, with the measures that decide."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = repetition.judge_repetition(docs).select("doc_id", "repetition.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("varied")).alias("kept"),
        "n_copied_words", "longest_repeat")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder(F.col("doc_id"), 7), F.lit(0)) == 2
    model = language_model.train(docs.where(~held_out))
    scored = language_model.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "lm.n_tokens", "lm.n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "lm.base_score", "lm.score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    packed = packing.pack(packing.cut_into_pieces(docs, tokenizer_source(), END_OF_DOCUMENT))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def aligned_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how common
    its pairs of tokens are in all."""
    docs = table(spark, folder, "documents")
    pieces = Path(model or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").read_bytes()
    return alignment.documents(alignment.align(docs, tokenizer_source(), pieces))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, its cheapest repair, and a digest of the result."""
    fixed = conversations.repair(turns)
    report, digests = fixed.report, conversations.digests(fixed.turns).withColumnRenamed("conv_id", "_id")
    return report.join(digests, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        *report.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
