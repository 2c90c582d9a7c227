"""From raw documents to training tokens in five stages.

``run(spark, folder)`` applies all stages to the table ``documents``.  Each stage
takes (spark, docs, folder), keeps the columns of ``docs`` (but for the last),
and reads what the stage before it wrote to the shared folder, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import boilerplate, bpe, contamination, quality, queries, simhash
from storelens.operators.settle import settle


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = queries.table(spark, folder, "labels")
    model = queries.quality_model(docs, labels)
    return quality.score(docs, model, to="_score").where("_score >= 0.5").drop("_score")


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that over a tenth of their source's pages carry."""
    return boilerplate.drop_boilerplate(docs, F.col("source")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id from each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3).select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return contamination.without_passages(docs, queries.table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (little-endian, 32 bits each), with their number
    and whether they decode to the very text."""
    tokenizer = bpe.Tokenizer(docs, queries.tokenizer_source())
    encoded = docs.withColumn("ids", tokenizer.encode("text"))
    return encoded.select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        (tokenizer.decode("ids") == F.coalesce("text", F.lit(""))).alias("exact"), "ids")


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = queries.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, folder), stage.__name__)
    return docs
