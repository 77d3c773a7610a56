"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept. ``run`` writes every stage's result as
Parquet into the shared folder and reads it again, so a lost executor never costs more than one
stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import decontamination, language_id, packing, secret_scan, simhash
from ratewise.llm.shipping import ship_package
from ratewise.session import new_output_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language the identifier can't tell."""
    ship_package(spark)
    model = language_id.fit_language_model(docs, "doc_id", "text", "lang")
    return docs.where(language_id.language_of(model, F.col("text"), spark)["accepted"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    ship_package(spark)
    groups = simhash.near_duplicate_groups(docs, "doc_id", "text")
    first = groups.where("doc_id = component").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    ship_package(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_passages(docs, "text", benchmark, "item_id", "text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and keep every document."""
    model = secret_scan.fit_randomness(secret_scan.labelled_strings(docs, "doc_id", "text"), "value")
    found = secret_scan.find_secrets(docs, "text", model, into="_secrets")
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("_secrets")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into tokens and give every piece its place in a training sequence."""
    ship_package(spark)
    encoder = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(docs, "doc_id", "text", encoder)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
