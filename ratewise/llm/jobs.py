"""Each operator of this package applied to the tables of a data folder.

Tables: ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
url, html) and ``benchmark`` (item_id, text). Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import (decontamination, html_text, infilling, language_id, lexical_search, license_scan, line_dedup, packing, quality_rules, secret_scan, simhash, toxicity, web_archives)
from ratewise.llm.buffers import fold, labelled_sample
from ratewise.llm.shipping import ship_package
from ratewise.session import new_output_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, with its length in characters."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", html_text.main_text_of(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.fit_language_model(docs.where(~held_out), "doc_id", "text", "lang")
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(model, F.col("text"), spark).alias("p")).select("doc_id", "held_out", "p.*")


def document_toxicity(spark: SparkSession, data_dir: str, per_class: int = 3000) -> DataFrame:
    """The toxicity score of every document; a fifth of the labels is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    sample = labelled_sample(docs.select("doc_id", "text", "lang"), labels.where(~held_out), "doc_id", "toxic", per_class)
    model = toxicity.fit_toxicity_model(sample, "doc_id", "text", "toxic", "lang")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(model, F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or grants."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"), "doc_id", "text")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, data_dir: str, per_class: int = 3000) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    rules = quality_rules.fit_quality_rules(labelled_sample(docs.select("doc_id", "text"), labels, "doc_id", "quality", per_class), "text", "quality")
    return quality_rules.judge_quality(docs, "doc_id", "text", rules)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in the shared folder, then list the records read back from the archives."""
    written = web_archives.write_archives(_table(spark, data_dir, "pages"), "page_id", "url", "html", new_output_dir(spark, "archives"))
    return web_archives.read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the environment's TOKENIZER_DIR.
    """
    encoder = packing.load_encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(_table(spark, data_dir, "documents"), "doc_id", "text", encoder)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, with a digest of those of known forms."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.fit_randomness(secret_scan.labelled_strings(docs, "doc_id", "text"), "value")
    found = secret_scan.find_secrets(docs, "text", model).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.span_text(known), 256).alias("base_sha256"), secret_scan.span_text(F.col("secrets")).alias("spans"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items: one row per document and item."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), "doc_id", "text", _table(spark, data_dir, "benchmark"), "item_id", "text")
    return found.select(F.col("key").alias("doc_id"), F.col("item").alias("item_id"), F.col("matched").alias("matched_words"), "first_word")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match the terms of each benchmark item best."""
    index = lexical_search.build_index(_table(spark, data_dir, "documents"), "doc_id", "text")
    found = lexical_search.search(index, _table(spark, data_dir, "benchmark"), "item_id", "text")
    return found.select("item_id", "rank", F.col("doc").alias("doc_id"), "score")


def document_repeated_lines(spark: SparkSession, data_dir: str, min_docs: int = 10) -> DataFrame:
    """Every document's lines and how many it loses because at least ``min_docs`` documents hold them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = line_dedup.with_keep_bitmaps(docs, "doc_id", "text", min_docs)
    return found.select("doc_id", F.size(line_dedup.lines_of(F.col("text"))).cast("bigint").alias("n_lines"), "n_dropped",
                        F.sha2(line_dedup.kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"))


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form in which every document is written to train filling in its middle, checked by restoring the text."""
    pieces = infilling.output_pieces(_table(spark, data_dir, "documents"), "doc_id", "text")
    return infilling.fold_outputs(pieces).select(F.col("key").cast("bigint").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
