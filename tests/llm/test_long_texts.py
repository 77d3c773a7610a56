"""Very long and very deep texts take time in line with their length, with unchanged results."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.llm import html_text, jobs, packing, secret_scan

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


@pytest.mark.parametrize("page, found", [
    ("<div>text" * 50_000, 50_000), ("<ul><li>a" * 50_000, 50_000), ("<p>a<span class=ad>b" * 20_000, 20_000), ("<div>" * 50_000 + "x" + "</section>" * 50_000, 1),
    ("x" + "<script" * 50_000, 1), ("<header>a" * 50_000 + "</header>" * 50_000 + "b", 1)])
def test_deeply_nested_pages(page, found):
    start = time.process_time()
    text = html_text.main_text(page)
    assert time.process_time() - start < 4 and len(text.split("\n\n")) == found


def test_long_runs_of_blanks_are_encoded():
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    encoder, whole = packing.load_encoder(path), Tokenizer.from_file(path)
    for text in (" " * 2_000_000 + "a b", "x\n" + "\n" * 1_200_000 + "été"):
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_long_tokens_and_many_hashes(spark):
    rng = random.Random(1)
    word = lambda n: "".join(rng.choices(LETTERS, k=n))  # all strings are made up for this test
    hashes = ["%040x" % rng.getrandbits(160) for _ in range(20_000)]
    texts = [(0, "é " + word(1_000_000) + " end"), (1, "\n".join(hashes)), (2, "\n".join(f"é token={word(20)}" for _ in range(20_000)))]
    plain = [("someordinaryname" + w, False) for w in ("value", "counter", "reader", "writer")] * 20
    model = secret_scan.fit_randomness(spark.createDataFrame([*plain, (word(40), True)], "value string, is_secret boolean"), "value")
    docs = spark.createDataFrame(texts, "id long, text string")
    start = time.monotonic()
    found = secret_scan.find_secrets(docs, "text", model).select("id", "secrets", secret_scan.redact(F.col("text"), F.col("secrets")).alias("clean")).orderBy("id").collect()
    assert time.monotonic() - start < 60
    assert [tuple(s) for s in found[0].secrets] == [(2, 3, 1_000_002)] and found[0].clean == "é [secret] end"
    assert [tuple(s) for s in found[1].secrets] == [(41 * i, 2, 41 * i + 40) for i in range(20_000)] and found[1].clean == "\n".join(["[secret]"] * 20_000)
    assert found[2].clean == "\n".join(["é [secret]"] * 20_000)


def test_every_document_job_takes_a_long_text(spark, tmp_path):
    rng = random.Random(2)
    words = [word for word in ("river", "hill", "runs", "slow", "today", "over", "wide", "the") for _ in range(3)]
    long = " ".join(rng.choices(words, k=400_000)) + "\n" + "a" * 300_000
    rows = [(1, long, "en"), (2, long, "en"), (3, "Over the hill the river runs.", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 1, "x"), (3, 0, 0, "y")], "doc_id long, quality int, toxic int, text string").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, " ".join(long.split()[5000:5040]), 3)], "item_id long, text string, doc_id long").write.parquet(f"{tmp_path}/benchmark.parquet")
    for job in (jobs.document_languages, jobs.document_toxicity, jobs.document_licenses, jobs.document_near_duplicates, jobs.document_quality,
                jobs.document_repeated_lines, jobs.document_infilling):
        assert job(spark, str(tmp_path)).count() == 3
    assert {(r.doc_id, r.item_id) for r in jobs.benchmark_passages(spark, str(tmp_path)).collect()} == {(1, 7), (2, 7)}
    assert jobs.benchmark_search(spark, str(tmp_path)).where("item_id = 7").count() == 3
