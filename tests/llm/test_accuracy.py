"""Held-out accuracy of the learned operators, and passages found by comparing every place with every other."""

import random

from pyspark.sql import functions as F

from ratewise.llm import decontamination, jobs


def test_held_out_languages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{data_dir}/documents.parquet").where("lang is not null and text rlike '[A-Za-z]{3}'").select("doc_id", "lang")
    found = jobs.document_languages(spark, data_dir).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_held_out_toxic_texts(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    found = jobs.document_toxicity(spark, data_dir).where("held_out").join(spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic is not null"), "doc_id")
    caught, flagged = found.agg(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert caught > 0.75 and flagged < 0.03


def test_passages_equal_comparing_all_places(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    items = {i: rng.choices(words, k=rng.randrange(5, 40)) for i in range(12)}
    docs = {}
    for d in range(80):
        body, item = rng.choices(words, k=60), items[d % 12]
        part = item[rng.randrange(0, max(1, len(item) - 20)):][:rng.randrange(4, 30)]
        docs[d] = body[:d % 50] + [rng.choice(words) if rng.random() < 0.06 else w for w in part] + body[d % 50:]

    def best(text, item):
        most = 0
        for shift in range(-len(item), len(text)):
            run = same = 0
            for k, w in enumerate(item):
                if 0 <= k + shift < len(text):
                    hit = text[k + shift] == w
                    run, same = (run + (1 if hit else -2), same + hit)
                    if run < 0:
                        run = same = 0
                    most = max(most, run)
        return most

    # A stretch of 13 or more points always holds enough words; fewer than 7 in a row never do.
    sure = {(d, i) for d, t in docs.items() for i, w in items.items() if best(t, w) >= 13}
    never = {(d, i) for d, t in docs.items() for i, w in items.items() if best(t, w) < 6}
    texts = spark.createDataFrame([(d, " ".join(t), 1) for d, t in docs.items()], "doc long, text string, item long")
    benchmark = spark.createDataFrame([(i, " ".join(w), "x") for i, w in items.items()], "item long, body string, text string")
    look = lambda: {(r.key, r.item) for r in decontamination.find_passages(texts, "doc", "text", benchmark, "item", "body").collect()}
    found = look()
    assert len(sure) > 20 and sure <= found and not found & never
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)  # several blocks of the benchmark
    assert look() == found
    left = {r.doc for r in decontamination.drop_passages(texts, "text", benchmark, "item", "body").collect()}
    assert left == set(docs) - {d for d, _ in found}
