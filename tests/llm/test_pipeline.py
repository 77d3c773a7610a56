"""The corpus pipeline, stage by stage and as a whole, on documents made up for the test."""

import random

import pytest

import corpus_pipeline

WORDS = {"en": "the river runs slow over wide green hills while people walk home and talk about their long quiet day".split(),
         "fr": "la rivière coule lentement entre les collines vertes pendant que les gens rentrent chez eux et parlent".split()}
SECRET = "token = Zx81kQ0pLm29VbTr77"  # made up


def text_of(lang, seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = text_of("en", 999, 30)
    docs = [(i, text_of(lang, i), lang) for i, lang in enumerate(["en", "fr"] * 60)]
    docs += [(200, docs[4][1], "en"), (201, docs[4][1].upper(), "en"), (202, text_of("en", 5000) + " " + passage + " end", "en"), (203, text_of("en", 5001) + "\n" + SECRET, "en"),
             (204, None, "en"), (205, "12345 678 !!", None), (206, "", "fr")]
    rows = [(i, t, lang, "web", None if t is None else len(t)) for i, t, lang in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_only_its_own(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    every = ids(docs)
    for name, lost in (("language_id", {204, 205, 206}), ("near_duplicates", {200, 201, 206}), ("decontamination", {202}), ("secrets", set())):
        kept = stages[name](spark, docs, corpus)
        assert kept.columns == docs.columns
        # Null and empty texts have equal fingerprints, so the near-duplicate stage keeps the first of them.
        assert every - ids(kept) == lost, name
    clean = {r.doc_id: r for r in stages["secrets"](spark, docs, corpus).collect()}
    assert clean[203].text.endswith("\n[secret]") and clean[203].n_chars == len(clean[203].text) and clean[1].text == text_of("fr", 1)


def test_whole_pipeline_packs_what_is_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in packed} == {*range(120), 203}
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024


def test_empty_documents(spark, corpus, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
