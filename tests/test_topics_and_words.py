"""Topics and word vectors on reviews made up for the tests."""

import random

import pytest

from ratewise import jobs
from ratewise.learning.topics import fit_topics, topic_mixtures, topic_words
from ratewise.learning.words import nearest_words, neighbour_counts, word_embeddings


def test_planted_topics_are_found(spark, out_dir):
    rng = random.Random(3)
    words = [[f"{name}{i}" for i in range(12)] for name in ("room", "food", "beach")]
    rows = [(f"r{i}", rng.choices(words[i % 3], k=30)) for i in range(300)] + [("empty", [])]
    tokens = spark.createDataFrame(rows, "review_id string, tokens array<string>").repartition(3)
    model = fit_topics(tokens, out_dir, k=3)
    found = {r.review_id: r for r in topic_mixtures(model, tokens, 3).collect()}
    assert all(abs(sum(r.mixture) - 1) < 1e-9 for r in found.values()) and len(found) == 301
    assert found["empty"].topic is None and found["empty"].mixture == [1 / 3] * 3
    groups = [{found[f"r{i}"].topic for i in range(g, 300, 3)} for g in range(3)]
    assert sorted(map(list, groups)) == [[0], [1], [2]]
    for r in topic_words(model, tokens, 5).collect():
        assert r.word in words[[list(g)[0] for g in groups].index(r.topic)]


def test_reviews_without_words(spark, out_dir):
    tokens = spark.createDataFrame([("a", [])], "review_id string, tokens array<string>")
    assert fit_topics(tokens, out_dir) is None
    assert [tuple(r) for r in topic_mixtures(None, tokens, 2).collect()] == [("a", None, [0.5, 0.5])]
    assert word_embeddings(tokens.select("tokens")).collect() == []


def test_neighbours_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [rng.choices("abcdef", k=rng.randrange(12)) for _ in range(40)]
    expected = {}
    for t in texts:
        for i, a in enumerate(t):
            for j, b in enumerate(t):
                if i != j and abs(i - j) <= 2:
                    expected[a, b] = expected.get((a, b), 0) + 1
    found = neighbour_counts(spark.createDataFrame([(t,) for t in texts], "tokens array<string>"), 2).collect()
    assert {(r.word, r.neighbour): r.n for r in found} == expected


def test_planted_synonyms_are_nearest(spark):
    rng = random.Random(8)
    around = {name: [f"{name}-{i}" for i in range(15)] for name in ("clean", "loud", "cheap", "near")}
    texts = [(rng.choices(around[name], k=3) + [f"{name}{rng.randrange(2)}"] + rng.choices(around[name], k=3),) for name in around for _ in range(150)]
    found = word_embeddings(spark.createDataFrame(texts + [(["lonely"],)], "tokens array<string>")).cache()
    for name in around:
        for i in (0, 1):
            assert nearest_words(found, f"{name}{i}", 1).first().word == f"{name}{1 - i}"
    lonely = found.where("word = 'lonely'").first()
    assert lonely.n == 1 and set(lonely.vector) == {0.0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_cover_all_reviews_and_words(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    mixtures = jobs.review_topics(spark, data_dir).collect()
    assert sorted(r.review_id for r in mixtures) == sorted(r.review_id for r in jobs.reviews_with_labels(spark, data_dir).collect())
    assert all(abs(sum(r.mixture) - 1) < 1e-9 for r in mixtures)
    words = {r.word for r in jobs.word_embeddings(spark, data_dir).collect()}
    assert words and words <= {r.word for r in jobs.word_frequencies(spark, data_dir).collect()}
