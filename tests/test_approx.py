"""Approximate statistics against exact answers computed on the same tables."""

import pytest
from pyspark.sql import functions as F

from ratewise import jobs
from ratewise.plans.inputs import Inputs
from ratewise.sources.ratings import valid_ratings


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_raters_within_error(spark, data_dir):
    exact = {r.movie_id: r.n for r in valid_ratings(Inputs(spark, data_dir).ratings())
             .groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.movie_id: r.n_raters_est for r in jobs.approx_distinct_raters_per_movie(spark, data_dir).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[m] - n) / n for m, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_median_rank_within_one_percent(spark, data_dir):
    i = Inputs(spark, data_dir)
    counted = (valid_ratings(i.ratings()).join(i.movies(), "movie_id")
               .select(F.explode("genres").alias("genre"), "rating"))
    values = {}
    for r in counted.collect():
        values.setdefault(r.genre, []).append(r.rating)
    est = {r.genre: r for r in jobs.approx_median_rating_by_genre(spark, data_dir).collect()}
    assert set(est) == set(values)
    for genre, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[genre].n_ratings == n
        m = est[genre].median_est
        assert m in vs
        lo, hi = vs.index(m) + 1, n - vs[::-1].index(m)
        # A median of an odd count sits half a rank away from n/2, so allow that on top of 1%.
        slack = 0.01 * n + 0.5
        assert lo - slack <= n / 2 <= hi + slack


def test_frequent_words_bounds(spark, data_dir):
    exact = {r.word: r.n for r in jobs.word_frequencies(spark, data_dir).collect()}
    est = {r.word: r.n_est for r in jobs.approx_frequent_words(spark, data_dir).collect()}
    for w, n in exact.items():
        if n > 525:
            assert w in est
        if n < 475:
            assert w not in est
    for w, v in est.items():
        assert abs(v - exact[w]) <= 0.05 * exact[w]


def test_vocabulary_size_within_five_percent(spark, data_dir):
    i = Inputs(spark, data_dir)
    words = jobs.word_frequencies(spark, data_dir).count()
    est = {r.category: r.n_words_est for r in jobs.approx_vocabulary_size(spark, data_dir).collect()}
    assert abs(est["*"] - words) <= 0.05 * words
    from ratewise.plans.reviews import raw_tokens
    from ratewise.operators.filters import with_labels
    from ratewise.operators.stopwords import drop_stopwords, explode_tokens
    per_cat = (drop_stopwords(explode_tokens(with_labels(raw_tokens(i.reviews())), "tokens", ["category_t"]), i.stopwords())
               .where(F.col("category_t") != "").groupBy("category_t")
               .agg(F.countDistinct("word").alias("n")).collect())
    assert len(est) == len(per_cat) + 1
    for r in per_cat:
        assert abs(est[r.category_t] - r.n) <= 0.05 * r.n
