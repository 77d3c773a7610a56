"""Rating predictions and recommendations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ratewise import jobs
from ratewise.learning.ratings import RatingModel, fit_rating_model, recommend_movies


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_held_out_ratings_beat_the_mean(spark, data_root, out_dir, scale):
    data_dir = f"{data_root}/{scale}"
    ratings = jobs.read_ratings(spark, data_dir).where("rating is not null")
    mean = ratings.where("line_id % 10 != 0").agg(F.avg("rating")).first()[0]
    found = jobs.rating_prediction(spark, data_dir, out_dir)
    assert found.columns == ["line_id", "user_id", "movie_id", "rating", "predicted"]
    rows = found.collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(map(tuple, ratings.where("line_id % 10 = 0").select(*found.columns[:4]).collect()))
    assert all(math.isfinite(r.predicted) for r in rows)
    error = lambda guess: sum((r.rating - guess(r)) ** 2 for r in rows)
    assert error(lambda r: r.predicted) < error(lambda r: mean)
    # The saved model gives the same predictions, also for unknown raters and movies.
    saved = RatingModel(spark, out_dir)
    assert sorted(map(tuple, saved.predict(found.drop("predicted")).collect())) == sorted(map(tuple, rows))
    unknown = spark.createDataFrame([("nobody", "nothing"), (None, None)], "user_id string, movie_id string")
    assert all(abs(r.predicted - mean) < 1e-9 for r in saved.predict(unknown).collect())


@pytest.fixture(scope="module")
def tastes(spark, tmp_path_factory):
    """Two groups of raters with opposite tastes, made up for the test; each rates two thirds of 40 movies."""
    rng = random.Random(2)
    rows = [(u * 100 + m, f"u{u}", f"m{m:02}", 4.5 if (u + m) % 2 else 1.5) for u in range(60) for m in range(40) if rng.random() < 0.66]
    rows += [(9000, "u1", "m00", float("nan")), (9001, "u1", "m01", 1e300), (9002, "loner", "m39", 4.0)]
    ratings = spark.createDataFrame(rows, "line_id long, user_id string, movie_id string, rating double").cache()
    return ratings, fit_rating_model(ratings, folder=str(tmp_path_factory.mktemp("model") / "m"))


def test_factors_tell_tastes_apart(spark, tastes):
    asked = spark.createDataFrame([(f"u{u}", f"m{m:02}") for u in range(60) for m in range(40)], "user_id string, movie_id string")
    right = [(int(r.user_id[1:]) + int(r.movie_id[1:])) % 2 == (r.predicted > 3) for r in tastes[1].predict(asked).collect()]
    assert sum(right) / len(right) > 0.98


@pytest.mark.parametrize("block", [50_000, 7])
def test_recommendations_are_the_best_unrated_movies(spark, tastes, monkeypatch, block):
    monkeypatch.setattr("ratewise.learning.ratings.MOVIE_BLOCK", block)
    ratings, model = tastes
    movies = spark.createDataFrame([(f"m{m:02}", f"Movie {m}") for m in range(1, 45)], "movie_id string, title string")
    found = {}
    for r in recommend_movies(model, ratings, movies, 5).orderBy("user_id", "rank").collect():
        assert r.title == f"Movie {int(r.movie_id[1:])}"
        found.setdefault(r.user_id, []).append((r.rank, r.movie_id, round(r.predicted, 9)))
    pairs = ratings.select("user_id").distinct().crossJoin(ratings.select("movie_id").distinct().where("movie_id != 'm00'")).join(ratings, ["user_id", "movie_id"], "left_anti")
    every = {}
    for r in model.predict(pairs).collect():
        every.setdefault(r.user_id, []).append((-round(r.predicted, 9), r.movie_id))
    assert found == {u: [(i, m, -p) for i, (p, m) in enumerate(sorted(x)[:5], 1)] for u, x in every.items()}


def test_learning_reads_the_ratings_once(spark):
    """Parsing rating lines costs much of the time, so no step may start from them again."""
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(u * 100 + m, f"u{u}", f"m{m}", float((u + m) % 5)) for u in range(12) for m in range(10)]
    fit_rating_model(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "line_id long, user_id string, movie_id string, rating double"))
    assert read.value == len(rows)
