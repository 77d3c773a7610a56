"""Adjusted ratings compared with a direct solution of the same equations."""

import numpy as np
import pytest

from ratewise import jobs
from ratewise.learning.offsets import adjusted_movie_ratings


def solved(rows, strength):
    """Offsets of all raters and movies from the normal equations, all at once."""
    rows = [r for r in rows if r[2] is not None and np.isfinite(r[2])]
    users, movies = (sorted({r[i] for r in rows}) for i in (0, 1))
    at = {("u", u): i for i, u in enumerate(users)} | {("m", m): len(users) + i for i, m in enumerate(movies)}
    mean = sum(r[2] for r in rows) / len(rows)
    left, right = np.eye(len(at)) * strength, np.zeros(len(at))
    for user, movie, rating in rows:
        u, m = at["u", user], at["m", movie]
        left[[u, m, u, m], [u, m, m, u]] += 1
        right[[u, m]] += rating - mean
    found = np.linalg.solve(left, right)
    return {m: mean + found[at["m", m]] for m in movies}


@pytest.mark.parametrize("strength", [5.0, 0.5])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_direct_solution(spark, data_root, scale, strength):
    data_dir = f"{data_root}/{scale}"
    rows = [tuple(r) for r in jobs.read_ratings(spark, data_dir).select("user_id", "movie_id", "rating").collect()]
    expected = solved(rows, strength)
    found = {r.movie_id: r for r in jobs.adjusted_movie_ratings(spark, data_dir, strength).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[m].adjusted_rating - x) < 1e-4 for m, x in expected.items())
    plain = {r.movie_id: (r.title, r.n_ratings, round(r.avg_rating, 9)) for r in jobs.movie_rating_stats(spark, data_dir).collect()}
    assert {m: (r.title, r.n_ratings, round(r.avg_rating, 9)) for m, r in found.items()} == plain


def test_odd_ratings(spark):
    titles = spark.createDataFrame([("m1", "One")], "movie_id string, title string")
    table = lambda rows: spark.createDataFrame(rows, "user_id string, movie_id string, rating double")
    assert adjusted_movie_ratings(table([]), titles).collect() == []
    rows = [("u", "m1", 4.0), ("u", "m1", float("nan")), ("v", "m2", float("inf")), ("v", "m3", None)]
    assert [tuple(r) for r in adjusted_movie_ratings(table(rows), titles).collect()] == [("m1", "One", 1, 4.0, 4.0)]
    with pytest.raises(ValueError):
        adjusted_movie_ratings(table(rows), titles, 0)
