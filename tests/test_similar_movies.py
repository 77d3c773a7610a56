"""Similar movies on ratings made up for the tests, compared with all pairs."""

import math
import random

import pytest

from ratewise.plans.similarity import similar_movies

SCHEMA = "line_id long, user_id string, movie_id string, rating double"


def all_pairs(rows, min_common, k):
    given = {}
    for _, user, movie, rating in rows:
        if rating is not None:
            given.setdefault(movie, {}).setdefault(user, []).append(rating)
    vectors = {m: {u: sum(r) / len(r) for u, r in by.items()} for m, by in given.items()}
    norms = {m: math.sqrt(sum(r * r for r in v.values())) for m, v in vectors.items()}
    found = []
    for m, v in vectors.items():
        near = []
        for other, w in vectors.items():
            common = v.keys() & w.keys()
            if other != m and len(common) >= min_common and 0 < norms[m] < math.inf and 0 < norms[other] < math.inf:
                near.append((-sum(v[u] * w[u] for u in common) / (norms[m] * norms[other]), other, len(common)))
        found += [(m, i, o, round(-s, 9), n) for i, (s, o, n) in enumerate(sorted(near)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [(20_000, 4_000_000, 2_000_000), (15, 300, 40)])
def test_equals_all_pairs(spark, monkeypatch, sizes):
    for name, size in zip(("PIECE", "BLOCK", "PRODUCTS"), sizes):
        monkeypatch.setattr(f"ratewise.plans.similarity.{name}", size)
    rng = random.Random(4)
    rows = [(f"u{u}", f"m{m}", rng.randrange(1, 11) / 2) for u in range(60) for m in range(30) if m == 0 or u == 0 or rng.random() < 0.3]
    rows += rng.sample(rows, 50) + [(f"u{u}", "zero", 0.0) for u in range(20)] + [(f"u{u}", "nan", float("nan")) for u in range(20)]
    rows += [(f"u{u}", "twin", 3.0) for u in range(9)] + [(f"u{u}", "twin2", 3.0) for u in range(9)] + [("alone", "m1", 5.0), ("u1", "m2", None), ("", "m3", 2.0)]
    rows = [(i, *r) for i, r in enumerate(rows)]
    found = similar_movies(spark.createDataFrame(rows, SCHEMA).repartition(4), 4, 5).collect()
    assert sorted((r.movie_id, r.rank, r.other_movie_id, round(r.similarity, 9), r.n_common) for r in found) == all_pairs(rows, 4, 5)


def test_ratings_stay_off_the_driver(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("ratings reached the driver")

    for kind, names in ((type(spark.range(0)), ("toArrow", "toPandas", "toLocalIterator")), (type(spark.sparkContext), ("broadcast",))):
        for name in names:
            monkeypatch.setattr(kind, name, refuse)
    rows = [(u * 9 + m, f"u{u}", f"m{m}", (u * m % 9 + 1) / 2) for u in range(8) for m in range(9)]
    found = similar_movies(spark.createDataFrame(rows, SCHEMA), k=20).collect()
    assert sorted((r.movie_id, r.other_movie_id, r.n_common) for r in found) == [(f"m{a}", f"m{b}", 8) for a in range(9) for b in range(9) if a != b]


def test_no_common_raters(spark):
    for rows in ([], [(1, "u1", "m1", 3.0), (2, "u2", "m2", 3.0)]):
        assert similar_movies(spark.createDataFrame(rows, SCHEMA)).collect() == []
