"""Rating sessions and frequent aspect sets on rows made up for the tests."""

import random
from itertools import combinations

from ratewise import jobs
from ratewise.plans.ratings import rating_sessions
from ratewise.plans.reviews import frequent_aspect_sets


def test_sessions_equal_a_plain_version(spark):
    rng = random.Random(1)
    rows = [(f"u{rng.randrange(4)}", f"m{rng.randrange(6)}", rng.randrange(3000)) for _ in range(400)] + [("u9", "m1", 10), ("u9", "m1", 20), ("u9", "m2", 31)]
    table = [(*r, 3.0) for r in rows] + [("u1", "m1", None, 3.0), ("u1", "m1", 5000, None)]
    ratings = spark.createDataFrame(table, "user_id string, movie_id string, rated_at long, rating double").repartition(5)
    for gap in (0, 1, 10):
        expected = []
        for user in {u for u, _, _ in rows}:
            session = []
            for at, movie in sorted((t, m) for u, m, t in rows if u == user):
                if session and at - session[-1][0] > gap:
                    expected.append((user, session))
                    session = []
                session.append((at, movie))
            expected.append((user, session))
        expected = sorted((u, s[0][0], s[-1][0], len(s), len({m for _, m in s})) for u, s in expected)
        assert sorted(map(tuple, rating_sessions(ratings, gap).collect())) == expected


def test_late_and_resent_lines_join_sessions(spark, tmp_path):
    lines = ["1,7,4,100000", "1,8,4,250000", "1,9,3,170000", "1,9,3,170000", "1,9,abc,1", "1,9,3", "1,9,3,5,100"]
    spark.createDataFrame([(i, "ratings_1.txt", x) for i, x in enumerate(lines)], "line_id long, src string, line string").write.parquet(f"{tmp_path}/rating_lines.parquet")
    assert [tuple(r) for r in jobs.rating_sessions(spark, str(tmp_path)).collect()] == [("1", 100000, 250000, 4, 3)]


def test_aspect_sets_equal_all_subsets(spark):
    rng = random.Random(5)
    held = {f"r{i}": {(rng.choice("ABCD"), rng.choice(["positive", "negative"])) for _ in range(rng.randrange(1, 6))} for i in range(80)}
    rows = [(i, "f", f" {r}\t", "x", "c", f" {a} ", f"{s.upper()} ", []) for i, (r, a, s) in enumerate([(r, *x) for r, labels in held.items() for x in labels] * 2)]
    rows += [(9999, "f", "r1", "x", "c", " ", "positive", []), (9998, "f", "other", "x", "c", "A", "neutral", [])]
    reviews = spark.createDataFrame(rows, "line_id long, src string, review_id string, comment string, category string, aspect string, sentiment string, extra array<string>")
    names = [sorted(f"{a} {s}" for a, s in labels) for labels in held.values()]
    counts = {}
    for labels in names:
        for k in range(1, len(labels) + 1):
            for s in combinations(labels, k):
                counts[s] = counts.get(s, 0) + 1
    found = {tuple(r.labels): (r.n_reviews, round(r.lift, 9)) for r in frequent_aspect_sets(reviews, 0.05).collect()}
    expected = {}
    for s, n in counts.items():
        if n >= 4:
            lift = n / 80
            for label in s:
                lift /= counts[(label,)] / 80
            expected[s] = (n, round(lift, 9))
    assert found == expected and any(len(s) > 2 for s in found)
