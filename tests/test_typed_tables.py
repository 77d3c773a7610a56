"""Jobs give the same results on typed tables as on the raw lines they were made from."""

import pytest

from frames import normalized
from ratewise import jobs

NAMES = ["read_ratings", "movie_rating_stats", "genre_rating_stats", "movie_rating_by_age", "unrated_movies", "rating_sessions", "movie_rating_history",
         "review_stats", "clean_reviews", "top_aspects", "top_words_by_category"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folders(spark, data_root, tmp_path_factory, request):
    raw, typed = f"{data_root}/{request.param}", str(tmp_path_factory.mktemp("typed") / "tables")
    jobs.build_typed_tables(spark, raw, typed)
    spark.read.parquet(f"{raw}/stopword_lines.parquet").write.parquet(f"{typed}/stopword_lines.parquet")
    return raw, typed


@pytest.mark.parametrize("name", NAMES)
def test_same_results(spark, folders, name):
    raw, typed = (getattr(jobs, name)(spark, folder) for folder in folders)
    assert typed.columns == raw.columns and normalized(typed.collect()) == normalized(raw.collect())


def test_missing_input_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rating_lines"):
        jobs.movie_rating_stats(spark, str(tmp_path))
