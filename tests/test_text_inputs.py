"""Jobs on plain text files: literal results for the few lines in ``example_files``."""

import pytest

from example_files import write_example
from ratewise import jobs
from ratewise.__main__ import main
from ratewise.plans.inputs import Inputs

EXPECTED = {
    "movie_rating_stats": [("1", "Harbor (1999)", 4.0, 3), ("2", "Hills (2001)", 2.5, 2), ("9", "Unknown Movie (9)", 1.0, 1)],
    "genre_rating_stats": [("Comedy", 4.0, 3), ("Drama", 3.4, 5)],
    "genre_rating_by_age": [("Comedy", "0-18", 1, 3.0), ("Comedy", "18-35", 1, 4.0), ("Comedy", "35-50", 1, 5.0),
                            ("Drama", "0-18", 1, 3.0), ("Drama", "18-35", 2, 3.0), ("Drama", "35-50", 1, 5.0)],
    "genre_rating_by_gender": [("Comedy", 1, 4.0, 2, 4.0), ("Drama", 2, 3.0, 2, 4.0)],
    "movie_genres": [("1", 1, "Harbor (1999)", "Drama"), ("1", 2, "Harbor (1999)", "Comedy"), ("2", 1, "Hills (2001)", "Drama"), ("3", 1, "Solo", "Comedy")],
    "movie_rating_by_gender_age": [("1", "F", "0-18", 1, 3.0), ("1", "F", "35-50", 1, 5.0), ("1", "M", "18-35", 1, 4.0),
                                   ("2", "M", "18-35", 1, 2.0), ("9", "F", "35-50", 1, 1.0)],
    "movie_rating_by_year": [(1999, 1, 3, 4.0), (2001, 1, 2, 2.5)],
    "movie_rating_histogram": [("1", 3.0, 1), ("1", 4.0, 1), ("1", 5.0, 1), ("2", 2.0, 1), ("2", 3.0, 1), ("9", 1.0, 1)],
    "rating_value_distribution": [(1.0, 1, 1 / 6), (2.0, 1, 1 / 6), (3.0, 2, 2 / 6), (4.0, 1, 1 / 6), (5.0, 1, 1 / 6)],
    "unknown_movie_ratings": [("9", 1, 1)],
    "unrated_movies": [("3", "Solo")],
    "user_rating_stats": [("1", 2, 3.0, 2), ("2", 2, 3.0, 2), ("3", 1, 3.0, 1), ("4", 1, 3.0, 1)],
    "category_aspect_sentiment_counts": [("ROOM", "CLEAN", 1, 1), ("SERVICE", "STAFF", 1, 0)],
    "review_length_stats": [("ROOM", 3, 8, 0, 3), ("SERVICE", 1, 2, 0, 2)],
    "sentiment_label_counts": [("negative", 1), ("neutral", 1), ("positive", 2)],
    "top_aspects_per_category": [("ROOM", "CLEAN", 1, "CLEAN", 1), ("SERVICE", "STAFF", 1, "", 0)],
    "top_words_by_aspect": [("CLEAN", 1, "phòng", 2), ("CLEAN", 2, "bẩn", 1), ("CLEAN", 3, "sạch", 1), ("CLEAN", 4, "đẹp", 1),
                            ("PRICE", 1, "phòng", 2), ("PRICE", 2, "đẹp", 1), ("STAFF", 1, "nhân", 1), ("STAFF", 2, "đẹp", 1)],
    "top_words_by_aspect_sentiment": [("CLEAN", "NEGATIVE", 1, "bẩn", 1), ("CLEAN", "NEGATIVE", 2, "phòng", 1), ("CLEAN", "POSITIVE", 1, "phòng", 1),
                                      ("CLEAN", "POSITIVE", 2, "sạch", 1), ("CLEAN", "POSITIVE", 3, "đẹp", 1),
                                      ("STAFF", "POSITIVE", 1, "nhân", 1), ("STAFF", "POSITIVE", 2, "đẹp", 1)],
    "word_polarity_counts": [("bẩn", 0, 1), ("nhân", 1, 0), ("phòng", 1, 1), ("sạch", 1, 0), ("đẹp", 2, 0)],
    "input_line_audit": [("movie_lines", 4, 0, 0, 0), ("rating_lines", 8, 1, 1, 0), ("review_lines", 5, 1, 1, 0), ("stopword_lines", 2, 0, 0, 0), ("user_lines", 3, 0, 0, 0)],
    "genre_rating_report": [(1, "Comedy\tAverageRating: 4.00 (TotalRatings: 3)"), (2, "Drama\tAverageRating: 3.40 (TotalRatings: 5)")],
    "gender_rating_report": [(1, "Harbor (1999)\tMale_Avg: 4.00, Female_Avg: 4.00"), (2, "Hills (2001)\tMale_Avg: 2.00, Female_Avg: 0.00"),
                             (3, "Unknown Movie (9)\tMale_Avg: 0.00, Female_Avg: 1.00")],
    "age_rating_report": [(1, "Harbor (1999)\t[0-18: 3.00, 18-35: 4.00, 35-50: 5.00, 50+: 0.00]"), (2, "Hills (2001)\t[0-18: 0.00, 18-35: 2.00, 35-50: 0.00, 50+: 0.00]"),
                          (3, "Unknown Movie (9)\t[0-18: 0.00, 18-35: 0.00, 35-50: 1.00, 50+: 0.00]")],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_example(tmp_path_factory.mktemp("texts"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_on_text_files(spark, example, job):
    assert rows(getattr(jobs, job)(spark, example)) == sorted(EXPECTED[job], key=repr)


def test_thresholds_and_rejects(spark, example):
    assert rows(jobs.frequent_bigrams(spark, example, threshold=1)) == [("phòng", "đẹp", 2)]
    best = jobs.top_rated_movie_per_genre(spark, example, min_count=3)
    assert rows(best) == [("Comedy", "1", "Harbor (1999)", 4.0, 3), ("Drama", "1", "Harbor (1999)", 4.0, 3)]
    assert rows(jobs.rating_line_rejects(spark, example).select("line", "reason")) == [("3,2,bad", "bad_rating"), ("short", "too_few_fields")]
    assert rows(jobs.review_line_rejects(spark, example).select("line", "reason")) == [
        ("4;too short;ROOM", "too_few_fields"), ("5;phòng đẹp phòng;ROOM;PRICE;neutral", "no_polarity")]


def test_command_line_cleans_once_and_counts_the_cleaned_files(spark, example, tmp_path):
    cleaned = tmp_path / "cleaned"
    cleaned.mkdir()
    main(["clean_review_files", example, "--out", str(cleaned / "cleaned_review_lines.txt")])
    main(["review_stats", str(cleaned), "--result", str(tmp_path / "stats")])
    assert rows(spark.read.parquet(str(tmp_path / "stats"))) == rows(jobs.review_stats(spark, example))
    assert rows(jobs.word_frequencies(spark, str(cleaned))) == [("bẩn", 1), ("nhân", 1), ("phòng", 4), ("sạch", 1), ("đẹp", 3)]
    assert Inputs(spark, str(cleaned)).stopwords().cleaned_input  # words are only split, not cleaned again


def test_missing_input_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rating_lines"):
        jobs.movie_rating_stats(spark, str(tmp_path))
