"""The combined report jobs produce exactly the lines of the single-report jobs."""

import pytest

from frames import diff
from ratewise import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_rating_reports_equal_single_jobs(spark, data_root, tmp_path, scale):
    data_dir = f"{data_root}/{scale}"
    combined = jobs.all_rating_reports(spark, data_dir, str(tmp_path / "all")).collect()
    for report, job in [("movie", jobs.movie_rating_report), ("genre", jobs.genre_rating_report),
                        ("gender", jobs.gender_rating_report), ("age", jobs.age_rating_report)]:
        single = job(spark, data_dir, str(tmp_path / report)).collect()
        part = [(r.seq, r.text) for r in combined if r.report == report]
        assert diff(part, [(r.seq, r.text) for r in single]) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_review_chain_equals_single_jobs(spark, data_root, tmp_path, scale):
    data_dir = f"{data_root}/{scale}"
    combined = jobs.review_reports_end_to_end(spark, data_dir, str(tmp_path / "all")).collect()
    for report, job in [("stats", jobs.review_stats_report), ("aspect", jobs.aspect_sentiment_report),
                        ("sentiment_words", jobs.sentiment_words_report),
                        ("category_words", jobs.category_words_report)]:
        single = job(spark, data_dir, str(tmp_path / report)).collect()
        part = [(r.seq, r.text) for r in combined if r.report == report]
        assert diff(part, [(r.seq, r.text) for r in single]) == []
