"""Physical-plan shape: no Python in the hot path, shuffles only where the work needs them."""

import re

import pytest

from ratewise import jobs


def plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", ["movie_rating_stats", "movie_rating_by_age", "clean_reviews",
                                  "review_stats", "top_words_by_category_sentiment", "all_rating_reports"])
def test_no_python_evaluation(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, data_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p and "FlatMapGroupsInPandas" not in p


def test_cleaning_needs_no_shuffle(spark, data_dir):
    p = plan(jobs.clean_reviews(spark, data_dir))
    assert "ENSURE_REQUIREMENTS" not in p


def test_top_words_limit_before_shuffle(spark, data_dir):
    p = plan(jobs.top_words_by_category(spark, data_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_review_stats_counts_in_one_aggregation_over_one_scan(spark, data_dir):
    p = plan(jobs.review_stats(spark, data_dir))
    assert p.count("partial_count") == 1
    # The reviews are read once, and so is the list of stop words that leave the counts.
    assert sorted(re.findall(r"(\w+)\.parquet\]", p)) == ["review_lines", "stopword_lines"]


def test_filters_reach_the_scan(spark, data_dir):
    p = plan(jobs.aspect_sentiment_counts(spark, data_dir))
    assert "DataFilters: [(size(split(rtrim(line" in p
