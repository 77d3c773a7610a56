"""Changed, late and re-sent lines, and words that set categories apart. All lines are made up for the tests."""

import pytest

from lines import line_table
from ratewise.operators.stopwords import StopWords
from ratewise.plans import quality, ratings, reviews
from ratewise.sources.ratings import read_rating_times
from ratewise.sources.reviews import read_reviews


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def timed(spark):
    # A late line, a line without a time and one whose decimal comma shifts the time to a fifth field.
    return read_rating_times(line_table(spark, ["1,7,4,100", "1,7,2,50", "1,7,3", "1,7,3,5,900", "2,7,5", "2,7,1", "3,7,bad,500"]))


def test_current_rating_has_the_latest_time(timed):
    assert rows(ratings.current_user_ratings(timed)) == [("1", "7", 1, 4.0, 100, 4), ("2", "7", 6, 1.0, None, 2)]


def test_time_ranges_of_movies_and_raters(timed):
    assert rows(ratings.rating_time_range_stats(timed)) == [("movie", "7", 50, 100, 2), ("user", "1", 50, 100, 2), ("user", "2", None, None, 0)]


def test_duplicate_lines_name_all_copies(spark):
    lines = line_table(spark, ["1;a;C;A;positive", "x", "1;a;C;A;positive", "x", "X"])
    assert rows(quality.review_duplicate_lines(lines)) == [("1;a;C;A;positive", 2, [1, 3], True), ("x", 2, [2, 4], False)]


def test_reviews_are_folded_with_their_labels(spark):
    lines = line_table(spark, ["1;old;ROOM;WIFI;positive", " 1 ;new;ROOM; HOTEL ;Negative", "1;old;ROOM;WIFI;positive", "2;b;;A;;x"])
    assert rows(reviews.reviews_with_labels(read_reviews(lines))) == [
        ("1", "old", 3, [("ROOM", "HOTEL", "negative"), ("ROOM", "WIFI", "positive")]), ("2", "b", 1, [("", "A", "")])]


def test_distinctive_words_by_share_of_all_their_places(spark):
    r = read_reviews(line_table(spark, ["1;a a b the;X;A;positive", "2;a c c the;Y;A;neutral"]))
    stop = StopWords(spark.createDataFrame([("the",)], "word string"))
    found = rows(reviews.distinctive_words_by_category(r, stop, threshold=1, k=1))
    assert found == [("X", 1, "a", 2, 3, pytest.approx(4 / 3)), ("Y", 1, "c", 2, 2, pytest.approx(2.0))]
