"""Hand-written inputs for the parsing and semantic rules. All rows are made up for the tests."""

import pytest

from pyspark.sql import functions as F

from lines import line_table
from ratewise.operators.stopwords import StopWords
from ratewise.plans import ratings as R
from ratewise.plans import reviews as V
from ratewise.sources.ratings import (catalog_first_field_titles, read_movies, read_ratings,
                                      read_users)
from ratewise.sources.reviews import read_reviews, read_stopwords


def stop(spark, words):
    return StopWords(read_stopwords(line_table(spark, words)))


def test_review_with_trailing_empty_field_is_dropped(spark):
    r = read_reviews(line_table(spark, ["1;ok;GENERAL;HOTEL;", "2;a;b;GENERAL;HOTEL;positive"]))
    rows = r.collect()
    assert [x.line_id for x in rows] == [2]
    assert (rows[0].category, rows[0].aspect, rows[0].sentiment, rows[0].extra) == ("b", "GENERAL", "HOTEL", ["positive"])


def test_genre_lists(spark):
    m = read_movies(line_table(spark, ["1,A,A||B|", "2,B,|", "3,C, ", "4,D, Drama | War "]))
    got = {r.movie_id: r.genres for r in m.collect()}
    assert got == {"1": ["A", "", "B"], "2": [], "3": [""], "4": ["Drama", "War"]}


def test_titles_with_commas(spark):
    lines = line_table(spark, ["1,Harbor, The (1999),Drama", "2,Solo"])
    assert {r.movie_id: r.title for r in read_movies(lines).collect()} == {"1": "Harbor, The (1999)"}
    first = {r.movie_id: r.title for r in catalog_first_field_titles(lines).collect()}
    assert first == {"1": "Harbor", "2": "Solo"}


def test_tabs_around_ids_and_bad_numbers(spark):
    r = read_ratings(line_table(spark, ["7,\t12\t,4", "7,12,abc", "7,12,9.5", "1,2"]))
    rows = sorted(((x.movie_id, x.rating) for x in r.collect()), key=repr)
    assert rows == sorted([("12", 4.0), ("12", 9.5), ("12", None)], key=repr)


def test_latest_accepted_line_per_user_attribute(spark):
    u = read_users(line_table(spark, ["1,M,20", "1,F,x", "2,M,25.0", "3,F"]))
    got = {r.user_id: (r.gender, r.age, r.age_group) for r in u.collect()}
    assert got == {"1": ("F", 20, "18-35"), "2": ("M", None, None), "3": ("F", None, None)}


def test_age_groups_are_upper_inclusive(spark):
    ages = [18, 19, 35, 36, 50, 51, -4]
    u = read_users(line_table(spark, [f"{i},M,{a}" for i, a in enumerate(ages)]))
    got = {int(r.user_id): r.age_group for r in u.collect()}
    assert [got[i] for i in range(len(ages))] == ["0-18", "18-35", "18-35", "35-50", "35-50", "50+", "0-18"]


def test_movie_with_only_bad_ratings(spark):
    ratings = read_ratings(line_table(spark, ["1,5,abc", "1,99,4", "2,99,3"]))
    movies = read_movies(line_table(spark, ["5,Five (2000),Drama"]))
    users = read_users(line_table(spark, ["1,M,20", "2,f,40"]))
    stats = {r.movie_id: r for r in R.movie_rating_stats(ratings, catalog_first_field_titles(
        line_table(spark, ["5,Five (2000),Drama"]))).collect()}
    assert set(stats) == {"99"} and stats["99"].title == "Unknown Movie (99)"
    assert R.genre_rating_stats(ratings, movies).count() == 0
    g = {r.movie_id: (r.title, r.male_avg, r.female_avg) for r in R.movie_rating_by_gender(ratings, users, movies).collect()}
    assert g == {"5": ("Five (2000)", 0.0, 0.0), "99": ("Unknown Movie (99)", 4.0, 3.0)}
    a = {r.movie_id: (r.avg_18_35, r.avg_35_50) for r in R.movie_rating_by_age(ratings, users, movies).collect()}
    assert a == {"5": (0.0, 0.0), "99": (4.0, 3.0)}


def test_top_movie_ties_go_to_smallest_id_as_text(spark):
    lines = [f"{u},2,4" for u in range(5)] + [f"{u},10,4" for u in range(5)] + [f"{u},3,5" for u in range(4)]
    ratings = read_ratings(line_table(spark, lines))
    titles = catalog_first_field_titles(line_table(spark, ["2,Two", "10,Ten", "3,Three"]))
    top = R.top_rated_movie(R.movie_rating_stats(ratings, titles)).collect()
    assert [(r.movie_id, r.n_ratings) for r in top] == [("10", 5)]


def test_top_aspects_without_negative_rows(spark):
    r = read_reviews(line_table(spark, ["1;a;C;ROOM;positive", "2;b;C;STAFF;Positive "]))
    row = V.top_aspects(r).first()
    assert (row.positive_aspect, row.n_positive, row.negative_aspect, row.n_negative) == ("ROOM", 1, "", 0)
    empty = V.top_aspects(r.where(F.lit(False))).collect()
    assert [(x.positive_aspect, x.n_positive, x.negative_aspect, x.n_negative) for x in empty] == [("", 0, "", 0)]


def test_cleaning_deletes_foreign_characters(spark):
    r = read_reviews(line_table(spark, ["1;Phòng SẠCH,đẹp 10/10!;C;A;positive", "2;123 !!!;C;A;positive",
                                        "3;rất sạch sạch khách sạn;C;A;positive"]))
    s = stop(spark, [" Rất ", "khách sạn"])
    got = {x.review_id: x.comment for x in V.clean_reviews(r, s).collect()}
    assert got == {"1": "phòng sạchđẹp", "2": "", "3": "sạch sạch khách sạn"}


def test_decomposed_accents_vanish(spark):
    r = read_reviews(line_table(spark, ["1;phòng;C;A;positive"]))
    assert V.clean_reviews(r, stop(spark, [])).first().comment == "phong"


def test_threshold_is_strict(spark):
    lines = ["1;" + " ".join(["aa"] * 500 + ["bb"] * 501) + ";C;A;positive"]
    got = {r.word: r.n for r in V.frequent_words(read_reviews(line_table(spark, lines)), stop(spark, []), 500).collect()}
    assert got == {"bb": 501}


def test_top_k_ties_by_word_and_short_groups(spark):
    lines = ["1;f e d c b a;X;A;positive", "2;zz yy;Y;A;negative"]
    top = V.top_words_by_category(read_reviews(line_table(spark, lines)), stop(spark, []), 5)
    got = sorted((r.category, r.rank, r.word) for r in top.collect())
    assert got == [("X", 1, "a"), ("X", 2, "b"), ("X", 3, "c"), ("X", 4, "d"), ("X", 5, "e"),
                   ("Y", 1, "yy"), ("Y", 2, "zz")]


def test_a_stopword_list_too_long_for_the_inline_method_is_an_error(spark, monkeypatch):
    monkeypatch.setattr("ratewise.operators.stopwords.MAX_INLINE_STOPWORDS", 1)
    r = read_reviews(line_table(spark, ["1;a b c;C;A;positive"]))
    words = read_stopwords(line_table(spark, ["b", "x"]))
    with pytest.raises(ValueError, match="join"):
        V.clean_reviews(r, StopWords(words))
    assert V.clean_reviews(r, StopWords(words, method="join")).first().comment == "a c"
    assert V.word_frequencies(r, StopWords(words)).count() == 2  # counts take lists of any length


def test_both_stopword_methods_agree(spark):
    r = read_reviews(line_table(spark, ["1;a b a c d;C;A;positive", "2;b b;C;A;positive", "3;x;C;A;positive"]))
    small = StopWords(read_stopwords(line_table(spark, ["b", "x"])))
    large = StopWords(read_stopwords(line_table(spark, ["b", "x"])), method="join")
    a = {x.line_id: x.comment for x in V.clean_reviews(r, small).collect()}
    b = {x.line_id: x.comment for x in V.clean_reviews(r, large).collect()}
    assert a == b == {1: "a a c d", 2: "", 3: ""}
    wa = {x.word: x.n for x in V.word_frequencies(r, small).collect()}
    wb = {x.word: x.n for x in V.word_frequencies(r, large).collect()}
    assert wa == wb == {"a": 2, "c": 1, "d": 1}
    sa = sorted(tuple(x) for x in V.review_stats(r, small, 0).collect())
    sb = sorted(tuple(x) for x in V.review_stats(r, large, 0).collect())
    assert sa == sb == [("aspect", "A", 3), ("category", "C", 3), ("word", "a", 2), ("word", "c", 1),
                        ("word", "d", 1)]
