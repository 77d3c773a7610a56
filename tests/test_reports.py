"""Report wording, rounding, order, numbering and output folders. Rows are made up for the tests."""

import glob

import pytest

from lines import line_table
from ratewise.operators.stopwords import StopWords
from ratewise.plans import pipelines as J
from ratewise.sources.ratings import catalog_first_field_titles, read_movies, read_ratings
from ratewise.sources.reviews import read_reviews, read_stopwords


def written_lines(folder):
    out = []
    for f in sorted(glob.glob(folder + "/part-*")):
        with open(f, encoding="utf-8") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def check_numbered(rep, folder):
    rows = rep.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    assert written_lines(folder) == [r.text for r in rows]
    return [r.text for r in rows]


def test_movie_report_rounds_half_up_and_orders_ids_as_text(spark, out_dir):
    # 20 ratings summing to 75.5 for movie 2 gives 3.775, printed 3.78.
    values = [4.0] * 11 + [3.5] * 9
    assert sum(values) == 75.5
    lines = [f"{u},2,{v}" for u, v in enumerate(values)] + ["1,10,5", "2,10,4.5", "1,1,1"]
    ratings = read_ratings(line_table(spark, lines))
    titles = catalog_first_field_titles(line_table(spark, ["2,Two (1999),Drama", "10,Ten,War"]))
    text = check_numbered(J.movie_rating_report(ratings, titles, out_dir), out_dir)
    assert text == [
        "Unknown Movie (1)\tAverageRating: 1.00 (TotalRatings: 1)",
        "Ten\tAverageRating: 4.75 (TotalRatings: 2)",
        "Two (1999)\tAverageRating: 3.78 (TotalRatings: 20)",
        "--- KẾT QUẢ ĐẶC BIỆT ---\tTwo (1999) is the highest rated movie with an average rating of 3.78"
        " among movies with at least 5 ratings.",
    ]


def test_report_folder_must_be_new(spark, out_dir):
    ratings = read_ratings(line_table(spark, ["1,1,1"]))
    movies = read_movies(line_table(spark, ["1,One,Drama"]))
    J.genre_rating_report(ratings, movies, out_dir)
    with pytest.raises(Exception):
        J.genre_rating_report(ratings, movies, out_dir)


def test_aspect_report_tail_on_empty_input(spark, out_dir):
    reviews = read_reviews(line_table(spark, ["1;x;C;A;neutral"]))
    text = check_numbered(J.aspect_sentiment_report(reviews, out_dir), out_dir)
    assert text == ["-" * 41 + "\t", "[KẾT QUẢ] Khía cạnh TÍCH CỰC nhất:\t (0 lượt)",
                    "[KẾT QUẢ] Khía cạnh TIÊU CỰC nhất:\t (0 lượt)"]


def test_word_reports_order_by_label(spark, tmp_path):
    lines = ["1;bb aa aa;ROOM;A;positive", "2;cc;ROOMS;A;negative", "3;dd;ROOMS;A;neutral"]
    reviews = read_reviews(line_table(spark, lines))
    stop = StopWords(read_stopwords(line_table(spark, ["zz"])))
    cat = check_numbered(J.category_words_report(reviews, stop, str(tmp_path / "c")), str(tmp_path / "c"))
    assert cat == ["[Phân loại: ROOMS]\t-> 5 từ liên quan nhất: cc(1), dd(1)",
                   "[Phân loại: ROOM]\t-> 5 từ liên quan nhất: aa(2), bb(1)"]
    sen = check_numbered(J.sentiment_words_report(reviews, stop, str(tmp_path / "s")), str(tmp_path / "s"))
    assert sen == ["[Phân loại: ROOMS] - Cảm xúc NEGATIVE\t-> Top 5 từ: cc(1)",
                   "[Phân loại: ROOM] - Cảm xúc POSITIVE\t-> Top 5 từ: aa(2), bb(1)"]


def test_stats_report_sections(spark, out_dir):
    lines = ["1;" + " ".join(["ăn"] * 501 + ["vừa"] * 502) + ";CAT;ASP;positive", "2;x;CAT;ASP2;x"]
    reviews = read_reviews(line_table(spark, lines))
    stop = StopWords(read_stopwords(line_table(spark, ["zz"])))
    text = check_numbered(J.review_stats_report(reviews, stop, out_dir), out_dir)
    assert text == ["[Khía cạnh] ASP\t1", "[Khía cạnh] ASP2\t1", "[Phân loại] CAT\t2",
                    "[Từ khóa > 500 lần] vừa\t502", "[Từ khóa > 500 lần] ăn\t501"]


def test_cleaned_lines_read_back_to_the_same_fields(spark, tmp_path):
    lines = ["1;Phòng đẹp!;CAT;ASP;positive;;extra", "2;x;C;A; NEGATIVE \r", "3;ok;C;A;neutral;e1"]
    reviews = read_reviews(line_table(spark, lines))
    stop = StopWords(read_stopwords(line_table(spark, ["zz"])))
    folder = str(tmp_path / "clean")
    J.clean_review_files(reviews, stop, folder)
    from ratewise.plans.reviews import clean_reviews
    from ratewise.sources.lines import read_text_lines
    back = read_reviews(read_text_lines(spark, folder)).drop("line_id", "src")
    expected = clean_reviews(reviews, stop).drop("line_id", "src")
    key = lambda r: r.review_id
    assert sorted(back.collect(), key=key) == sorted(expected.collect(), key=key)
