"""Results that must not depend on partitioning, and idempotent cleaning."""

from frames import diff
from ratewise.operators.stopwords import StopWords
from ratewise.plans import ratings as R
from ratewise.plans import reviews as V
from ratewise.plans.inputs import Inputs
from ratewise.sources.reviews import read_stopwords


def test_results_do_not_depend_on_partitioning(spark, data_root):
    i = Inputs(spark, f"{data_root}/odd")
    one = R.movie_rating_by_gender(i.ratings().coalesce(1), i.users().coalesce(1), i.movies())
    many = R.movie_rating_by_gender(i.ratings().repartition(13), i.users().repartition(7), i.movies())
    assert diff(one.collect(), many.collect()) == []
    stop = i.stopwords()
    a = V.top_words_by_category_sentiment(i.reviews().coalesce(1), stop)
    b = V.top_words_by_category_sentiment(i.reviews().repartition(11), stop)
    assert diff(a.collect(), b.collect()) == []


def test_cleaning_is_idempotent(spark, data_root):
    i = Inputs(spark, f"{data_root}/odd")
    stop = i.stopwords()
    once = V.clean_reviews(i.reviews(), stop)
    twice = V.clean_reviews(once, stop)
    assert diff(once.collect(), twice.collect()) == []


def test_review_stats_equals_its_parts(spark, data_root):
    i = Inputs(spark, f"{data_root}/sf0.001")
    reviews, stop = i.reviews(), i.stopwords()
    parts = (V.aspect_counts(reviews).selectExpr("'aspect' AS metric", "aspect AS item", "n")
             .unionByName(V.category_counts(reviews).selectExpr("'category' AS metric", "category AS item", "n"))
             .unionByName(V.frequent_words(reviews, stop, 3).selectExpr("'word' AS metric", "word AS item", "n")))
    assert diff(V.review_stats(reviews, stop, 3).collect(), parts.collect()) == []


def test_stopword_strategies_agree_on_real_tables(spark, data_root):
    i = Inputs(spark, f"{data_root}/odd")
    reviews = i.reviews()
    words = read_stopwords(i.lines("stopword_lines"))
    small, large = StopWords(words), StopWords(words, method="join")
    assert diff(V.clean_reviews(reviews, small).collect(), V.clean_reviews(reviews, large).collect()) == []
