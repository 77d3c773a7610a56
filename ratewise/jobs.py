"""Runnable jobs: each takes a SparkSession and a data folder of line tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls; the analyses themselves live in
:mod:`ratewise.plans` and work on any DataFrames with the right columns.

Jobs that keep the words of a comment in order take ``stopword_method``: ``inline`` for lists of up to
20,000 stop words, ``join`` for longer ones (:class:`ratewise.operators.stopwords.StopWords`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.learning import offsets as LO
from ratewise.learning import ratings as LR
from ratewise.learning import reviews as LV
from ratewise.learning import topics as LT
from ratewise.learning import words as LW
from ratewise.plans import approx as A
from ratewise.plans import pipelines as J
from ratewise.plans import quality as Q
from ratewise.plans import ratings as R
from ratewise.plans import reviews as V
from ratewise.plans import similarity as S
from ratewise.plans import typed_tables as T
from ratewise.plans.inputs import Inputs
from ratewise.session import new_output_dir
from ratewise.sources.ratings import read_timed_ratings, valid_ratings


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_output_dir(spark, name)


# ---- readers -----------------------------------------------------------------------------------

def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows; unparsable ratings are NULL."""
    return Inputs(spark, data_dir).ratings()


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalog: one row per movie id with its full title and genre list."""
    return Inputs(spark, data_dir).movies()


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rater profiles: one row per user id with current gender, age and age group."""
    return Inputs(spark, data_dir).users()


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows, fields untrimmed, extra fields kept."""
    return Inputs(spark, data_dir).reviews()


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stop words, trimmed and lower-cased."""
    return Inputs(spark, data_dir).stopword_table()


def load_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all five inputs from text files, numbered without gaps in the order of the file names."""
    return Inputs(spark, data_dir).text_files()


def build_typed_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all inputs once into typed tables in ``out_dir``, on which the other jobs run; returns what they hold."""
    folder = _out(spark, out_dir, "typed_tables")
    T.write_typed_tables(Inputs(spark, data_dir), folder)
    return T.typed_table_counts(Inputs(spark, folder))


# ---- ratings -----------------------------------------------------------------------------------

def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and count of valid ratings per movie id, then the catalog title."""
    i = Inputs(spark, data_dir)
    return R.movie_rating_stats(i.ratings(), i.titles())


def top_rated_movie(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """The best-rated candidate of ``movie_rating_stats``; ties go to the smallest id. 0 or 1
    row."""
    i = Inputs(spark, data_dir)
    return R.top_rated_movie(R.movie_rating_stats(i.ratings(), i.titles()), min_count)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and count per genre; a rating counts once per entry of its movie's genre list."""
    i = Inputs(spark, data_dir)
    return R.genre_rating_stats(i.ratings(), i.movies())


def movie_rating_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female average per rated movie, 0.0 where a gender has no rating."""
    i = Inputs(spark, data_dir)
    return R.movie_rating_by_gender(i.ratings(), i.users(), i.movie_titles())


def movie_rating_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average per rated movie in four age groups, 0.0 where a group has no rating."""
    i = Inputs(spark, data_dir)
    return R.movie_rating_by_age(i.ratings(), i.users(), i.movie_titles())


def ratings_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with its rater's gender and age group (``Unknown`` without a profile)."""
    i = Inputs(spark, data_dir)
    return R.ratings_with_demographics(i.ratings(), i.users())


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog flattened: one row per movie and genre-list entry with its 1-based position."""
    return R.movie_genres(Inputs(spark, data_dir).movies())


def unknown_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie id missing from the catalog: rating lines and valid ratings naming it."""
    i = Inputs(spark, data_dir)
    return R.unknown_movie_ratings(i.ratings(), i.titles())


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies with no valid rating."""
    i = Inputs(spark, data_dir)
    return R.unrated_movies(i.ratings(), i.movie_titles())


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: valid ratings, their mean and the number of distinct movies rated."""
    return R.user_rating_stats(Inputs(spark, data_dir).ratings())


def genre_rating_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: count and mean of ratings by male and by female raters (0.0 when none)."""
    i = Inputs(spark, data_dir)
    return R.genre_rating_by_gender(i.ratings(), i.users(), i.movies())


def genre_rating_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and rater age group: count and mean of ratings (raters without an age left
    out)."""
    i = Inputs(spark, data_dir)
    return R.genre_rating_by_age(i.ratings(), i.users(), i.movies())


def movie_rating_by_gender_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, gender (``M``/``F``) and age group: count and mean of valid ratings."""
    i = Inputs(spark, data_dir)
    return R.movie_rating_by_gender_age(i.ratings(), i.users())


def top_rated_movie_per_genre(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Per genre, the best-rated candidate movie (ties to the smallest id), title from
    ``movies``."""
    i = Inputs(spark, data_dir)
    return R.top_rated_movie_per_genre(R.movie_rating_stats(i.ratings(), i.titles()), i.movies(),
                                       min_count)


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per movie and rating value."""
    return R.movie_rating_histogram(Inputs(spark, data_dir).ratings())


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating value's count and share of all valid ratings."""
    return R.rating_value_distribution(Inputs(spark, data_dir).ratings())


def movie_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year (the ``(YYYY)`` ending a catalog title): rated movies, valid ratings and
    their mean. Ratings are summed per movie before the catalog lookup; movies whose title has
    no year drop out."""
    i = Inputs(spark, data_dir)
    return R.movie_rating_by_year(i.ratings(), i.movie_titles())


def current_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's current rating of each movie, so that changed and re-sent ratings give one vote."""
    return R.current_user_ratings(Inputs(spark, data_dir).rating_times())


def rating_time_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last rating time per movie and per rater, to see how long each was active."""
    return R.rating_time_range_stats(Inputs(spark, data_dir).rating_times())


def rating_sessions(spark: SparkSession, data_dir: str, gap: int = 86_400) -> DataFrame:
    """Each rater's sessions of activity: ratings at most ``gap`` seconds apart belong together."""
    return R.rating_sessions(Inputs(spark, data_dir).rating_times(), gap)


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each movie's average rating developed from month to month."""
    return R.movie_rating_history(Inputs(spark, data_dir).rating_times())


def movie_ranking_changes(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """How the second rating file moved each movie in the ranking by average rating."""
    i = Inputs(spark, data_dir)
    return R.movie_ranking_changes(i.ratings(), i.titles(), min_count)


def similar_movies(spark: SparkSession, data_dir: str, min_common: int = 5) -> DataFrame:
    """For each movie, the ten others that their common raters rated most alike."""
    return S.similar_movies(Inputs(spark, data_dir).ratings(), min_common)


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming daily counts: per UTC day, count and mean of valid ratings."""
    return R.daily_rating_counts(read_timed_ratings(Inputs(spark, data_dir).lines("rating_lines")))


def movie_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the merged totals: per movie, sum, count and mean of valid ratings."""
    return R.movie_rating_totals(Inputs(spark, data_dir).ratings())


# ---- reviews -----------------------------------------------------------------------------------

def clean_reviews(spark: SparkSession, data_dir: str, stopword_method: str = "inline") -> DataFrame:
    """Reviews with a normalized comment; all other fields unchanged, rows never dropped."""
    i = Inputs(spark, data_dir)
    return V.clean_reviews(i.reviews(), i.stopwords(stopword_method))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every cleaned word over all rows."""
    i = Inputs(spark, data_dir)
    return V.word_frequencies(i.reviews(), i.stopwords())


def frequent_words(spark: SparkSession, data_dir: str, threshold: int = V.DEFAULT_THRESHOLD) -> DataFrame:
    """Cleaned words occurring more than ``threshold`` times."""
    i = Inputs(spark, data_dir)
    return V.frequent_words(i.reviews(), i.stopwords(), threshold)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-empty trimmed category, whatever the sentiment."""
    return V.category_counts(Inputs(spark, data_dir).reviews())


def aspect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-empty trimmed aspect, whatever the sentiment."""
    return V.aspect_counts(Inputs(spark, data_dir).reviews())


def review_stats(spark: SparkSession, data_dir: str, threshold: int = V.DEFAULT_THRESHOLD) -> DataFrame:
    """Aspect counts, category counts and frequent words as ``metric, item, n`` from one scan."""
    i = Inputs(spark, data_dir)
    return V.review_stats(i.reviews(), i.stopwords(), threshold)


def aspect_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative rows per non-empty aspect having at least one polar row."""
    return V.aspect_sentiment_counts(Inputs(spark, data_dir).reviews())


def top_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most positive and the most negative aspect with their counts; always exactly one row."""
    return V.top_aspects(Inputs(spark, data_dir).reviews())


def top_words_by_category_sentiment(spark: SparkSession, data_dir: str, k: int = V.DEFAULT_K) -> DataFrame:
    """Top words per (category, POSITIVE/NEGATIVE)."""
    i = Inputs(spark, data_dir)
    return V.top_words_by_category_sentiment(i.reviews(), i.stopwords(), k)


def top_words_by_category(spark: SparkSession, data_dir: str, k: int = V.DEFAULT_K) -> DataFrame:
    """Top words per category over all sentiments."""
    i = Inputs(spark, data_dir)
    return V.top_words_by_category(i.reviews(), i.stopwords(), k)


def top_words_by_aspect(spark: SparkSession, data_dir: str, k: int = V.DEFAULT_K) -> DataFrame:
    """Top words per aspect over all sentiments."""
    i = Inputs(spark, data_dir)
    return V.top_words_by_aspect(i.reviews(), i.stopwords(), k)


def top_words_by_aspect_sentiment(spark: SparkSession, data_dir: str, k: int = V.DEFAULT_K) -> DataFrame:
    """Top words per (aspect, POSITIVE/NEGATIVE)."""
    i = Inputs(spark, data_dir)
    return V.top_words_by_aspect_sentiment(i.reviews(), i.stopwords(), k)


def sentiment_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalized sentiment label."""
    return V.sentiment_label_counts(Inputs(spark, data_dir).reviews())


def category_aspect_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative rows per (category, aspect) pair with at least one polar row."""
    return V.category_aspect_sentiment_counts(Inputs(spark, data_dir).reviews())


def top_aspects_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the aspect with most positive rows and the one with most negative rows."""
    return V.top_aspects_per_category(Inputs(spark, data_dir).reviews())


def word_polarity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned word: occurrences in positive rows and in negative rows."""
    i = Inputs(spark, data_dir)
    return V.word_polarity_counts(i.reviews(), i.stopwords())


def frequent_bigrams(spark: SparkSession, data_dir: str, threshold: int = V.DEFAULT_THRESHOLD, stopword_method: str = "inline") -> DataFrame:
    """Adjacent cleaned-word pairs (after stop-word removal) occurring more than ``threshold``
    times."""
    i = Inputs(spark, data_dir)
    return V.frequent_bigrams(i.reviews(), i.stopwords(stopword_method), threshold)


def review_length_stats(spark: SparkSession, data_dir: str, stopword_method: str = "inline") -> DataFrame:
    """Per non-empty category: rows, cleaned tokens, rows left empty and the longest row in
    tokens."""
    i = Inputs(spark, data_dir)
    return V.review_length_stats(i.reviews(), i.stopwords(stopword_method))


def distinctive_words_by_category(spark: SparkSession, data_dir: str, threshold: int = V.DEFAULT_THRESHOLD,
                                  k: int = V.DEFAULT_K) -> DataFrame:
    """The frequent words that set each review category apart from the others."""
    i = Inputs(spark, data_dir)
    return V.distinctive_words_by_category(i.reviews(), i.stopwords(), threshold, k)


def example_reviews(spark: SparkSession, data_dir: str, k: int = V.DEFAULT_K, n: int = 3, stopword_method: str = "inline") -> DataFrame:
    """For each category and polarity, the ``n`` reviews that best show its top words, to quote beside them."""
    i = Inputs(spark, data_dir)
    return V.example_reviews(i.reviews(), i.stopwords(stopword_method), k, n)


def reviews_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review with its comment once and all its labels, to count reviews instead of lines."""
    return V.reviews_with_labels(Inputs(spark, data_dir).reviews())


def frequent_aspect_sets(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Aspects that guests often praise or criticize together in one review."""
    return V.frequent_aspect_sets(Inputs(spark, data_dir).reviews(), min_share)


# ---- whole jobs with text outputs --------------------------------------------------------------
# ``out_dir`` must not exist; by default a new folder under the shared folder is used.

def movie_rating_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-movie average and count lines, by movie id, and the best-movie footer."""
    i = Inputs(spark, data_dir)
    return J.movie_rating_report(i.ratings(), i.titles(), _out(spark, out_dir, "movie_report"))


def genre_rating_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one average-and-count line per genre, by genre."""
    i = Inputs(spark, data_dir)
    return J.genre_rating_report(i.ratings(), i.movies(), _out(spark, out_dir, "genre_report"))


def gender_rating_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the male and female average line of every rated movie, by movie id."""
    i = Inputs(spark, data_dir)
    return J.gender_rating_report(i.ratings(), i.users(), i.movie_titles(), _out(spark, out_dir, "gender_report"))


def age_rating_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four age-group averages of every rated movie, by movie id."""
    i = Inputs(spark, data_dir)
    return J.age_rating_report(i.ratings(), i.users(), i.movie_titles(), _out(spark, out_dir, "age_report"))


def all_rating_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The movie, genre, gender and age reports from one read of each input."""
    i = Inputs(spark, data_dir)
    return J.all_rating_reports(i.ratings(), i.lines("movie_lines"), i.users(),
                                _out(spark, out_dir, "rating_reports"))


def clean_review_files(spark: SparkSession, data_dir: str, out_dir: str | None = None, stopword_method: str = "inline") -> DataFrame:
    """Write cleaned review lines into ``out_dir`` (fails if it exists); return ``line_id,
    line``."""
    i = Inputs(spark, data_dir)
    return J.clean_review_files(i.reviews(), i.stopwords(stopword_method), _out(spark, out_dir, "cleaned_reviews"))


def review_stats_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the aspect, category and frequent-word sections, each ordered by item."""
    i = Inputs(spark, data_dir)
    return J.review_stats_report(i.reviews(), i.stopwords(), _out(spark, out_dir, "stats_report"))


def aspect_sentiment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write polarity counts per aspect, then the most positive and most negative aspect."""
    return J.aspect_sentiment_report(Inputs(spark, data_dir).reviews(),
                                     _out(spark, out_dir, "aspect_report"))


def sentiment_words_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the top cleaned words of every category and polarity, ordered by label."""
    i = Inputs(spark, data_dir)
    return J.sentiment_words_report(i.reviews(), i.stopwords(), _out(spark, out_dir, "sentiment_words"))


def category_words_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the top cleaned words of every category over all sentiments, ordered by label."""
    i = Inputs(spark, data_dir)
    return J.category_words_report(i.reviews(), i.stopwords(), _out(spark, out_dir, "category_words"))


def review_reports_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None, stopword_method: str = "inline") -> DataFrame:
    """Clean once into ``out_dir/cleaned``, then build the four review reports from those lines."""
    i = Inputs(spark, data_dir)
    return J.review_reports_end_to_end(i.reviews(), i.stopwords(stopword_method), _out(spark, out_dir, "review_reports"))


def reports_from_cleaned_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four review reports from a folder that holds ``cleaned_review_lines``, without cleaning again."""
    return J.reports_from_cleaned_reviews(Inputs(spark, data_dir).reviews(), _out(spark, out_dir, "review_reports"))


# ---- data quality ------------------------------------------------------------------------------

def rating_line_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine skipped rating lines into a Parquet folder and return them."""
    rejects = Q.rating_line_rejects(Inputs(spark, data_dir).lines("rating_lines"))
    out = _out(spark, out_dir, "rating_rejects")
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def review_line_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine left-out review lines into a Parquet folder and return them."""
    rejects = Q.review_line_rejects(Inputs(spark, data_dir).lines("review_lines"))
    out = _out(spark, out_dir, "review_rejects")
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def input_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table: lines, lines too short, unusable values and exact repeats."""
    i = Inputs(spark, data_dir)
    return Q.input_line_audit(i.lines("rating_lines"), i.lines("movie_lines"), i.lines("user_lines"),
                              i.lines("review_lines"), i.lines("stopword_lines"))


def review_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review lines that arrived more than once, with the ids of all copies and whether they count."""
    return Q.review_duplicate_lines(Inputs(spark, data_dir).lines("review_lines"))


# ---- approximate statistics --------------------------------------------------------------------

def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie with a valid rating."""
    return A.approx_distinct_raters_per_movie(Inputs(spark, data_dir).ratings())


def approx_median_rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each genre's counted ratings (one per genre-list entry), exact
    count."""
    i = Inputs(spark, data_dir)
    return A.approx_median_rating_by_genre(i.ratings(), i.movies())


def approx_frequent_words(spark: SparkSession, data_dir: str, threshold: int = V.DEFAULT_THRESHOLD) -> DataFrame:
    """Words above the threshold with their counts."""
    i = Inputs(spark, data_dir)
    return A.approx_frequent_words(i.reviews(), i.stopwords(), threshold)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cleaned words over all rows (category ``*``) and per non-empty
    category."""
    i = Inputs(spark, data_dir)
    return A.approx_vocabulary_size(i.reviews(), i.stopwords())


# ---- learning ----------------------------------------------------------------------------------

#: Every tenth line is held out from training, so that each model is scored on lines it has not seen.
HELD_OUT = "line_id % 10 = 0"


def rating_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted ratings of the held-out lines, by a model saved in ``out_dir`` and learned from the others."""
    ratings = valid_ratings(Inputs(spark, data_dir).ratings())
    model = LR.fit_rating_model(ratings.where(f"not {HELD_OUT}"), folder=_out(spark, out_dir, "rating_model"))
    return model.predict(ratings.where(HELD_OUT).select("line_id", "user_id", "movie_id", "rating"))


def adjusted_movie_ratings(spark: SparkSession, data_dir: str, strength: float = 5.0) -> DataFrame:
    """Each movie's fair rating: without the effect of lenient and harsh raters, and near the mean if it has few."""
    i = Inputs(spark, data_dir)
    return LO.adjusted_movie_ratings(i.ratings(), i.titles(), strength)


def movie_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each rater, the ten catalog movies with the highest predicted rating that they have not rated."""
    i = Inputs(spark, data_dir)
    ratings = valid_ratings(i.ratings())
    model = LR.fit_rating_model(ratings, folder=_out(spark, out_dir, "rating_model"))
    return LR.recommend_movies(model, ratings, i.movie_titles())


def sentiment_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, stopword_method: str = "inline") -> DataFrame:
    """Predicted polarity of the held-out review lines, by a model saved in ``out_dir`` and learned from the others."""
    i = Inputs(spark, data_dir)
    comments = LV.polar_comments(i.reviews(), i.stopwords(stopword_method))
    model = LV.fit_sentiment_model(comments.where(f"not {HELD_OUT}"), _out(spark, out_dir, "sentiment_model"))
    return LV.predict_sentiment(model, comments.where(HELD_OUT)).select("line_id", "label", "predicted", "p_positive")


def review_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 8, stopword_method: str = "inline") -> DataFrame:
    """Each review's mixture of ``k`` topics, which are learned from all reviews and saved in ``out_dir``."""
    i = Inputs(spark, data_dir)
    tokens = LT.review_tokens(i.reviews(), i.stopwords(stopword_method))
    return LT.topic_mixtures(LT.fit_topics(tokens, _out(spark, out_dir, "review_topics"), k), tokens, k)


def word_embeddings(spark: SparkSession, data_dir: str, window: int = 3, stopword_method: str = "inline") -> DataFrame:
    """A vector for each cleaned word, close to those of words in similar surroundings."""
    i = Inputs(spark, data_dir)
    return LW.word_embeddings(LT.review_tokens(i.reviews(), i.stopwords(stopword_method)), window)
