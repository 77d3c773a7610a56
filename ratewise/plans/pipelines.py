"""Whole jobs that read inputs, write text outputs into new folders and return what they wrote.

Each report job writes its lines in order into a folder that must not exist yet (part files in
name order form the report) and returns the numbered lines as ``seq, text``. Inputs used by
several reports are materialized once with ``checkpoint()`` in the shared folder, which both
reads each input a single time and cuts lineage, so a lost executor recomputes from the
checkpoint rather than from the raw files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.stopwords import StopWords, already_cleaned
from ratewise.plans import facts as fact_tables
from ratewise.plans import ratings as R
from ratewise.plans import reports as P
from ratewise.plans import reviews as V
from ratewise.session import shared_dir
from ratewise.sources.lines import read_text_lines
from ratewise.sources.ratings import catalog_first_field_titles, read_movie_titles, read_movies
from ratewise.sources.reviews import read_reviews
from ratewise.sources.sinks import write_text_lines


def write_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Number report lines, write them in order into ``out_dir`` (fails if it exists), return them."""
    rep = P.numbered(lines)
    write_text_lines(rep, out_dir, "text")
    return rep


def run_together(jobs: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent report jobs as concurrent Spark jobs and return their results by name.

    Each report is a few small stages; submitting them together lets the scheduler fill idle
    cores with tasks of the others. Any failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def tagged(reports: dict[str, DataFrame]) -> DataFrame:
    """Union of several ``seq, text`` reports with a ``report`` name column."""
    out = None
    for name, rep in reports.items():
        part = rep.select(F.lit(name).alias("report"), "seq", "text")
        out = part if out is None else out.unionByName(part)
    return out


# ---- rating reports ----------------------------------------------------------------------------

def movie_rating_report(ratings: DataFrame, titles: DataFrame, out_dir: str, min_count: int = 5) -> DataFrame:
    """Write the per-movie average and count lines, by movie id, and the best-movie footer."""
    stats = R.movie_rating_stats(ratings, titles)
    return write_report(P.movie_report(stats, R.top_rated_movie(stats, min_count), min_count), out_dir)


def genre_rating_report(ratings: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Write one average-and-count line per genre, by genre."""
    return write_report(P.genre_report(R.genre_rating_stats(ratings, movies)), out_dir)


def gender_rating_report(ratings: DataFrame, users: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Write the male and female average line of every rated movie, by movie id."""
    return write_report(P.gender_report(R.movie_rating_by_gender(ratings, users, movies)), out_dir)


def age_rating_report(ratings: DataFrame, users: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Write the four age-group averages of every rated movie, by movie id."""
    return write_report(P.age_report(R.movie_rating_by_age(ratings, users, movies)), out_dir)


def all_rating_reports(ratings: DataFrame, movie_lines: DataFrame, users: DataFrame, out_dir: str,
                       min_count: int = 5) -> DataFrame:
    """The movie, genre, gender and age reports from one read of each input.

    The ratings are scanned once, joined once with the rater profiles and reduced to the rating
    facts (one row per movie and rater segment), which are checkpointed; the small raw catalog is
    checkpointed too. All four reports derive from those copies and are written concurrently,
    each to ``out_dir/<report>``.
    """
    shared_dir(ratings.sparkSession)
    facts = fact_tables.rating_facts(ratings, users).checkpoint()
    catalog = movie_lines.select("line_id", "line").checkpoint()
    movies = read_movies(catalog)
    full_titles = read_movie_titles(catalog)
    stats = fact_tables.movie_stats_from_facts(facts, catalog_first_field_titles(catalog))
    return tagged(run_together({
        "movie": lambda: write_report(
            P.movie_report(stats, R.top_rated_movie(stats, min_count), min_count), f"{out_dir}/movie"),
        "genre": lambda: write_report(P.genre_report(fact_tables.genre_stats_from_facts(facts, movies)),
                                      f"{out_dir}/genre"),
        "gender": lambda: write_report(P.gender_report(fact_tables.gender_from_facts(facts, full_titles)),
                                       f"{out_dir}/gender"),
        "age": lambda: write_report(P.age_report(fact_tables.age_from_facts(facts, full_titles)), f"{out_dir}/age"),
    }))


# ---- review jobs -------------------------------------------------------------------------------

def cleaned_review_lines(reviews: DataFrame, stop: StopWords) -> DataFrame:
    """Cleaned reviews as ``;``-joined lines (``line_id, line``) that ``read_reviews`` reads back."""
    c = V.clean_reviews(reviews, stop)
    return c.select("line_id", F.concat_ws(";", "review_id", "comment", "category", "aspect",
                                           "sentiment", "extra").alias("line"))


def clean_review_files(reviews: DataFrame, stop: StopWords, out_dir: str) -> DataFrame:
    """Write cleaned review lines into ``out_dir`` (fails if it exists); return ``line_id, line``.

    The lines are cleaned once, into the shared folder; the files and the result come from there.
    """
    shared_dir(reviews.sparkSession)
    lines = cleaned_review_lines(reviews, stop).checkpoint()
    write_text_lines(lines, out_dir, "line")
    return lines


def review_stats_report(reviews: DataFrame, stop: StopWords, out_dir: str, threshold: int = 500) -> DataFrame:
    """Write the aspect, category and frequent-word sections, each ordered by item."""
    return write_report(P.stats_report(V.review_stats(reviews, stop, threshold), threshold), out_dir)


def aspect_sentiment_report(reviews: DataFrame, out_dir: str) -> DataFrame:
    """Write polarity counts per aspect, then the most positive and most negative aspect."""
    return write_report(P.aspect_report(V.aspect_sentiment_counts(reviews), V.top_aspects(reviews)),
                        out_dir)


def sentiment_words_report(reviews: DataFrame, stop: StopWords, out_dir: str, k: int = 5) -> DataFrame:
    """Write the top cleaned words of every category and polarity, ordered by label."""
    return write_report(P.sentiment_words_report(V.top_words_by_category_sentiment(reviews, stop, k), k),
                        out_dir)


def category_words_report(reviews: DataFrame, stop: StopWords, out_dir: str, k: int = 5) -> DataFrame:
    """Write the top cleaned words of every category over all sentiments, ordered by label."""
    return write_report(P.category_words_report(V.top_words_by_category(reviews, stop, k), k), out_dir)


def review_reports_end_to_end(reviews: DataFrame, stop: StopWords, out_dir: str,
                              threshold: int = 500, k: int = 5) -> DataFrame:
    """Clean once into ``out_dir/cleaned``, then build the four review reports from those lines."""
    clean_review_files(reviews, stop, f"{out_dir}/cleaned")
    lines = read_text_lines(reviews.sparkSession, f"{out_dir}/cleaned")
    return reports_from_cleaned_reviews(read_reviews(lines), out_dir, threshold, k)


def reports_from_cleaned_reviews(cleaned: DataFrame, out_dir: str, threshold: int = 500, k: int = 5) -> DataFrame:
    """The four review reports from reviews that the cleaning job wrote, each into ``out_dir/<report>``.

    The reviews are read once and reduced to the review facts (row counts per category, aspect and
    polarity; word counts per category, polarity and word), which are checkpointed; the reports
    derive from them and are written concurrently. Comments are only split into words: whatever
    stop-word list they were cleaned with, nothing more is removed.
    """
    shared_dir(cleaned.sparkSession)
    facts = fact_tables.review_facts(cleaned, already_cleaned()).checkpoint()
    counts = fact_tables.aspect_counts_from_facts(facts)
    return tagged(run_together({
        "stats": lambda: write_report(P.stats_report(fact_tables.review_stats_from_facts(facts, threshold), threshold),
                                      f"{out_dir}/stats"),
        "aspect": lambda: write_report(P.aspect_report(counts, fact_tables.top_aspects_from_counts(counts)),
                                       f"{out_dir}/aspect"),
        "sentiment_words": lambda: write_report(
            P.sentiment_words_report(fact_tables.top_words_from_facts(facts, True, k), k), f"{out_dir}/sentiment_words"),
        "category_words": lambda: write_report(
            P.category_words_report(fact_tables.top_words_from_facts(facts, False, k), k), f"{out_dir}/category_words"),
    }))
