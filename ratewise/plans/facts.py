"""Shared aggregates for producing several reports from one pass over the data.

The multi-report jobs read their inputs once, reduce them to a small fact table, checkpoint that
table and derive every report from it. The fact tables are bounded by their keys, not by the
number of input lines:

* rating facts: one row per (movie, rater gender ``M``/``F``/none, rater age group) with the sum
  and count of valid ratings;
* review facts: one row per (category, aspect, polarity) counting review rows, plus one row per
  (category, polarity, word) counting word occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.aggregates import count_by, leaders
from ratewise.operators.filters import AGE_GROUPS, POLARITIES, explode_genres, with_labels
from ratewise.operators.joins import attach_demographics, attach_genres, attach_titles
from ratewise.operators.stopwords import StopWords, drop_stopwords, explode_tokens
from ratewise.operators.topk import top_k_per_group
from ratewise.plans.ratings import AGE_COLUMNS
from ratewise.plans.reviews import DEFAULT_K, DEFAULT_THRESHOLD, raw_tokens

# ---- ratings -----------------------------------------------------------------------------------


def rating_facts(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``movie_id, gender, age_group, s, n``: sum and count of valid ratings per movie and rater
    segment. Every rated movie id has at least one row, even with no valid rating (n = 0)."""
    r = attach_demographics(ratings.select("line_id", "user_id", "movie_id", "rating"), users, unknown=None)
    g = F.upper("gender")
    return (r.withColumn("gender", F.when(g.isin("M", "F"), g))
            .groupBy("movie_id", "gender", "age_group")
            .agg(F.sum("rating").alias("s"), F.count("rating").alias("n")))


def _per_movie(facts: DataFrame) -> DataFrame:
    return facts.groupBy("movie_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))


def movie_stats_from_facts(facts: DataFrame, titles: DataFrame) -> DataFrame:
    per_movie = _per_movie(facts).where(F.col("n") > 0)
    stats = per_movie.select("movie_id", (F.col("s") / F.col("n")).alias("avg_rating"),
                             F.col("n").alias("n_ratings"))
    return attach_titles(stats, titles).select("movie_id", "title", "avg_rating", "n_ratings")


def genre_stats_from_facts(facts: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie = _per_movie(facts).where(F.col("n") > 0)
    return (explode_genres(attach_genres(per_movie, movies), "s", "n").groupBy("genre")
            .agg((F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings")))


def _segment_avg(col: str, label: str) -> F.Column:
    n = F.sum(F.when(F.col(col) == label, F.col("n")))
    s = F.sum(F.when(F.col(col) == label, F.col("s")))
    return F.when(n > 0, s / n).otherwise(F.lit(0.0))


def gender_from_facts(facts: DataFrame, titles: DataFrame) -> DataFrame:
    agg = facts.groupBy("movie_id").agg(_segment_avg("gender", "M").alias("male_avg"),
                                        _segment_avg("gender", "F").alias("female_avg"))
    return attach_titles(agg, titles).select("movie_id", "title", "male_avg", "female_avg")


def age_from_facts(facts: DataFrame, titles: DataFrame) -> DataFrame:
    agg = facts.groupBy("movie_id").agg(*[_segment_avg("age_group", label).alias(name)
                                          for label, name in zip(AGE_GROUPS, AGE_COLUMNS)])
    return attach_titles(agg, titles).select("movie_id", "title", *AGE_COLUMNS)


# ---- reviews -----------------------------------------------------------------------------------

def review_facts(reviews: DataFrame, stop: StopWords) -> DataFrame:
    """``kind, category, aspect, polarity, word, n`` from one scan and one aggregation.

    ``kind = 'row'`` rows count review rows per (category, aspect, polarity); ``kind = 'word'``
    rows count cleaned-word occurrences per (category, polarity, word).
    """
    t = with_labels(raw_tokens(reviews, stop))
    entry = lambda kind, aspect, word: F.struct(
        F.lit(kind).alias("kind"), F.col("category_t").alias("category"), aspect.alias("aspect"),
        F.col("polarity").alias("polarity"), word.alias("word"))
    entries = F.concat(F.array(entry("row", F.col("aspect_t"), F.lit(None).cast("string"))),
                       F.transform("tokens", lambda w: entry("word", F.lit(""), w))).alias("entries")
    rows = explode_tokens(t.select(entries), "entries", [], "e").select("e.*")
    return drop_stopwords(count_by(rows, ["kind", "category", "aspect", "polarity", "word"]), stop)


def review_stats_from_facts(facts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    rows = facts.where(F.col("kind") == "row")
    aspects = rows.where(F.col("aspect") != "").groupBy(F.lit("aspect").alias("metric"),
                                                        F.col("aspect").alias("item")).agg(F.sum("n").alias("n"))
    cats = rows.where(F.col("category") != "").groupBy(F.lit("category").alias("metric"),
                                                       F.col("category").alias("item")).agg(F.sum("n").alias("n"))
    words = (facts.where(F.col("kind") == "word").groupBy(F.lit("word").alias("metric"),
                                                          F.col("word").alias("item"))
             .agg(F.sum("n").alias("n")).where(F.col("n") > threshold))
    return aspects.unionByName(cats).unionByName(words)


def aspect_counts_from_facts(facts: DataFrame) -> DataFrame:
    polar = facts.where((F.col("kind") == "row") & (F.col("aspect") != "")
                        & F.col("polarity").isin(*POLARITIES))
    return polar.groupBy("aspect").agg(
        F.sum(F.when(F.col("polarity") == "positive", F.col("n")).otherwise(0)).cast("bigint").alias("n_positive"),
        F.sum(F.when(F.col("polarity") == "negative", F.col("n")).otherwise(0)).cast("bigint").alias("n_negative"))


def top_aspects_from_counts(counts: DataFrame) -> DataFrame:
    return leaders(counts, "aspect", ["n_positive", "n_negative"], ["positive_aspect", "negative_aspect"]) \
        .select("positive_aspect", "n_positive", "negative_aspect", "n_negative")


def top_words_from_facts(facts: DataFrame, by_sentiment: bool, k: int = DEFAULT_K) -> DataFrame:
    words = facts.where((F.col("kind") == "word") & (F.col("category") != ""))
    group = ["category"]
    if by_sentiment:
        words = words.where(F.col("polarity").isin(*POLARITIES)).withColumn("sentiment", F.upper("polarity"))
        group = ["category", "sentiment"]
    counts = words.groupBy(*group, "word").agg(F.sum("n").alias("n"))
    return top_k_per_group(counts, group, "n", "word", k).select(*group, "rank", "word", "n")
