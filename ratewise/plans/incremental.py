"""Incrementally maintained tables: totals and keyed rows that grow delivery by delivery.

A table is a Parquet folder partitioned by delivery. Each delivery writes its own part: a file's partial
totals, or a batch's parsed rows. Spark replaces the parts of the deliveries that are written and leaves
the others alone, so a delivery that comes again replaces itself, deliveries can be written at the same time,
and no write reads or rewrites what came before. Readers combine the parts: totals are added up, and of
keyed rows the latest line wins, whatever order the batches came in. A delivery without a single row
to store leaves the table as it is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.aggregates import count_by
from ratewise.operators.filters import bucket_age, with_labels
from ratewise.operators.stopwords import StopWords, drop_stopwords, explode_tokens
from ratewise.plans.reviews import DEFAULT_THRESHOLD, raw_tokens
from ratewise.sources.ratings import (latest_by_key, movie_lines_parsed, read_ratings,
                                      user_lines_parsed, valid_ratings)
from ratewise.sources.reviews import read_reviews


def store_delivery(rows: DataFrame, table_path: str, delivery: str) -> None:
    """Make ``rows`` the part of the table that this delivery holds."""
    named = rows.withColumn("delivery", F.lit(delivery))
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(table_path)


def delivered_rows(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The rows of all deliveries; none before the first one."""
    try:
        return spark.read.schema(f"{schema}, delivery string").parquet(table_path).drop("delivery")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---- per-movie rating totals -------------------------------------------------------------------

TOTALS_SCHEMA = "movie_id string, rating_sum double, n_ratings bigint"


def merge_rating_file(table_path: str, file_lines: DataFrame, file_name: str) -> None:
    """Store one rating file's sums and counts of valid ratings per movie."""
    partial = (valid_ratings(read_ratings(file_lines)).groupBy("movie_id")
               .agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_ratings")))
    store_delivery(partial, table_path, file_name)


def rating_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The current totals: ``movie_id, rating_sum, n_ratings, avg_rating``."""
    t = (delivered_rows(spark, table_path, TOTALS_SCHEMA).groupBy("movie_id")
         .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n_ratings").alias("n_ratings")))
    return t.withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))


# ---- review statistics -------------------------------------------------------------------------

COUNTS_SCHEMA = "metric string, item string, n bigint"


def review_file_counts(reviews: DataFrame, stop: StopWords) -> DataFrame:
    """Aspect, category and word counts of one file, words not yet thresholded."""
    t = with_labels(raw_tokens(reviews, stop))
    labels = t.select(F.explode(F.array(
        F.struct(F.lit("aspect").alias("metric"), F.col("aspect_t").alias("item")),
        F.struct(F.lit("category").alias("metric"), F.col("category_t").alias("item")))).alias("l")
    ).select("l.*").where(F.col("item") != "")
    counted = drop_stopwords(count_by(explode_tokens(t, "tokens", []), ["word"]), stop)
    words = counted.select(F.lit("word").alias("metric"), F.col("word").alias("item"), "n")
    return count_by(labels, ["metric", "item"]).unionByName(words)


def merge_review_file(table_path: str, file_lines: DataFrame, file_name: str, stop: StopWords) -> None:
    """Store one review file's counts."""
    store_delivery(review_file_counts(read_reviews(file_lines), stop), table_path, file_name)


def review_stats_totals(spark: SparkSession, table_path: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Current review statistics; the word threshold applies to the totals."""
    t = delivered_rows(spark, table_path, COUNTS_SCHEMA).groupBy("metric", "item").agg(F.sum("n").alias("n"))
    return t.where((F.col("metric") != "word") | (F.col("n") > threshold))


# ---- keyed upserts -----------------------------------------------------------------------------

def upsert_catalog_batch(table_path: str, batch_lines: DataFrame, batch: str) -> None:
    """Store the accepted catalog lines of a batch, one row per movie."""
    new = movie_lines_parsed(batch_lines).withColumn("_order", F.col("line_id"))
    store_delivery(latest_by_key(new, "movie_id", "_order", ["title", "genres", "line_id"]), table_path, batch)


def catalog_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current catalog: the line with the largest ``line_id`` per id wins entirely."""
    rows = delivered_rows(spark, table_path, "movie_id string, title string, genres array<string>, line_id bigint")
    return latest_by_key(rows, "movie_id", "line_id", ["title", "genres"])


def _latest_profiles(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.max_by("gender", "gender_line_id").alias("gender"), F.max("gender_line_id").alias("gender_line_id"),
        F.max_by("age", "age_line_id").alias("age"), F.max("age_line_id").alias("age_line_id"))


def upsert_users_batch(table_path: str, batch_lines: DataFrame, batch: str) -> None:
    """Store the user lines of a batch, one row per user with the lines that its gender and age come from."""
    new = user_lines_parsed(batch_lines).select(
        "user_id", "gender", F.col("line_id").alias("gender_line_id"), "age",
        F.when(F.col("age").isNotNull(), F.col("line_id")).alias("age_line_id"))
    store_delivery(_latest_profiles(new), table_path, batch)


def user_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current profiles: each attribute takes the value of the latest line valid for it."""
    rows = delivered_rows(spark, table_path, "user_id string, gender string, gender_line_id bigint, age int, age_line_id bigint")
    return _latest_profiles(rows).select("user_id", "gender", "age", bucket_age(F.col("age")).alias("age_group"))
