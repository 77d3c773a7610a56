"""Movie ratings freed from the habits of their raters.

A rating is taken as the overall mean, plus the rater's offset, plus the movie's offset. The offsets are those with the
least sum of squared errors plus ``strength`` times the squares of all offsets, which pulls those of few ratings
towards zero. Given the movies' offsets, each rater's is a damped average, so the raters can be taken out of the
equations. Conjugate gradients solve what is left for the movies: each turn is two joins and sums over the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.joins import attach_titles
from ratewise.session import new_output_dir

#: Largest error of an offset, as a part of the largest rating.
TOLERANCE = 1e-6


def adjusted_movie_ratings(ratings: DataFrame, titles: DataFrame, strength: float = 5.0) -> DataFrame:
    """Rows ``movie_id, title, n_ratings, avg_rating, adjusted_rating`` for each movie with a finite rating.

    The turns end once no movie's equation is off by more than ``strength * TOLERANCE``. As each equation outweighs its
    links to other movies by at least ``strength``, no offset is then off by more than ``TOLERANCE``. Each turn
    is written to the shared folder and read back, so a lost executor costs one turn at most.
    """
    if strength <= 0:
        raise ValueError("strength must be above 0: without it the offsets aren't fixed")
    spark, folder = ratings.sparkSession, new_output_dir(ratings.sparkSession, "offsets")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    finite = F.abs("rating") < float("inf")
    cells = kept(ratings.where(finite).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")), "cells")
    mean, largest = ratings.where(finite).agg(F.avg("rating"), F.max(F.abs("rating"))).first()
    mean, unit = mean or 0.0, largest or 1.0

    def without_raters(values: DataFrame) -> DataFrame:
        """For each movie, the sum over its ratings of the damped average of ``value`` of their raters."""
        habits = values.groupBy("user_id").agg((F.sum("value") / (F.sum("n") + strength)).alias("habit"))
        return cells.join(habits, "user_id").groupBy("movie_id").agg(F.sum(F.col("n") * F.col("habit")).alias("explained"))

    over_mean = (F.col("total") - F.col("n") * mean) / unit
    sums = cells.groupBy("movie_id").agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("total"), F.sum(over_mean).alias("over_mean"))
    start = sums.join(without_raters(cells.select("user_id", "n", over_mean.alias("value"))), "movie_id")
    weight = F.col("n_ratings") + strength
    left = F.col("over_mean") - F.col("explained")
    now = kept(start.select("movie_id", "n_ratings", "total", F.lit(0.0).alias("offset"), left.alias("left"), (left / weight).alias("step")), "turn-0")
    size = F.sum(F.col("left") * F.col("left") / weight)
    before, off = now.agg(size, F.max(F.abs("left"))).first()
    turn = 0
    while off and off > strength * TOLERANCE:
        turn += 1
        stepped = cells.join(now.select("movie_id", "step"), "movie_id").select("user_id", "n", (F.col("n") * F.col("step")).alias("value"))
        moved = kept(now.join(without_raters(stepped), "movie_id").withColumn("change", weight * F.col("step") - F.col("explained")).drop("explained"), f"turn-{turn}")
        far = before / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        now = moved.withColumns({"offset": F.col("offset") + far * F.col("step"), "left": F.col("left") - far * F.col("change")})
        after, off = now.agg(size, F.max(F.abs("left"))).first()
        now = now.withColumn("step", F.col("left") / weight + after / before * F.col("step")).drop("change")
        before = after
    rated = now.select("movie_id", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"), (F.lit(mean) + F.col("offset") * unit).alias("adjusted_rating"))
    return attach_titles(rated, titles).select("movie_id", "title", "n_ratings", "avg_rating", "adjusted_rating")
