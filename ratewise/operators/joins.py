"""Lookups against dimension tables.

Every lookup joins a fact table to a dimension that is unique on the join key, so no row is
multiplied. No whole dimension is forced into a broadcast: the catalog and the raters grow with
the data, so the choice is left to adaptive execution, which broadcasts a side only after
measuring it.

One rater may hold a large share of all ratings. Rater profiles come out of an aggregation by rater,
so a join would reuse that partitioning and Spark could not split the partition of a very active
rater. :func:`attach_demographics` therefore deals the profiles out anew: the join then shuffles
both sides itself, and adaptive execution splits the partitions that turn out too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def without_partitioning(rows: DataFrame) -> DataFrame:
    """The same rows, dealt out evenly, so that a join on their key has to shuffle them itself."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def unknown_movie_title(movie_id):
    return F.concat(F.lit("Unknown Movie ("), movie_id, F.lit(")"))


def attach_titles(df: DataFrame, titles: DataFrame, key: str = "movie_id") -> DataFrame:
    """Left-join ``title``; a movie missing from the catalog gets ``Unknown Movie (<id>)``."""
    t = titles.select(key, F.col("title").alias("_title"))
    return (df.join(t, key, "left")
            .withColumn("title", F.coalesce(F.col("_title"), unknown_movie_title(F.col(key))))
            .drop("_title"))


def attach_genres(df: DataFrame, movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """Inner-join the catalog's ``genres``; rows of movies absent from the catalog drop out.

    ``df`` should be aggregated per movie already: one blockbuster may hold a large share of ratings.
    """
    return df.join(movies.select(key, "genres"), key)


def attach_demographics(ratings: DataFrame, users: DataFrame, unknown: str | None = UNKNOWN) -> DataFrame:
    """Left-join rater ``gender`` and ``age_group``; raters without a profile get ``unknown``.

    A known rater without a usable age keeps a NULL age group.
    """
    u = users.select("user_id", F.col("gender").alias("_g"), F.col("age_group").alias("_a"),
                     F.lit(True).alias("_known"))
    joined = ratings.join(without_partitioning(u), "user_id", "left")
    if unknown is None:
        return joined.withColumnsRenamed({"_g": "gender", "_a": "age_group"}).drop("_known")
    return (joined
            .withColumn("gender", F.when(F.col("_known"), F.col("_g")).otherwise(F.lit(unknown)))
            .withColumn("age_group", F.when(F.col("_known"), F.col("_a")).otherwise(F.lit(unknown)))
            .drop("_g", "_a", "_known"))
