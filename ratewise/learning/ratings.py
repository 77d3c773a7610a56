"""Rating prediction and recommendations by matrix factorization.

A rating is predicted as the overall mean, plus how far the movie and the rater usually lie from it,
plus the product of the rater's and the movie's factors. The first parts are averages pulled towards zero
for few ratings; alternating least squares learns the factors from what they leave over. Some of
the training ratings are kept back to weigh the factors, so factors that learned only noise count for nothing.

A model is a folder with the tables ``raters`` and ``movies`` (offset and factors by id, text as in the
ratings) and one row ``terms``. It is scored by joins, so neither table has to fit into one machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.ordering import number_rows
from ratewise.operators.topk import top_k_per_group
from ratewise.session import new_output_dir, shared_dir

#: Larger numbers are no ratings but slips of the pen; a single one would shift every average.
LARGEST_RATING = 1e6
#: Movies compared with all raters at a time, and raters compared with them at a time.
MOVIE_BLOCK, RATER_BLOCK = 50_000, 128


@dataclass(frozen=True)
class Settings:
    """rank: factors per rater and movie; damping: ratings that pull an offset towards zero."""

    rank: int = 8
    iterations: int = 8
    penalty: float = 0.15
    damping: float = 5.0
    seed: int = 7


@dataclass(frozen=True)
class RatingModel:
    """A model saved in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def predict(self, ratings: DataFrame, into: str = "predicted") -> DataFrame:
        """The same rows with a finite prediction for each user_id and movie_id.

        An unknown rater or movie counts as an average one.
        """
        mean, weight = self.table("terms").select("mean", "weight").first()
        side = lambda name, key, p: self.table(name).select(key, F.col("offset").alias(f"_{p}_offset"), F.col("factors").alias(f"_{p}_factors"))
        known = ratings.join(side("raters", "user_id", "u"), "user_id", "left").join(side("movies", "movie_id", "m"), "movie_id", "left")
        usual = F.coalesce("_u_offset", F.lit(0.0)) + F.coalesce("_m_offset", F.lit(0.0))
        product = F.coalesce(dot("_u_factors", "_m_factors"), F.lit(0.0))
        return known.withColumn(into, F.lit(mean) + usual + F.lit(weight) * product).select(*ratings.columns, into)


def dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _offsets(rows: DataFrame, key: str, rest: Column, damping: float) -> DataFrame:
    """Numbered keys with their damped average of ``rest``."""
    each = rows.groupBy(key).agg((F.sum(rest) / (F.count(rest) + damping)).alias("offset"))
    return number_rows(each, [key], "number").withColumn("number", F.col("number").cast("int"))


def fit_rating_model(ratings: DataFrame, settings: Settings = Settings(), folder: str | None = None) -> RatingModel:
    """Learn from rows (line_id, user_id, movie_id, rating) and save the model in a new folder.

    Ratings that are no finite number up to ``LARGEST_RATING`` teach nothing. Several ratings of a movie
    by one rater count as their mean when the factors are learned, so re-sent lines don't weigh more.
    """
    spark = ratings.sparkSession
    shared_dir(spark)
    folder = folder or new_output_dir(spark, "rating_model")
    # Every step below reads the ratings, so they are parsed once and kept in the shared folder.
    parsed = new_output_dir(spark, "usable_ratings")
    ratings.where(F.abs("rating") <= LARGEST_RATING).select("line_id", "user_id", "movie_id", "rating").write.parquet(parsed)
    usable = spark.read.parquet(parsed)
    mean = usable.agg(F.avg("rating")).first()[0] or 0.0
    movies = _offsets(usable, "movie_id", F.col("rating") - mean, settings.damping)
    with_movie = usable.join(movies.select("movie_id", F.col("number").alias("movie"), F.col("offset").alias("movie_offset")), "movie_id")
    raters = _offsets(with_movie, "user_id", F.col("rating") - mean - F.col("movie_offset"), settings.damping)
    known = with_movie.join(raters.select("user_id", F.col("number").alias("user"), F.col("offset").alias("user_offset")), "user_id")
    left = known.select("user", "movie", (F.col("rating") - mean - F.col("movie_offset") - F.col("user_offset")).alias("left"),
                        (F.pmod(F.xxhash64("line_id"), F.lit(10)) == 0).alias("weighs")).checkpoint()
    pairs = left.where("not weighs").groupBy("user", "movie").agg(F.avg("left").alias("left"))
    weight, none = 0.0, spark.createDataFrame([], "id int, features array<double>")
    factors = {"raters": none, "movies": none}
    if not pairs.isEmpty():
        blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        als = ALS(rank=settings.rank, maxIter=settings.iterations, regParam=settings.penalty, seed=settings.seed, userCol="user", itemCol="movie", ratingCol="left",
                  numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=2).fit(pairs)
        factors = {"raters": als.userFactors, "movies": als.itemFactors}
        checked = left.where("weighs").join(als.userFactors.select(F.col("id").alias("user"), F.col("features").alias("u")), "user") \
            .join(als.itemFactors.select(F.col("id").alias("movie"), F.col("features").alias("m")), "movie").withColumn("guess", dot("u", "m"))
        both, own = checked.agg(F.sum(F.col("left") * F.col("guess")), F.sum(F.col("guess") ** 2)).first()
        weight = min(1.0, max(0.0, both / own)) if own else 0.0
    for name, rows in (("raters", raters), ("movies", movies)):
        rows.join(factors[name].select(F.col("id").alias("number"), F.col("features").cast("array<double>").alias("factors")), "number", "left").write.parquet(f"{folder}/{name}")
    spark.createDataFrame([(float(mean), float(weight), settings.rank)], "mean double, weight double, rank int").coalesce(1).write.parquet(f"{folder}/terms")
    return RatingModel(spark, folder)


def recommend_movies(model: RatingModel, ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For each rater, the ``k`` movies of the catalog with the highest prediction that they have not rated.

    Rows ``user_id, rank, movie_id, title, predicted``; equal predictions are ranked by movie_id. Only movies
    that somebody rated are recommended. The movies' factors are taken in blocks, one after another; each is
    sent to the tasks, which compare it with all raters and keep ``k`` movies for each.
    """
    spark = model.spark
    mean, weight, rank = model.table("terms").first()
    catalog = number_rows(model.table("movies").drop("number").join(movies.select("movie_id", "title"), "movie_id"), ["movie_id"], "place").checkpoint()
    rated = ratings.join(catalog.select("movie_id", "place"), "movie_id").select("user_id", "place").distinct().checkpoint()
    raters = model.table("raters").select("user_id", "offset", "factors")
    out, last = new_output_dir(spark, "recommendations"), catalog.agg(F.coalesce(F.max("place"), F.lit(0))).first()[0]
    empty = [0.0] * rank
    for first in range(1, max(last, 1) + 1, MOVIE_BLOCK):
        here = F.col("place").between(first, first + MOVIE_BLOCK - 1)
        rows = catalog.where(here).select("offset", "factors").orderBy("place").collect()
        offsets, vectors = np.array([r.offset for r in rows]), np.array([r.factors or empty for r in rows]).reshape(len(rows), rank)
        shared = spark.sparkContext.broadcast((offsets, vectors, first, float(mean), weight, k, RATER_BLOCK))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offsets, vectors, first, mean, weight, k, size = shared.value
            for batch in batches:
                for at in range(0, batch.num_rows, size):
                    some = batch.slice(at, size)
                    own = np.array([f or [0.0] * vectors.shape[1] for f in some.column(2).to_pylist()])
                    scores = mean + some.column(1).to_numpy()[:, None] + offsets + weight * (own @ vectors.T)
                    for i, places in enumerate(some.column(3).to_pylist()):
                        scores[i, np.array(places or [], np.int64) - first] = -np.inf
                    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
                    row, movie = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                    order = np.lexsort((movie, -scores[row, movie], row))
                    row, movie = row[order], movie[order]
                    first_k = np.arange(len(row)) - np.searchsorted(row, row) < k
                    row, movie = row[first_k], movie[first_k]
                    yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(row)), pa.array(movie + first), pa.array(scores[row, movie])], ["user_id", "place", "predicted"])

        own = rated.where(here).groupBy("user_id").agg(F.collect_list("place").alias("places"))
        raters.join(own, "user_id", "left").mapInArrow(best, "user_id string, place bigint, predicted double").write.parquet(f"{out}/block={first}")
        shared.destroy()
    found = spark.read.parquet(out).join(catalog.select("place", "movie_id", "title"), "place")
    return top_k_per_group(found, ["user_id"], "predicted", "movie_id", k).select("user_id", "rank", "movie_id", "title", "predicted")
