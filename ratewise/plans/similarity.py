"""Movies that were rated alike, by the cosine of their raters' ratings.

The join is exact and never writes out the pairs of movies that a rater rated. Each movie is a sparse vector
over its raters, kept in pieces of at most about ``PIECE`` ratings, so a blockbuster is many rows and not one. The
pieces are packed into blocks of about ``BLOCK`` ratings in the shared folder, and each task reads two blocks from
there and multiplies all their pieces; no ratings pass through the driver. Two movies of one piece each are then
compared for good, and only the best ``k`` are kept; products of movies in several pieces are added up by a
grouping. What is written grows with the movies, not with the square of what the most active rater rated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratewise.operators.ordering import number_rows
from ratewise.operators.topk import top_k_per_group
from ratewise.session import new_output_dir
from ratewise.sources.ratings import valid_ratings

#: Ratings in a piece of a movie and in a block of pieces; products that a task holds at a time.
PIECE, BLOCK, PRODUCTS = 100_000, 1_000_000, 2_000_000
#: A block: its raters, then for each rating, piece after piece, the rater's place among them and the value; then its pieces.
PACKED = {"raters": np.int64, "rater": np.int32, "given": np.float64, "sizes": np.int64, "places": np.int64, "whole": np.bool_, "norms": np.float64}


def similar_movies(ratings: DataFrame, min_common: int = 5, k: int = 10) -> DataFrame:
    """For each movie, the ``k`` others with the most similar ratings among those with ``min_common`` common raters.

    Rows ``movie_id, rank, other_movie_id, similarity, n_common``; equal similarities are ranked by movie_id.
    Several ratings of a movie by one rater count as their mean. A movie whose ratings are all 0, or include
    one that is no finite number, has no direction and so no similar movies.
    """
    spark = ratings.sparkSession
    folder = new_output_dir(spark, "similar_movies")
    _write_pieces(ratings, min_common, f"{folder}/movies", f"{folder}/pieces")
    pieces, movies = spark.read.parquet(f"{folder}/pieces"), spark.read.parquet(f"{folder}/movies")
    blocks = ceil((pieces.agg(F.sum(F.size("raters"))).first()[0] or 1) / BLOCK)
    block = F.pmod(F.xxhash64("place", "piece"), F.lit(blocks)).cast("int")
    packed = pieces.repartitionById(blocks, block).mapInArrow(_pack, ", ".join(f"{name} binary" for name in PACKED)).checkpoint().rdd
    found = packed.cartesian(packed).flatMap(_comparison(min_common, k, PRODUCTS))
    spark.createDataFrame(found, "place bigint, other bigint, product double, n_common bigint", verifySchema=False).write.parquet(f"{folder}/products")
    pairs = spark.read.parquet(f"{folder}/products").groupBy("place", "other").agg(F.sum("product").alias("product"), F.sum("n_common").alias("n_common"))
    other = movies.select(F.col("place").alias("other"), F.col("movie_id").alias("other_movie_id"), F.col("norm").alias("other_norm"))
    pairs = pairs.where(F.col("n_common") >= min_common).join(movies, "place").join(other, "other")
    scored = pairs.withColumn("similarity", F.col("product") / (F.col("norm") * F.col("other_norm")))
    return top_k_per_group(scored, ["movie_id"], "similarity", "other_movie_id", k).select("movie_id", "rank", "other_movie_id", "similarity", "n_common")


def _write_pieces(ratings: DataFrame, min_common: int, movies_path: str, pieces_path: str) -> None:
    """Write the numbered movies with their norms, and their ratings in pieces.

    Raters of a single movie count in its norm but link it to no other, so the pieces leave them out.
    """
    rated = valid_ratings(ratings).groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating")).checkpoint()
    norms = rated.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    norms = norms.where((F.col("norm") > 0) & (F.col("norm") < float("inf")))
    number_rows(norms, ["movie_id"], "place").write.parquet(movies_path)
    movies = ratings.sparkSession.read.parquet(movies_path)
    raters = number_rows(rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("user_id"), ["user_id"], "rater")
    linked = rated.join(raters, "user_id").join(movies, "movie_id").select("place", "norm", "rater", "rating")
    sizes = linked.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("n_pieces"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_common)
    placed = linked.join(sizes, "place").withColumn("piece", F.pmod(F.xxhash64("rater"), F.col("n_pieces")))
    pieces = placed.groupBy("place", "piece").agg((F.first("n_pieces") == 1).alias("whole"), F.first("norm").alias("norm"), F.collect_list(F.struct("rater", "rating")).alias("entries"))
    pieces.select("place", "piece", "whole", "norm", F.col("entries.rater").alias("raters"), F.col("entries.rating").alias("given")).write.parquet(pieces_path)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of a partition as one block, a row of packed arrays."""
    pieces = [batch for batch in batches if batch.num_rows]
    if pieces:
        block = pa.Table.from_batches(pieces)
        raters, given = (np.concatenate([x.flatten().to_numpy() for x in block[name].chunks]) for name in ("raters", "given"))
        names, rater = np.unique(raters, return_inverse=True)
        arrays = names, rater, given, pc.list_value_length(block["raters"]), block["place"], block["whole"], block["norm"]
        yield pa.RecordBatch.from_pydict({name: pa.array([np.asarray(x, PACKED[name]).tobytes()], pa.binary()) for name, x in zip(PACKED, arrays)})


def _comparison(min_common: int, k: int, at_once: int) -> Callable[[tuple[Row, Row]], Iterator[tuple[int, int, float, int]]]:
    """A function that multiplies the pieces of one block with those of another; of complete pairs it keeps only the best ``k``."""

    def products(own: dict[str, np.ndarray], other: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """Pieces of both blocks with common raters, their product and the number of these raters; all of an own piece at once."""
        by_rater = np.argsort(other["rater"])
        piece, given = np.repeat(np.arange(len(other["sizes"])), other["sizes"])[by_rater], other["given"][by_rater]
        counts = np.bincount(other["rater"])
        at = np.minimum(np.searchsorted(other["raters"], own["raters"]), len(counts) - 1)
        sizes = np.where(other["raters"][at] == own["raters"], counts[at], 0)[own["rater"]]
        shared = np.flatnonzero(sizes)
        sizes, starts = sizes[shared], (np.cumsum(counts) - counts)[at][own["rater"][shared]]
        own_piece, own_given = np.repeat(np.arange(len(own["sizes"])), own["sizes"])[shared], own["given"][shared]
        width, made = len(other["sizes"]), np.bincount(own_piece, sizes, len(own["sizes"]))
        cuts = np.unique((np.cumsum(made) - made) // at_once, return_index=True)[1]
        for low, high in zip(cuts, np.append(cuts[1:], len(made))):
            here = slice(*np.searchsorted(own_piece, (low, high)))
            n = sizes[here]
            entries = np.repeat(starts[here] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            pair = np.repeat((own_piece[here] - low) * width, n) + piece[entries]
            product = np.repeat(own_given[here], n) * given[entries]
            if (high - low) * width <= 4 * len(pair):
                common, total = np.bincount(pair), np.bincount(pair, product)
                met = np.flatnonzero(common)
                common, total = common[met], total[met]
            else:
                order = np.argsort(pair)
                pair = pair[order]
                first = np.flatnonzero(np.diff(pair, prepend=-1))
                met, common = pair[first], np.diff(first, append=len(pair))
                total = np.add.reduceat(product[order], first) if len(first) else product
            yield met // width + low, met % width, total, common

    def compare(blocks: tuple[Row, Row]) -> Iterator[tuple[int, int, float, int]]:
        own, other = ({name: np.frombuffer(block[name], kind) for name, kind in PACKED.items()} for block in blocks)
        for a, b, product, common in products(own, other):
            places, others, whole = own["places"][a], other["places"][b], own["whole"][a] & other["whole"][b]
            complete = np.flatnonzero(whole & (common >= min_common) & (places != others))
            similarity = product[complete] / (own["norms"][a[complete]] * other["norms"][b[complete]])
            complete = complete[np.lexsort((others[complete], -similarity, places[complete]))]
            ranked = places[complete]
            best = complete[np.arange(len(ranked)) - np.searchsorted(ranked, ranked) < k]
            out = np.concatenate([best, np.flatnonzero(~whole & (places != others))])
            yield from zip(*(x[out].tolist() for x in (places, others, product, common)))

    return compare
