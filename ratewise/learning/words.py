"""Vectors of words, learned from the words around them.

Words that stand in the same surroundings get similar vectors. For each word and each neighbour within ``window``
places, the weight is how much more often they meet than by chance (positive pointwise mutual information).
That table has a column for every word; each column is folded into ``2 * 64`` numbers by signs taken from the
neighbour's hash, which keeps the angles between words. Everything is counted, joined and added up by Spark:
every word gets a vector, and neither the driver nor a task holds the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.aggregates import count_by
from ratewise.operators.stopwords import explode_tokens
from ratewise.session import shared_dir

HASHES, BITS = 2, 64


def neighbour_counts(tokens: DataFrame, window: int = 3) -> DataFrame:
    """How often each two words stand at most ``window`` places apart: ``word, neighbour, n``, in both directions."""
    after = lambda step: F.arrays_zip(F.slice("tokens", 1, F.greatest(F.size("tokens") - step, F.lit(0))).alias("a"),
                                      F.slice("tokens", step + 1, F.greatest(F.size("tokens") - step, F.lit(0))).alias("b"))
    met = explode_tokens(tokens.select(F.concat(*[after(step) for step in range(1, window + 1)]).alias("pairs")), "pairs", [], "p")
    once = met.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("neighbour")), F.struct(F.col("b").alias("word"), F.col("a").alias("neighbour")))).alias("p")
    return once.select(both, "n").groupBy("p.word", "p.neighbour").agg(F.sum("n").alias("n"))


def word_embeddings(tokens: DataFrame, window: int = 3) -> DataFrame:
    """A vector of length 1 for each word of ``tokens`` arrays: ``word, n, vector``, with its occurrences.

    A word that never has a neighbour, or none more often than by chance, has a vector of zeros.
    """
    shared_dir(tokens.sparkSession)
    words = count_by(explode_tokens(tokens, "tokens", []), ["word"])
    pairs = neighbour_counts(tokens, window).checkpoint()
    totals = pairs.groupBy("word").agg(F.sum("n").alias("met"))
    everything = totals.agg(F.sum("met")).first()[0] or 1
    known = pairs.join(totals, "word").join(totals.select(F.col("word").alias("neighbour"), F.col("met").alias("neighbour_met")), "neighbour")
    weight = F.log(F.col("n") * F.lit(float(everything)) / F.col("met") / F.col("neighbour_met"))
    signed = known.select("word", weight.alias("weight"), *[F.xxhash64("neighbour", F.lit(i)).alias(f"h{i}") for i in range(HASHES)]).where("weight > 0")
    sums = [F.sum(F.when(F.col(f"h{i}").bitwiseAND(F.lit(1 << b if b < 63 else -(1 << 63))) == 0, F.col("weight")).otherwise(-F.col("weight"))) for i in range(HASHES) for b in range(BITS)]
    vectors = signed.groupBy("word").agg(F.array(*sums).alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    vectors = vectors.select("word", "vector", length.alias("length")).where("length > 0").select("word", F.transform("vector", lambda x: x / F.col("length")).alias("vector"))
    return words.join(vectors, "word", "left").select("word", "n", F.coalesce("vector", F.array_repeat(F.lit(0.0), HASHES * BITS)).alias("vector"))


def nearest_words(embeddings: DataFrame, word: str, k: int = 10) -> DataFrame:
    """The ``k`` words whose vectors are closest to that of ``word``, with their cosine; none for an unknown word."""
    asked = embeddings.where(F.col("word") == word).select(F.col("vector").alias("asked"))
    near = embeddings.where(F.col("word") != word).join(F.broadcast(asked))
    cosine = F.aggregate(F.zip_with("vector", "asked", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return near.select("word", "n", cosine.alias("similarity")).orderBy(F.desc("similarity"), "word").limit(k)
