"""Topics of reviews, found by latent Dirichlet allocation.

A topic is a distribution over words, and a review a mixture of topics. Words are hashed into a fixed number of
features: about two for each word, as features without words blur the topics, and at most ``FEATURES``. So every word
counts, and the topics stay small whatever the vocabulary. Spark's online learner refines the topics with a share of
the reviews in each turn. The learned topics are saved in a folder.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.fields import trim_field
from ratewise.operators.stopwords import StopWords, explode_tokens
from ratewise.operators.topk import top_k_per_group
from ratewise.plans.reviews import with_tokens

#: Most features that words are hashed into; turns of learning and the share of the reviews that each one reads.
FEATURES, TURNS, SHARE = 1 << 16, 40, 0.2


def review_tokens(reviews: DataFrame, stop: StopWords) -> DataFrame:
    """Rows ``review_id, tokens``: the cleaned words of each review's latest comment, once however many labels it has."""
    latest = reviews.groupBy(trim_field("review_id").alias("review_id")).agg(F.max("line_id").alias("line_id"), F.max_by("comment", "line_id").alias("comment"))
    return with_tokens(latest, stop).select("review_id", "tokens")


def _features(tokens: DataFrame, size: int) -> DataFrame:
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=size).transform(tokens)


def fit_topics(tokens: DataFrame, folder: str, k: int = 8, seed: int = 7) -> LDAModel | None:
    """Learn ``k`` topics from ``review_tokens`` rows and save them in a new folder; None if no review has a word."""
    n_words = explode_tokens(tokens, "tokens", []).agg(F.approx_count_distinct("word")).first()[0]
    if not n_words:
        return None
    rows = _features(tokens.where(F.size("tokens") > 0), min(2 * n_words, FEATURES)).select("features").persist()
    model = LDA(k=k, maxIter=TURNS, subsamplingRate=SHARE, learningOffset=10.0, seed=seed, optimizer="online").fit(rows)
    rows.unpersist()
    model.save(folder)
    return model


def topic_mixtures(model: LDAModel | None, tokens: DataFrame, k: int = 8) -> DataFrame:
    """Rows ``review_id, topic, mixture``: each review's shares of the topics, adding up to 1, and its largest one.

    Topics are numbered from 0. A review without words says nothing about its topics: it holds all alike, and
    ``topic`` is null.
    """
    even = F.array_repeat(F.lit(1.0 / k), k)
    if model is None:
        return tokens.select("review_id", F.lit(None).cast("int").alias("topic"), even.alias("mixture"))
    found = model.transform(_features(tokens, model.vocabSize())).withColumn("found", vector_to_array("topicDistribution"))
    largest = (F.array_position("found", F.array_max("found")) - 1).cast("int")
    has_words = F.size("tokens") > 0
    return found.select("review_id", F.when(has_words, largest).alias("topic"), F.when(has_words, F.col("found")).otherwise(even).alias("mixture"))


def topic_words(model: LDAModel, tokens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that say most about each topic: ``topic, rank, word, n``.

    A word's occurrences count for a topic by the shares that it has in the reviews holding the word.
    """
    held = topic_mixtures(model, tokens).join(tokens, "review_id").select("mixture", F.explode("tokens").alias("word"))
    parts = held.groupBy("word").agg(*[F.sum(F.col("mixture")[i]).alias(f"t{i}") for i in range(model.getK())])
    each = parts.select("word", F.posexplode(F.array(*[f"t{i}" for i in range(model.getK())])).alias("topic", "n"))
    return top_k_per_group(each, ["topic"], "n", "word", k).select("topic", "rank", "word", "n")
