"""Polarity of review comments, learned from the labelled ones.

A comment counts by which cleaned words it holds. Words are hashed into a fixed number of features, so the
size of the model doesn't depend on the vocabulary, and Spark fits a logistic regression to them, summing the
gradients of all rows in a tree. The model is a pipeline saved in a folder and takes a column ``tokens``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.filters import keep_polar_sentiment, with_labels
from ratewise.operators.stopwords import StopWords
from ratewise.plans.reviews import with_tokens
from ratewise.session import new_output_dir

#: Features that words are hashed into, and how strongly their weights are held near zero.
FEATURES, PENALTY = 1 << 17, 0.02


def polar_comments(reviews: DataFrame, stop: StopWords) -> DataFrame:
    """Rows ``line_id, tokens, label`` of the positive and negative lines whose cleaned comment isn't empty.

    Learning reads them several times, and cleaning costs far more than that, so they are kept in the shared folder.
    """
    rows = with_labels(keep_polar_sentiment(with_tokens(reviews, stop))).select("line_id", "tokens", F.col("polarity").alias("label"))
    folder = new_output_dir(reviews.sparkSession, "polar_comments")
    rows.write.parquet(folder)
    return reviews.sparkSession.read.parquet(folder).where(F.size("tokens") > 0)


def fit_sentiment_model(comments: DataFrame, folder: str) -> PipelineModel:
    """Learn the polarity of ``polar_comments`` rows and save the model in a new folder."""
    words = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True)
    learner = LogisticRegression(labelCol="positive", regParam=PENALTY, maxIter=50, family="binomial")
    model = Pipeline(stages=[words, learner]).fit(comments.select("tokens", (F.col("label") == "positive").cast("double").alias("positive")))
    model.save(folder)
    return model


def predict_sentiment(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """The same rows with ``predicted`` (positive or negative) and ``p_positive``, the probability of positive."""
    scored = model.transform(comments).withColumn("p_positive", vector_to_array("probability")[1])
    return scored.select(*comments.columns, F.when(F.col("p_positive") >= 0.5, "positive").otherwise("negative").alias("predicted"), "p_positive")
