"""The sentiment classifier on held-out lines."""

from collections import Counter

import pytest
from pyspark.ml import PipelineModel

from ratewise import jobs
from ratewise.learning.reviews import polar_comments, predict_sentiment
from ratewise.plans.inputs import Inputs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_held_out_lines_beat_the_usual_label(spark, data_root, out_dir, scale):
    data_dir = f"{data_root}/{scale}"
    polar = {r.line_id: r.sentiment.strip().lower() for r in jobs.clean_reviews(spark, data_dir).where("comment != ''").collect()
             if r.sentiment.strip().lower() in ("positive", "negative")}
    found = jobs.sentiment_classifier(spark, data_dir, out_dir)
    assert found.columns == ["line_id", "label", "predicted", "p_positive"]
    rows = found.collect()
    assert {r.line_id: r.label for r in rows} == {k: v for k, v in polar.items() if k % 10 == 0} and len(rows) == len({r.line_id for r in rows})
    assert all(0 <= r.p_positive <= 1 and r.predicted == ("positive" if r.p_positive >= 0.5 else "negative") for r in rows)
    usual = Counter(v for k, v in polar.items() if k % 10).most_common(1)[0][0]
    assert sum(r.predicted == r.label for r in rows) > sum(r.label == usual for r in rows)
    words = spark.createDataFrame([(["never", "seen"],), ([],)], "tokens array<string>")
    assert predict_sentiment(PipelineModel.load(out_dir), words).count() == 2


def test_comments_are_cleaned_once(spark, data_root):
    """Learning and scoring read the cleaned words, not the review lines again."""
    inputs = Inputs(spark, f"{data_root}/sf0.001")
    files = polar_comments(inputs.reviews(), inputs.stopwords()).inputFiles()
    assert files and not any("review_lines" in f for f in files)
