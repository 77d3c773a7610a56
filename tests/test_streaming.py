"""Streaming jobs over files arriving in a folder end equal to the batch jobs."""

import pytest
from pyspark.sql import functions as F

from frames import diff
from ratewise import jobs
from ratewise.plans.inputs import Inputs
from ratewise.streaming import jobs as S


def deliver(lines, in_dir, n):
    """Append ``n`` contiguous line_id ranges to ``in_dir``, one file each."""
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
    width = (hi - lo) // n + 1
    for k in range(n):
        part = lines.where((F.col("line_id") >= lo + k * width) & (F.col("line_id") < lo + (k + 1) * width))
        part.coalesce(1).write.mode("append").parquet(in_dir)


@pytest.fixture
def every_two_batches(monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 2)


def test_movie_stats_stream_with_snapshots_and_restart(spark, data_root, tmp_path, every_two_batches):
    data_dir = f"{data_root}/sf0.001"
    i = Inputs(spark, data_dir)
    in_dir, out_dir = str(tmp_path / "in"), str(tmp_path / "out")
    options = S.StreamOptions(max_files_per_trigger=1)
    deliver(i.lines("rating_lines").where(F.col("src") == "ratings_1.txt"), in_dir, 3)
    S.start_movie_rating_stats(spark, in_dir, out_dir, options).awaitTermination()
    deliver(i.lines("rating_lines").where(F.col("src") != "ratings_1.txt"), in_dir, 3)
    S.start_movie_rating_stats(spark, in_dir, out_dir, options).awaitTermination()
    assert len(S.finished(spark, f"{out_dir}/snapshot")) >= 2
    got = S.movie_rating_stats_result(spark, out_dir, i.titles())
    assert diff(got.collect(), jobs.movie_rating_stats(spark, data_dir).collect()) == []


def test_word_stream_matches_batch(spark, data_root, tmp_path, every_two_batches):
    data_dir = f"{data_root}/odd"
    i = Inputs(spark, data_dir)
    in_dir, out_dir = str(tmp_path / "in"), str(tmp_path / "out")
    deliver(i.lines("review_lines"), in_dir, 5)
    S.start_word_frequencies(spark, in_dir, i.stopwords(), out_dir,
                             S.StreamOptions(max_files_per_trigger=1)).awaitTermination()
    got = S.word_frequencies_result(spark, out_dir)
    assert diff(got.collect(), jobs.word_frequencies(spark, data_dir).collect()) == []


def test_word_stream_with_a_joined_stopword_list(spark, data_root, tmp_path):
    from ratewise.operators.stopwords import StopWords

    data_dir = f"{data_root}/sf0.001"
    i = Inputs(spark, data_dir)
    stop = StopWords(i.stopword_table(), method="join")
    in_dir, out_dir = str(tmp_path / "in"), str(tmp_path / "out")
    deliver(i.lines("review_lines"), in_dir, 3)
    S.start_word_frequencies(spark, in_dir, stop, out_dir,
                             S.StreamOptions(max_files_per_trigger=1)).awaitTermination()
    got = S.word_frequencies_result(spark, out_dir)
    assert diff(got.collect(), jobs.word_frequencies(spark, data_dir).collect()) == []
