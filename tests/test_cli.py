"""The command-line runner writes a job's result, and text outputs into the named folder."""

import os

from ratewise.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "movie_rating_stats" in names and "review_reports_end_to_end" in names


def test_writes_result_and_report_folder(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    main(["top_aspects", data_dir, "--result", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 1
    main(["genre_rating_report", data_dir, "--out", str(tmp_path / "genres"), "--result",
          str(tmp_path / "lines")])
    assert any(f.startswith("part-") for f in os.listdir(tmp_path / "genres"))
    assert spark.read.parquet(str(tmp_path / "lines")).count() > 0
