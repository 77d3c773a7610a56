"""Text files read as line tables. All lines are made up for the test."""

import os
import subprocess
import sys
from pathlib import Path

from ratewise.sources.lines import read_text_lines
from ratewise.sources.ratings import read_movies


def test_later_file_wins_whatever_its_size(spark, tmp_path):
    (tmp_path / "movies_1.txt").write_text("7,Old title,Drama\n")
    (tmp_path / "movies_2.txt").write_text("".join(f"{i},Film {i},Drama\n" for i in range(100, 3000)) + "7,New title,Drama\n")
    assert read_movies(read_text_lines(spark, str(tmp_path))).where("movie_id = '7'").first().title == "New title"


def test_lines_keep_their_order_across_splits_and_odd_names(spark, tmp_path):
    names = ["a b+c%20.txt", "b.txt"]
    for name in names:
        (tmp_path / name).write_text("".join(f"{name} {i}\n" for i in range(2000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = [r.line for r in read_text_lines(spark, str(tmp_path)).orderBy("line_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert found == [f"{name} {i}" for name in names for i in range(2000)]


def test_combined_reports_without_a_checkpoint_setting(data_root, tmp_path):
    code = f"""
from ratewise import jobs
from ratewise.session import build_session
spark = build_session("local[4]", shuffle_partitions=4)
print("LINES", jobs.all_rating_reports(spark, "{data_root}/sf0.001", "{tmp_path}/r").count(),
      jobs.review_reports_end_to_end(spark, "{data_root}/sf0.001", "{tmp_path}/v").count())
"""
    (tmp_path / "conf").mkdir()
    root = Path(__file__).resolve().parents[1]
    done = subprocess.run([sys.executable, "-c", code], cwd=root, env=os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf")}, capture_output=True, text=True)
    assert "LINES" in done.stdout, done.stderr[-2000:]
