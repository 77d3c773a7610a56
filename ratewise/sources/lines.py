"""Raw line inputs.

Every reader in this package works on a *line table*: one row per input line with ``line_id``
(the line's position in its input, larger for later lines), ``line`` (the text as it arrived) and,
for multi-file inputs, ``src`` (the file name). Line tables are usually Parquet; plain text files
can be turned into one with :func:`read_text_lines`.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions.fields import split_fields
from ratewise.session import shared_dir

LINE_SCHEMA = "line_id bigint, src string, line string"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table."""
    return spark.read.parquet(path)


def _placed_lines(spark: SparkSession, paths: str | list[str], line_sep: str | None) -> DataFrame:
    """``file, block, row, src, line`` of text files, files numbered in the order of their names.

    ``block`` is where the line's split of the file starts; ``row`` rises along the split.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    rows = reader.text(paths)
    names = sorted((unquote(urlparse(f).path) for f in rows.inputFiles()), key=lambda f: (f.rpartition("/")[2].encode(), f))
    files = spark.createDataFrame(list(enumerate(names)), "file long, path string")
    path = F.url_decode(F.regexp_replace(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")), "^[a-z0-9]+:(//[^/]*)?", ""))
    placed = rows.select(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row"),
                         F.col("_metadata.file_name").alias("src"), path.alias("path"), F.col("value").alias("line"))
    return placed.join(files, "path").drop("path")


def read_text_lines(spark: SparkSession, paths: str | list[str], line_sep: str | None = "\n") -> DataFrame:
    """Read UTF-8 text files as a line table.

    Lines end at ``line_sep`` only, so a carriage return inside a line stays part of it, as in the
    files that this package writes; with None, LF, CR LF and a lone CR all end a line. ``src`` is the file
    name. ``line_id`` rises along the files in the order of their names and along the lines of each
    file, however Spark splits them, so later lines win across files too.
    """
    # A line's number within its task never reaches the next split of the file, as a line has at least one byte.
    return _placed_lines(spark, paths, line_sep).select((F.shiftleft("file", 42) + F.col("block") + F.col("row")).alias("line_id"), "src", "line")


def number_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """:func:`read_text_lines` with ``line_id`` counted from 1 without gaps.

    The lines are checkpointed and counted per split of a file; each split then starts after the
    lines of those before it. Only one row per split meets in one task.
    """
    shared_dir(spark)
    lines = _placed_lines(spark, paths, None).checkpoint()
    splits = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.orderBy("file", "block")) - F.col("n")
    starts = splits.select("file", "block", (before - F.col("first") + 1).alias("start"))
    return lines.join(starts, ["file", "block"]).select((F.col("start") + F.col("row")).alias("line_id"), "src", "line")


def read_delimited(spark: SparkSession, paths: str | list[str], sep: str) -> DataFrame:
    """Text files as ``line_id, src, f``: each line split at every ``sep`` (no quoting), trailing
    empty fields dropped."""
    return read_text_lines(spark, paths).select("line_id", "src", split_fields("line", sep).alias("f"))
