"""Data-quality jobs: quarantine of skipped lines and a per-input audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.fields import (INT_PATTERN, field, is_java_double, split_fields,
                                       trim_field)
from ratewise.operators.filters import is_polar
from ratewise.sources.ratings import parse_genres


def rating_line_rejects(rating_lines: DataFrame) -> DataFrame:
    """Rating lines the rating jobs skip: ``too_few_fields`` or ``bad_rating`` (header lines included)."""
    f = split_fields("line", ",")
    reason = (F.when(F.size(f) < 3, "too_few_fields")
              .when(~is_java_double(trim_field(field(f, 2))), "bad_rating"))
    return (rating_lines.select("line_id", "src", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def review_line_rejects(review_lines: DataFrame) -> DataFrame:
    """Review lines dropped by the reader (``too_few_fields``), without a category or aspect
    (``no_label``) or without a polar sentiment (``no_polarity``), in that order of checks."""
    f = split_fields("line", ";")
    reason = (F.when(F.size(f) < 5, "too_few_fields")
              .when((trim_field(field(f, 2)) == "") | (trim_field(field(f, 3)) == ""), "no_label")
              .when(~is_polar(field(f, 4)), "no_polarity"))
    return (review_lines.select("line_id", "src", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _audit(lines: DataFrame, table: str, short: Column, bad: Column) -> DataFrame:
    """One audit row for one line table, from one scan plus one count per distinct text.

    Repeats are counted as (copies - 1) per distinct line text; the per-text count is partially
    aggregated before its shuffle, so a text repeated millions of times costs one row per task.
    Texts are told apart by their SHA-256 digest, so 32 bytes a line are shuffled, not the line.
    """
    per_text = (lines.select(F.unhex(F.sha2("line", 256)).alias("_digest"), short.alias("_short"), bad.alias("_bad"))
                .groupBy("_digest")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.count_if(F.col("_short")).alias("_ns"),
                     F.count_if(~F.col("_short") & F.col("_bad")).alias("_nb")))
    return per_text.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("_ns"), F.lit(0)).cast("bigint").alias("n_short"),
        F.coalesce(F.sum("_nb"), F.lit(0)).cast("bigint").alias("n_bad_value"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_repeated"))


def input_line_audit(rating_lines: DataFrame, movie_lines: DataFrame, user_lines: DataFrame,
                     review_lines: DataFrame, stopword_lines: DataFrame) -> DataFrame:
    """Per input table: lines, lines too short for the reader, unusable values, exact repeats."""
    rf = split_fields("line", ",")
    mf = split_fields("line", ",")
    vf = split_fields("line", ";")
    genres = parse_genres(trim_field(F.try_element_at(mf, F.lit(-1))))
    parts = [
        _audit(rating_lines, "rating_lines", F.size(rf) < 3, ~is_java_double(trim_field(field(rf, 2)))),
        _audit(movie_lines, "movie_lines", F.size(mf) < 3, F.size(genres) == 0),
        _audit(user_lines, "user_lines", F.size(rf) < 2,
               (F.size(rf) < 3) | ~F.coalesce(trim_field(field(rf, 2)).rlike(INT_PATTERN)
                                              & trim_field(field(rf, 2)).try_cast("int").isNotNull(),
                                              F.lit(False))),
        _audit(review_lines, "review_lines", F.size(vf) < 5, ~is_polar(field(vf, 4))),
        _audit(stopword_lines, "stopword_lines", trim_field("line") == "", F.lit(False)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def review_duplicate_lines(review_lines: DataFrame) -> DataFrame:
    """Review lines that arrived more than once, with the ids of all copies.

    ``counted`` tells whether the review reader keeps such a line, so that every copy counts. Repeated
    texts are found by digest first; only their lines are then grouped by text.
    """
    lines = review_lines.select("line_id", "line", F.unhex(F.sha2("line", 256)).alias("_digest"))
    repeated = lines.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    copies = lines.join(repeated, "_digest", "left_semi").groupBy("line").agg(
        F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_list("line_id")).alias("line_ids"))
    return copies.select("line", "n_lines", "line_ids", (F.size(split_fields("line", ";")) >= 5).alias("counted"))
