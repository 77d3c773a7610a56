"""Readers for the movie-rating inputs: rating lines, the movie catalog and rater profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.fields import (field, movie_title, parse_int, parse_java_double,
                                       split_fields, trim_field)
from ratewise.operators.filters import bucket_age, drop_short_records

RATING_COLUMNS = ["line_id", "src", "user_id", "movie_id", "rating"]


def _with_fields(lines: DataFrame, sep: str, *keep: str) -> DataFrame:
    return lines.select(*keep, split_fields("line", sep).alias("f"))


def read_ratings(rating_lines: DataFrame) -> DataFrame:
    """Typed rating rows: ``line_id, src, user_id, movie_id, rating``.

    Lines with fewer than three fields are dropped. Ids are trimmed text (``0305`` is not ``305``);
    the rating is field 3 read as a Java double literal, NULL when it is not one (header lines and
    values such as ``abc`` or ``4..5``), with no range check. Later fields are ignored.
    """
    return (drop_short_records(_with_fields(rating_lines, ",", "line_id", "src"), 3)
            .select("line_id", "src",
                    trim_field(field("f", 0)).alias("user_id"),
                    trim_field(field("f", 1)).alias("movie_id"),
                    parse_java_double(trim_field(field("f", 2))).alias("rating")))


def read_timed_ratings(rating_lines: DataFrame) -> DataFrame:
    """``read_ratings`` rows plus ``day``: the UTC date of field 4 when it is ASCII digits
    (Unix seconds), else NULL."""
    f = F.col("f")
    secs = trim_field(field(f, 3))
    seconds = F.when(secs.rlike(r"\A[0-9]+\z"), secs.try_cast("bigint"))
    return (drop_short_records(_with_fields(rating_lines, ",", "line_id", "src"), 3)
            .select("line_id", "src",
                    trim_field(field(f, 0)).alias("user_id"),
                    trim_field(field(f, 1)).alias("movie_id"),
                    parse_java_double(trim_field(field(f, 2))).alias("rating"),
                    F.date_from_unix_date(F.floor(seconds / 86400).try_cast("int")).alias("day")))


def read_rating_times(rating_lines: DataFrame) -> DataFrame:
    """``read_ratings`` rows plus ``rated_at``, the rating time in Unix seconds.

    Only lines of exactly four fields have a time: in a longer line a decimal comma has shifted the
    fields. A fourth field that isn't ASCII digits, or is too large for 64 bits, is no time (NULL).
    """
    seconds = trim_field(field("f", 3))
    rated_at = F.when((F.size("f") == 4) & seconds.rlike(r"\A[0-9]+\z"), seconds.try_cast("bigint"))
    return (drop_short_records(_with_fields(rating_lines, ",", "line_id", "src"), 3)
            .select("line_id", "src",
                    trim_field(field("f", 0)).alias("user_id"),
                    trim_field(field("f", 1)).alias("movie_id"),
                    parse_java_double(trim_field(field("f", 2))).alias("rating"),
                    rated_at.alias("rated_at")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows whose rating parsed."""
    return ratings.where(F.col("rating").isNotNull())


def parse_genres(genres_field: Column) -> Column:
    """Split a trimmed genre field at ``|``: trailing empty pieces dropped, pieces trimmed.

    ``|`` alone gives an empty list, a blank field ``[""]``, ``A||B|`` gives ``A, "", B``.
    """
    pieces = F.split(F.rtrim(genres_field, F.lit("|")), r"\|", -1)
    return F.when(genres_field.rlike(r"\A\|+\z"), F.array().cast("array<string>")) \
        .otherwise(F.transform(pieces, trim_field))


def movie_lines_parsed(movie_lines: DataFrame) -> DataFrame:
    """Accepted catalog lines (three fields or more), one row per line with its ``line_id``."""
    f = F.col("f")
    return (drop_short_records(_with_fields(movie_lines, ",", "line_id"), 3)
            .select("line_id",
                    trim_field(field(f, 0)).alias("movie_id"),
                    movie_title(f, "full").alias("title"),
                    parse_genres(trim_field(F.try_element_at(f, F.lit(-1)))).alias("genres")))


def latest_by_key(df: DataFrame, key: str | list[str], order: str, values: list[str]) -> DataFrame:
    """One row per key with ``values`` from the row with the largest ``order``.

    ``max_by`` keeps partial aggregation before the shuffle, so a key repeated many times costs
    one partial row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    latest = F.max_by(F.struct(*values), F.col(order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col("_latest." + v).alias(v) for v in values])


def read_movies(movie_lines: DataFrame) -> DataFrame:
    """The current catalog: one row per movie id with its full title and genre list.

    Accepted lines have at least three fields; the title is every middle field rejoined with
    ``,``; when several accepted lines share an id the one with the largest ``line_id`` wins.
    """
    return latest_by_key(movie_lines_parsed(movie_lines), "movie_id", "line_id", ["title", "genres"])


def read_movie_titles(movie_lines: DataFrame) -> DataFrame:
    """``movie_id, title`` of the current catalog (same rules as :func:`read_movies`), without
    building genre lists, for jobs that only label movies."""
    f = F.col("f")
    lines = (drop_short_records(_with_fields(movie_lines, ",", "line_id"), 3)
             .select("line_id", trim_field(field(f, 0)).alias("movie_id"),
                     movie_title(f, "full").alias("title")))
    return latest_by_key(lines, "movie_id", "line_id", ["title"])


def catalog_first_field_titles(movie_lines: DataFrame) -> DataFrame:
    """Catalog titles as the movie-rating job reads them: ``movie_id, title``.

    Lines need two fields; the title is field 2 only, so a comma in a title cuts it there; the
    line with the largest ``line_id`` wins for each id.
    """
    lines = (drop_short_records(_with_fields(movie_lines, ",", "line_id"), 2)
             .select("line_id", trim_field(field("f", 0)).alias("movie_id"),
                     movie_title(F.col("f"), "first_field").alias("title")))
    return latest_by_key(lines, "movie_id", "line_id", ["title"])


def user_lines_parsed(user_lines: DataFrame) -> DataFrame:
    """User lines with two fields or more: ``line_id, user_id, gender, age`` (age NULL if unusable)."""
    f = F.col("f")
    return (drop_short_records(_with_fields(user_lines, ",", "line_id"), 2)
            .select("line_id",
                    trim_field(field(f, 0)).alias("user_id"),
                    trim_field(field(f, 1)).alias("gender"),
                    parse_int(trim_field(field(f, 2))).alias("age")))


def read_users(user_lines: DataFrame) -> DataFrame:
    """Rater profiles: one row per user id with current ``gender``, ``age`` and ``age_group``.

    Each attribute comes from the latest line valid for it: any line with two fields sets the
    gender, but only a line with a usable integer age sets the age.
    """
    lines = user_lines_parsed(user_lines)
    users = lines.groupBy("user_id").agg(
        F.max_by("gender", "line_id").alias("gender"),
        F.max_by("age", F.when(F.col("age").isNotNull(), F.col("line_id"))).alias("age"))
    return users.select("user_id", "gender", "age", bucket_age(F.col("age")).alias("age_group"))
