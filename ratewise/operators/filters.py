"""Row filters and row-level derivations used by several analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.fields import trim_field

# Age groups: upper-inclusive bounds and their labels (the labels overlap, the ranges do not).
AGE_BOUNDS = (18, 35, 50)
AGE_GROUPS = ("0-18", "18-35", "35-50", "50+")

POLARITIES = ("positive", "negative")


def drop_short_records(df: DataFrame, n: int, fields: str = "f") -> DataFrame:
    """Keep records whose split ``fields`` array has at least ``n`` fields."""
    return df.where(F.size(fields) >= n)


def drop_blank(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows whose (already trimmed) ``cols`` are all non-empty."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != "")
    return df.where(cond)


def explode_genres(df: DataFrame, *keep: str, distinct: bool = False) -> DataFrame:
    """One row per genre-list entry (``genre``) with the ``keep`` columns; repeats count twice
    unless ``distinct``. Movies with an empty list give no row."""
    genres = F.array_distinct("genres") if distinct else F.col("genres")
    return df.select(*keep, F.explode(genres).alias("genre"))


def bucket_age(age: Column, bounds: tuple[int, ...] = AGE_BOUNDS,
               labels: tuple[str, ...] = AGE_GROUPS) -> Column:
    """Upper-inclusive age group label; NULL for a NULL age."""
    expr = None
    for bound, label in zip(bounds, labels):
        expr = (F.when(age <= bound, label) if expr is None else expr.when(age <= bound, label))
    return expr.when(age > bounds[-1], labels[-1])


def normalized_sentiment(col: Column | str = "sentiment") -> Column:
    """Sentiment trimmed and lower-cased."""
    return F.lower(trim_field(col))


def is_polar(col: Column | str = "sentiment") -> Column:
    """True for ``positive`` or ``negative`` after trimming and lower-casing."""
    return normalized_sentiment(col).isin(*POLARITIES)


def keep_polar_sentiment(df: DataFrame) -> DataFrame:
    """Rows whose sentiment is ``positive`` or ``negative`` (any case, any padding)."""
    return df.where(is_polar("sentiment"))


def with_labels(reviews: DataFrame) -> DataFrame:
    """Add trimmed ``category_t`` and ``aspect_t`` (case kept) and normalized ``polarity``."""
    return reviews.withColumns({
        "category_t": trim_field("category"),
        "aspect_t": trim_field("aspect"),
        "polarity": normalized_sentiment("sentiment"),
    })


def filter_by_support(df: DataFrame, count_col: str, min_count: int, strict: bool = False) -> DataFrame:
    """Keep aggregated rows whose count reaches ``min_count`` (or exceeds it when ``strict``)."""
    c = F.col(count_col)
    return df.where(c > min_count if strict else c >= min_count)
