"""Aggregation operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def avg_count_by(df: DataFrame, keys: Sequence[str], value: str = "rating",
                 avg_name: str = "avg_rating", count_name: str = "n_ratings") -> DataFrame:
    """Grouped mean and count of the non-null ``value``."""
    return df.groupBy(*keys).agg(F.avg(value).alias(avg_name), F.count(value).alias(count_name))


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Grouped row count (also a term frequency when a key is a word)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def segment_average(segment: Column, label: str, value: Column, zero_fill: bool = True) -> Column:
    """Mean of ``value`` over rows of one segment, 0.0 when the segment has none."""
    avg = F.avg(F.when(segment == label, value))
    return F.coalesce(avg, F.lit(0.0)) if zero_fill else avg


def segment_count(segment: Column, label: str) -> Column:
    """Number of rows of one segment."""
    return F.count_if(segment == label)


def leaders(df: DataFrame, key: str, measures: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Global arg-max of several counts at once; exactly one row, even for empty input.

    For each measure, the key with the largest positive value wins, the smallest key on ties; with
    no positive value the key is ``""`` and the value 0. Partial aggregation keeps one candidate
    per task before the single final merge.
    """
    aggs = []
    for m in measures:
        best = F.min_by(F.col(key), F.struct(-F.col(m), F.col(key)))
        top = F.max(F.col(m))
        aggs += [F.when(top > 0, best).alias("_k_" + m), F.when(top > 0, top).alias("_v_" + m)]
    out = df.agg(*aggs)
    cols = []
    for m, name in zip(measures, names):
        cols += [F.coalesce(F.col("_k_" + m), F.lit("")).alias(name),
                 F.coalesce(F.col("_v_" + m), F.lit(0)).cast("bigint").alias(m)]
    return out.select(*cols)
