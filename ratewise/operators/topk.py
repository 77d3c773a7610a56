"""Top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], score: str, item: str, k: int = 5,
                    rank_name: str = "rank") -> DataFrame:
    """At most ``k`` items per group by descending ``score``, ties by ascending ``item``.

    The rank filter lets Spark insert a partial window-group limit before the shuffle, so each
    task forwards at most ``k`` rows per group and a large group never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(item).asc())
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))


def top_one(df: DataFrame, score: str, key: str) -> DataFrame:
    """The single row with the largest ``score``, smallest ``key`` on ties; no row if ``df`` is empty."""
    return df.orderBy(F.col(score).desc(), F.col(key).asc()).limit(1)


def best_per_group(df: DataFrame, group: Sequence[str], score: str, key: str, values: Sequence[str]) -> DataFrame:
    """Per group, the row with the largest ``score`` (smallest ``key`` on ties) as an aggregate.

    ``min_by`` over ``(-score, key)`` keeps one partial candidate per task and group, so a group
    of any size costs one row per task in the shuffle.
    """
    best = F.min_by(F.struct(F.col(key), *[F.col(v) for v in values]),
                    F.struct(-F.col(score), F.col(key))).alias("_best")
    return (df.groupBy(*group).agg(best)
            .select(*group, F.col("_best." + key).alias(key), *[F.col("_best." + v).alias(v) for v in values]))
