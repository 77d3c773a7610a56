"""Ordered, numbered output without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import shared_dir


def number_rows(df: DataFrame, order: Sequence[Column | str], seq_name: str = "seq") -> DataFrame:
    """Sort ``df`` globally and number its rows from 1 in that order.

    The sort is a range-partitioned shuffle; every partition is numbered locally and shifted by
    the row counts of the partitions before it. Only one small row per partition is combined in a
    single place, so the numbering scales with the data. The sorted rows are checkpointed to the
    shared folder first: range bounds come from sampling, and numbering must see exactly the
    partitions that are later written.

    The result keeps the sorted partitioning, so writing it produces part files whose name order
    is the row order.
    """
    shared_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .select("*", F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().alias("_mid"))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a single-partition window over them is bounded by the partition count.
    offsets = counts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    data_cols = [c for c in tagged.columns if c not in ("_part", "_mid")]
    return numbered.select(
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias(seq_name), *data_cols)
