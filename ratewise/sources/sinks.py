"""Writers for text outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one UTF-8 text line per row into a new folder; fails if ``path`` exists.

    Part files follow the partition order of ``df``, so a DataFrame that is sorted and
    range-partitioned reads back in order when its part files are read in name order.
    """
    df.select(column).write.mode("errorifexists").option("lineSep", "\n").text(path)
