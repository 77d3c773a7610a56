"""Build small line tables for tests. All rows are made up for the tests."""

from __future__ import annotations


def line_table(spark, lines, src="input.txt"):
    """A line table with line_id 1, 2, ... in the given order."""
    return spark.createDataFrame([(i + 1, src, line) for i, line in enumerate(lines)],
                                 "line_id bigint, src string, line string")
