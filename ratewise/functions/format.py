"""Formatting expressions for report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_rating(col: Column) -> Column:
    """Two decimals, rounding the shortest decimal form of the value half up (3.775 gives 3.78).

    Spark's ``format_string`` uses Java's formatter, which rounds that way.
    """
    return F.format_string("%.2f", col)


def format_top_words(ranked: Column) -> Column:
    """Render an array of ``struct(rank, word, n)`` as ``w(n), w(n)`` in rank order."""
    return F.array_join(
        F.transform(F.array_sort(ranked),
                    lambda x: F.concat(x["word"], F.lit("("), x["n"].cast("string"), F.lit(")"))),
        ", ")
