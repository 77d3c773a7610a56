"""Readers for the hotel-review inputs: labelled review lines and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.fields import field, split_fields, trim_field
from ratewise.operators.filters import drop_short_records

REVIEW_COLUMNS = ["line_id", "src", "review_id", "comment", "category", "aspect", "sentiment",
                  "extra"]


def read_reviews(review_lines: DataFrame) -> DataFrame:
    """Typed review rows, fields untrimmed: ``review_id, comment, category, aspect, sentiment, extra``.

    Lines are split at every ``;`` with no quoting, so a ``;`` inside a comment shifts the later
    fields; lines with fewer than five fields are dropped. ``extra`` holds fields 6 onward.
    """
    f = F.col("f")
    fields = review_lines.select("line_id", "src", split_fields("line", ";").alias("f"))
    return (drop_short_records(fields, 5)
            .select("line_id", "src",
                    field(f, 0).alias("review_id"), field(f, 1).alias("comment"),
                    field(f, 2).alias("category"), field(f, 3).alias("aspect"),
                    field(f, 4).alias("sentiment"),
                    F.slice(f, 6, F.size(f) - 5).alias("extra")))


def read_stopwords(stopword_lines: DataFrame) -> DataFrame:
    """Distinct stop words, trimmed and lower-cased; no other cleaning."""
    return stopword_lines.select(F.lower(trim_field("line")).alias("word")).distinct()
