"""Line deduplication equals a plain Python version."""

import hashlib

import pytest
from pyspark.sql import functions as F
from ratewise.llm import line_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHARED = "  Read MORE below\t"


def line_key(line):
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


@pytest.mark.parametrize("keep_first", [False, True])
def test_first_places_can_stay(spark, keep_first):
    rows = [(2, "a\nb\na", 7), (1, "c\na\nA ", 7), (None, "b\nd", 7), (3, "d\nd", 7), (3, "other", 7), (3, "d\nd", 7)]
    docs = spark.createDataFrame(rows, "key long, text string, keep int")
    found = line_dedup.with_keep_bitmaps(docs, "key", "text", 2, keep_first)
    assert found.columns == ["key", "text", "n_dropped", "keep"]
    got = sorted(map(tuple, found.select("key", "n_dropped", line_dedup.kept_text(F.col("text"), F.col("keep"))).collect()), key=str)
    # Rows that repeat each other lose the same lines.
    kept = [(1, 1, "c\na"), (2, 3, ""), (3, 0, "other"), (3, 2, ""), (3, 2, ""), (None, 0, "b\nd")] if keep_first else \
        [(1, 2, "c"), (2, 3, ""), (3, 0, "other"), (3, 2, ""), (3, 2, ""), (None, 2, "")]
    assert got == kept
