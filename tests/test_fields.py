"""Field splitting, trimming and number parsing follow the Java rules of the input files."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratewise.functions.fields import (JAVA_DOUBLE_PATTERN, field, parse_int, parse_java_double,
                                       split_fields, trim_field)


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("line,expected", [
    ("a,b,", ["a", "b"]), ("a,,b", ["a", "", "b"]), (",a", ["", "a"]), ("", [""]),
    ("a,b,\r", ["a", "b", "\r"]), ("1,2,3,,,", ["1", "2", "3"]),
])
def test_split_drops_trailing_empty_fields(spark, line, expected):
    assert one(spark, split_fields("s", ","), line) == expected


def test_trim_removes_control_characters(spark):
    assert one(spark, trim_field("s"), "\t\x01 ab c \r\n") == "ab c"
    assert one(spark, trim_field("s"), " x ") == " x "


@pytest.mark.parametrize("text,expected", [
    ("4", 4.0), ("4.5", 4.5), ("-1", -1.0), ("9.5", 9.5), ("1e0", 1.0), ("4.5f", 4.5), (".5", 0.5),
    ("4.", 4.0), ("0x1p3", 8.0), ("abc", None), ("", None), ("4..5", None), ("N/A", None),
    ("null", None), ("nan", None), ("inf", None), ("Infinity", float("inf")), ("1_0", None),
])
def test_java_double_literals(spark, text, expected):
    assert one(spark, parse_java_double(F.col("s")), text) == expected


def test_nan_is_a_number(spark):
    v = one(spark, parse_java_double(F.col("s")), "NaN")
    assert v != v


@pytest.mark.parametrize("text,expected", [
    ("25", 25), ("+25", 25), ("-3", -3), ("007", 7), ("25.0", None), ("", None), ("n/a", None),
    ("2147483648", None), ("٣", None),
])
def test_int_parsing(spark, text, expected):
    assert one(spark, parse_int(F.col("s")), text) == expected


def test_field_out_of_range_is_null(spark):
    assert one(spark, field(split_fields("s", ","), 5), "a,b") is None


LITERAL_CHARS = st.text(alphabet="0123456789+-.eEfFdDxXpPaNInity ", max_size=8)


@settings(max_examples=40, deadline=None)
@given(st.lists(LITERAL_CHARS, min_size=1, max_size=30))
def test_fast_double_check_equals_the_java_grammar(spark, texts):
    # Fields are always trimmed before they are parsed.
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    t = trim_field("t")
    by_regex = F.when(t.rlike(JAVA_DOUBLE_PATTERN), t.try_cast("double"))
    rows = df.select(parse_java_double(t).alias("a"), by_regex.alias("b")).collect()
    for r in rows:
        assert (r.a is None) == (r.b is None)
        assert r.a is None or r.a == r.b or (r.a != r.a and r.b != r.b)


def test_read_delimited_keeps_carriage_returns_inside_lines(spark, tmp_path):
    from ratewise.sources.lines import read_delimited

    # Made-up rating lines: one ends in a carriage return, one in a trailing separator.
    (tmp_path / "a.txt").write_bytes(b"1,2,3.5\r\n4,5,\n")
    rows = sorted((r.f for r in read_delimited(spark, str(tmp_path / "a.txt"), ",").collect()), key=len)
    assert rows == [["4", "5"], ["1", "2", "3.5\r"]]


def test_movie_title_modes(spark):
    from ratewise.functions.fields import movie_title

    f = split_fields("s", ",")
    assert one(spark, movie_title(f, "full"), "1, Harbor, The (1999) ,Drama") == "Harbor, The (1999)"
    assert one(spark, movie_title(f, "first_field"), "1, Harbor, The (1999) ,Drama") == "Harbor"
