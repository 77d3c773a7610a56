"""Field-level expressions for delimited input lines.

The inputs are plain text lines with no quoting. Splitting and trimming follow the rules of the
Java tools these files were written for: a split drops trailing empty fields, and trimming strips
every character from U+0000 to U+0020, not only spaces.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: U+0000 through U+0020 (controls, tab, CR, LF and space).
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# A Java floating-point literal as accepted by Double.parseDouble: optional sign, then NaN,
# Infinity, a decimal numeral with optional exponent, or a hexadecimal numeral with a binary
# exponent; numerals may end in one of f, F, d, D. Digits are ASCII only.
JAVA_DOUBLE_PATTERN = (
    r"\A[+-]?(NaN|Infinity|("
    r"[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?"
    r"|\.[0-9]+([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
    r")[fFdD]?)\z"
)

# A 32-bit integer literal: optional sign and ASCII digits (the range is checked by the cast).
INT_PATTERN = r"\A[+-]?[0-9]+\z"


def trim_field(col: Column | str) -> Column:
    """Strip characters U+0000-U+0020 from both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(TRIM_CHARS))


def split_fields(col: Column | str, sep: str) -> Column:
    """Split at every ``sep`` (a literal character) and drop trailing empty fields.

    ``a,b,`` has two fields, ``a,,b`` three. Only the absolute end of the line counts as the end,
    so a line ending in a carriage return keeps its last field.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.rtrim(c, F.lit(sep)), re.escape(sep), -1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or NULL when the line is shorter."""
    return F.get(F.col(fields) if isinstance(fields, str) else fields, index)


# Spark's string-to-double cast parses with Java's Double.parseDouble, which accepts exactly the
# literals above, and then falls back to these spellings (any case), which Java rejects unless
# written exactly as Java writes them.
SPARK_ONLY_SPECIALS = ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity", "nan")
JAVA_SPECIALS = ("Infinity", "+Infinity", "-Infinity", "NaN")


def parse_java_double(text: Column) -> Column:
    """The value of a Java double literal, or NULL when ``text`` is not one (no range check).

    ``text`` must already be trimmed (see :func:`trim_field`). Equivalent to matching ``JAVA_DOUBLE_PATTERN`` and casting, but uses the cast's own parser
    instead of a regular expression per row.
    """
    spark_only = F.lower(text).isin(*SPARK_ONLY_SPECIALS) & ~text.isin(*JAVA_SPECIALS)
    return F.when(~spark_only, text.try_cast("double"))


def is_java_double(text: Column) -> Column:
    """True when ``text`` is a Java double literal; NULL text gives false."""
    return F.coalesce(parse_java_double(text).isNotNull(), F.lit(False))


def parse_int(text: Column) -> Column:
    """The value of a signed 32-bit decimal integer, or NULL (``25.0``, ``n/a`` and overflow fail)."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def movie_title(fields: Column, mode: str = "full") -> Column:
    """A catalog line's title from its split fields.

    ``full``: fields 2 to next-to-last rejoined with ``,`` (titles may contain commas).
    ``first_field``: field 2 only, so ``Matrix, The (1999)`` gives ``Matrix``.
    """
    if mode == "first_field":
        return trim_field(field(fields, 1))
    if mode == "full":
        return trim_field(F.array_join(F.slice(fields, 2, F.size(fields) - 2), ","))
    raise ValueError(f"unknown title mode {mode!r}")
