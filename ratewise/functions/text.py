"""Text cleaning expressions for review comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The precomposed Vietnamese letters kept by cleaning (67 lower-case letters), besides a-z.
VIETNAMESE_LETTERS = "àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ"

# The default alphabet: ASCII lower-case letters plus the Vietnamese letters.
VIETNAMESE = "abcdefghijklmnopqrstuvwxyz" + VIETNAMESE_LETTERS

# ASCII whitespace as a regular-expression class body: space, TAB, LF, VT, FF, CR.
WHITESPACE_CLASS = r" \t\n\x0B\f\r"


def _class_escape(chars: str) -> str:
    return "".join("\\" + c if c in "\\^-[]&" else c for c in chars)


def fold_case(col: Column, upper: bool = False) -> Column:
    """Lower-case (or upper-case) by Unicode rules, without normalization."""
    return F.upper(col) if upper else F.lower(col)


def keep_alphabet(col: Column, alphabet: str = VIETNAMESE) -> Column:
    """Delete every character outside ``alphabet`` and ASCII whitespace.

    Characters are deleted, not replaced by a space, so ``sạch,đẹp`` becomes ``sạchđẹp``; a
    decomposed accent is a separate code point and is deleted too.
    """
    return F.regexp_replace(col, "[^" + _class_escape(alphabet) + WHITESPACE_CLASS + "]+", "")


def tokenize(col: Column) -> Column:
    """Split at runs of ASCII whitespace and drop empty tokens."""
    return F.array_remove(F.split(col, "[" + WHITESPACE_CLASS + "]+", -1), "")


def split_cleaned(col: Column) -> Column:
    """Tokens of an already cleaned comment: split at single spaces, empty pieces dropped."""
    return F.array_remove(F.split(col, " ", -1), "")


def join_tokens(col: Column) -> Column:
    """Join tokens with single spaces."""
    return F.array_join(col, " ")


def comment_tokens(col: Column, alphabet: str = VIETNAMESE) -> Column:
    """Lower-case a comment, keep only the alphabet and whitespace, and split it into tokens."""
    return tokenize(keep_alphabet(fold_case(col), alphabet))
