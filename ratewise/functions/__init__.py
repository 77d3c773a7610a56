"""Column expressions shared by the readers and analyses."""

from ratewise.functions.fields import (INT_PATTERN, JAVA_DOUBLE_PATTERN, TRIM_CHARS, field,
                                       is_java_double, movie_title, parse_int, parse_java_double,
                                       split_fields, trim_field)
from ratewise.functions.format import format_top_words, format_rating
from ratewise.functions.text import (VIETNAMESE, VIETNAMESE_LETTERS, comment_tokens, fold_case,
                                     join_tokens, keep_alphabet, tokenize)

__all__ = [
    "INT_PATTERN", "JAVA_DOUBLE_PATTERN", "TRIM_CHARS", "VIETNAMESE", "VIETNAMESE_LETTERS",
    "comment_tokens", "field", "fold_case", "format_top_words", "format_rating",
    "is_java_double", "join_tokens", "movie_title", "keep_alphabet", "parse_int", "parse_java_double",
    "split_fields", "tokenize", "trim_field",
]
