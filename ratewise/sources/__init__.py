"""Readers for the raw line inputs and writers for text outputs."""

from ratewise.sources.lines import read_line_table, read_text_lines
from ratewise.sources.ratings import (catalog_first_field_titles, read_movies, read_ratings,
                                      read_users, valid_ratings)
from ratewise.sources.reviews import read_reviews, read_stopwords
from ratewise.sources.sinks import write_text_lines

__all__ = ["catalog_first_field_titles", "read_line_table", "read_movies", "read_ratings",
           "read_reviews", "read_stopwords", "read_text_lines", "read_users", "valid_ratings",
           "write_text_lines"]
