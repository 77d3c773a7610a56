"""Access to a folder of input line tables.

A data folder holds the inputs ``rating_lines``, ``movie_lines``, ``user_lines``, ``review_lines`` and
``stopword_lines``, each as a Parquet line table ``<input>.parquet`` or as plain text ``<input>.txt``, a
file or a folder of files (see :mod:`ratewise.sources.lines`). In place of ``review_lines`` and
``stopword_lines`` it may hold ``cleaned_review_lines``, the files that the cleaning job wrote: the
review jobs then only split the comments into words. In place of raw lines it may also hold the typed tables
that :func:`ratewise.plans.typed_tables.write_typed_tables` wrote, which need no parsing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.stopwords import StopWords, already_cleaned
from ratewise.sources.lines import number_text_lines, read_line_table, read_text_lines
from ratewise.sources.ratings import (RATING_COLUMNS, catalog_first_field_titles, read_movie_titles, read_movies,
                                      read_rating_times, read_ratings, read_users)
from ratewise.sources.reviews import read_reviews, read_stopwords

INPUTS = ("rating_lines", "movie_lines", "user_lines", "review_lines", "stopword_lines")


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str

    def _path(self, name: str, ending: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.{ending}"

    def _find(self, name: str, line_sep: str | None) -> DataFrame | None:
        for read in (lambda: read_line_table(self.spark, self._path(name, "parquet")),
                     lambda: read_text_lines(self.spark, self._path(name, "txt"), line_sep)):
            try:
                return read()
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
        return None

    def _typed(self, name: str, lines: str, read: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """What ``read`` makes of the input ``lines``, or the typed table ``name`` if the folder has no such lines."""
        found = self._find(lines, None)
        if found is not None:
            return read(found)
        try:
            return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{name}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
        raise FileNotFoundError(f"{self.data_dir} holds neither {lines}.parquet nor {lines}.txt nor the table {name}")

    def lines(self, name: str) -> DataFrame:
        found = self._find(name, None)
        if found is None:
            raise FileNotFoundError(f"{self.data_dir} holds neither {name}.parquet nor {name}.txt")
        return found

    def text_files(self) -> DataFrame:
        """The lines of all five inputs, delivered as text files: ``table_name, line_id, src, line``."""
        parts = [number_text_lines(self.spark, self._path(name, "txt")).select(F.lit(name).alias("table_name"), "line_id", "src", "line")
                 for name in INPUTS]
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def _cleaned_reviews(self) -> DataFrame | None:
        """Lines of the cleaning job, if there are no raw ones."""
        return self._find("cleaned_review_lines", line_sep="\n") if self._raw_reviews is None else None

    @cached_property
    def _raw_reviews(self) -> DataFrame | None:
        return self._find("review_lines", None)

    def ratings(self) -> DataFrame:
        return self._typed("ratings", "rating_lines", read_ratings).select(*RATING_COLUMNS)

    def rating_times(self) -> DataFrame:
        return self._typed("ratings", "rating_lines", read_rating_times).select(*RATING_COLUMNS, "rated_at")

    def movies(self) -> DataFrame:
        return self._typed("movies", "movie_lines", read_movies)

    def movie_titles(self) -> DataFrame:
        return self._typed("movies", "movie_lines", read_movie_titles).select("movie_id", "title")

    def titles(self) -> DataFrame:
        return self._typed("movie_labels", "movie_lines", catalog_first_field_titles)

    def users(self) -> DataFrame:
        return self._typed("users", "user_lines", read_users)

    def reviews(self) -> DataFrame:
        if self._cleaned_reviews is not None:
            return read_reviews(self._cleaned_reviews)
        return self._typed("reviews", "review_lines", read_reviews)

    def stopword_table(self) -> DataFrame:
        return read_stopwords(self.lines("stopword_lines"))

    def stopwords(self, method: str = "inline") -> StopWords:
        """The stop words and how to remove them from texts (see :class:`StopWords`)."""
        if self._cleaned_reviews is not None:
            return already_cleaned()
        return StopWords(self.stopword_table(), method)
