"""Report rendering: typed results to ordered text lines.

Every function returns ``sort_key, text`` rows where ``sort_key`` is a struct that orders the
lines (section first, then the grouping key in byte order). :func:`numbered` turns them into
``seq, text`` with a distributed sort. Labels are the fixed Vietnamese report wording.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.format import format_top_words, format_rating
from ratewise.operators.ordering import number_rows

# Report wording (Vietnamese): special result, aspect, category, keyword, result, most positive,
# most negative, times, top words, most related words, sentiment.
SPECIAL_RESULT = "--- KẾT QUẢ ĐẶC BIỆT ---"
ASPECT_LABEL = "[Khía cạnh]"
CATEGORY_LABEL = "[Phân loại]"
KEYWORD_LABEL = "[Từ khóa > {threshold} lần]"
MOST_POSITIVE = "[KẾT QUẢ] Khía cạnh TÍCH CỰC nhất:"
MOST_NEGATIVE = "[KẾT QUẢ] Khía cạnh TIÊU CỰC nhất:"
TIMES = "lượt"
TOP_WORDS = "-> Top {k} từ: "
RELATED_WORDS = "-> {k} từ liên quan nhất: "
SENTIMENT = "Cảm xúc"
CATEGORY_PREFIX = "[Phân loại: "
SEPARATOR = "-" * 41


def _key(section: int, key) -> F.Column:
    return F.struct(F.lit(section).alias("section"), key.alias("key"))


def movie_report(stats: DataFrame, top: DataFrame, min_count: int = 5) -> DataFrame:
    """Per-movie average lines by movie id, then the best-movie footer when its title is non-empty."""
    lines = stats.select(
        _key(0, F.col("movie_id")).alias("sort_key"),
        F.format_string("%s\tAverageRating: %s (TotalRatings: %d)", "title",
                        format_rating(F.col("avg_rating")), "n_ratings").alias("text"))
    footer = top.where(F.col("title") != "").select(
        _key(1, F.lit("")).alias("sort_key"),
        F.format_string(SPECIAL_RESULT + "\t%s is the highest rated movie with an average rating of %s"
                        f" among movies with at least {min_count} ratings.",
                        "title", format_rating(F.col("avg_rating"))).alias("text"))
    return lines.unionByName(footer)


def genre_report(stats: DataFrame) -> DataFrame:
    """One average-and-count line per genre, by genre."""
    return stats.select(
        _key(0, F.col("genre")).alias("sort_key"),
        F.format_string("%s\tAverageRating: %s (TotalRatings: %d)", "genre",
                        format_rating(F.col("avg_rating")), "n_ratings").alias("text"))


def gender_report(by_gender: DataFrame) -> DataFrame:
    """Male and female averages per movie, by movie id."""
    return by_gender.select(
        _key(0, F.col("movie_id")).alias("sort_key"),
        F.format_string("%s\tMale_Avg: %s, Female_Avg: %s", "title", format_rating(F.col("male_avg")),
                        format_rating(F.col("female_avg"))).alias("text"))


def age_report(by_age: DataFrame) -> DataFrame:
    """The four age-group averages per movie, by movie id."""
    return by_age.select(
        _key(0, F.col("movie_id")).alias("sort_key"),
        F.format_string("%s\t[0-18: %s, 18-35: %s, 35-50: %s, 50+: %s]", "title",
                        *[format_rating(F.col(c)) for c in
                          ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")]).alias("text"))


def stats_report(stats: DataFrame, threshold: int = 500) -> DataFrame:
    """Aspect, category and frequent-word sections, each ordered by item."""
    section = (F.when(F.col("metric") == "aspect", 0).when(F.col("metric") == "category", 1)
               .otherwise(2))
    label = (F.when(F.col("metric") == "aspect", F.lit(ASPECT_LABEL))
             .when(F.col("metric") == "category", F.lit(CATEGORY_LABEL))
             .otherwise(F.lit(KEYWORD_LABEL.format(threshold=threshold))))
    return stats.select(
        F.struct(section.alias("section"), F.col("item").alias("key")).alias("sort_key"),
        F.format_string("%s %s\t%d", label, "item", "n").alias("text"))


def aspect_report(counts: DataFrame, top: DataFrame) -> DataFrame:
    """Polarity counts per aspect, a separator, and the two leader lines (always present)."""
    lines = counts.select(
        _key(0, F.col("aspect")).alias("sort_key"),
        F.format_string("%s\t-> Positive: %d, Negative: %d", "aspect", "n_positive",
                        "n_negative").alias("text"))
    tail = top.select(F.explode(F.array(
        F.struct(_key(1, F.lit("")).alias("sort_key"), F.lit(SEPARATOR + "\t").alias("text")),
        F.struct(_key(2, F.lit("")).alias("sort_key"),
                 F.format_string(MOST_POSITIVE + "\t%s (%d " + TIMES + ")", "positive_aspect",
                                 "n_positive").alias("text")),
        F.struct(_key(3, F.lit("")).alias("sort_key"),
                 F.format_string(MOST_NEGATIVE + "\t%s (%d " + TIMES + ")", "negative_aspect",
                                 "n_negative").alias("text")))).alias("l")).select("l.*")
    return lines.unionByName(tail)


def _ranked_lines(top: DataFrame, group: list[str], label, words_label: str) -> DataFrame:
    grouped = top.groupBy(*group).agg(
        F.collect_list(F.struct("rank", "word", "n")).alias("ranked"))
    return grouped.select(
        _key(0, label).alias("sort_key"),
        F.concat(label, F.lit("\t" + words_label), format_top_words(F.col("ranked"))).alias("text"))


def sentiment_words_report(top: DataFrame, k: int = 5) -> DataFrame:
    """One line per (category, sentiment) with its ranked words, ordered by the label."""
    label = F.concat(F.lit(CATEGORY_PREFIX), F.col("category"),
                     F.lit("] - " + SENTIMENT + " "), F.col("sentiment"))
    return _ranked_lines(top, ["category", "sentiment"], label, TOP_WORDS.format(k=k))


def category_words_report(top: DataFrame, k: int = 5) -> DataFrame:
    """One line per category with its ranked words, ordered by the label (closing bracket included)."""
    label = F.concat(F.lit(CATEGORY_PREFIX), F.col("category"), F.lit("]"))
    return _ranked_lines(top, ["category"], label, RELATED_WORDS.format(k=k))


def numbered(lines: DataFrame) -> DataFrame:
    """``seq, text`` numbered from 1 in ``sort_key`` order (distributed sort, then offsets)."""
    return number_rows(lines, ["sort_key"]).select("seq", "text")
