"""Movie-rating analyses.

All functions take typed frames from :mod:`ratewise.sources.ratings` (``ratings`` from
``read_ratings``, ``movies`` from ``read_movies`` or, where only titles are used,
``read_movie_titles``, ``users`` from ``read_users``) and return typed,
unrounded results. Aggregations run before lookups, so each dimension is joined once per group
rather than once per rating, and per-movie sums are taken before genre fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.aggregates import avg_count_by, count_by, segment_average
from ratewise.operators.filters import AGE_GROUPS, explode_genres, filter_by_support
from ratewise.operators.joins import attach_demographics, attach_genres, attach_titles
from ratewise.operators.ordering import number_rows
from ratewise.operators.topk import best_per_group, top_one
from ratewise.session import shared_dir
from ratewise.sources.ratings import valid_ratings

AGE_COLUMNS = ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")


def movie_rating_stats(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Average and count of valid ratings per movie id, then the catalog title.

    ``titles`` is ``movie_id, title`` (see ``catalog_first_field_titles``); movies absent from it
    are labelled ``Unknown Movie (<id>)``.
    """
    stats = avg_count_by(valid_ratings(ratings), ["movie_id"])
    return attach_titles(stats, titles).select("movie_id", "title", "avg_rating", "n_ratings")


def rating_candidates(stats: DataFrame, min_count: int = 5) -> DataFrame:
    """Movies eligible for "best rated": enough ratings and a positive, non-NaN average."""
    supported = filter_by_support(stats, "n_ratings", min_count)
    return supported.where((F.col("avg_rating") > 0) & ~F.isnan("avg_rating"))


def top_rated_movie(stats: DataFrame, min_count: int = 5) -> DataFrame:
    """The best-rated candidate of ``movie_rating_stats``; ties go to the smallest id. 0 or 1 row."""
    return top_one(rating_candidates(stats, min_count), "avg_rating", "movie_id")


def _movie_sums(ratings: DataFrame) -> DataFrame:
    """Per movie: sum and count of valid ratings (taken before any genre fan-out)."""
    return (valid_ratings(ratings).groupBy("movie_id")
            .agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_n")))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Average and count per genre; a rating counts once per entry of its movie's genre list.

    Ratings are summed per movie first, so the join and the fan-out see one row per movie.
    """
    per_movie = attach_genres(_movie_sums(ratings), movies)
    return (explode_genres(per_movie, "_sum", "_n")
            .groupBy("genre")
            .agg((F.sum("_sum") / F.sum("_n")).alias("avg_rating"), F.sum("_n").alias("n_ratings")))


def movie_rating_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Male and female average per rated movie, 0.0 where a gender has no rating.

    Every movie id of ``ratings`` appears, even one whose ratings are all unusable.
    """
    g = F.upper(F.col("gender"))
    r = attach_demographics(ratings.select("line_id", "user_id", "movie_id", "rating"), users, unknown=None)
    agg = r.groupBy("movie_id").agg(
        segment_average(g, "M", F.col("rating")).alias("male_avg"),
        segment_average(g, "F", F.col("rating")).alias("female_avg"))
    return attach_titles(agg, movies.select("movie_id", "title")).select(
        "movie_id", "title", "male_avg", "female_avg")


def movie_rating_by_age(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Average per rated movie in four age groups, 0.0 where a group has no rating."""
    r = attach_demographics(ratings.select("line_id", "user_id", "movie_id", "rating"), users, unknown=None)
    a = F.col("age_group")
    agg = r.groupBy("movie_id").agg(*[
        segment_average(a, label, F.col("rating")).alias(name)
        for label, name in zip(AGE_GROUPS, AGE_COLUMNS)])
    return attach_titles(agg, movies.select("movie_id", "title")).select(
        "movie_id", "title", *AGE_COLUMNS)


def ratings_with_demographics(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating row with its rater's gender and age group (``Unknown`` without a profile)."""
    return attach_demographics(ratings.select("line_id", "user_id", "movie_id", "rating"), users) \
        .select("line_id", "user_id", "movie_id", "rating", "gender", "age_group")


def movie_genres(movies: DataFrame) -> DataFrame:
    """The catalog flattened: one row per movie and genre-list entry with its 1-based position."""
    return (movies.select("movie_id", "title", F.posexplode("genres").alias("pos", "genre"))
            .select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "title", "genre"))


def unknown_movie_ratings(ratings: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Per rated movie id missing from the catalog: rating lines and valid ratings naming it.

    Ratings are counted per id before the anti join, so the join sees one row per id.
    """
    per_id = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                             F.count("rating").alias("n_valid"))
    return per_id.join(catalog_ids.select("movie_id"), "movie_id", "left_anti") \
        .select("movie_id", "n_lines", "n_valid")


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog movies with no valid rating."""
    rated = valid_ratings(ratings).select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title")


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per rater: valid ratings, their mean and the number of distinct movies rated.

    Rows are first reduced to one per (user, movie), which also de-duplicates movies per user
    without a per-user distinct set.
    """
    pairs = (valid_ratings(ratings).groupBy("user_id", "movie_id")
             .agg(F.sum("rating").alias("_s"), F.count("rating").alias("_n")))
    return pairs.groupBy("user_id").agg(
        F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_movies"))


def _genre_ratings_with_raters(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings summed per (movie, gender, age group), then fanned out to genres.

    Demographics are attached per rating, the sums are reduced per movie and segment, and only
    then does each row meet the genre list.
    """
    r = attach_demographics(valid_ratings(ratings).select("line_id", "user_id", "movie_id", "rating"),
                            users, unknown=None)
    seg = (r.withColumn("g", F.upper("gender"))
           .withColumn("g", F.when(F.col("g").isin("M", "F"), F.col("g")))
           .groupBy("movie_id", "g", "age_group")
           .agg(F.sum("rating").alias("_s"), F.count("rating").alias("_n")))
    return explode_genres(attach_genres(seg, movies), "g", "age_group", "_s", "_n")


def genre_rating_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: count and mean of ratings by male and by female raters (0.0 when none)."""
    x = _genre_ratings_with_raters(ratings, users, movies)
    out = x.groupBy("genre").agg(
        F.sum(F.when(F.col("g") == "M", F.col("_n")).otherwise(0)).alias("n_male"),
        F.sum(F.when(F.col("g") == "M", F.col("_s"))).alias("_sm"),
        F.sum(F.when(F.col("g") == "F", F.col("_n")).otherwise(0)).alias("n_female"),
        F.sum(F.when(F.col("g") == "F", F.col("_s"))).alias("_sf"))
    return out.select(
        "genre", F.col("n_male").cast("bigint").alias("n_male"),
        F.when(F.col("n_male") > 0, F.col("_sm") / F.col("n_male")).otherwise(0.0).alias("male_avg"),
        F.col("n_female").cast("bigint").alias("n_female"),
        F.when(F.col("n_female") > 0, F.col("_sf") / F.col("n_female")).otherwise(0.0).alias("female_avg"))


def genre_rating_by_age(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre and rater age group: count and mean of ratings (raters without an age left out)."""
    x = _genre_ratings_with_raters(ratings, users, movies).where(F.col("age_group").isNotNull())
    return x.groupBy("genre", "age_group").agg(
        F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


def movie_rating_by_gender_age(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per movie, gender (``M``/``F``) and age group: count and mean of valid ratings."""
    r = attach_demographics(valid_ratings(ratings).select("line_id", "user_id", "movie_id", "rating"),
                            users, unknown=None)
    r = r.withColumn("gender", F.upper("gender")).where(
        F.col("gender").isin("M", "F") & F.col("age_group").isNotNull())
    return r.groupBy("movie_id", "gender", "age_group").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating"))


def top_rated_movie_per_genre(stats: DataFrame, movies: DataFrame, min_count: int = 5) -> DataFrame:
    """Per genre, the best-rated candidate movie (ties to the smallest id), title from ``movies``."""
    cands = rating_candidates(stats, min_count).select("movie_id", "avg_rating", "n_ratings")
    per_genre = explode_genres(cands.join(movies.select("movie_id", "title", "genres"), "movie_id"),
                               "movie_id", "title", "avg_rating", "n_ratings", distinct=True)
    return best_per_group(per_genre, ["genre"], "avg_rating", "movie_id",
                          ["title", "avg_rating", "n_ratings"])


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Valid ratings per movie and rating value."""
    return count_by(valid_ratings(ratings), ["movie_id", "rating"])


def rating_value_distribution(ratings: DataFrame) -> DataFrame:
    """Each rating value's count and share of all valid ratings.

    The denominator is a one-value scalar subquery over the value counts, so no row is funnelled
    through a single task and nothing is joined.
    """
    counts = count_by(valid_ratings(ratings), ["rating"])
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("rating", "n", (F.col("n") / total).alias("share"))


def daily_rating_counts(timed_ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating time: count and mean of valid ratings (from ``read_timed_ratings``)."""
    rated = valid_ratings(timed_ratings).where(F.col("day").isNotNull())
    return rated.groupBy("day").agg(F.count("rating").alias("n_ratings"),
                                    F.avg("rating").alias("avg_rating"))


def movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: sum, count and mean of valid ratings (the shape kept by incremental merges)."""
    s = _movie_sums(ratings)
    return s.select("movie_id", F.col("_sum").alias("rating_sum"), F.col("_n").alias("n_ratings"),
                    (F.col("_sum") / F.col("_n")).alias("avg_rating"))


# A release year written at the end of a title, as in ``Harbor, The (1999)``.
TITLE_YEAR_PATTERN = r"\(([0-9]{4})\)\s*\z"


def movie_rating_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year (the ``(YYYY)`` ending a catalog title): rated movies, valid ratings and
    their mean. Ratings are summed per movie before the catalog lookup; movies whose title has
    no year drop out.
    """
    years = movies.select("movie_id", F.regexp_extract("title", TITLE_YEAR_PATTERN, 1).alias("y"))
    years = years.where(F.col("y") != "").select("movie_id", F.col("y").cast("int").alias("year"))
    per_movie = _movie_sums(ratings).join(years, "movie_id")
    return per_movie.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum("_n").alias("n_ratings"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"))


def current_user_ratings(ratings: DataFrame) -> DataFrame:
    """Each rater's current rating of each movie, and how many valid ratings the pair has.

    ``ratings`` come from ``read_rating_times``. The latest time wins; ratings without a time come
    before all others, and among equals the later line wins. A pair rated many times costs one
    partial row per task.
    """
    latest = F.max_by(F.struct("line_id", "rating", "rated_at"), F.struct("rated_at", "line_id")).alias("now")
    pairs = valid_ratings(ratings).groupBy("user_id", "movie_id").agg(latest, F.count(F.lit(1)).alias("n_ratings"))
    return pairs.select("user_id", "movie_id", "now.line_id", "now.rating", "now.rated_at", "n_ratings")


def rating_time_range_stats(ratings: DataFrame) -> DataFrame:
    """First and last rating time and number of timed ratings per movie and per rater, from one scan.

    ``ratings`` come from ``read_rating_times``.
    """
    by_movie = F.grouping("movie_id") == 0
    spans = valid_ratings(ratings).groupingSets([["movie_id"], ["user_id"]], "movie_id", "user_id").agg(
        F.when(by_movie, "movie").otherwise("user").alias("kind"), F.when(by_movie, F.col("movie_id")).otherwise(F.col("user_id")).alias("id"),
        F.min("rated_at").alias("first_time"), F.max("rated_at").alias("last_time"), F.count("rated_at").alias("n_timed"))
    return spans.select("kind", "id", "first_time", "last_time", "n_timed")


def rating_sessions(ratings: DataFrame, gap: int = 86_400) -> DataFrame:
    """One row per rater and session: its first and last rating time, ratings and distinct movies.

    ``ratings`` come from ``read_rating_times``; those without a time count nowhere. A rating at most ``gap``
    seconds after the one before it belongs to the same session. Ratings are first summed by rater and
    slot of ``gap`` + 1 seconds, which lies within one session, so only slots are put in order: their
    number for one rater is bounded by the time covered, however often the rater rates.
    """
    timed = valid_ratings(ratings).where(F.col("rated_at").isNotNull())
    slot = (F.col("rated_at") - F.col("rated_at") % (gap + 1)).alias("slot")
    cells = timed.groupBy("user_id", slot, "movie_id").agg(F.min("rated_at").alias("first"), F.max("rated_at").alias("last"), F.count(F.lit(1)).alias("n"))
    slots = cells.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.when(F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True)), F.col("first"))
    sessions = slots.select("user_id", "slot", starts.alias("start")).select("user_id", "slot", F.last("start", ignorenulls=True).over(order).alias("start_time"))
    movies = cells.join(sessions, ["user_id", "slot"]).groupBy("user_id", "start_time", "movie_id").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    return movies.groupBy("user_id", "start_time").agg(F.max("last").alias("end_time"), F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"))


#: Start of the year 10000 in Unix seconds, beyond what a date can show in four digits.
LAST_TIME = 253_402_300_800


def movie_rating_history(ratings: DataFrame) -> DataFrame:
    """Each movie's ratings by UTC month of rating time, with the number and mean of all its ratings so far.

    ``ratings`` come from ``read_rating_times``; those without a time before the year 10000 count nowhere. Ratings are
    summed by movie and month first, so the running totals see one row per month however popular the movie is.
    """
    timed = valid_ratings(ratings).where(F.col("rated_at") < LAST_TIME)
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")), "month")
    months = timed.groupBy("movie_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total"))
    so_far = Window.partitionBy("movie_id").orderBy("month")
    sums = months.withColumns({"n_to_date": F.sum("n_ratings").over(so_far), "total": F.sum("total").over(so_far)})
    return sums.select("movie_id", "month", "n_ratings", "n_to_date", (F.col("total") / F.col("n_to_date")).alias("avg_to_date"))


def movie_ranking_changes(ratings: DataFrame, titles: DataFrame, min_count: int = 5, first_file: str = "ratings_1.txt") -> DataFrame:
    """Each movie's place by average rating in ``first_file`` alone and in all files, null where it has none.

    Both means come from one pass over the ratings. Places are numbered after a distributed sort, in the order
    that makes the first place after all files the one of ``top_rated_movie``.
    """
    shared_dir(ratings.sparkSession)
    early = F.when(F.col("src") == first_file, F.col("rating"))
    means = valid_ratings(ratings).groupBy("movie_id").agg(F.avg(early).alias("avg_before"), F.count(early).alias("n_before"),
                                                           F.avg("rating").alias("avg_after"), F.count("rating").alias("n_after")).checkpoint()
    places = []
    for when in ("before", "after"):
        stats = means.select("movie_id", F.col(f"avg_{when}").alias("avg_rating"), F.col(f"n_{when}").alias("n_ratings"))
        placed = number_rows(rating_candidates(stats, min_count), [F.desc("avg_rating"), "movie_id"], f"rank_{when}")
        places.append(placed.select("movie_id", f"rank_{when}", F.col("avg_rating").alias(f"avg_{when}")))
    return attach_titles(places[0].join(places[1], "movie_id", "full"), titles).select("movie_id", "title", "rank_before", "avg_before", "rank_after", "avg_after")
