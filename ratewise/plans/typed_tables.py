"""Typed tables of all inputs, written once so that later jobs and SQL users need not parse text again.

The folder holds ``ratings`` (divided by the year of the rating time), ``movies``, ``users``, ``reviews`` and
``movie_labels``, the shorter titles that the reports print. Rating and review jobs run on such a folder, apart from
``daily_rating_counts``, ``all_rating_reports`` and the data-quality jobs, which need the raw lines. Jobs that count or
clean words also look for ``stopword_lines`` there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.plans.inputs import Inputs
from ratewise.plans.ratings import LAST_TIME

#: Each counted table with the id whose distinct values are counted.
TABLE_IDS = {"ratings": "movie_id", "movies": "movie_id", "users": "user_id", "reviews": "review_id"}


def write_typed_tables(inputs: Inputs, folder: str) -> None:
    """Write the tables into ``folder``; fails if one of them is there.

    Ratings without a time, or with one after the year 9999, are in the part ``undated``.
    """
    year = F.year(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).try_cast("int"))).cast("string")
    part = F.when(F.col("rated_at") < LAST_TIME, year).otherwise("undated")
    inputs.rating_times().withColumn("part", part).write.partitionBy("part").parquet(f"{folder}/ratings")
    for name, rows in (("movies", inputs.movies()), ("movie_labels", inputs.titles()), ("users", inputs.users()), ("reviews", inputs.reviews())):
        rows.write.parquet(f"{folder}/{name}")


def typed_table_counts(inputs: Inputs) -> DataFrame:
    """What a folder of typed tables holds: ``table_name, part, n_rows, n_ids``.

    Ratings have a row for each year that has any, other tables one row, even if empty. Rows are counted per
    id first, so a hot id costs one partial row per task.
    """
    spark, counts = inputs.spark, []
    for name, key in TABLE_IDS.items():
        rows = spark.read.parquet(f"{inputs.data_dir}/{name}")
        parts = ["part"] if name == "ratings" else []
        part = F.col("part").cast("string") if parts else F.lit("all")
        per_id = rows.groupBy(*parts, key).agg(F.count(F.lit(1)).alias("n"))
        sums = per_id.groupBy(*parts).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_ids"))
        counts.append(sums.select(F.lit(name).alias("table_name"), part.alias("part"), "n_rows", "n_ids"))
    return reduce(DataFrame.unionByName, counts)
