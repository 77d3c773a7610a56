"""Structured Streaming jobs over line-table files arriving in a folder.

Input files are Parquet line tables (``line_id, src, line``) dropped into an input folder. Each
job keeps its progress and its aggregation state in a checkpoint folder, so a stopped job resumes
where it left off: Spark logs each micro-batch's input files before processing it and replays an
unfinished batch with the same id and the same files.

Aggregating jobs run in update mode. Every micro-batch writes the rows whose totals changed into
``<out>/result/batch_id=<id>``, replacing that folder, so a replayed batch rewrites the same rows
instead of adding them twice; readers pass over a folder until its batch is written completely. The
current table is the latest row per key across batches
(:func:`latest_rows`). State is one row per key (movie, aspect, word, day), bounded by the number
of keys, not by the number of lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.operators.aggregates import segment_count
from ratewise.operators.filters import with_labels
from ratewise.operators.joins import attach_titles
from ratewise.operators.stopwords import StopWords, drop_stopwords, explode_tokens
from ratewise.plans.pipelines import cleaned_review_lines
from ratewise.plans.reviews import raw_tokens
from ratewise.sources.lines import LINE_SCHEMA
from ratewise.sources.ratings import read_ratings, read_timed_ratings, valid_ratings
from ratewise.sources.reviews import read_reviews


@dataclass(frozen=True)
class StreamOptions:
    """How a streaming job picks up files.

    ``available_now`` processes what has arrived and stops (a scheduled run); otherwise the job
    keeps running and checks for files every ``processing_time``. ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """

    max_files_per_trigger: int | None = None
    available_now: bool = True
    processing_time: str = "10 seconds"


DEFAULT_OPTIONS = StreamOptions()


def line_stream(spark: SparkSession, in_dir: str, options: StreamOptions = DEFAULT_OPTIONS) -> DataFrame:
    """A stream of line-table rows from Parquet files arriving in ``in_dir``."""
    reader = spark.readStream.schema(LINE_SCHEMA).format("parquet")
    if options.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(options.max_files_per_trigger))
    return reader.load(in_dir)


# Every this many micro-batches the current table is written as a snapshot, so reading it takes
# the newest snapshot plus the batches after it rather than every batch ever written.
SNAPSHOT_EVERY = 50


def _batch_writer(out_dir: str, keys: list[str], values: list[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/result/batch_id={batch_id}")
        if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            current = latest_rows(batch.sparkSession, out_dir, keys, values, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{out_dir}/snapshot/batch_id={batch_id}")
    return write


def _start(df: DataFrame, out_dir: str, name: str, output_mode: str, options: StreamOptions,
           writer: Callable[[DataFrame, int], None]) -> StreamingQuery:
    w = (df.writeStream.queryName(name).outputMode(output_mode)
         .option("checkpointLocation", f"{out_dir}/checkpoint")
         .foreachBatch(writer))
    if options.available_now:
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=options.processing_time)
    return w.start()


def finished(spark: SparkSession, path: str) -> list[int]:
    """The batches, ascending, whose folder ``<path>/batch_id=<id>`` is written completely."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marks = hadoop.Path(f"{path}/batch_id=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(int(s.getPath().getParent().getName().removeprefix("batch_id=")) for s in found)


def written_batches(spark: SparkSession, out_dir: str, after: int = -1, upto: int | None = None) -> DataFrame:
    """Result rows with their ``batch_id``, of completely written batches only."""
    batches = [b for b in finished(spark, f"{out_dir}/result") if b > after and (upto is None or b <= upto)]
    if not batches:  # keep the columns: read all that is there and take no row
        return spark.read.parquet(f"{out_dir}/result").where(F.lit(False))
    return spark.read.option("basePath", f"{out_dir}/result").parquet(*[f"{out_dir}/result/batch_id={b}" for b in batches])


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str], values: list[str],
                upto: int | None = None) -> DataFrame:
    """The current result table: for each key, its row from the latest batch that updated it.

    Starts from the newest snapshot (at or before ``upto``) and reads only later batches.
    """
    snapshots = [b for b in finished(spark, f"{out_dir}/snapshot") if upto is None or b < upto]
    base = snapshots[-1] if snapshots else -1
    rows = written_batches(spark, out_dir, base, upto)
    if snapshots:
        rows = rows.unionByName(spark.read.parquet(f"{out_dir}/snapshot/batch_id={base}").withColumn("batch_id", F.lit(base)))
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col("_v." + v).alias(v) for v in values])


# ---- movie rating stats ------------------------------------------------------------------------

def start_movie_rating_stats(spark: SparkSession, in_dir: str, out_dir: str,
                             options: StreamOptions = DEFAULT_OPTIONS) -> StreamingQuery:
    """Keep per-movie rating sums and counts current as rating files arrive."""
    ratings = valid_ratings(read_ratings(line_stream(spark, in_dir, options)))
    totals = ratings.groupBy("movie_id").agg(F.sum("rating").alias("rating_sum"),
                                             F.count("rating").alias("n_ratings"))
    return _start(totals, out_dir, "movie_rating_stats", "update", options,
                  _batch_writer(out_dir, ["movie_id"], ["rating_sum", "n_ratings"]))


def movie_rating_stats_result(spark: SparkSession, out_dir: str, titles: DataFrame) -> DataFrame:
    """``movie_id, title, avg_rating, n_ratings`` from the streamed totals and a fixed catalog."""
    t = latest_rows(spark, out_dir, ["movie_id"], ["rating_sum", "n_ratings"])
    t = t.select("movie_id", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"), "n_ratings")
    return attach_titles(t, titles).select("movie_id", "title", "avg_rating", "n_ratings")


# ---- aspect sentiment counts -------------------------------------------------------------------

def start_aspect_sentiment_counts(spark: SparkSession, in_dir: str, out_dir: str,
                                  options: StreamOptions = DEFAULT_OPTIONS) -> StreamingQuery:
    """Keep positive and negative line counts per aspect current as review files arrive."""
    reviews = with_labels(read_reviews(line_stream(spark, in_dir, options)))
    polar = reviews.where((F.col("aspect_t") != "") & F.col("polarity").isin("positive", "negative"))
    counts = polar.groupBy(F.col("aspect_t").alias("aspect")).agg(
        segment_count(F.col("polarity"), "positive").alias("n_positive"),
        segment_count(F.col("polarity"), "negative").alias("n_negative"))
    return _start(counts, out_dir, "aspect_sentiment_counts", "update", options,
                  _batch_writer(out_dir, ["aspect"], ["n_positive", "n_negative"]))


def aspect_sentiment_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_rows(spark, out_dir, ["aspect"], ["n_positive", "n_negative"])


# ---- word frequencies --------------------------------------------------------------------------

def start_word_frequencies(spark: SparkSession, in_dir: str, stop: StopWords, out_dir: str,
                           options: StreamOptions = DEFAULT_OPTIONS) -> StreamingQuery:
    """Keep cleaned-word counts current as review files arrive (thresholds apply to the totals)."""
    reviews = raw_tokens(read_reviews(line_stream(spark, in_dir, options)), stop)
    counts = explode_tokens(reviews, "tokens", []).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    write = _batch_writer(out_dir, ["word"], ["n"])
    return _start(counts, out_dir, "word_frequencies", "update", options,
                  lambda batch, batch_id: write(drop_stopwords(batch, stop), batch_id))


def word_frequencies_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_rows(spark, out_dir, ["word"], ["n"])


# ---- daily rating counts -----------------------------------------------------------------------

def start_daily_rating_counts(spark: SparkSession, in_dir: str, out_dir: str,
                              options: StreamOptions = DEFAULT_OPTIONS) -> StreamingQuery:
    """Keep per-day count and sum of valid ratings current; late lines count in their own day.

    No watermark drops anything: the state is one row per calendar day, small for any history.
    """
    lines = line_stream(spark, in_dir, options)
    rated = valid_ratings(read_timed_ratings(lines)).where(F.col("day").isNotNull())
    daily = rated.groupBy("day").agg(F.count("rating").alias("n_ratings"),
                                     F.sum("rating").alias("rating_sum"))
    return _start(daily, out_dir, "daily_rating_counts", "update", options,
                  _batch_writer(out_dir, ["day"], ["n_ratings", "rating_sum"]))


def daily_rating_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    t = latest_rows(spark, out_dir, ["day"], ["n_ratings", "rating_sum"])
    return t.select("day", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"))


# ---- cleaning ----------------------------------------------------------------------------------

def start_clean_reviews(spark: SparkSession, in_dir: str, stop: StopWords, out_dir: str,
                        options: StreamOptions = DEFAULT_OPTIONS) -> StreamingQuery:
    """Clean review lines as files arrive and append ``line_id, line`` rows.

    Cleaning is per line, so each micro-batch runs the batch cleaning plan and replaces its own
    ``batch_id`` folder; a replayed batch rewrites identical lines.
    """
    lines = line_stream(spark, in_dir, options)

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaned_review_lines(read_reviews(batch), stop)
        cleaned.write.mode("overwrite").parquet(f"{out_dir}/result/batch_id={batch_id}")

    return _start(lines, out_dir, "clean_reviews", "append", options, write)


def clean_reviews_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return written_batches(spark, out_dir).select("line_id", "line")
