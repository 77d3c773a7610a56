"""Hotel-review analyses.

Functions take ``reviews`` from :func:`ratewise.sources.reviews.read_reviews` and, where words are
involved, a :class:`ratewise.operators.stopwords.StopWords` list. A review's *tokens* are its
cleaned comment split at spaces: lower-cased, reduced to the Vietnamese alphabet and whitespace,
with stop words removed. Category and aspect are compared trimmed, case kept; a row is *polar* when
its sentiment, trimmed and lower-cased, is ``positive`` or ``negative``.

Word counts are aggregated per (group, word) with partial aggregation before the shuffle, so a
category or aspect holding a large share of the rows is pre-reduced on every task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.fields import trim_field
from ratewise.functions.text import VIETNAMESE, comment_tokens, join_tokens, split_cleaned
from ratewise.operators.aggregates import count_by, leaders, segment_count
from ratewise.operators.filters import (drop_blank, filter_by_support, is_polar,
                                        keep_polar_sentiment, with_labels)
from ratewise.operators.stopwords import StopWords, drop_stopwords, explode_tokens, remove_stopwords
from ratewise.operators.topk import top_k_per_group
from ratewise.session import shared_dir
from ratewise.sources.reviews import REVIEW_COLUMNS

DEFAULT_THRESHOLD = 500
DEFAULT_K = 5


def with_tokens(reviews: DataFrame, stop: StopWords, alphabet: str = VIETNAMESE) -> DataFrame:
    """Add ``tokens``: the cleaned comment as an array, stop words removed, order and repeats kept."""
    return remove_stopwords(raw_tokens(reviews, stop, alphabet), "tokens", stop)


def raw_tokens(reviews: DataFrame, stop: StopWords | None = None, alphabet: str = VIETNAMESE) -> DataFrame:
    """Add ``tokens`` before stop-word removal (for counting, which removes them from the counts).

    Comments already written by the cleaning job are only split.
    """
    if stop is not None and stop.cleaned_input:
        return reviews.withColumn("tokens", split_cleaned(F.col("comment")))
    return reviews.withColumn("tokens", comment_tokens(F.col("comment"), alphabet))


def clean_reviews(reviews: DataFrame, stop: StopWords, alphabet: str = VIETNAMESE) -> DataFrame:
    """Reviews with a normalized comment; all other fields unchanged, rows never dropped.

    A narrow transformation (no shuffle) with the stop-word method ``inline``.
    """
    t = with_tokens(reviews, stop, alphabet)
    return t.withColumn("comment", join_tokens(F.col("tokens"))).select(*REVIEW_COLUMNS)


def word_frequencies(reviews: DataFrame, stop: StopWords) -> DataFrame:
    """Occurrences of every cleaned word over all rows."""
    return drop_stopwords(count_by(explode_tokens(raw_tokens(reviews, stop), "tokens", []), ["word"]), stop)


def frequent_words(reviews: DataFrame, stop: StopWords, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Cleaned words occurring more than ``threshold`` times."""
    return filter_by_support(word_frequencies(reviews, stop), "n", threshold, strict=True)


def _label_counts(reviews: DataFrame, label: str) -> DataFrame:
    t = drop_blank(with_labels(reviews), label + "_t")
    return count_by(t, [F.col(label + "_t").alias(label)])


def category_counts(reviews: DataFrame) -> DataFrame:
    """Rows per non-empty trimmed category, whatever the sentiment."""
    return _label_counts(reviews, "category")


def aspect_counts(reviews: DataFrame) -> DataFrame:
    """Rows per non-empty trimmed aspect, whatever the sentiment."""
    return _label_counts(reviews, "aspect")


def review_stats(reviews: DataFrame, stop: StopWords, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Aspect counts, category counts and frequent words as ``metric, item, n`` from one scan.

    Each row becomes one array of ``(metric, item)`` entries (its aspect, its category and each
    of its tokens), exploded once and counted in one aggregation, so the table is read once and
    shuffled once; the threshold and the stop words apply to the counted words only.
    """
    t = with_labels(raw_tokens(reviews, stop))
    entry = lambda metric, item: F.struct(F.lit(metric).alias("metric"), item.alias("item"))
    empty = F.array().cast("array<struct<metric:string,item:string>>")
    label = lambda metric, col: F.when(F.col(col) != "", F.array(entry(metric, F.col(col)))).otherwise(empty)
    entries = F.concat(label("aspect", "aspect_t"), label("category", "category_t"),
                       F.transform("tokens", lambda w: entry("word", w))).alias("entries")
    rows = explode_tokens(t.select(entries), "entries", [], "e").select("e.metric", "e.item")
    is_word = F.col("metric") == "word"
    counted = count_by(rows, ["metric", "item"]).where(~is_word | (F.col("n") > threshold))
    return drop_stopwords(counted.withColumn("_word", F.when(is_word, F.col("item"))), stop, "_word").drop("_word")


def aspect_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Positive and negative rows per non-empty aspect having at least one polar row."""
    t = keep_polar_sentiment(drop_blank(with_labels(reviews), "aspect_t"))
    return t.groupBy(F.col("aspect_t").alias("aspect")).agg(
        segment_count(F.col("polarity"), "positive").alias("n_positive"),
        segment_count(F.col("polarity"), "negative").alias("n_negative"))


def top_aspects(reviews: DataFrame) -> DataFrame:
    """The most positive and the most negative aspect with their counts; always exactly one row."""
    return leaders(aspect_sentiment_counts(reviews), "aspect", ["n_positive", "n_negative"],
                   ["positive_aspect", "negative_aspect"]) \
        .select("positive_aspect", "n_positive", "negative_aspect", "n_negative")


def category_aspect_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Positive and negative rows per (category, aspect) pair with at least one polar row."""
    t = keep_polar_sentiment(drop_blank(with_labels(reviews), "category_t", "aspect_t"))
    return t.groupBy(F.col("category_t").alias("category"), F.col("aspect_t").alias("aspect")).agg(
        segment_count(F.col("polarity"), "positive").alias("n_positive"),
        segment_count(F.col("polarity"), "negative").alias("n_negative"))


def top_aspects_per_category(reviews: DataFrame) -> DataFrame:
    """Per category, the aspect with most positive rows and the one with most negative rows."""
    c = category_aspect_sentiment_counts(reviews)
    aggs = []
    for m in ("n_positive", "n_negative"):
        top = F.max(m)
        aggs += [F.when(top > 0, F.min_by("aspect", F.struct(-F.col(m), F.col("aspect")))).alias("_k_" + m),
                 top.alias("_v_" + m)]
    out = c.groupBy("category").agg(*aggs)
    return out.select(
        "category",
        F.coalesce(F.col("_k_n_positive"), F.lit("")).alias("positive_aspect"),
        F.col("_v_n_positive").alias("n_positive"),
        F.coalesce(F.col("_k_n_negative"), F.lit("")).alias("negative_aspect"),
        F.col("_v_n_negative").alias("n_negative"))


def sentiment_label_counts(reviews: DataFrame) -> DataFrame:
    """Rows per normalized sentiment label."""
    t = with_labels(reviews)
    return count_by(t, [F.col("polarity").alias("sentiment")])


def group_word_counts(reviews: DataFrame, stop: StopWords, group: list[str], polar: bool = False) -> DataFrame:
    """Occurrences of every cleaned word per group of labels (``category``, ``aspect``, ``sentiment``)."""
    t = with_labels(raw_tokens(reviews, stop)).withColumn("sentiment", F.upper(F.col("polarity")))
    t = t.withColumnsRenamed({"category": "_c", "aspect": "_a"}).withColumnsRenamed(
        {"category_t": "category", "aspect_t": "aspect"})
    t = drop_blank(t, *[g for g in group if g != "sentiment"])
    if polar:
        t = t.where(F.col("polarity").isin("positive", "negative"))
    return drop_stopwords(count_by(explode_tokens(t, "tokens", group), [*group, "word"]), stop)


def top_words(reviews: DataFrame, stop: StopWords, group: list[str], polar: bool,
              k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most frequent cleaned words per group, ties by word in byte order."""
    counts = group_word_counts(reviews, stop, group, polar)
    return top_k_per_group(counts, group, "n", "word", k).select(*group, "rank", "word", "n")


def top_words_by_category_sentiment(reviews: DataFrame, stop: StopWords, k: int = DEFAULT_K) -> DataFrame:
    """Top words per (category, POSITIVE/NEGATIVE)."""
    return top_words(reviews, stop, ["category", "sentiment"], True, k)


def top_words_by_category(reviews: DataFrame, stop: StopWords, k: int = DEFAULT_K) -> DataFrame:
    """Top words per category over all sentiments."""
    return top_words(reviews, stop, ["category"], False, k)


def top_words_by_aspect(reviews: DataFrame, stop: StopWords, k: int = DEFAULT_K) -> DataFrame:
    """Top words per aspect over all sentiments."""
    return top_words(reviews, stop, ["aspect"], False, k)


def top_words_by_aspect_sentiment(reviews: DataFrame, stop: StopWords, k: int = DEFAULT_K) -> DataFrame:
    """Top words per (aspect, POSITIVE/NEGATIVE)."""
    return top_words(reviews, stop, ["aspect", "sentiment"], True, k)


def word_polarity_counts(reviews: DataFrame, stop: StopWords) -> DataFrame:
    """Per cleaned word: occurrences in positive rows and in negative rows."""
    t = with_labels(raw_tokens(reviews, stop)).where(is_polar("sentiment"))
    counts = explode_tokens(t, "tokens", ["polarity"]).groupBy("word").agg(
        segment_count(F.col("polarity"), "positive").alias("n_positive"),
        segment_count(F.col("polarity"), "negative").alias("n_negative"))
    return drop_stopwords(counts, stop)


def frequent_bigrams(reviews: DataFrame, stop: StopWords, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Adjacent cleaned-word pairs (after stop-word removal) occurring more than ``threshold`` times."""
    t = with_tokens(reviews.select("line_id", "comment"), stop)
    n = F.size("tokens") - 1
    zipped = F.when(n > 0, F.arrays_zip(F.slice("tokens", 1, n).alias("first"),
                                        F.slice("tokens", 2, n).alias("second"))).alias("pairs")
    pairs = explode_tokens(t.select(zipped), "pairs", [], "p")
    counts = count_by(pairs, [F.col("p.first").alias("first"), F.col("p.second").alias("second")])
    return filter_by_support(counts, "n", threshold, strict=True)


def review_length_stats(reviews: DataFrame, stop: StopWords) -> DataFrame:
    """Per non-empty category: rows, cleaned tokens, rows left empty and the longest row in tokens."""
    t = drop_blank(with_labels(with_tokens(reviews, stop)), "category_t")
    size = F.size("tokens")
    return t.groupBy(F.col("category_t").alias("category")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(size).cast("bigint").alias("n_tokens"),
        F.count_if(size == 0).alias("n_empty"), F.max(size).cast("bigint").alias("max_tokens"))


def distinctive_words_by_category(reviews: DataFrame, stop: StopWords, threshold: int = DEFAULT_THRESHOLD,
                                  k: int = DEFAULT_K) -> DataFrame:
    """The frequent words that set each category apart from the others.

    Words with more than ``threshold`` occurrences in all categories are ranked by ``lift``: the
    word's share of the category's words, divided by its share of all words. Within a category that
    is the order of ``n / n_total``. The word counts are checkpointed, as three totals derive from them.
    """
    shared_dir(reviews.sparkSession)
    counts = group_word_counts(reviews, stop, ["category"]).checkpoint()
    totals = filter_by_support(counts.groupBy("word").agg(F.sum("n").alias("n_total")), "n_total", threshold, strict=True)
    sizes = counts.groupBy("category").agg(F.sum("n").alias("_size"))
    shares = counts.join(totals, "word").withColumn("_share", F.col("n") / F.col("n_total"))
    best = top_k_per_group(shares, ["category"], "_share", "word", k).join(sizes, "category")
    lift = (F.col("n") / F.col("_size")) / (F.col("n_total") / counts.agg(F.sum("n")).scalar())
    return best.select("category", "rank", "word", "n", "n_total", lift.alias("lift"))


def example_reviews(reviews: DataFrame, stop: StopWords, k: int = DEFAULT_K, n: int = 3) -> DataFrame:
    """For each category and polarity, the ``n`` reviews that hold most of its ``k`` top words, shortest first.

    The top words of all groups are one small row each, joined by group, so comments are never exploded. A
    review is its trimmed id and keeps only its best line in a group; equal lines are ranked by line_id.
    """
    group = ["category", "sentiment"]
    top = top_words_by_category_sentiment(reviews, stop, k).groupBy(*group).agg(F.collect_list("word").alias("top"))
    lines = drop_blank(keep_polar_sentiment(with_labels(with_tokens(reviews, stop))), "category_t").select(
        F.col("category_t").alias("category"), F.upper("polarity").alias("sentiment"), "line_id", trim_field("review_id").alias("review_id"), "tokens")
    scored = lines.join(top, group).select(*group, "line_id", "review_id", F.size(F.array_intersect("top", "tokens")).alias("n_top_words"), F.size("tokens").alias("n_words"))
    order = F.struct(-F.col("n_top_words"), "n_words", "line_id")
    firsts = scored.where("n_top_words > 0").groupBy(*group, "review_id").agg(F.min(order).alias("first"))
    placed = firsts.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("first"))).where(F.col("rank") <= n)
    best = placed.select(*group, "rank", "first.line_id", "review_id", (-F.col("first.col1")).alias("n_top_words"), "first.n_words")
    return best.join(reviews.select("line_id", "comment"), "line_id").select(*group, "rank", "line_id", "review_id", "comment", "n_top_words", "n_words")


def reviews_with_labels(reviews: DataFrame) -> DataFrame:
    """One row per review: its latest comment, its number of lines and its distinct labels in order.

    A label is a triple of trimmed category, aspect and lower-cased sentiment; empty parts stay.
    """
    label = F.struct(F.col("category_t").alias("category"), F.col("aspect_t").alias("aspect"), F.col("polarity").alias("sentiment"))
    return with_labels(reviews).groupBy(trim_field("review_id").alias("review_id")).agg(
        F.max_by("comment", "line_id").alias("comment"), F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_set(label)).alias("labels"))


def frequent_aspect_sets(reviews: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of labels such as ``STAFF negative`` that at least ``min_share`` of the labelled reviews hold together.

    ``lift`` compares a set's share of the reviews with the product of its labels' shares: above 1, the
    labels come together more often than by chance. Sets are grown by Spark's frequent-pattern trees, which
    merge equal label sets before the shuffle. The single labels, at most as many as a review has on
    average divided by ``min_share``, are looked up in one row.
    """
    shared_dir(reviews.sparkSession)
    polar = keep_polar_sentiment(drop_blank(with_labels(reviews), "aspect_t"))
    held = polar.groupBy(trim_field("review_id").alias("review_id")).agg(F.collect_set(F.concat_ws(" ", "aspect_t", "polarity")).alias("items")).select("items").persist()
    n, share = held.count(), Fraction(str(min_share))
    # The learner rounds its threshold as a floating-point number, so it gets a lower one and the exact one follows.
    found = FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9)).fit(held).freqItemsets
    found = found.where(F.col("freq") * share.denominator >= n * share.numerator).select(F.array_sort("items").alias("labels"), F.col("freq").alias("n_reviews")).checkpoint()
    held.unpersist()
    single = found.where(F.size("labels") == 1).agg(F.map_from_entries(F.collect_list(F.struct(F.col("labels")[0], F.col("n_reviews") / n))).alias("share"))
    chance = F.aggregate("labels", F.lit(1.0), lambda p, x: p * F.element_at("share", x))
    return found.join(F.broadcast(single)).select("labels", "n_reviews", F.when(F.size("labels") == 1, 1.0).otherwise(F.col("n_reviews") / n / chance).alias("lift"))
