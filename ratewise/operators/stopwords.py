"""Stop-word removal.

Counts of words don't need it before counting: :func:`drop_stopwords` takes the stop words out of the
counted words with an anti join, which sees one row per word and not one per occurrence.

Where the words of a text must stay together in order, :func:`remove_stopwords` follows the method that
the caller chose: ``inline`` keeps cleaning a narrow stage and serves lists of up to
``MAX_INLINE_STOPWORDS`` words, ``join`` shuffles the words and serves lists of any length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_INLINE_STOPWORDS = 20_000


@dataclass(frozen=True)
class StopWords:
    """A stop-word list (a frame with the column ``word``) and how to take its words out of texts.

    ``method`` is ``inline`` (the words become part of the token filter; a list of more than
    ``MAX_INLINE_STOPWORDS`` words is an error) or ``join`` (words are joined with the list and put
    together again). ``cleaned_input`` marks comments that were already cleaned and had these words
    removed: they are only split at spaces, and nothing is removed.
    """

    words: DataFrame | None
    method: str = "inline"
    cleaned_input: bool = False

    def __post_init__(self):
        if self.method not in ("inline", "join"):
            raise ValueError(f"unknown stop-word method {self.method!r}; use 'inline' or 'join'")

    @cached_property
    def inline(self) -> list[str]:
        """The words for the inline method; reads one row more than it allows at most."""
        head = [r[0] for r in self.words.limit(MAX_INLINE_STOPWORDS + 1).collect()]
        if len(head) > MAX_INLINE_STOPWORDS:
            raise ValueError(f"more than {MAX_INLINE_STOPWORDS} stop words: use the stop-word method 'join'")
        return sorted(set(head))


def already_cleaned() -> StopWords:
    """The rules for comments written by the cleaning job: split only, remove nothing."""
    return StopWords(None, cleaned_input=True)


def drop_stopwords(counts: DataFrame, stop: StopWords, word: str = "word") -> DataFrame:
    """The rows whose ``word`` is no stop word; rows without a word stay."""
    if stop.cleaned_input:
        return counts
    return counts.join(stop.words.select(F.col("word").alias("_sw")), F.col(word) == F.col("_sw"), "left_anti")


def remove_stopwords(df: DataFrame, tokens: str, stop: StopWords, key: str = "line_id") -> DataFrame:
    """Replace the ``tokens`` array column by the tokens that are not stop words, in order.

    ``key`` must identify rows uniquely; it is used only by the join method.
    """
    if stop.cleaned_input:
        return df
    if stop.method == "inline":
        return df.withColumn(tokens, F.filter(tokens, lambda t: ~t.isin(*stop.inline))) if stop.inline else df
    kept = drop_stopwords(df.select(key, F.posexplode(tokens).alias("_pos", "_tok")), stop, "_tok")
    regrouped = (kept.groupBy(key)
                 .agg(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_t"))
                 .select(key, F.transform("_t", lambda x: x["_tok"]).alias("_kept")))
    return (df.join(regrouped, key, "left")
            .withColumn(tokens, F.coalesce(F.col("_kept"), F.array().cast("array<string>")))
            .drop("_kept"))


def explode_tokens(df: DataFrame, tokens: str, keep: list[str], word: str = "word") -> DataFrame:
    """One row per token occurrence.

    A plain ``explode`` lets the optimizer infer ``size(tokens) > 0`` and push it into the scan,
    where the whole tokenizing expression would run a second time; ``explode_outer`` followed by
    a null check on the generated column gives the same rows without that copy.
    """
    return (df.select(*keep, F.explode_outer(tokens).alias(word))
            .where(F.col(word).isNotNull()))
