"""Toxicity scores from a small convolutional text classifier.

Every word is hashed into two buckets, and its embedding is the sum of both, so two words are
confused only if they share both. Filters of several widths slide over the embedded words and
the strongest response of each is kept for the text (max pooling); a logistic unit weighs these.
The network is trained in numpy on a bounded, labelled sample. Its first embedding dimension
starts from the smoothed log-odds of a bucket between toxic and other texts, which points the
filters to the words that matter from the first epoch on.

The decision threshold is calibrated for each language on held-back rows of the sample. The
language is predicted from the text by a model fitted on the same sample, and the score is
shifted so that 0.5 is the threshold of every language.

Defined results: null and empty texts get the score of a text without words; repeated rows get
equal scores; an empty table gives an empty result; without labelled rows of both classes every
score is 0. Texts are read whole, in pieces that overlap by the widest filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.buffers import hash_words, text_buffer
from ratewise.llm.language_id import LanguageModel, fit_language_model, language_of, logits

WIDTHS = (1, 2, 3)
FILTERS = 8
DIM = 8
BUCKET_BITS = 16
BLANK = 1 << BUCKET_BITS  # the bucket of the blank words behind a text; its embedding stays zero
PIECE = 1 << 14
#: Words of a text to learn from: of a longer one, runs of ``RUN`` words spread evenly over the whole text.
TRAIN_WORDS, RUN = 1 << 13, 1 << 8


@dataclass
class ToxicityModel:
    """table: embeddings; conv: for each width, (width * DIM, FILTERS) weights; cut: by language."""

    table: np.ndarray
    conv: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    shift: float
    cut: dict[str, float] = field(default_factory=dict)
    base_cut: float = 0.0
    languages: LanguageModel | None = None


def buckets(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((hashes >> np.uint64(48)).astype(np.int64), ((hashes >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64))


def _embed(model: ToxicityModel, hashes: np.ndarray) -> np.ndarray:
    a, b = buckets(hashes)
    blank = np.zeros((max(WIDTHS) - 1, DIM), np.float32)
    return np.concatenate([model.table[a] + model.table[b], blank])


def _respond(model: ToxicityModel, x: np.ndarray) -> np.ndarray:
    """Responses of every filter (rows) at every word of ``x``, which ends with blank words."""
    n = len(x) - max(WIDTHS) + 1
    steps = np.concatenate([w.reshape(width, DIM, FILTERS).transpose(0, 2, 1).reshape(-1, DIM) for width, w in zip(WIDTHS, model.conv)])
    each = (steps @ x.T).reshape(-1, FILTERS, len(x))  # one block for each width and place in it
    out, k = np.empty((len(WIDTHS), FILTERS, n), np.float32), 0
    for i, width in enumerate(WIDTHS):
        out[i] = each[k, :, :n]
        for j in range(1, width):
            out[i] += each[k + j, :, j:j + n]
        k += width
    return out.reshape(-1, n)


def raw_scores(model: ToxicityModel, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Logits per row before calibration."""
    rows = len(bounds) - 1
    top = np.full((rows, FILTERS * len(WIDTHS)), -np.inf, np.float32)
    over = max(WIDTHS) - 1
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PIECE, side="right")) - 1)
        for low in range(int(bounds[first]), int(bounds[last]), PIECE):
            high = min(int(bounds[last]), low + PIECE)
            inner = np.clip(bounds[first:last + 1], low, high) - low
            x = _embed(model, hashes[low:min(int(bounds[last]), high + over)])
            if last - first > 1:  # several texts: blank words between them
                sizes = np.diff(inner)
                spaced = np.zeros((len(x) + over * (last - first), DIM), np.float32)
                spaced[np.arange(sizes.sum()) + over * np.repeat(np.arange(len(sizes)), sizes)] = x[:sizes.sum()]
                x, inner = spaced, inner + over * np.arange(len(inner))
            r = _respond(model, x)
            full = np.flatnonzero(np.diff(bounds[first:last + 1]))
            ends = inner[full + 1] - (over if last - first > 1 else 0)
            cuts = np.stack([inner[full], ends], axis=1).ravel()
            r = np.concatenate([r, np.full((len(r), 1), -np.inf, np.float32)], axis=1)
            most = np.maximum.reduceat(r, cuts, axis=1)[:, ::2]
            top[first + full] = np.maximum(top[first + full], most.T)
        first = last
    return np.maximum(top + model.bias, 0) @ model.out + model.shift


def train_model(rows: list[tuple[int, np.ndarray]], epochs: int = 5, seed: int = 11) -> ToxicityModel:
    """Fit the network on (toxic, word hashes) rows by stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    size, total = BLANK + 1, FILTERS * len(WIDTHS)
    seen = np.zeros((2, size))
    for y, hashes in rows:
        a, b = buckets(hashes)
        seen[y][np.unique(a)] += 1
        seen[y][np.unique(b)] += 1
    shares = [(seen[y] + 1) / (sum(r[0] == y for r in rows) + 2) for y in (0, 1)]
    # Words of few texts say little: their log-odds shrink towards zero.
    odds = np.log(shares[1] / shares[0]) * (seen.sum(0) / (seen.sum(0) + 8))
    table = rng.normal(0, 0.05, (size, DIM)).astype(np.float32)
    table[:, 0] = odds / 2
    table[BLANK] = 0
    conv = [rng.normal(0, 0.3 / np.sqrt(w), (w * DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
    for w in conv:
        w[0::DIM] = np.abs(w[0::DIM]) + 0.3
    m = ToxicityModel(table, conv, np.full(total, -0.5, np.float32), np.full(total, 1 / total, np.float32), -1.0)
    over = max(WIDTHS) - 1
    for epoch in range(epochs):
        rate = 0.05 * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            y, (a, b) = rows[i][0], buckets(rows[i][1])
            x = np.concatenate([m.table[a] + m.table[b], np.zeros((over, DIM), np.float32)])
            if len(a):
                r = _respond(m, x)
                at = r.argmax(axis=1)
                top = r[np.arange(total), at]
            else:
                at, top = np.zeros(total, int), np.full(total, -np.inf, np.float32)
            live = np.maximum(top + m.bias, 0)
            gap = 1 / (1 + np.exp(-float(np.clip(live @ m.out + m.shift, -30, 30)))) - y
            grad = np.where(live > 0, gap * m.out, 0).astype(np.float32)
            m.out -= rate * gap * live
            m.shift -= rate * gap
            m.bias -= rate * grad
            for f in np.flatnonzero(grad):
                k, j = divmod(int(f), FILTERS)
                for o in range(WIDTHS[k]):
                    p, w = at[f] + o, m.conv[k][o * DIM:(o + 1) * DIM, j]
                    if p < len(a):
                        step = rate * grad[f] * w
                        w -= rate * grad[f] * x[p]
                        m.table[a[p]] -= step
                        m.table[b[p]] -= step
    return m


def best_cut(scores: np.ndarray, truth: np.ndarray) -> float:
    """The logit in the widest gap among those cuts that make the fewest errors."""
    order = np.argsort(scores)
    s, y = scores[order], truth[order]
    wrong = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    edges = np.concatenate([[s[0] - 1], (s[1:] + s[:-1]) / 2, [s[-1] + 1]])
    gaps = np.concatenate([[0], np.diff(s), [0]])
    best = np.flatnonzero(wrong == wrong.min())
    return float(edges[best[gaps[best].argmax()]])


def training_words(hashes: np.ndarray) -> np.ndarray:
    if len(hashes) <= TRAIN_WORDS:
        return hashes
    starts = np.linspace(0, len(hashes) - RUN, TRAIN_WORDS // RUN).astype(np.int64)
    return hashes[(starts[:, None] + np.arange(RUN)).ravel()]


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = hash_words(*text_buffer(batch.column(2)))
        words = [training_words(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(words, pa.binary())], ["toxic", "language", "words"])


def fit_toxicity_model(sample: DataFrame, key: str, text: str, toxic: str, language: str, min_language: int = 40) -> ToxicityModel | None:
    """Learn from a bounded sample of labelled texts; every fifth calibrates.

    The driver gets the sample as packed word hashes, 8 bytes a word and ``TRAIN_WORDS`` words a text at most. A
    language with fewer than ``min_language`` calibration rows uses the threshold of them all.
    Returns None if the sample doesn't hold both classes.
    """
    rows = sample.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"), F.col(language).alias("language"))
    languages = fit_language_model(rows, "key", "text", "language", per_language=200)
    guess = language_of(languages, F.col("text"), sample.sparkSession)["lang_pred"]
    words = rows.where(F.col("toxic").isin(0, 1)).select("toxic", guess.alias("language"), "text").mapInArrow(_word_rows, "toxic int, language string, words binary")
    found = [(r.toxic, np.frombuffer(r.words, np.uint64), r.language) for r in words.toLocalIterator()]
    if {r[0] for r in found} != {0, 1}:
        return None
    found.sort(key=lambda r: (r[0], len(r[1]), int(r[1].sum(dtype=np.uint64))))
    model = train_model([r[:2] for i, r in enumerate(found) if i % 5])
    model.languages = languages
    check = found[::5]
    words = np.concatenate([r[1] for r in check])
    bounds = np.concatenate([[0], np.cumsum([len(r[1]) for r in check])])
    scores, truth = raw_scores(model, words, bounds), np.array([r[0] for r in check])
    model.base_cut = best_cut(scores, truth)
    for name in languages.labels:
        own = np.array([r[2] == name for r in check])
        if own.sum() >= min_language and len(set(truth[own])) == 2:
            model.cut[name] = best_cut(scores[own], truth[own])
    return model


def toxicity_of(model: ToxicityModel | None, text: Column, session: SparkSession) -> Column:
    """The score of each text, 0 to 1; from 0.5 on it counts as toxic."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m = shared.value
        if m is None or not len(texts):
            return pa.array(np.zeros(len(texts)))
        data, bounds = text_buffer(texts)
        cut = np.full(len(texts), m.base_cut)
        if m.cut:
            cuts = np.array([m.cut.get(name, m.base_cut) for name in m.languages.labels])
            cut = cuts[logits(m.languages, data, bounds).argmax(axis=1)]
        return pa.array(1 / (1 + np.exp(-np.clip(raw_scores(m, *hash_words(data, bounds)) - cut, -30, 30))))

    return score(text)
