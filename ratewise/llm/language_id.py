"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams (hashed into a fixed number of
buckets), followed by a linear softmax. Both are trained together by stochastic gradient descent
on a bounded, labelled sample. For prediction the two are multiplied into one small table of
bucket scores, so a text costs one table lookup for each n-gram, at any length.

Confidence is calibrated on held-back rows of the sample: a temperature makes the softmax honest,
and ``threshold`` is the confidence that all but ``max_rejected`` of those rows reach. Texts in
an unknown language have n-grams that were hardly trained, so they stay near an even split and
fall under it.

Defined results: null texts and texts without a letter are ``und`` with score 0 and not accepted.
Repeated rows get equal results; an empty table gives an empty result; without any labelled row
every text is ``und``. Other columns of the input are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.buffers import LOWER, sample_by_class, text_buffer

UNKNOWN = "und"
SIZES = (2, 3, 4)
BUCKET_BITS = 15
WIDTH = 16
PIECE = 1 << 19

#: Bytes that are no letters count as a blank, so that word starts and ends are n-grams too.
_CLEAN = LOWER.copy()
_CLEAN[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """labels by column of ``scores``; scores: one row per bucket, temperature included."""

    labels: list[str]
    scores: np.ndarray
    threshold: float


def grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, the bucket of the n-gram that begins at each byte.

    ``data`` holds cleaned bytes with at least three blanks at the end.
    """
    n = len(data) - max(SIZES) + 1
    code = data[:n].astype(np.uint32)
    for size in range(1, max(SIZES) + 1):
        if size > 1:
            code |= data[size - 1:size - 1 + n].astype(np.uint32) << np.uint32(8 * (size - 1))
        if size in SIZES:
            yield ((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def padded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cleaned bytes with four blanks between rows, so that no n-gram spans two texts."""
    gap = 4
    out = np.full(len(data) + gap * len(bounds), 32, dtype=np.uint8)
    rows = np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    out[np.arange(len(data)) + gap * rows] = _CLEAN[data]
    return out, bounds + gap * np.arange(1, len(bounds) + 1)


def logits(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Average bucket scores per row, over every n-gram of the whole text."""
    rows = len(bounds) - 1
    total = np.zeros((rows, len(model.labels)))
    count = np.maximum(1, len(SIZES) * np.diff(bounds))
    first = 0
    while first < rows:  # rows together while they fit a piece; a longer text in several pieces
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PIECE, side="right")) - 1)
        clean, at = padded(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        for low in range(0, len(clean) - 3, PIECE * 2):
            part = clean[low:low + PIECE * 2 + 3]
            if len(part) < max(SIZES):
                break
            starts = np.clip(at - 1 - low, 0, len(part) - 3)  # the blank before a text belongs to it
            for ids in grams(part):
                for k in range(len(model.labels)):
                    sums = np.concatenate(([0.0], np.cumsum(model.scores[:, k][ids], dtype=np.float64)))
                    total[first:last, k] += np.diff(sums[np.minimum(starts, len(ids))])
        first = last
    return total / count[:, None]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_model(rows: list[tuple[str, np.ndarray, np.ndarray]], max_rejected: float = 0.002, epochs: int = 6, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on (label, buckets, counts) rows; every fifth row calibrates."""
    labels = sorted({r[0] for r in rows})
    if not labels:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), 1.0)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 1e-3, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    head = rng.normal(0, 1 / np.sqrt(WIDTH), (WIDTH, len(labels))).astype(np.float32)
    order = rng.permutation(len(rows))
    data = [(labels.index(rows[i][0]), rows[i][1], np.asarray(rows[i][2], np.float32)) for i in order]
    data = [(y, ids, n / max(1.0, n.sum())) for y, ids, n in data]
    check, learn = (data[::5], [x for i, x in enumerate(data) if i % 5]) if len(data) >= 10 else (data, data)
    for epoch in range(epochs):
        rate = 40.0 * (1 - epoch / epochs)
        for i in rng.permutation(len(learn)):
            y, ids, n = learn[i]
            v = n @ table[ids]
            p = softmax(v @ head)
            p[y] -= 1
            step = head @ p
            head -= 0.01 * rate * np.outer(v, p)
            table[ids] -= rate * n[:, None] * step
    scores = table @ head
    raw = np.array([n @ scores[ids] for _, ids, n in check])
    truth = np.array([y for y, _, _ in check])
    loss = lambda t: -np.log(np.maximum(1e-12, softmax(raw * t)[np.arange(len(truth)), truth])).mean()
    heat = min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=loss)
    sure = np.sort(softmax(raw * heat).max(axis=1))
    return LanguageModel(labels, (scores * heat).astype(np.float32), float(min(0.5, sure[int(max_rejected * len(sure))])))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffer(batch.column(1))
        ids, counts = [], []
        for a, b in zip(bounds[:-1], bounds[1:]):
            clean, _ = padded(data[a:b], np.array([0, b - a]))
            total = sum(np.bincount(g, minlength=1 << BUCKET_BITS) for g in grams(clean[3:]))
            used = np.flatnonzero(total)
            ids.append(used.astype(np.int32).tobytes())
            counts.append(total[used].astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(counts, pa.binary())], ["label", "ids", "counts"])


def fit_language_model(labelled: DataFrame, key: str, text: str, label: str, per_language: int = 500) -> LanguageModel:
    """Learn from about ``per_language`` labelled texts of each language.

    What reaches the driver is the sample's n-gram counts, which the number of buckets bounds.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    rows = rows.where(F.col("text").rlike(r"\p{L}"))
    sample = sample_by_class(rows, "label", "key", per_language).select("label", "text")
    found = sample.mapInArrow(_features, "label string, ids binary, counts binary").collect()
    found.sort(key=lambda r: (r.label, r.ids, r.counts))
    return train_model([(r.label, np.frombuffer(r.ids, np.int32), np.frombuffer(r.counts, np.int32)) for r in found])


def language_of(model: LanguageModel, text: Column, session: SparkSession) -> Column:
    """A struct per text: lang_pred, score (0 to 1) and accepted."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        m, ok = shared.value, np.array(lettered.fill_null(False).to_pylist(), dtype=bool)
        if m.labels:
            p = softmax(logits(m, *text_buffer(texts)))
            best, score = p.argmax(axis=1), p.max(axis=1)
        else:
            best, score, ok = np.zeros(len(ok), int), np.zeros(len(ok)), ok & False
        names = [m.labels[k] if known else UNKNOWN for k, known in zip(best, ok)]
        score = np.where(ok, score, 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(ok & (score >= m.threshold))],
                                          ["lang_pred", "score", "accepted"])

    return predict(text, text.rlike(r"\p{L}"))
