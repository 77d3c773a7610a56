"""Whole batches of texts as numpy arrays: byte buffers, word hashes and bounded samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import shared_dir

#: Bytes hashed at a time, so that the arrays of 8-byte numbers stay within the CPU's cache.
PIECE = 1 << 18
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Digits, letters and every byte of a character beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and the bounds of the rows in it; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = hashes ^ (hashes >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
    factors = np.full(n, MULTIPLIER, dtype=np.uint64)
    inverses = np.full(n, inverse, dtype=np.uint64)
    factors[0] = inverses[0] = 1
    return np.cumprod(factors, dtype=np.uint64), np.cumprod(inverses, dtype=np.uint64)


_POWERS = _powers(PIECE)


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every row, and the bounds of the rows in that array.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z. The hash is a
    polynomial over the word's bytes, taken from running sums, so no word is handled one by one.
    A word longer than ``PIECE`` bytes is hashed in parts of that length.
    """
    rows = np.zeros(len(data) + 1, dtype=bool)
    rows[bounds] = True
    found, at = [], []
    done = 0
    while done < len(data):
        end = min(done + PIECE, len(data))
        if end < len(data):  # stop behind the last whole word
            inside = WORD_BYTES[data[done:end]]
            inside[1:] &= ~rows[done + 1:end]
            last = np.flatnonzero(~inside)
            if len(last) and last[-1] > 0:
                end = done + int(last[-1])
        piece = data[done:end]
        inside = WORD_BYTES[piece]
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1] | rows[done + 1:end]
        stop = inside.copy()
        stop[:-1] &= ~inside[1:] | rows[done + 1:end]
        first, last = np.flatnonzero(fresh), np.flatnonzero(stop)
        powers, inverses = _POWERS
        sums = np.cumsum((LOWER[piece].astype(np.uint64) + np.uint64(1)) * powers[:len(piece)], dtype=np.uint64)
        before = np.where(first > 0, sums[first - 1], np.uint64(0)) if len(first) else np.zeros(0, np.uint64)
        found.append(mix((sums[last] - before) * inverses[first]))
        at.append(first + done)
        done = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(at), bounds)


def fold(key: Column, parts: int) -> Column:
    """A stable part number, 0 to parts - 1, from the key's text form."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(parts))


def sample_by_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, or all of a smaller class.

    Rows are taken by a hash of ``key``, so the same table always gives the same sample, and the
    only thing that reaches the driver is one count per class.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_class / n))])
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(place < share[F.col(label)])


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """The documents of about ``per_class`` labelled keys of each class, with their label.

    The sample's size is bounded, so its keys are sent to the tasks and the documents stay in place.
    It is kept in the shared folder, as models read it more than once.
    """
    shared_dir(docs.sparkSession)
    chosen = sample_by_class(labels.select(key, label).where(F.col(key).isNotNull()), label, key, per_class)
    return docs.join(F.broadcast(chosen.dropDuplicates([key])), key).checkpoint()
