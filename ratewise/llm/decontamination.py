"""Benchmark passages in training texts, found by spaced seeds and verified word by word.

A spaced seed is a fixed mask over consecutive words: the hash takes the words at its ones and
ignores the others, so a passage is still found when words at ignored places were substituted.
The seeds of the benchmark are hashed into a table, the seeds at every word of every text are
joined with it, and around each hit the text and the benchmark item are compared word by word. A
text is reported for an item if the best stretch along the hit (a match counts 1, a substitution
-2) holds at least 13 matching words, or 70 % of a shorter item's, and never fewer than 8.

The benchmark is taken in blocks of about ``BLOCK_CHARS`` characters, one after another, so what the
driver and a task hold at a time is bounded whatever its size. Results of all blocks but the last are
written to the shared folder before the next one is sent.

Defined results: null texts and items have no words. Items of fewer than 8 words are never
reported. Words are runs of digits, letters and characters beyond ASCII, and A-Z count as a-z.
Repeated rows are reported alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.buffers import hash_words, mix, text_buffer
from ratewise.session import new_output_dir

MASKS = ("1110101", "1101011", "11001011")
BLOCK_CHARS = 20_000_000
MIN_WORDS, ENOUGH, SHARE = 8, 13, 0.7
MATCHES = "array<struct<item: bigint, matched: int, first_word: bigint>>"
_TABLE_BITS = 22


def seeds(words: np.ndarray, mask: str, salt: int) -> np.ndarray:
    """The seed hash that begins at each word; the last ones are missing."""
    n = max(0, len(words) - len(mask) + 1)
    total = np.full(n, salt, np.uint64)
    for at, used in enumerate(mask):
        if used == "1":
            total = (total ^ words[at:at + n]) * np.uint64(0x100000001B3)
            total ^= total >> np.uint64(32)
    return mix(total)


class Block:
    """Seed table of some benchmark items."""

    def __init__(self, names: list[int], texts: list[str | None]):
        self.names = np.array(names, np.int64)
        self.words, self.bounds = hash_words(*text_buffer(pa.array(texts, pa.string())))
        hashes, places = [], []
        for salt, mask in enumerate(MASKS):
            h = seeds(self.words, mask, salt)
            item = np.searchsorted(self.bounds, np.arange(len(h)), side="right") - 1
            ok = np.arange(len(h)) + len(mask) <= self.bounds[item + 1] if len(h) else np.zeros(0, bool)
            hashes.append(h[ok])
            places.append(np.flatnonzero(ok))
        hashes, places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True

    def overlaps(self, words: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
        """For each text, (item, matching words, first word) of every item it holds."""
        found: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(bounds) - 1)]
        tried: set[tuple[int, int, int]] = set()
        for salt, mask in enumerate(MASKS):
            h = seeds(words, mask, salt)
            at = np.flatnonzero(self.known[h >> np.uint64(64 - _TABLE_BITS)])
            low, high = np.searchsorted(self.hashes, h[at]), np.searchsorted(self.hashes, h[at], side="right")
            for i, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                row = int(np.searchsorted(bounds, i, side="right")) - 1
                for place in self.places[a:b].tolist():
                    item = int(np.searchsorted(self.bounds, place, side="right")) - 1
                    if (row, item, i - place) not in tried:
                        tried.add((row, item, i - place))
                        self._verify(words, bounds, row, item, i - place, found[row])
        return [[(int(self.names[k]), n, first) for k, (n, first) in sorted(x.items())] for x in found]

    def _verify(self, words: np.ndarray, bounds: np.ndarray, row: int, item: int, shift: int, found: dict) -> None:
        a, b = int(self.bounds[item]), int(self.bounds[item + 1])
        low, high = max(a, int(bounds[row]) - shift), min(b, int(bounds[row + 1]) - shift)
        same = self.words[low:high] == words[low + shift:high + shift]
        sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -2))])
        end = int((sums - np.minimum.accumulate(sums)).argmax())
        start = int(sums[:end + 1].argmin())
        matched = int(same[start:end].sum())
        if matched >= max(MIN_WORDS, min(ENOUGH, math.ceil(SHARE * (b - a)))) and matched > found.get(item, (0, 0))[0]:
            found[item] = (matched, low + start + shift - int(bounds[row]))


def _lookup(text: Column, block: Broadcast) -> Column:
    kind = pa.list_(pa.struct([("item", pa.int64()), ("matched", pa.int32()), ("first_word", pa.int64())]))

    @F.arrow_udf(MATCHES)
    def passages(texts: pa.Array) -> pa.Array:
        found = block.value.overlaps(*hash_words(*text_buffer(texts)))
        return pa.array([[{"item": i, "matched": n, "first_word": at} for i, n, at in x] for x in found], kind)

    return passages(text)


def benchmark_blocks(benchmark: DataFrame, item: str, item_text: str) -> Iterator[tuple[Broadcast, bool]]:
    """Each block's seed table, and whether it is the last. A table is taken back when the next one is asked for."""
    items = benchmark.select(F.col(item).cast("bigint").alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / BLOCK_CHARS))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).orderBy("item", "text").collect()
        shared = benchmark.sparkSession.sparkContext.broadcast(Block([r.item for r in rows], [r.text for r in rows]))
        yield shared, part + 1 == parts
        shared.destroy()


def find_passages(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """One row per document and benchmark item it holds: key, item, matched (words) and first_word."""
    written, out, session = [], new_output_dir(docs.sparkSession, "passages"), docs.sparkSession
    for block, last in benchmark_blocks(benchmark, item, item_text):
        found = docs.select(F.col(key).alias("key"), F.explode(_lookup(F.col(text), block)).alias("p")).select("key", "p.item", "p.matched", "p.first_word")
        if last:
            return reduce(DataFrame.union, written, found)
        found.write.parquet(f"{out}/{len(written)}")
        written.append(session.read.parquet(f"{out}/{len(written)}"))


def drop_passages(docs: DataFrame, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """The documents that hold no passage of any benchmark item."""
    out, session = new_output_dir(docs.sparkSession, "without-passages"), docs.sparkSession
    for i, (block, last) in enumerate(benchmark_blocks(benchmark, item, item_text)):
        docs = docs.where(F.size(_lookup(F.col(text), block)) == 0)
        if last:
            return docs
        docs.write.parquet(f"{out}/{i}")
        docs = session.read.parquet(f"{out}/{i}")
