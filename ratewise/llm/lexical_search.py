"""Ranked lexical search over an index of document blocks, with MaxScore tightened by term pairs.

``build_index`` writes the corpus as blocks of inverted lists into the shared folder: each block holds
some megabytes of documents, and for each of their terms the documents and numbers of occurrences.
``search`` ranks all indexed documents for every query.

A term's impact on a document depends on how rare the term is and how long the document. Before a block
is searched, its lists get their impacts and their maxima, and so do the intersection lists of term
pairs: the documents that hold both terms, and the largest joint impact there. Two common terms seldom
peak in the same document, so a pair's joint maximum is a tighter bound than the sum of both maxima.
For a query, lists are put aside while their bounds together stay under the score of its last
result so far: documents that hold no other term can't enter the results. The rest are scored from the
other lists first, and looked up in those put aside only if they can still get in. Every result is exact.

Queries are taken in blocks of ``BLOCK_TERMS`` terms, one after another, so what the driver and a
task hold doesn't grow with their number. Each task returns its best documents for each query, and
these are ranked together.

Defined results: null texts have no terms and are never found; rows without a key are not indexed.
Query rows with the same key are one query, also those without a key. Equal scores are ranked by key.
Empty tables give an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.buffers import PIECE, hash_words, text_buffer
from ratewise.session import new_output_dir

#: Text indexed as one block, in bytes; a longer document is a block of its own.
BLOCK_BYTES = 1 << 24
#: Query terms searched at a time.
BLOCK_TERMS = 200_000
#: Lists that hold at least one in so many documents of a block are worth an intersection list.
PAIR_SHARE = 64
LONG_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]{%d,}" % PIECE)
INDEX = {"keys": np.int64, "lengths": np.int64, "terms": np.uint64, "bounds": np.int64, "places": np.int32, "counts": np.int32}
INDEX_SQL = "n_docs bigint, n_terms bigint, " + ", ".join(f"{name} binary" for name in INDEX)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term of every text, in order, and the bounds of the texts in that array."""
    if (pc.max(pc.binary_length(texts)).as_py() or 0) >= PIECE:
        # Words too long to be hashed whole are replaced by their digest behind a byte that no text has.
        short = lambda t: LONG_WORD.sub(lambda m: b"\xff" + xxhash.xxh128_hexdigest(m[0].lower()).encode(), t)
        texts = pa.array([short(t.as_py().encode()) if t.is_valid else None for t in texts], pa.large_binary())
    return hash_words(*text_buffer(texts))


def index_block(keys: np.ndarray, texts: pa.Array) -> dict:
    """The inverted lists of some documents: ``places[bounds[i]:bounds[i + 1]]`` hold ``terms[i]``."""
    hashes, rows = term_hashes(texts)
    lengths = np.diff(rows)
    order = np.argsort(hashes, kind="stable")  # keeps the documents of a term in order
    term, place = hashes[order], np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[order]
    changes = np.flatnonzero((term[1:] != term[:-1]) | (place[1:] != place[:-1])) + 1
    first = np.concatenate([[0], changes]) if len(term) else changes
    counts = np.diff(np.append(first, len(term)))
    terms, bounds = np.unique(term[first], return_index=True)
    columns = {"keys": keys, "lengths": lengths, "terms": terms, "bounds": np.append(bounds, len(first)), "places": place[first], "counts": counts}
    return {"n_docs": int(np.count_nonzero(lengths)), "n_terms": int(lengths.sum()), **{k: columns[k].astype(kind).tobytes() for k, kind in INDEX.items()}}


def build_index(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Index all documents in the shared folder; ``key`` must be an integer column."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1)
            ends = np.cumsum(np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
            first = 0
            while first < len(keys):
                start = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, start + BLOCK_BYTES, side="right")))
                yield pa.RecordBatch.from_pylist([index_block(keys[first:last], texts[first:last])])
                first = last

    out = new_output_dir(docs.sparkSession, "lexical-index")
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).where("key is not null")
    # Tasks hold a whole row group when they write or read, so each block is one of its own. Statistics would keep
    # the least and greatest lists of every group in memory until the file is complete.
    alone = {"parquet.block.row.count.limit": 1, "parquet.column.statistics.enabled": False, "parquet.enable.dictionary": False}
    rows.mapInArrow(blocks, INDEX_SQL).write.options(**alone).parquet(out)
    return docs.sparkSession.read.parquet(out)


@dataclass
class Queries:
    """Some queries: ``terms`` are sorted, ``own[i]`` are the places there of query i's terms."""

    names: list
    terms: np.ndarray
    own: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """The distinct terms of every query, in blocks of bounded size."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = term_hashes(batch.column(1))
            rows = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(bounds)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(hashes.view(np.int64))], ["key", "term"])

    kind = queries.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()
    terms = queries.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(split, f"key {kind}, term bigint").distinct()
    parts = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    for part in range(parts):
        own: dict = {}
        for row in terms.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).toLocalIterator():
            own.setdefault(row.key, []).append(row.term)
        lists = [np.array(t, np.int64).view(np.uint64) for t in own.values()]
        if lists:
            every = np.unique(np.concatenate(lists))
            yield Queries(list(own), every, [np.searchsorted(every, t) for t in lists])


def _column(row: dict, name: str) -> np.ndarray:
    return np.frombuffer(row[name], INDEX[name])


def _lookup(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which wanted terms a block has, and their places in its ``terms``."""
    at = np.searchsorted(terms, wanted)
    hit = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == wanted) if len(terms) else np.zeros(0, np.int64)
    return hit, at[hit]


def weigh_terms(index: DataFrame, queries: Queries, n_docs: int) -> np.ndarray:
    """1000 times the logarithm of each query term's rarity among ``n_docs`` documents."""
    shared = index.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                hit, at = _lookup(_column(row, "terms"), shared.value)
                total[hit] += np.diff(_column(row, "bounds"))[at]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    found = np.zeros(len(queries.terms), np.int64)
    for r in index.select("terms", "bounds").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        found[r.term] = r.n
    shared.destroy()
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)


class Block:
    """The lists of one index row with their impacts, for the terms of some queries."""

    def __init__(self, row: dict, queries: Queries, n_docs: int, n_terms: int):
        self.keys = _column(row, "keys")
        norm = np.array([50 + 50 * n * n_docs // n_terms for n in _column(row, "lengths").tolist()], np.int64)
        bounds, places, counts = (_column(row, name) for name in ("bounds", "places", "counts"))
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # places and impacts
        self.top: dict[int, int] = {}
        for term, at in zip(*(x.tolist() for x in _lookup(_column(row, "terms"), queries.terms))):
            here = slice(bounds[at], bounds[at + 1])
            tf = counts[here].astype(np.int64)
            impact = queries.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[places[here]]))
            self.lists[term] = places[here], impact
            self.top[term] = int(impact.max())
        self.pairs: dict[tuple[int, int], int] = {}
        for own in queries.own:
            for pair in self._common_pairs(own):
                if pair not in self.pairs:
                    self.pairs[pair] = self._joint_maximum(*pair)

    def _common_pairs(self, own: np.ndarray) -> list[tuple[int, int]]:
        """A query's common terms two by two, the most common first, so queries share many pairs."""
        common = [t for t in own.tolist() if t in self.lists and PAIR_SHARE * len(self.lists[t][0]) >= len(self.keys)]
        common.sort(key=lambda t: (-len(self.lists[t][0]), t))
        return list(zip(common[::2], common[1::2]))

    def _joint_maximum(self, a: int, b: int) -> int:
        """The most that two terms add to any document that holds one or both."""
        (places_a, impact_a), (places_b, impact_b) = self.lists[a], self.lists[b]
        _, at_a, at_b = np.intersect1d(places_a, places_b, assume_unique=True, return_indices=True)
        both = int((impact_a[at_a] + impact_b[at_b]).max(initial=0))
        return max(both, self.top[a], self.top[b])

    def best(self, own: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that score at least ``least`` (and above 0)."""
        pairs = self._common_pairs(own)
        single = {t for t in own.tolist() if t in self.lists}.difference(*pairs)
        groups = sorted([(self.pairs[p], p) for p in pairs] + [(self.top[t], (t,)) for t in single])
        aside, rest = 0, 0
        while aside < len(groups) and rest + groups[aside][0] < least:
            rest += groups[aside][0]
            aside += 1
        scores = np.zeros(len(self.keys), np.int64)
        for _, terms in groups[aside:]:
            for t in terms:
                places, impact = self.lists[t]
                scores[places] += impact
        found = np.flatnonzero((scores > 0) & (scores + rest >= least))
        total = scores[found]
        for bound, terms in reversed(groups[:aside]):
            for t in terms:
                places, impact = self.lists[t]
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                total += np.where(places[at] == found, impact[at], 0)
            rest -= bound
            keep = total + rest >= least
            found, total = found[keep], total[keep]
        return found, total


def _first(keys: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys, -scores))[:k]
    return keys[order], scores[order]


def search_block(index: DataFrame, queries: Queries, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Rows (query, doc, score): each task's ``k`` best documents for each query, named by its place."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q.own)
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0], q, n_docs, n_terms)
                for j, own in enumerate(q.own):
                    keys, scores = best[j]
                    found, total = block.best(own, int(scores[-1]) if len(scores) == k else 0)
                    best[j] = _first(np.concatenate([keys, block.keys[found]]), np.concatenate([scores, total]), k)
        for j, (keys, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), j)), pa.array(keys), pa.array(scores)], ["query", "doc", "score"])

    return index.mapInArrow(search, "query bigint, doc bigint, score bigint")


def search(index: DataFrame, queries: DataFrame, key: str, text: str, k: int = 50) -> DataFrame:
    """The ``k`` best documents of every query: key, rank (from 1), doc and score."""
    session: SparkSession = index.sparkSession
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    kind = queries.schema[key].dataType.simpleString()
    out, parts = new_output_dir(session, "search"), 0
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    for block in query_blocks(queries, key, text) if n_terms else ():
        block.weights = weigh_terms(index, block, n_docs)
        names = session.createDataFrame([(i, name) for i, name in enumerate(block.names)], f"query bigint, `{key}` {kind}")
        ranked = search_block(index, block, n_docs, n_terms, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.join(names, "query").select(key, "rank", "doc", "score").write.parquet(f"{out}/part={parts}")
        parts += 1
    if not parts:
        return session.createDataFrame([], f"`{key}` {kind}, rank int, doc bigint, score bigint")
    return session.read.parquet(out).drop("part")
