"""Token sequences of a fixed length, packed from whole documents.

Documents are tokenized and end with an end-of-text token; only those longer than a sequence are
cut. Which piece lengths share a sequence is decided on the histogram of lengths alone, whose size
is bounded by the sequence length: a configuration linear program (one variable per way to fill a
sequence) is solved by multiplicative weights. Lengths that are covered too little get dearer, and
a knapsack dynamic program finds the dearest filling at these prices. The solution is rounded down
to whole sequences, what is left is solved again, and the last rest is filled largest piece first.

The plan is then applied without gathering the pieces anywhere: each piece gets its rank among
those of its length (a count per bucket of documents, and a window within the bucket), and the plan
tells which sequence and place belong to that rank.

Defined results: a null or empty document is one piece that holds only the end-of-text token.
Repeated rows are packed as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import shared_dir

#: Where byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How fast the price of a length falls as more of it is covered.
STEEPNESS = 1.5
PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


@dataclass
class Encoder:
    """fast: several times as fast as ``whole``, but fails on runs of a million blanks; both give the same ids."""

    fast: tiktoken.Encoding
    whole: Tokenizer

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


def load_encoder(path: str) -> Encoder:
    """An encoder for a byte-level BPE tokenizer file (JSON).

    Such files write each byte as a printable character: itself if printable, else 256 and up.
    """
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ranks = {bytes(byte[c] for c in word): i for word, i in file["model"]["vocab"].items() if word not in special}
    return Encoder(tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), Tokenizer.from_file(path))


def pieces_of(text: Column, encoder: Encoder, session: SparkSession, size: int, end: int) -> Column:
    """The pieces of each document; the first of a long one is the shorter."""
    shared = session.sparkContext.broadcast(encoder)

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        bounds, starts, lengths, sums = [0], [], [], []
        for t in texts:
            ids = np.append(shared.value.encode(t.as_py() or ""), end).astype("<u4")
            at = 0
            while at < len(ids):
                stop = at + ((len(ids) - at) % size or size)
                starts.append(at)
                lengths.append(stop - at)
                sums.append(zlib.crc32(ids[at:stop].tobytes()))
                at = stop
            bounds.append(len(starts))
        number = np.arange(len(starts)) - np.repeat(bounds[:-1], np.diff(bounds))
        pieces = pa.StructArray.from_arrays([pa.array(number, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                                            ["piece", "start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces)

    return cut(text)


@dataclass
class Plan:
    """For each length, from which rank on its pieces go where.

    Slot i: pieces from rank ``first[i]`` on go, ``each[i]`` to a sequence, to the sequences from
    ``sequence[i]`` on, at ``offset[i]``. The slots of length l are ``bounds[l]`` to ``bounds[l+1]``.
    """

    bounds: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def dearest_fillings(prices: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """For every room, the length (as an index, -1: none) that its dearest full filling uses first."""
    best, choice = np.full(size + 1, -np.inf), np.full(size + 1, -1)
    best[0] = 0
    stop = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for c in range(int(lengths[0]), size + 1):
        value = best[c - lengths[:stop[c]]] + prices[:stop[c]]
        k = int(value.argmax())
        if value[k] > -np.inf:
            best[c], choice[c] = value[k], k
    return choice


def solve_lengths(demand: np.ndarray, lengths: np.ndarray, size: int, rounds: int) -> dict[tuple[int, ...], float]:
    """Fillings (as indexes of their lengths) and how often to use each, to cover the demand.

    Each round covers one more share of every length. A length that lags behind is put into the
    dearest filling of the room beside it, at prices that fall with what is covered already.
    """
    covered, chosen = np.zeros(len(lengths)), {}
    for turn in range(1, rounds + 1):
        target = turn / rounds
        choice = dearest_fillings(lengths * np.exp(STEEPNESS * np.clip(target - covered, -2, 2)), lengths, size)
        for i in range(len(lengths) - 1, -1, -1):
            if covered[i] >= target:
                continue
            filling, room = [i], size - int(lengths[i])
            while room > 0:
                if choice[room] < 0:
                    room -= 1
                else:
                    filling.append(int(choice[room]))
                    room -= int(lengths[choice[room]])
            times = (target - covered[i]) * demand[i] / filling.count(i)
            for k in filling:
                covered[k] += times / demand[k]
            key = tuple(sorted(filling))
            chosen[key] = chosen.get(key, 0.0) + times
    return chosen


def make_plan(histogram: dict[int, int], size: int, rounds: int = 40, turns: int = 3) -> Plan:
    """Fill sequences of ``size`` tokens with ``histogram[length]`` pieces of each length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    done = np.zeros(size + 1, np.int64)
    slots: list[list[tuple[int, int, int, int]]] = [[] for _ in range(size + 1)]
    sequences = 0

    def use(filling: dict[int, int], times: int) -> None:
        nonlocal sequences
        at = 0
        for length, n in sorted(filling.items(), reverse=True):
            slots[length].append((int(done[length]), n, sequences, at))
            done[length] += n * times
            left[length] -= n * times
            at += n * length
        sequences += times

    if left[size]:
        use({size: 1}, int(left[size]))
    for _ in range(turns):
        lengths = np.flatnonzero(left)
        if left.sum() < 2 * size:
            break
        for filling, times in sorted(solve_lengths(left[lengths], lengths, size, rounds).items(), key=lambda x: (-x[1], x[0])):
            used = Counter(int(lengths[k]) for k in filling)
            whole = min(int(times), *(int(left[k]) // n for k, n in used.items()))
            if whole > 0:
                use(used, whole)
    while left.any():
        filling, room, rest = {}, size, left.copy()
        while (fits := np.flatnonzero(rest[:room + 1])).size:
            length = int(fits[-1])
            n = min(int(rest[length]), room // length)
            filling[length] = n
            rest[length] -= n
            room -= n * length
        use(filling, min(int(left[k]) // n for k, n in filling.items()))
    flat = [s for own in slots for s in own]
    columns = np.array(flat, np.int64).reshape(-1, 4).T
    return Plan(np.concatenate([[0], np.cumsum([len(s) for s in slots])]), *columns, sequences)


def place_pieces(plan: Plan, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and ranks (from 0)."""
    # Slots are sorted by length, then by first rank, so one search over both finds them all.
    top = int(max(ranks.max(initial=0), plan.first.max(initial=0))) + 1
    keys = np.repeat(np.arange(len(plan.bounds) - 1), np.diff(plan.bounds)) * float(top) + plan.first
    slot = np.searchsorted(keys, lengths * float(top) + ranks, side="right") - 1
    turn, place = np.divmod(ranks - plan.first[slot], plan.each[slot])
    return plan.sequence[slot] + turn, plan.offset[slot] + place * lengths


def pack_documents(docs: DataFrame, key: str, text: str, encoder: Encoder, size: int = 1024, end: int = 2) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, sequence_id and offset."""
    session = docs.sparkSession
    shared_dir(session)
    cut = docs.select(F.col(key).alias("key"), F.explode(pieces_of(F.col(text), encoder, session, size, end)).alias("p"))
    buckets = int(session.conf.get("spark.sql.shuffle.partitions"))
    pieces = cut.select("key", "p.*", F.pmod(F.xxhash64("key", "p.piece"), F.lit(buckets)).alias("bucket")).checkpoint()
    counts = pieces.groupBy("length", "bucket").count()
    plan = session.sparkContext.broadcast(make_plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, size))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("bucket", "length").orderBy("key", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(own) - 1).join(starts, ["bucket", "length"])

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = place_pieces(plan.value, length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return ranked.withColumn("at", place(F.col("length"), F.col("before") + F.col("rank"))) \
        .select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
