"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit for each bit of the 64-bit hashes of a text's word shingles: 1 if more
than half of the hashes have it. Fingerprints that differ in at most ``distance`` bits are links.

Links are found without comparing all pairs. The fingerprint is cut into segments, each with a
radius, so that two linked fingerprints must agree in some segment up to its radius. Each
fingerprint is entered once per segment into a table, and looked up with every value of the small
Hamming ball around its own segment; the join then checks the complete distance. Equal
fingerprints are one entry, however many documents share them. The links found pass through a
filter that leaves out those between fingerprints already connected, so a dense group doesn't write
all its pairs; the rest are followed to connected components with distributed joins.

How the 64 bits are cut is a parameter. The default, 20, 20 and 24 bits, costs 43 lookups for each
fingerprint, and each lookup meets one in a million of the others. Above some ten million different
fingerprints the pairs met outgrow the lookups, and two segments of 32 bits do less work.

Defined results: null texts and texts without words have fingerprint 0 and link like any other;
fewer words than a shingle give one shingle of them all. Repeated rows are repeated in the result.
An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components, spread, thin_out
from ratewise.session import shared_dir

SEGMENT_BITS = (20, 20, 24)


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return hashed(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-shingle]]).tolist()
    total = np.zeros(64, np.int64)
    stops = (ends[shingle - 1:] - 1).tolist()
    for i in range(0, len(starts), 1 << 14):
        h = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[i:i + (1 << 14)], stops[i:i + (1 << 14)])], dtype=">u8")
        total += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(starts)).tobytes(), "big")


def fingerprint_of(text: Column, shingle: int = 4) -> Column:
    """The 64-bit fingerprint of each text, as a signed number with the same bits."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        bits = np.array([fingerprint((t.as_py() or "").encode(), shingle) for t in texts], dtype=np.uint64)
        return pa.array(bits.view(np.int64))

    return of(text)


def radii(distance: int, segments: int) -> list[int]:
    """Radius per segment (-1: not looked up) so that any pair within ``distance`` meets in one.

    A pair that misses every segment differs in at least radius + 1 bits of each, so these must
    add up to more than ``distance``.
    """
    each, more = divmod(distance + 1, segments)
    return [each - 1 + (i < more) for i in range(segments)]


def linked_fingerprints(prints: DataFrame, distance: int = 4, segment_bits: tuple[int, ...] = SEGMENT_BITS) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has one row (node, bits) for each different fingerprint. A pair may come twice.
    ``segment_bits`` must add up to 64.
    """
    table, probes, low = [], [], 0
    for i, (width, radius) in enumerate(zip(segment_bits, radii(distance, len(segment_bits)))):
        if radius >= 0:
            own = F.shiftrightunsigned("bits", low).bitwiseAND((1 << width) - 1)
            flips = [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(width), r)]
            tagged = own.bitwiseOR(F.lit(i << 32))
            table.append(F.array(tagged))
            probes.append(F.array(*[tagged.bitwiseXOR(F.lit(x).cast("bigint")) for x in flips]))
        low += width
    entries = prints.select(F.col("node").alias("a"), F.col("bits").alias("a_bits"), F.explode(F.concat(*table)).alias("place"))
    lookups = prints.select(F.col("node").alias("b"), F.col("bits").alias("b_bits"), F.explode(F.concat(*probes)).alias("place"))
    near = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= distance
    return lookups.join(entries, (lookups.place == entries.place) & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, key: str, text: str, shingle: int = 4, distance: int = 4, segment_bits: tuple[int, ...] = SEGMENT_BITS) -> DataFrame:
    """One row per document: key, bits (its fingerprint) and component, the smallest key of its group."""
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(key).alias("key"), fingerprint_of(F.col(text), shingle).alias("bits")).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min("key").alias("node"))
    groups = connected_components(thin_out(linked_fingerprints(nodes, distance, segment_bits)))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component"))
    return prints.join(spread(named), "bits").select(F.col("key").alias(key), "bits", "component")
