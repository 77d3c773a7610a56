"""Components of graphs that are long, dense or cut in several ways."""

import random

import pytest
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components, thin_out
from ratewise.llm.simhash import linked_fingerprints


def test_size_estimates_do_not_grow_along_a_long_path(spark):
    found = connected_components(spark.range(20_000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")))
    assert found.agg(F.count("*"), F.max("component")).first() == (20_001, 0)
    # Some ten turns lie behind the result; its estimate is that of one join of small tables.
    assert int(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1 << 60


@pytest.mark.parametrize("segment_bits", [(20, 20, 24), (32, 32)])
def test_dense_groups_are_linked_without_all_pairs(spark, segment_bits):
    rng = random.Random(3)
    # All within 2 bits of the first, so any two differ in 4 bits at most; the others are far apart.
    group = {0} | {1 << a | 1 << b for a in range(64) for b in range(a)}
    prints = rng.sample(sorted(group), 1999) + [0] + [rng.getrandbits(64) for _ in range(50)]
    signed = [(i, p - (1 << 64 if p >> 63 else 0)) for i, p in enumerate(dict.fromkeys(prints))]
    links = thin_out(linked_fingerprints(spark.createDataFrame(signed, "node bigint, bits bigint"), 4, segment_bits)).cache()
    assert links.count() < 20 * len(signed)
    found = dict(map(tuple, connected_components(links).collect()))
    expected = {i: min(j for j, q in enumerate(dict.fromkeys(prints)) if (p ^ q).bit_count() <= 4 or p in group and q in group) for i, p in enumerate(dict.fromkeys(prints))}
    assert {i: found.get(i, i) for i in expected} == expected
