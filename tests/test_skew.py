"""A rater holding a third of all ratings: the lookup join is split, results are unchanged.

All rows are made up for the test.
"""

from contextlib import contextmanager

from frames import diff
from lines import line_table
from ratewise.plans import facts
from ratewise.plans import ratings as R
from ratewise.sources.ratings import read_ratings, read_users

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@contextmanager
def conf(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed_inputs(spark):
    n = 30_000
    lines = [f"{'hot' if i % 3 == 0 else 'u' + str(i % 997)},{i % 211},{(i % 10) / 2 + 0.5}"
             for i in range(n)]
    users = ["hot,F,30"] + [f"u{i},{'M' if i % 2 else 'F'},{15 + i % 60}" for i in range(997)]
    return read_ratings(line_table(spark, lines)), read_users(line_table(spark, users))


def test_hot_rater_join_is_split(spark):
    ratings, users = skewed_inputs(spark)
    expected = R.ratings_with_demographics(ratings, users).collect()
    with conf(spark, SMALL_PARTITIONS):
        df = R.ratings_with_demographics(ratings.repartition(16), users)
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    # Spark splits the hot rater's partition itself.
    assert "SortMergeJoin(skew=true)" in plan
    assert diff(rows, expected) == []


def test_hot_rater_facts_are_unchanged(spark):
    ratings, users = skewed_inputs(spark)
    expected = facts.rating_facts(ratings, users).collect()
    with conf(spark, SMALL_PARTITIONS):
        got = facts.rating_facts(ratings.repartition(16), users).collect()
    assert diff(got, expected) == []
