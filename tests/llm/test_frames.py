import random
from collections import Counter

from pyspark.sql import functions as F

from caseatlas.llm import frames
from tests.compare import assert_rows
from tests.llm.corpus import documents, with_conflicting_columns


def test_cumsum_handles_group_spanning_many_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["b", None]
    rows = [(rng.choice(keys), position, rng.randrange(9)) for position in range(900)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, ["key", "at", "n"]), "_part", "_BASE"
    )
    totals, expected = Counter(), []
    for key, position, amount in rows:
        expected.append((key, position, amount, "_part", "_BASE", totals[key]))
        totals[key] += amount
    assert_rows(
        frames.with_exclusive_cumsum(df, "before", F.col("n"), ["key"], ["at"]),
        expected,
    )


def test_lookup_join_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, None), (4, "z")], "id long, key string"
    )
    lookup_df = spark.createDataFrame([("a", 10), (None, 20)], "key string, value long")
    expected = [(1, "a", 10), (2, "a", 10), (3, None, 20), (4, "z", None)]
    assert_rows(frames.salted_lookup_join(df, lookup_df, "key", "id"), expected)


def test_table_above_threshold_gets_no_broadcast_hint(spark):
    small = spark.range(10)
    large = spark.range(frames.BROADCAST_NUMBERS + 1)
    assert frames.broadcast_if_small(small) is not small
    assert frames.broadcast_if_small(large) is large


def test_sample_is_capped_per_group_and_independent_of_partitioning(spark):
    docs = documents(
        spark, list(map(str, range(903))), lang=["big"] * 900 + ["small"] * 3
    )
    sample = frames.sample_per_group(docs, 20, ["lang"]).collect()
    assert Counter(row.lang for row in sample) == {"big": 20, "small": 3}
    assert_rows(frames.sample_per_group(docs.repartition(5), 20, ["lang"]), sample)
