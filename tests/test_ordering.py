"""Tests for ranks, quantiles, previous-row lookups and lookup joins, including skew handling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from claimspark.operators.fetching import fetch_if_small
from claimspark.operators.joins import lookup_join
from claimspark.operators.ordering import (
    BLOCK,
    RangeBlocks,
    exact_quantiles,
    with_position,
    with_previous_row,
)
from tests.helpers import (
    INF,
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_records,
    collect_sorted_tuples,
)

SCHEMA = "g string, t bigint, id bigint, x double"


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows: half share a hot key, mostly at the same timestamp. One group key is null."""
    rng = random.Random(1)
    hot_rows = [
        (
            "hot",
            rng.choice([5, 5, 5, rng.randrange(50)]),
            i,
            rng.choice([0.0, rng.random()]),
        )
        for i in range(1000)
    ]
    cold_rows = [
        (rng.choice([None, *"abcdefgh"]), rng.randrange(50), 2**62 + i, rng.gauss(0, 9))
        for i in range(1000)
    ]
    return [*hot_rows, *cold_rows, ("alone", 1, -1, 4.0)]


def test_range_blocks_preserve_sort_order_and_split_ties(spark, skewed):
    df = create_df(spark, skewed, SCHEMA).filter("g = 'hot'")
    rows = collect_records(
        RangeBlocks.fit(df, col("t"), col("id")).assign(df).orderBy("t", "id")
    )
    block_ids = [row[BLOCK] for row in rows]
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) < len(rows) / 10


def test_positions_are_sequential_within_each_group(spark, skewed):
    rows = [row for row in skewed if row[0]]
    group_sizes = Counter(row[0] for row in rows)
    next_position = Counter()
    expected = []
    for group, _, row_id, _ in sorted(rows, key=lambda row: row[2]):
        expected.append((row_id, next_position[group], group_sizes[group]))
        next_position[group] += 1
    ranked_df = with_position(create_df(spark, rows, SCHEMA), "id", ["g"])
    assert_rows_equal(ranked_df.select("id", "position", "group_size"), expected)


def test_quantiles_match_numpy(spark, skewed):
    rows = [row for row in skewed if row[0]]
    probabilities = [0, 0.25, 0.5, 0.85, 1]
    actual = dict(
        collect_sorted_tuples(
            exact_quantiles(create_df(spark, rows, SCHEMA), "x", probabilities, ["g"])
        )
    )
    assert set(actual) == {row[0] for row in rows}
    for group, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.quantile([row[3] for row in rows if row[0] == group], probabilities)
        )


def test_quantiles_handle_infinite_values_without_broadcast(spark, no_broadcast):
    df = create_df(spark, [(x,) for x in (1.0, 2.0, 4.0, 8.0, INF, INF)], "x double")
    assert collect_sorted_tuples(exact_quantiles(df, "x", [0.5, 0.9])) == [
        ([6.0, INF],)
    ]


def test_quantiles_return_no_rows_for_empty_input(spark):
    assert exact_quantiles(create_df(spark, [], "x double"), "x", [0.5]).count() == 0


def test_previous_row_crosses_block_but_not_group_boundaries(spark, skewed):
    last_id_by_group, expected = {}, []
    for group, _, row_id, _ in sorted(skewed, key=lambda row: row[1:3]):
        expected.append((row_id, last_id_by_group.get(group)))
        last_id_by_group[group] = row_id
    lagged_df = with_previous_row(
        create_df(spark, skewed, SCHEMA), ["g"], [col("t"), col("id")], ["id"]
    )
    assert_rows_equal(
        lagged_df.select("id", col("previous.id").alias("before")), expected
    )


def test_fetch_if_small_returns_none_above_row_limit(spark):
    assert fetch_if_small(spark.range(5), 5).num_rows == 5
    assert fetch_if_small(spark.range(6), 5) is None


def _run_lookup_join(spark):
    fact_df = create_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, n int"
    )
    return lookup_join(
        fact_df,
        create_df(spark, [("a", "A"), ("c", "C")], "k string, v string"),
        ["k"],
        "left",
    )


EXPECTED_JOIN_ROWS = [("a", 1, "A"), ("a", 2, "A"), ("b", 3, None), (None, 4, None)]


def test_small_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in physical_plan(_run_lookup_join(spark))
    assert_rows_equal(_run_lookup_join(spark), EXPECTED_JOIN_ROWS)


def test_large_lookup_is_salted(spark, no_broadcast):
    assert "Broadcast" not in physical_plan(_run_lookup_join(spark))
    assert_rows_equal(_run_lookup_join(spark), EXPECTED_JOIN_ROWS)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, fixed_partitions
):
    fact_df = spark.range(0, 9000, numPartitions=30).selectExpr(
        "IF(id % 2 = 0, 0, id) AS k"
    )
    joined_df = lookup_join(
        fact_df, spark.range(9000).selectExpr("id AS k", "-id AS v"), ["k"]
    )
    rows = collect_sorted_tuples(joined_df.withColumn("task", spark_partition_id()))
    assert len(rows) == 9000 and all(value == -key for key, value, _ in rows)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 3000
