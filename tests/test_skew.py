"""Tests that hot keys do not change results or cause partition skew."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from panelwise.operators.ranking import get_top_n_per_group, with_cumulative_weight
from panelwise.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    SkewAwareGroups,
    build_hot_key_condition,
    join_lookup,
    build_key_filter,
    skew_join,
)
from tests.support import (
    CONSTRAINED_SETTINGS,
    assert_rows,
    make_df,
    physical_plan,
    session_with,
)

ROWS = 160_000
NUM_PARTITIONS = 16


@pytest.fixture
def cluster(spark):
    settings = {
        HOT_KEY_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
    }
    return session_with(spark, CONSTRAINED_SETTINGS | settings)


def make_skewed_df(session, hot_key="0"):
    """Return a DataFrame in which a third of the rows share one key."""
    df = session.range(ROWS, numPartitions=NUM_PARTITIONS)
    return df.selectExpr("id", f"IF(id % 3 = 0, {hot_key}, id % 499 + 1) AS key")


def get_max_partition_size(df) -> int:
    table = df.withColumn("partition", F.spark_partition_id()).toArrow()
    return max(Counter(table["partition"].to_pylist()).values())


def assert_same_rows(df, expected_df) -> None:
    assert (
        df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )


def test_lookup_is_broadcast_only_within_size_limit(cluster):
    df = cluster.range(ROWS).selectExpr("id % 500 AS key")
    lookup_df = cluster.range(500).selectExpr(
        "id AS key", "repeat('x', 1000) AS payload"
    )
    cluster.conf.set(BROADCAST_BYTES_SETTING, "600000")
    assert "BroadcastHashJoin" in physical_plan(join_lookup(df, lookup_df, ["key"]))
    cluster.conf.set(BROADCAST_BYTES_SETTING, "400000")
    assert "Broadcast" not in physical_plan(join_lookup(df, lookup_df, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join_and_balances_partitions(cluster, how):
    df = make_skewed_df(cluster)
    lookup_df = cluster.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = skew_join(df, lookup_df, ["key"], how)
    baseline_df = df.join(lookup_df, "key", how)
    assert_same_rows(joined_df, baseline_df)
    assert get_max_partition_size(baseline_df) >= ROWS / 3
    assert get_max_partition_size(joined_df) < 2 * ROWS / NUM_PARTITIONS


@pytest.mark.parametrize("limit", [-1, 1000])
def test_key_filter_shuffles_only_when_keys_exceed_broadcast_limit(cluster, limit):
    cluster.conf.set(BROADCAST_BYTES_SETTING, str(limit))
    filtered_df = build_key_filter(cluster.range(2))(
        cluster.range(ROWS).selectExpr("id + 1 AS id")
    )
    assert ("hashpartitioning" in physical_plan(filtered_df)) == (limit < 0)
    assert_rows(filtered_df, [(1,)])


def test_uniform_distribution_has_no_hot_keys(cluster):
    assert (
        build_hot_key_condition(
            cluster.range(ROWS).selectExpr("id % 500 AS key"), ["key"]
        )
        is None
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_group_sums_match_window_sums_without_partition_skew(cluster, hot_key):
    df = make_skewed_df(cluster, hot_key)
    groups = SkewAwareGroups(df, ["key"], member=["id"])
    totals_df = groups.with_sums(groups.colocate(df), {"total": "id"})
    assert_same_rows(
        totals_df, df.selectExpr("*", "sum(id) OVER (PARTITION BY key) AS total")
    )
    assert get_max_partition_size(totals_df) < 2 * ROWS / NUM_PARTITIONS


@pytest.mark.parametrize("n", [2, 7])
def test_top_n_below_and_above_window_group_limit_threshold(cluster, n):
    df = cluster.range(100).selectExpr("id", "id % 2 AS parity")
    expected = [(99 - rank, 1 - rank % 2, rank // 2 + 1) for rank in range(2 * n)]
    assert_rows(get_top_n_per_group(df, ["parity"], [F.desc("id")], n), expected)


def test_cumulative_weight_carries_across_range_buckets(cluster):
    weights = [value % 7 for value in range(400)]
    rows = [
        (label, value / 10, weights[value]) for label in "ab" for value in range(400)
    ]
    counts_df = make_df(cluster, rows, "label STRING, value DOUBLE, weight BIGINT")
    prefix_sums = [0, *accumulate(weights)][:-1] * 2
    result_df = with_cumulative_weight(counts_df, "value", "weight").select(
        *counts_df.columns, "below", "total"
    )
    assert_rows(
        result_df,
        [(*row, below, sum(weights)) for row, below in zip(rows, prefix_sums)],
    )
