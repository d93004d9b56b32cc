"""Tests that the most expensive jobs scan their input once and avoid redundant shuffles on uid."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest

from panelwise.operators.voting import join_ratings
from panelwise.plans import monthly, supply, supply_sql, vote
from panelwise.sources.scratch import checkpoint
from panelwise.sources.sinks import DatePartitionedTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    physical_plan,
    supply_record,
    session_with,
    stats_row,
    write_tables,
)


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, to mimic plans for large tables."""
    return session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_scanned_tables(df) -> list[str]:
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet", physical_plan(df)))


def count_uid_shuffles(df) -> int:
    return len(re.findall(r"Arguments: hashpartitioning\(uid#", physical_plan(df)))


def test_profile_build_scans_each_table_once(session, given):
    with patch.object(monthly, "checkpoint", side_effect=checkpoint) as spy:
        monthly.monthly_profile_build(session, given)
    profile = spy.call_args.args[0].select("*")
    assert get_scanned_tables(profile) == [
        "model_scores",
        "supply_records",
        "user_store",
    ]
    # One shuffle per input table, plus one for the merged users.
    assert count_uid_shuffles(profile) == 4
    assert "SortAggregate" not in physical_plan(profile)


def test_source_overlap_scans_each_table_once(session, given):
    overlap = monthly.source_overlap(session, given)
    assert get_scanned_tables(overlap) == [
        "model_scores",
        "panel_users",
        "supply_records",
    ]
    assert count_uid_shuffles(overlap) == 4


def test_vote_grid_shares_one_per_user_aggregation_across_settings(session, given):
    grid = vote.vote_settings_grid(session, given)
    assert get_scanned_tables(grid) == ["panel_users", "supply_records"]
    # One shuffle each for vote deduplication, grouping rated votes by user, and the panel.
    assert count_uid_shuffles(grid) == 3
    agg_field_counts = re.findall(
        r"Aggregate Attributes \[(\d+)\]", physical_plan(grid)
    )
    assert max(map(int, agg_field_counts)) < int(
        session.conf.get("spark.sql.codegen.maxFields")
    )


def test_vote_grid_uses_single_sort_instead_of_hash_aggregation(session, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bundle_stats=[
            stats_row("check_a_18", 9, 0.7),
            stats_row("check_a_35", 9, 0, 0, 0.7),
        ],
        supply_records=[supply_record(1, "a", age) for age in (40, 20, 41)],
        panel_users=[(1, "f", "18")],
    )
    grid = vote.vote_settings_grid(session, data_dir)
    plan_nodes = physical_plan(grid).split("\n\n")
    node_types = [
        re.match(r"\s*\(\d+\) (\w+)", node)[1]
        for node in plan_nodes
        if "_coarse" in node
    ]
    assert not any("HashAggregate" in node_type for node_type in node_types)
    assert node_types.count("Sort") == 1
    # With votes deduplicated, the two brackets tie and the younger one wins.
    expected = [("every_record", 1, 1, 0.0), ("once", 1, 1, 1.0)]
    assert_rows(
        grid, [(percent, *row) for percent in range(0, 50, 10) for row in expected]
    )


def test_records_are_aggregated_before_join_when_ratings_are_too_large_to_broadcast(
    cramped,
):
    observations = make_df(
        cramped, [(1, "a", "18")] * 9, "uid BIGINT, bundle STRING, label STRING"
    )
    joined_df = join_ratings(
        observations, make_df(cramped, [("a", "18", 0.5)], "bundle_ratings")
    )
    assert_rows(joined_df.select("uid", "records"), [(1, 9)])


def test_intake_scans_input_only_during_its_single_write(session, odd, tmp_path):
    input_path = tmp_path / "supply_records.parquet"
    original_replace = DatePartitionedTable.replace
    original_bytes = Path(odd, input_path.name).read_bytes()
    # Zero out the input file before and after the write so that any other scan fails.
    input_path.write_bytes(bytes(len(original_bytes)))

    def replace_with_input_restored(table, df, dates):
        assert get_scanned_tables(df) == ["supply_records"]
        input_path.write_bytes(original_bytes)
        result = original_replace(table, df, dates)
        input_path.write_bytes(bytes(len(original_bytes)))
        return result

    with patch.object(
        DatePartitionedTable,
        "replace",
        autospec=True,
        side_effect=replace_with_input_restored,
    ) as spy:
        counts = supply.supply_record_intake(session, str(tmp_path))
    assert spy.call_count == 1
    assert_matches_sql(counts, odd, supply_sql.SUPPLY_RECORD_INTAKE)
