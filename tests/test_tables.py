"""Tests for input table resolution, bucketed joins, column pruning and predicate pushdown."""

import pytest

from panelwise.jobs import JOBS
from panelwise.plans import supply, supply_sql
from panelwise.sources.tables import Locations, read_table, stream_table
from tests.support import assert_matches_sql, physical_plan


def test_invalid_or_missing_locations_raise_descriptive_errors(spark):
    with pytest.raises(ValueError, match="ratings"):
        Locations(tables={"ratings": "anywhere"})
    with pytest.raises(ValueError, match="user_store"):
        Locations(files={"user_store": "anywhere"})
    with pytest.raises(ValueError, match="panel_users"):
        read_table(spark, Locations(), "panel_users")
    with pytest.raises(ValueError, match="as Parquet"):
        stream_table(
            spark, Locations("tables", catalog={"model_scores": "t"}), "model_scores", 1
        )


def test_join_does_not_shuffle_bucketed_catalog_table(cramped, odd, tmp_path):
    users_df = read_table(cramped, odd, "user_store")
    users_df.write.bucketBy(3, "uid").saveAsTable("bucketed_users", path=str(tmp_path))
    inputs = Locations(odd, catalog={"user_store": "bucketed_users"})

    assert (
        physical_plan(supply.unreached_users(cramped, odd)).count("hashpartitioning")
        == 2
    )
    unreached_df = supply.unreached_users(cramped, inputs)
    assert physical_plan(unreached_df).count("hashpartitioning") == 1
    assert_matches_sql(unreached_df, odd, supply_sql.UNREACHED_USERS)


@pytest.mark.parametrize(
    ("job", "scan"),
    [
        ("unreached_users", "ReadSchema: struct<uid:bigint,country:string>"),
        ("age_conflicts", "ReadSchema: struct<uid:bigint,bundle:string,age:int>"),
        ("matched_by_label", "ReadSchema: struct<segment:string,matched:bigint>"),
        (
            "report_completeness",
            "ReadSchema: struct<run_id:bigint,report:string,segment:string>",
        ),
        (
            "choose_thresholds",
            "GreaterThanOrEqual(score,0.0), LessThanOrEqual(score,1.0)",
        ),
        ("gender_balance", "EqualTo(attribute,gender)"),
        ("weighted_confusion", "EqualTo(report,validation)"),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd, job, scan):
    assert scan in physical_plan(JOBS[job](spark, odd))
