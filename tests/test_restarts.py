"""Tests for the state of job outputs after a failure, restart or rerun."""

from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from panelwise.operators import profiles
from panelwise.plans import (
    bundles,
    monthly,
    monthly_sql,
    supply,
    vote,
    vote_history,
    vote_history_sql,
    vote_sql,
)
from panelwise.sources.scratch import get_shared_folder
from panelwise.sources.sinks import DatePartitionedTable
from panelwise.sources.tables import Locations
from panelwise.sources.versioned import KeyedTable, VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    supply_record,
    collect_sorted_rows,
    stats_row,
    stopped_at,
    write_tables,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)


def list_files_by_partition(table_path: Path) -> dict[str, set[str]]:
    return {
        folder.name: {part.name for part in folder.glob("part-*")}
        for folder in table_path.glob("*=*")
    }


def make_failing_df(spark):
    """Return a DataFrame whose last task fails, possibly after other tasks have written output."""
    df = spark.range(8, numPartitions=8)
    return df.selectExpr("IF(id < 7, id, raise_error('stopped for the test')) AS id")


def test_failed_write_keeps_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    assert_rows(table.read(), [])
    table.write(spark.range(2))
    with pytest.raises(Exception, match="stopped for the test"):
        table.write(make_failing_df(spark))
    assert_rows(table.read(), [(0,), (1,)])
    table.write(spark.range(1))
    assert_rows(table.read(), [(0,)])


def test_failed_write_does_not_expose_partial_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), "period")
    table.replace(
        spark.range(1).selectExpr("id", f"DATE '{JANUARY}' AS period"), [JANUARY]
    )
    period_expr = f"IF(id % 2 = 0, DATE '{JANUARY}', DATE '{FEBRUARY}') AS period"
    with pytest.raises(Exception, match="stopped for the test"):
        table.replace(
            make_failing_df(spark).selectExpr("id", period_expr), [JANUARY, FEBRUARY]
        )
    assert table.dates() == {str(JANUARY)}
    assert_rows(table.read("id BIGINT, period DATE"), [(0, JANUARY)])


def test_upserts_survive_compaction(spark, tmp_path):
    schema = "key INT, value STRING"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=3)
    expected = {0: "start", 1: "start"}
    table.start_with(make_df(spark, expected.items(), schema))
    for version, changes in enumerate(
        [{1: "a", 2: "a"}, {2: None}, {3: "c"}, {1: "d"}], start=1
    ):
        table.upsert(make_df(spark, changes.items(), schema), version)
        expected |= changes
        assert table.version() == version
        assert_rows(table.read(), expected.items())
    assert set(list_files_by_partition(tmp_path / "snapshots")) == {
        "version=0",
        "version=3",
    }
    assert_rows(table.starting_rows(), [(0, "start"), (1, "start")])


def test_deletes_survive_compaction_until_key_is_reinserted(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key INT, value STRING", ["key"], compact_every=2
    )
    table.start_with(
        make_df(spark, [(0, "start"), (1, "start")], "key INT, value STRING")
    )
    steps = [
        ([(1, None, True), (2, "a", False)], [(0, "start"), (2, "a")]),
        ([(2, None, True)], [(0, "start")]),
        ([(1, "back", False)], [(0, "start"), (1, "back")]),
    ]
    for version, (changes, expected) in enumerate(steps, start=1):
        table.upsert(
            make_df(spark, changes, "key INT, value STRING, deleted BOOLEAN"), version
        )
        assert_rows(table.read(), expected)
    assert_rows(
        spark.read.parquet(str(tmp_path / "snapshots/version=2")), [(0, "start")]
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"


def test_rating_refresh_upserts_into_stored_ratings(spark, tmp_path):
    def refresh(*stats):
        initial_ratings = [("old", "18", None), ("both", "18", 0.1)]
        data = write_tables(
            tmp_path / "in", bundle_stats=stats, bundle_ratings=initial_ratings
        )
        return bundles.bundle_rating_refresh(spark, data, str(tmp_path)).drop("label")

    stats = [stats_row("check_both_18", 5, 0.7), stats_row("check_new_18", 5, 0.8)]
    common_rows = [("old", None, "kept"), ("both", 0.7, "updated")]
    assert_rows(refresh(*stats), [*common_rows, ("new", 0.8, "inserted")])
    assert_rows(refresh(*stats), [*common_rows, ("new", 0.8, "updated")])
    assert_rows(refresh(stats[0]), [*common_rows, ("new", 0.8, "kept")])


def test_failed_build_publishes_nothing_and_retry_writes_only_its_partition(
    spark, odd, tmp_path
):
    output = str(tmp_path)
    table_path = tmp_path / "profiles"
    monthly.monthly_profile_build(
        spark, odd, output, period=FEBRUARY, vote_threshold=2.0
    )
    february_files = list_files_by_partition(table_path)
    with stopped_at(DatePartitionedTable, "replace"):
        monthly.monthly_profile_build(spark, odd, output)
    assert list_files_by_partition(table_path) == february_files

    january_df = monthly.monthly_profile_build(spark, odd, output)
    assert_matches_sql(january_df, odd, monthly_sql.MONTHLY_PROFILE_BUILD)
    assert list_files_by_partition(table_path).items() > february_files.items()


def test_profile_with_duplicate_user_is_not_published(spark, odd, tmp_path):
    duplicates_dir = write_tables(
        tmp_path / "in", user_store=[(-5, "us", "a", 30, [])] * 2
    )
    inputs = Locations(
        odd, tables={"user_store": f"{duplicates_dir}/user_store.parquet"}
    )
    with pytest.raises(ValueError, match="more than one row"):
        monthly.monthly_profile_build(spark, inputs, str(tmp_path))
    assert not (tmp_path / "profiles").exists()


def test_current_profile_upsert_resumes_at_first_unapplied_period(spark, odd, tmp_path):
    output = str(tmp_path)
    table_path = tmp_path / "current_profile"
    with stopped_at(profiles, "apply_period", call=3):
        monthly.current_profile_upsert(spark, odd, output)
    committed_files = list_files_by_partition(table_path)
    assert set(committed_files) == {"version=20230831", "version=20231031"}

    for _ in range(2):
        current_df = monthly.current_profile_upsert(spark, odd, output)
        assert_matches_sql(current_df, odd, monthly_sql.CURRENT_PROFILE_UPSERT)
        assert list_files_by_partition(table_path).items() >= committed_files.items()
        committed_files = list_files_by_partition(table_path)

    late_rows = [(1, date(2023, 9, 30), "age", "18", "cs", None)]
    with pytest.raises(ValueError, match="cannot write version 20230930"):
        monthly.current_profile_upsert(
            spark, write_tables(tmp_path / "in", profile_history=late_rows), output
        )


def test_backfill_skips_completed_months(spark, odd, tmp_path):
    table_path = tmp_path / "monthly_age_labels"
    with stopped_at(DatePartitionedTable, "replace", call=2):
        vote.monthly_vote_backfill(spark, odd, str(tmp_path), months_per_pass=1)
    committed_files = list_files_by_partition(table_path)
    assert len(committed_files) == 1

    labels_df = vote.monthly_vote_backfill(spark, odd, str(tmp_path))
    assert_matches_sql(labels_df, odd, vote_sql.MONTHLY_VOTE_BACKFILL)
    assert list_files_by_partition(table_path).items() > committed_files.items()


def test_sparse_months_do_not_add_backfill_passes(spark, tmp_path):
    outliers = [
        supply_record(1, "a", 20, seen_at=datetime(year, 6, 1, tzinfo=UTC))
        for year in range(1, 11)
    ]
    records = outliers + [supply_record(2, "a", 20)] * 10
    ratings = [("a", "18", 1.0)]
    data = write_tables(tmp_path, supply_records=records, bundle_ratings=ratings)
    with patch.object(
        DatePartitionedTable,
        "replace",
        autospec=True,
        side_effect=DatePartitionedTable.replace,
    ) as spy:
        labels_df = vote.monthly_vote_backfill(spark, data, months_per_pass=1)
    assert spy.call_count == 1
    expected = [(date(year, 6, 30), 1, "18", 1.0) for year in range(1, 11)]
    assert_rows(labels_df, [*expected, (JANUARY, 2, "18", 10.0)])


def test_rerun_overwrites_only_target_month_even_with_empty_result(
    spark, odd, tmp_path
):
    initial_rows = collect_sorted_rows(
        vote.monthly_vote_backfill(spark, odd, str(tmp_path))
    )
    rerun_df = vote.monthly_vote_backfill(
        spark, odd, str(tmp_path), threshold=1e15, rerun=[date(2024, 2, 1)]
    )
    assert any(period == FEBRUARY for period, *_ in initial_rows)
    assert_rows(rerun_df, [row for row in initial_rows if row[0] != FEBRUARY])


def test_reload_overwrites_only_target_date(spark, tmp_path):
    day1 = datetime(2024, 1, 1, tzinfo=UTC)
    day2 = datetime(2024, 1, 2, 23, 59, tzinfo=UTC)

    def load(ages, **options):
        rows = [
            supply_record(1, "a", age, seen_at=day)
            for day in (day1, day2)
            for age in ages
        ]
        data = write_tables(tmp_path / "in", supply_records=rows)
        supply.supply_record_intake(spark, data, str(tmp_path), **options)

    load([20, 12, None])
    load([40], load_dates=[day2.date()])
    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / f"screened_records/status={status}"))
        for status in ("accepted", "quarantined")
    )
    expected_brackets = [(day1.date(), "18"), (day2.date(), "35")]
    assert_rows(accepted_df.select("load_date", "bracket"), expected_brackets)
    expected_reasons = [(day1.date(), "under_18"), (day1.date(), "no_age")]
    assert_rows(quarantined_df.select("load_date", "outcome"), expected_reasons)


@pytest.mark.parametrize(
    "job", [vote.monthly_vote_backfill, vote_history.monthly_rating_cycle]
)
def test_monthly_jobs_tolerate_epoch_millis_sent_as_seconds(spark, tmp_path, job):
    epoch_seconds = int(datetime(2024, 1, 15, tzinfo=UTC).timestamp())
    records = [
        supply_record(1, "a", 20),
        supply_record(2, "a", 20, seen_at=epoch_seconds * 10**9),
        supply_record(None, "a", None, seen_at=epoch_seconds * 2 * 10**9),
    ]
    tables = {
        "supply_records": records,
        "bundle_ratings": [("a", "18", 1.0)],
        "panel_users": [],
    }
    data = write_tables(tmp_path / "in", **tables)
    for _ in range(2):
        periods_df = (
            job(spark, data, str(tmp_path)).selectExpr("string(period)").distinct()
        )
        assert_rows(periods_df, [("2024-01-31",), ("+56008-01-31",)])


@pytest.mark.parametrize(
    "step", [(VersionedTable, "write", 2), (DatePartitionedTable, "replace", 4)]
)
def test_rating_cycle_resumes_at_incomplete_month(spark, odd, tmp_path, step):
    with stopped_at(*step):
        vote_history.monthly_rating_cycle(spark, odd, str(tmp_path))
    committed_files = list_files_by_partition(tmp_path / "monthly_ratings")
    assert len(list_files_by_partition(tmp_path / "monthly_rating_cycle")) == 1

    metrics_df = vote_history.monthly_rating_cycle(spark, odd, str(tmp_path))
    assert_matches_sql(metrics_df, odd, vote_history_sql.MONTHLY_RATING_CYCLE)
    assert (
        list_files_by_partition(tmp_path / "monthly_ratings").items()
        > committed_files.items()
    )
    counts_df = (
        spark.read.parquet(str(tmp_path / "refreshed_age_labels"))
        .groupBy("period")
        .count()
    )
    refreshed_df = metrics_df.filter("rating_list = 'refreshed' AND coverage > 0")
    assert_rows(counts_df, refreshed_df.select("period", "coverage").collect())
