"""Integration tests that feed one job's output to the next and compare with a direct computation."""

from pathlib import Path

import pytest

from panelwise.operators.measure import get_complete_panel_users
from panelwise.plans import (
    benchmark,
    bundles,
    monthly,
    panel,
    profiles,
    scores,
    supply,
    vote,
)
from panelwise.sources.tables import Locations, read_table
from tests.support import assert_rows, write_tables


@pytest.fixture
def tables(spark, odd, tmp_path) -> dict[str, str]:
    """Write tables in which all users are in the US and all panel users have both age and gender."""
    data_dir = write_tables(
        tmp_path / "in",
        panel_users=get_complete_panel_users(
            read_table(spark, odd, "panel_users")
        ).collect(),
        user_store=[
            (row.uid, "us", None, None, None)
            for row in read_table(spark, odd, "model_scores")
            .select("uid")
            .distinct()
            .collect()
        ],
        run_counts=[],
    )
    return {path.stem: str(path) for path in Path(data_dir).iterdir()}


def test_measuring_exported_vote_segments_matches_vote_sweep(
    spark, odd, tables, tmp_path
):
    out_dir = str(tmp_path)
    panel.vote_segment_export(spark, odd, out_dir)
    segment_files = {"segment_members": f"{out_dir}/vote_segments"}
    panel.measure_segments(
        spark, Locations(tables=tables, files=segment_files), out_dir
    )
    files = {
        "audience_stats": f"{out_dir}/segment_stats_tsv",
        "run_counts": f"{out_dir}/vote_counts_csv",
    }
    measured = vote.vote_sweep_report(spark, Locations(files=files), out_dir)

    direct_sweep = vote.vote_threshold_sweep(spark, Locations(odd, tables)).filter(
        "coverage > 0"
    )
    assert measured.count() > 50
    assert_rows(measured.drop("run_id"), direct_sweep.drop("matched").collect())


def test_measuring_exported_score_segments_matches_score_sweep(
    spark, odd, tables, tmp_path
):
    out_dir = str(tmp_path)
    panel.sweep_segment_export(spark, Locations(odd, tables), out_dir)
    segment_files = {"segment_members": f"{out_dir}/sweep_segments"}
    panel.measure_segments(
        spark, Locations(tables=tables, files=segment_files), out_dir
    )
    measured = benchmark.gender_sweep_report(
        spark,
        Locations(
            tables=tables, files={"audience_stats": f"{out_dir}/segment_stats_tsv"}
        ),
        female_counts=f"{out_dir}/sweep_counts/counts_f.txt",
        male_counts=f"{out_dir}/sweep_counts/counts_m.txt",
    )

    direct_sweep = scores.score_threshold_sweep(spark, Locations(odd, tables))
    gender_sweep = direct_sweep.filter("attribute = 'gender'")
    expected = gender_sweep.select(
        "label", "threshold_pct", "coverage", "precision"
    ).collect()
    assert_rows(measured.drop("run_id", "origin"), expected)


def test_vote_on_accepted_records_matches_vote_on_raw_records(spark, odd, tmp_path):
    # Intake rejects records with an empty bundle, so exclude that bundle from the ratings.
    ratings = read_table(spark, odd, "bundle_ratings").filter("bundle != ''").collect()
    table_paths = {
        "bundle_ratings": write_tables(tmp_path / "in", bundle_ratings=ratings)
    }
    expected = vote.infer_age_by_vote(spark, Locations(odd, table_paths)).collect()

    supply.supply_record_intake(spark, odd, str(tmp_path))
    table_paths["supply_records"] = str(tmp_path / "screened_records/status=accepted")
    assert_rows(vote.infer_age_by_vote(spark, Locations(odd, table_paths)), expected)


def test_vote_reads_only_latest_committed_ratings_version(spark, odd, tmp_path):
    locations = Locations(odd, {"bundle_ratings": str(tmp_path / "bundle_ratings")})
    bundles.bundle_rating_refresh(spark, odd, str(tmp_path))
    expected = vote.infer_age_by_vote(spark, locations).collect()

    latest_ratings = bundles.bundle_rating_refresh(spark, odd, str(tmp_path))
    no_marker_writer = latest_ratings.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "bundle_ratings/version=2"))
    assert expected
    assert_rows(vote.infer_age_by_vote(spark, locations), expected)


def test_published_profiles_are_readable_as_profile_history(spark, odd, tmp_path):
    profile = monthly.monthly_profile_build(spark, odd, str(tmp_path))
    locations = Locations(tables={"profile_history": str(tmp_path / "profiles")})
    rollup = profiles.profile_coverage_rollup(spark, locations)
    totals = rollup.filter("country = 'all' AND label = 'all' AND source = 'all'")
    expected = profile.groupBy("period", "attribute").count().collect()
    assert_rows(totals.select("period", "attribute", "coverage"), expected)
