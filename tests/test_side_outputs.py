"""Tests for the side output tables that jobs write in addition to their main result."""

from panelwise.plans import benchmark, profiles, scores, stats_files, validation
from panelwise.sources.tables import Locations
from tests.support import assert_rows, stats_row, write_tables


def test_reports_sweeps_without_population_row(spark, tmp_path):
    sweep = stats_row("age_18_240131_70", 9, 1)
    population = stats_row("age_demo_240131_us", 9, 1)
    rows = [
        (1, "benchmark", *sweep),
        (1, "benchmark", *population),
        (2, "benchmark", *sweep),
    ]
    benchmark.age_sweep_report(
        spark, write_tables(tmp_path, audience_stats=rows), str(tmp_path)
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "runs_without_population")), [(2, "240131")]
    )


def test_validation_runs_are_blended_or_reported_as_incomplete(spark, odd, tmp_path):
    blended_df = validation.source_validation_report(spark, odd, str(tmp_path))
    assert_rows(blended_df.select("run_id").distinct(), [(0,), (1,), (2,)])
    incomplete_df = spark.read.parquet(str(tmp_path / "incomplete_validation_runs"))
    assert_rows(incomplete_df, [(3,), (4,), (5,), (6,)])


def test_all_invalid_stats_rows_are_quarantined(spark, odd, tmp_path):
    counts_df = stats_files.stats_row_validation(spark, odd, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_stats"))
    invalid_counts = counts_df.filter("verdict != 'ok'").drop("share").collect()
    assert len({row.verdict for row in invalid_counts}) == 6
    assert_rows(
        quarantined_df.groupBy("run_id", "report", "verdict").count(), invalid_counts
    )


def test_scorecards_are_partitioned_by_country_and_period(spark, odd, tmp_path):
    us_count = profiles.profile_scorecard(spark, odd, str(tmp_path)).count()
    assert profiles.profile_scorecard(
        spark, odd, str(tmp_path), country="../nowhere"
    ).isEmpty()
    ca_df = profiles.profile_scorecard(spark, odd, str(tmp_path), country="ca")
    stored_df = spark.read.parquet(str(tmp_path / "profile_scorecard"))
    counts_by_country = dict(stored_df.groupBy("country").count().collect())
    assert counts_by_country == {"us": us_count, "ca": ca_df.count()}
    partitions = {f"period={row.period}" for row in ca_df.collect()}
    assert {
        path.name for path in tmp_path.glob("profile_scorecard/country=ca/*=*")
    } == partitions
    assert len(partitions) == 4


def test_stored_curves_calibrate_new_scores(spark, tmp_path):
    # Accuracy is 0, 1, 0, 1 at the four scores, so the middle two are pooled.
    training_data = {1: (0.6, "m"), 2: (0.7, "f"), 3: (0.8, "m"), 4: (0.9, "f")}
    data = write_tables(
        tmp_path / "then",
        model_scores=[
            (uid, "gender", "f", score) for uid, (score, _) in training_data.items()
        ],
        panel_users=[(uid, gender, None) for uid, (_, gender) in training_data.items()],
    )
    curves_df = scores.score_calibration(spark, data, str(tmp_path))
    expected_curve = [(600, 0.0), (700, 0.5), (800, 0.5), (900, 1.0)]
    assert_rows(curves_df.select("score_milli", "calibrated"), expected_curve)

    new_predictions = {5: ("f", 0.1), 6: ("f", 0.899), 7: ("f", 1.0), 8: ("m", 1.0)}
    rows = [(uid, "gender", *prediction) for uid, prediction in new_predictions.items()]
    inputs = Locations(write_tables(tmp_path / "now", model_scores=rows))
    curves_path = str(tmp_path / "calibration_curves")
    labels_df = scores.calibrated_labels(
        spark, inputs, curves=curves_path, floors={"f": 0.5}
    )
    assert_rows(labels_df.select("uid", "calibrated"), [(6, 0.5), (7, 1.0)])
