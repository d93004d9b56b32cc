"""Tests for quality metrics derived from panel stats, using cases small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from panelwise.domain import AGE_RANGES, AGE_SHARE_COLUMNS, AGE_BRACKETS, SOURCES
from panelwise.operators import (
    blending,
    bundles,
    distributions,
    measure,
    quality,
    segments,
)
from panelwise.sources.tables import read_table
from tests.support import assert_rows, make_df, stats_row

ROUNDING_TOLERANCE = 1e-6
FEMALE_AGE_SHARES = (0.1, 0.5, 0.2, 0.1, 0.05, 0.05)
MALE_AGE_SHARES = (0.2, 0.6, 0.1, 0.05, 0.05, 0.0)


def make_single_run_df(spark, rows, table_name="audience_stats"):
    return make_df(spark, [(1, "any", *row) for row in rows], table_name)


def test_age_marginals_are_weighted_by_gender_shares(spark):
    stats = make_single_run_df(
        spark, [("account", "s", 9, 0.4, 0.6, *FEMALE_AGE_SHARES, *MALE_AGE_SHARES)]
    )
    age_shares = segments.unpivot_age_shares(segments.with_age_marginals(stats), [])
    assert_rows(age_shares, zip(AGE_BRACKETS, (0.16, 0.56, 0.14, 0.07, 0.05, 0.02)))


def test_deduplication_breaks_matched_ties_on_remaining_columns(spark):
    rows = [
        ("s", None, "a", 0.1),
        ("s", 5, None, 0.1),
        ("s", 5, "b", None),
        ("s", 5, "b", 0.9),
    ]
    rows += [("s", -(2**63), "a", 0.0)]
    for ordered_rows in (rows, rows[::-1]):
        stats = make_df(
            spark,
            ordered_rows,
            "segment STRING, matched BIGINT, app_id STRING, f DOUBLE",
        )
        assert_rows(
            segments.deduplicate_by_max_matched(stats, ["segment"], "seen"),
            [("s", 5, "b", 0.9, 5)],
        )


def test_recall_is_true_positives_over_bracket_total(spark):
    rows = [
        stats_row("age_18_samp", 100, 0.8, 0.2),
        stats_row("age_25_samp", 300, 0.1, 0.9),
    ]
    rows += [stats_row("age_13_samp", 500, 1.0), stats_row("age_18_samp", 99, 0.5, 0.5)]
    metrics = quality.compute_precision_recall(make_single_run_df(spark, rows)).select(
        "label", "precision", "recall"
    )
    assert_rows(
        metrics, [("18", 0.8, 0.727273), ("25", 0.9, 0.931034)], ROUNDING_TOLERANCE
    )


def test_recall_is_weighted_by_population_prior_for_same_date(spark):
    rows = [
        (
            "account",
            f"age_25_{stamp}_70",
            9,
            0.4,
            0.6,
            *FEMALE_AGE_SHARES,
            *MALE_AGE_SHARES,
        )
        for stamp in (240131, 231231)
    ]
    rows += [stats_row("age_demo_240131_us", 9, 0.3, 0.3, 0.2, 0.1, 0.05, 0.05)]
    sweep = quality.age_sweep(make_single_run_df(spark, rows))
    metrics = sweep.select("stamp", "accuracy", "prior_weighted_recall")
    assert_rows(
        metrics,
        [("240131", 0.56, 0.660118), ("231231", 0.56, None)],
        ROUNDING_TOLERANCE,
    )
    assert_rows(quality.runs_without_population(sweep), [(1, "231231")])


def test_scorecard_total_is_coverage_weighted_and_prefers_manually_entered_accuracy(
    spark,
):
    stats = [
        stats_row("gender_f_cs", 9, 1, female=0.9),
        stats_row("gender_m_cs", 9, 1, female=0.2),
    ]
    stats += [("account", "gender_m_pred", 0, *[None] * 14)]
    counts = [
        ("f", "cs", None, 10, 0.5),
        ("f", "cs", None, 20, None),
        ("m", "cs", None, 10, None),
    ]
    counts += [("m", "pred", None, 60, None), ("f", "pred", None, 1000, 1.0)]
    run_counts = make_single_run_df(spark, counts, "run_counts")
    scorecard = quality.build_gender_scorecard(
        make_single_run_df(spark, stats), run_counts
    )
    expected = [("f", "cs", 0.5, 30), ("m", "cs", 0.8, 10), ("m", "pred", None, 60)]
    assert_rows(scorecard.drop("run_id"), [*expected, ("all", "all", 0.575, 100)])


@pytest.fixture
def two_sources(spark):
    """Build a complete validation run in which only the two youngest brackets have coverage."""
    covered_cells = {("18", "cs"): (10, 0.9), ("18", "pred"): (30, 0.6)}
    covered_cells |= {("25", "cs"): (40, 0.2), ("25", "pred"): (20, 0.5)}
    stats, counts = [], []
    for label, age_range in zip(AGE_BRACKETS, AGE_RANGES):
        for source in SOURCES:
            coverage, youngest_share = covered_cells.get((label, source), (0, None))
            age_shares = (
                () if youngest_share is None else (youngest_share, 1 - youngest_share)
            )
            stats.append(stats_row(f"age_{age_range}_{source}", 9, *age_shares))
            counts.append((label, source, None, coverage, None))
    return blending.build_weighted_cells(
        make_single_run_df(spark, stats),
        make_single_run_df(spark, counts, "run_counts"),
    )


@pytest.mark.parametrize(
    ("weighting", "rates"),
    [("true_class", (0.613636, 0.777778)), ("segment", (0.6, 0.763636))],
)
def test_weighting_changes_per_label_rates_but_not_total(two_sources, weighting, rates):
    metrics = blending.build_source_validation(two_sources, weighting).filter(
        "accuracy IS NOT NULL"
    )
    expected = [("18", 0.9, 0.6, 0.675, rates[0]), ("25", 0.8, 0.5, 0.7, rates[1])]
    assert_rows(
        metrics.drop("run_id"),
        [*expected, ("all", None, None, 0.69, 0.69)],
        ROUNDING_TOLERANCE,
    )


def test_rejects_unknown_weighting(two_sources):
    with pytest.raises(ValueError, match="true_class"):
        blending.build_source_validation(two_sources, "other")


def test_coverage_curve_excludes_bundles_exactly_at_threshold(spark):
    rows = [
        ("25", 0.70, 1, 10),
        ("25", 0.75, 1, 20),
        ("25", 0.92, 1, 5),
        ("25", None, 1, 99),
    ]
    bundle_metrics = make_df(
        spark, rows, "label STRING, accuracy DOUBLE, pairs BIGINT, coverage BIGINT"
    )
    curve = (
        bundles.compute_coverage_curve(bundle_metrics)
        .filter("label = '25'")
        .select("threshold_pct", "coverage")
    )
    assert_rows(curve, zip(range(70, 100, 5), (25, 5, 5, 5, 5, 0)))


def test_trusted_bundles_rank_by_coverage_then_accuracy_then_name(spark):
    metrics = {
        "big": (0.71, 9),
        "sure": (0.9, 5),
        "B": (0.8, 5),
        "a": (0.8, 5),
        "b": (0.8, 5),
    }
    metrics |= {"on the level": (0.7, 99), "uncounted": (1.0, None)}
    stats = [
        stats_row(f"check_{name}_18", 9, accuracy)
        for name, (accuracy, _) in metrics.items()
    ]
    counts = [(name, "18", coverage) for name, (_, coverage) in metrics.items()]
    measurements = bundles.parse_bundle_measurements(
        make_df(spark, stats, "bundle_stats")
    )
    top_bundles = bundles.get_top_trusted_bundles(
        measurements, make_df(spark, counts, "bundle_coverage"), n=4
    )
    assert_rows(
        top_bundles.select("place", "bundle"),
        enumerate(["big", "sure", "B", "a"], start=1),
    )


def test_box_plot_stats_interpolate_quartiles_and_count_outliers(spark):
    rows = [("a", value) for value in (0.1, 0.7, 0.75, 0.8, 0.85, 0.9, None)] + [
        ("b", 0.5)
    ]
    box_stats = distributions.compute_box_plot_stats(
        make_df(spark, rows, "label STRING, x DOUBLE"), "x"
    )
    assert_rows(
        box_stats,
        [("a", 6, 0.7125, 0.775, 0.8375, 0.7, 0.9, 1), ("b", 1, *[0.5] * 5, 0)],
    )


def test_whiskers_never_end_inside_interquartile_range(spark):
    rows = [("low", x) for x in (0.0, 1.0, 1.0, 1.0)] + [
        ("high", x) for x in (0.0, 0.0, 0.0, 1.0)
    ]
    box_stats = distributions.compute_box_plot_stats(
        make_df(spark, rows, "label STRING, x DOUBLE"), "x"
    )
    whiskers = box_stats.select("label", "whisker_low", "whisker_high", "outliers")
    assert_rows(whiskers, [("low", 0.75, 1.0, 1), ("high", 0.0, 0.25, 1)])


def test_histogram_bin_edges_use_floating_point_arithmetic(spark):
    # In floating point, the bin edges 3 * 0.1 and 7 * 0.1 are slightly greater than 0.3 and 0.7.
    rows = [("a", 0.0, 1), ("a", 0.3, 2), ("a", 0.7, 3), ("a", 1.0, 4), ("b", 0.5, 5)]
    df = make_df(spark, rows, "label STRING, x DOUBLE, n BIGINT")
    histogram = distributions.compute_weighted_histogram(df, "x", "n").select(
        "label", "bin", "weight"
    )
    expected_weights = {("a", 0): 1, ("a", 2): 2, ("a", 6): 3, ("a", 9): 4, ("b", 5): 5}
    bin_keys = [(label, bin_index) for label in "ab" for bin_index in range(10)]
    assert_rows(histogram, [(*key, expected_weights.get(key, 0)) for key in bin_keys])


def test_measured_age_marginals_match_directly_computed_distribution(spark, odd):
    members, panel = (
        read_table(spark, odd, name) for name in ("segment_members", "panel_users")
    )
    stats = measure.measure_segments(members, panel).filter("matched > 0")
    expected_df = (
        members.distinct()
        .join(measure.get_complete_panel_users(panel), "uid")
        .groupBy("segment")
        .agg(*(F.expr(f"avg(int(bracket = '{bracket}'))") for bracket in AGE_BRACKETS))
    )
    age_marginals = segments.with_age_marginals(stats).select(
        "segment", *AGE_SHARE_COLUMNS.values()
    )
    assert_rows(age_marginals, expected_df.collect())
