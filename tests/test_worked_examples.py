"""End-to-end job tests on small inputs with hand-computed expected results."""

from datetime import UTC, date, datetime
from math import log, nan

import pytest

from panelwise.jobs import JOBS
from tests.support import assert_rows, supply_record, stats_row, write_tables

OCTOBER = date(2023, 10, 31)
DECEMBER = date(2023, 12, 31)
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
PANEL_ROWS = [(1, "f", "18"), (2, "m", "25"), (3, "u", "13"), (4, None, "45")]
# Rows with label 13 are always ignored, so November has no valid rows.
HISTORY_ROWS = [
    (1, OCTOBER, "age", "18", "cs", "us"),
    (2, OCTOBER, "age", "18", "cs", "us"),
    (3, OCTOBER, "age", "25", "pred", "us"),
    (1, date(2023, 11, 30), "age", "13", "cs", "us"),
    (1, DECEMBER, "age", "18", "cs", "us"),
    (2, DECEMBER, "age", "35", "pred", None),
    (3, DECEMBER, "age", "13", "cs", "us"),
    (4, DECEMBER, "age", "35", "pred", "ca"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, options=None, **tables):
        return JOBS[job](spark, write_tables(tmp_path, **tables), **(options or {}))

    return run_job


def claims(*rows, month=1):
    return [
        supply_record(*row, seen_at=datetime(2024, month, 1, tzinfo=UTC))
        for row in rows
    ]


def test_bundle_trust_after_exactly_ten_iterations(run):
    records = claims(
        (1, "a", 20), (1, "a", 21), (1, "b", 20), (1, "c", 30), (2, "a", 20)
    )
    records += claims((3, "d", 20), (3, "d", 30))
    trust_df = run("iterative_bundle_trust", supply_records=records)
    # No other bundle agrees with c. The trust t of a and b is 1/2 after the first iteration,
    # then is updated nine times with t = (1 + t / (t + 1/3)) / 3.
    ab_trust = 17711 / 32838
    checked_rows = [
        ("a", "18", 2, 1, ab_trust),
        ("b", "18", 1, 1, ab_trust),
        ("c", "25", 1, 1, 1 / 3),
    ]
    assert_rows(
        trust_df, [*checked_rows, ("d", "18", 1, 0, 0.5), ("d", "25", 1, 0, 0.5)], 1e-12
    )


def test_age_propagation_halves_distance_to_seed_in_each_of_five_iterations(run):
    apps = {1: ["x"], 2: ["x", "x", None], 3: ["y", "z"], 4: []}
    propagated_df = run(
        "age_propagation",
        user_store=[
            (uid, None, None, None, [(name, 0) for name in apps[uid]]) for uid in apps
        ],
        supply_records=claims((1, "a", 20), (2, "b", 30)),
        bundle_ratings=[("a", "18", 0.7), ("b", "25", 0.66)],
    )
    assert_rows(
        propagated_df, [(2, 1, 187 / 192, *[1 / 192] * 5), (3, 2, *[1 / 6] * 6)]
    )


def test_greedy_selection_breaks_ties_by_name_and_stops_at_zero_marginal_gain(run):
    users = {
        "b": [1, 2, 3],
        "c": [1, 2, 5, 5],
        "a": [3, 4],
        "spare": [1],
        "edge": [6, 7, 8, 9],
    }
    selected_df = run(
        "greedy_bundle_selection",
        supply_records=claims(
            *((uid, bundle, 20) for bundle in users for uid in users[bundle])
        ),
        bundle_ratings=[
            (bundle, "18", 0.7 if bundle == "edge" else 0.8) for bundle in users
        ],
    )
    assert_rows(
        selected_df, [("18", 1, "b", 3, 3), ("18", 2, "a", 1, 4), ("18", 3, "c", 1, 5)]
    )


def test_reweighting_after_exactly_twenty_iterations(run):
    cells = [("us", "ios"), ("us", "android"), (None, "android"), (None, "ios")]
    distribution_df = run(
        "panel_reweighting",
        user_store=[(uid, *cell, None, None) for uid, cell in enumerate(cells)],
        panel_users=[(0, "f", "18"), (1, "f", "25"), (2, "m", "25"), (3, "u", "25")],
    )
    # After n iterations the weights are 2, 2 / (2n + 1) and 4n / (2n + 1).
    shares = [("f", "18", 1 / 2), ("f", "25", 1 / 82), ("m", "25", 20 / 41)]
    assert_rows(
        distribution_df.filter("matched > 0"),
        [(*cell, 1, 1 / 3, share) for *cell, share in shares],
    )
    assert (
        distribution_df.filter(
            "matched = 0 AND raw_share = 0 AND weighted_share = 0"
        ).count()
        == 9
    )


def test_transitions_skip_month_without_valid_labels(run):
    transitions = [
        ("18", "cs", "18", "cs"),
        ("18", "cs", "35", "pred"),
        ("25", "pred", "none", "none"),
        ("none", "none", "35", "pred"),
    ]
    expected = [(DECEMBER, "age", *transition, 1) for transition in transitions]
    assert_rows(run("label_transitions", profile_history=HISTORY_ROWS), expected)


def test_monthly_changes_count_only_default_country(run):
    changes_df = run(
        "month_over_month_change", profile_history=HISTORY_ROWS, panel_users=PANEL_ROWS
    )
    assert changes_df.count() == 32
    assert_rows(
        changes_df.filter("coverage > 0 OR coverage_change != 0").drop("attribute"),
        [
            (OCTOBER, "18", "cs", 2, 0.5, None, None),
            (OCTOBER, "25", "pred", 1, None, None, None),
            (DECEMBER, "18", "cs", 1, 1.0, -1, 0.5),
            (DECEMBER, "25", "pred", 0, None, -1, None),
        ],
    )


def test_bracket_at_split_boundary_counts_as_older(run):
    splits_df = run(
        "binary_age_accuracy", profile_history=HISTORY_ROWS, panel_users=PANEL_ROWS
    )
    metrics = [
        (25, 2, 2, 1.0),
        (35, 2, 1, 0.5),
        (45, 0, 1, 0.5),
        (55, 0, 0, 1.0),
        (65, 0, 0, 1.0),
    ]
    expected = [(DECEMBER, "pred", split, 2, *rest) for split, *rest in metrics]
    assert_rows(splits_df.filter("source = 'pred'"), expected)


def test_confusion_matrix_reports_precision_and_recall(run):
    history = [*HISTORY_ROWS[:3], (5, OCTOBER, "age", "25", "other", None)]
    history += [(uid, OCTOBER, "gender", "m", "cs", "us") for uid in (1, 3, 4)]
    panel = [*PANEL_ROWS, (5, "f", "25")]
    matrix_df = run(
        "profile_confusion_matrix", profile_history=history, panel_users=panel
    )
    assert_rows(
        matrix_df.drop("period"),
        [
            ("age", "18", "18", 1, 0.5, 1.0),
            ("age", "18", "25", 1, 0.5, 0.5),
            ("age", "25", "25", 1, 1.0, 0.5),
            ("gender", "m", "f", 1, 1.0, 1.0),
        ],
    )


def test_settings_grid_applies_strict_threshold_with_and_without_deduplication(run):
    # The five ratings are 0.60, 0.63, 0.66, 0.69 and 0.72.
    grid_df = run(
        "vote_settings_grid",
        bundle_stats=[
            stats_row("check_a_18", 9, 0.6, 0.3),
            stats_row("check_a_18", 8, 1.0),
        ],
        supply_records=claims(
            (1, "a", 20), (2, "a", 20), (2, "a", 21), (3, "a", 20), (4, "b", 20)
        ),
        panel_users=PANEL_ROWS,
    )
    assert_rows(
        grid_df,
        [
            *((percent, "every_record", 1, 1, 0.0) for percent in (0, 10, 20)),
            *((percent, "once", 0, 0, None) for percent in (0, 10, 20)),
            *((percent, "every_record", 3, 2, 0.5) for percent in (30, 40)),
            *((percent, "once", 3, 2, 0.5) for percent in (30, 40)),
        ],
    )


def test_rating_refresh_adds_removes_and_changes_labels(run):
    impact_df = run(
        "rating_refresh_impact",
        bundle_ratings=[("kept", "35", 0.7), ("worse", "25", 0.9)],
        bundle_stats=[
            stats_row("check_worse_25", 5, 0, 0.66),
            stats_row("check_new_18", 5, 0.7),
        ],
        supply_records=claims(
            *[(1, "kept", 40), (2, "worse", 30), (3, "new", 20)],
            *[(4, "kept", 40), (4, "new", 20), (5, "unknown", 20)],
        ),
    )
    assert_rows(
        impact_df,
        [("35", "35", 1), ("25", "none", 1), ("none", "18", 1), ("35", "18", 1)],
    )


def test_unrated_supply_counts_only_users_without_rated_records_as_lost(run):
    unrated_df = run(
        "unrated_supply",
        bundle_ratings=[("a", "18", 0.1), ("b", "18", nan)],
        supply_records=claims(
            *[(1, "a", 20), (1, "A", 20), (2, "A", 20), (2, "A", 20)],
            *[(3, "b", 20), (3, "a", 30), (None, "c", 20), (4, "c", 17)],
        ),
    )
    expected = [
        ("A", "18", 3, 2, 1, False),
        ("b", "18", 1, 1, 1, True),
        ("a", "25", 1, 1, 1, True),
    ]
    assert_rows(unrated_df, expected)


def test_source_overlap_reports_four_categories_and_ignores_tied_gender_votes(run):
    genders = [(1, " F"), (1, "f"), (1, "M"), (2, "m"), (2, "f")]
    overlap_df = run(
        "source_overlap",
        bundle_ratings=[("a", "18", 0.7)],
        supply_records=claims((1, "a", 20), (2, "a", 20), (3, "a", 20))
        + [supply_record(uid, None, None, gender=gender) for uid, gender in genders],
        model_scores=[
            *[(1, "age", "18", 0.7), (1, "age", "25", 0.7), (2, "age", "25", 0.7)],
            *[
                (3, "age", "18", 0.65),
                (1, "gender", "f", 0.81),
                (2, "gender", "m", 0.81),
            ],
        ],
        panel_users=PANEL_ROWS,
    )
    assert_rows(
        overlap_df,
        [
            ("age", "agree", 1, 1, 1.0, 1.0),
            ("age", "disagree", 1, 1, 0.0, 1.0),
            ("age", "cs_only", 1, 0, None, None),
            ("age", "pred_only", 0, 0, None, None),
            ("gender", "agree", 0, 0, None, None),
            ("gender", "disagree", 0, 0, None, None),
            ("gender", "cs_only", 1, 1, 1.0, None),
            ("gender", "pred_only", 1, 1, None, 1.0),
        ],
    )


def test_sweep_regressions_ignore_missing_and_equal_points(run):
    points = {"65": 0.8, "70": 0.8, "75": nan, "80": 0.7, "85": 0.9, "90_x": 0.1}
    stats = [
        (1, "benchmark", *stats_row(f"age_18_240131_{pct}", 5, points[pct]))
        for pct in points
    ]
    expected = [(1, "age_18_240131_80", "accuracy", "18", 80, 70, 0.7, 0.8)]
    assert_rows(run("sweep_regressions", audience_stats=stats), expected)


def test_vote_distribution_is_compared_with_latest_population_segment_row(run):
    distribution_df = run(
        "vote_label_mix",
        {
            "thresholds": [66, 70, 90],
            "population_segment": "census",
            "prior": {"25": 0.25},
        },
        audience_stats=[
            (n, "benchmark", *stats_row("census", 5, n / 4, 0.1)) for n in (1, 2)
        ],
        bundle_ratings=[("a", "18", 0.7), ("a", "25", 0.8)],
        supply_records=claims((1, "a", 20), (2, "a", 30)),
    )
    assert_rows(
        distribution_df.filter("label IN ('18', '25')"),
        [
            *[(66, "18", 0.5, 0.5, 1.0), (66, "25", 0.5, 0.25, 2.0)],
            *[(70, "18", 0.0, 0.5, 0.0), (70, "25", 1.0, 0.25, 4.0)],
            *[(90, "18", None, 0.5, None), (90, "25", None, 0.25, None)],
        ],
    )


def test_age_sweep_uses_prior_from_configured_population_segment(run):
    rows = [
        stats_row("age_18_240131_70", 5, 0.5, 0.5),
        stats_row("census", 5, 0.2, 0.8),
    ]
    stats = [(1, "benchmark", *row) for row in rows]
    sweep_df = run(
        "age_sweep_report", {"population_segment": "census"}, audience_stats=stats
    )
    assert_rows(sweep_df.select("accuracy", "prior_weighted_recall"), [(0.5, 0.2)])


def test_gender_validation_uses_measurement_with_largest_sample(run):
    rows = [
        ("gender_f_cs", 9, 0.7),
        ("gender_f_cs", None, 0.9),
        ("gender_m_pred", 4, 0.2),
    ]
    stats = [
        (1, "validation", *stats_row(name, size, female=f)) for name, size, f in rows
    ]
    stats.append((1, "monthly", *stats_row("gender_m_cs", 5)))
    expected = [(1, "f", "cs", 9, 0.7), (1, "m", "pred", 4, 0.8)]
    assert_rows(run("validation_gender_accuracy", audience_stats=stats), expected)


def test_refreshed_ratings_become_stale_ratings_for_next_month(run):
    cycle_df = run(
        "monthly_rating_cycle",
        bundle_ratings=[("a", "18", 0.5), ("old", "13", 0.9), ("blank", "18", None)],
        supply_records=claims((1, "a", 20), (5, "a", 20))
        + claims((2, "a", 20), (10, "a", 20), (10, "b", 30), month=2),
        panel_users=[(1, "f", "18"), (2, "f", "25"), (5, "f", "18"), (10, "f", "25")],
    )
    # User 1 raises the rating to 1, and user 2 lowers it to 0.2.
    # Users 5 and 10 are held out for evaluation.
    assert_rows(
        cycle_df,
        [
            *[(JANUARY, "stale", 2, 0, 0, None), (JANUARY, "refreshed", 2, 2, 1, 1.0)],
            *[
                (FEBRUARY, "stale", 2, 2, 1, 0.0),
                (FEBRUARY, "refreshed", 2, 0, 0, None),
            ],
        ],
    )


def test_coverage_loss_reports_each_cause(spark, run, tmp_path):
    february_rows = [
        (2, None, 20),
        (3, "new", 20),
        (4, "new", 20),
        (4, "a", 40),
        (5, "a", 40),
    ]
    february_rows.append((6, "a", 30))
    lost_labels_df = run(
        "coverage_loss_causes",
        {"output": str(tmp_path)},
        bundle_ratings=[("a", "18", 0.7), ("a", "25", 0.7), ("a", "35", 0.66)],
        supply_records=claims(*((uid, "a", 20) for uid in range(1, 7)))
        + claims(*february_rows, month=2)
        + claims((None, "a", 20), month=3)
        + claims((1, "a", 40), month=4),
    )
    causes = ["not_seen", "no_claim", "unrated", "partly_unrated", "below_threshold"]
    scores = [None, None, None, 0.66, 0.66]
    assert_rows(
        lost_labels_df,
        [(FEBRUARY, n + 1, "18", causes[n], scores[n]) for n in range(5)],
    )
    counts_df = spark.read.parquet(str(tmp_path / "lost_label_counts"))
    assert_rows(counts_df, [(FEBRUARY, "18", cause, 1) for cause in causes])


def test_run_comparison_uses_previous_run_with_scorecard(run):
    cells = [(3, "f", 0.7, 10), (3, "m", 0.4, 5), (9, "f", 0.8, 15), (12, "m", 0.1, 0)]
    stats = [
        (n, "monthly", *stats_row(f"gender_{g}_cs", 5, female=f))
        for n, g, f, _ in cells
    ]
    changes_df = run(
        "scorecard_run_comparison",
        audience_stats=[*stats, (5, "monthly", *stats_row("stray", 5))],
        run_counts=[
            (n, "monthly", g, "cs", None, size, None) for n, g, _, size in cells
        ],
    )
    assert_rows(
        changes_df.drop("attribute", "source"),
        [
            (3, "f", None, "new", 10, 0.7, None, None, None),
            (3, "m", None, "new", 5, 0.6, None, None, None),
            (3, "all", None, "new", 15, 2 / 3, None, None, None),
            (9, "f", 3, "both", 15, 0.8, 5, 0.1, 0.5),
            (9, "m", 3, "gone", None, None, None, None, None),
            (9, "all", 3, "both", 15, 0.8, 0, 0.133333333, 0.0),
            (12, "f", 9, "gone", None, None, None, None, None),
            (12, "m", 9, "new", 0, 0.9, None, None, None),
            (12, "all", 9, "both", 0, None, -15, None, -1.0),
        ],
    )


def test_higher_vote_threshold_falls_back_to_classifier(run):
    grid_df = run(
        "profile_threshold_tuning",
        {
            "vote_percents": [66, 70],
            "model_percents": [65, 80],
            "prior": {"18": 0.5, "25": 0.5},
        },
        user_store=[
            (uid, "ca" if uid == 4 else "us", None, None, None) for uid in range(1, 5)
        ],
        bundle_ratings=[("a", "18", 0.7)],
        supply_records=claims((2, "a", 20), (3, "a", 20), (4, "a", 20)),
        model_scores=[(1, "age", "18", 0.8), (2, "age", "25", 0.8)],
        panel_users=PANEL_ROWS,
    )
    assert grid_df.count() == 28
    assert_rows(
        grid_df.filter("coverage > 0 OR label = 'all'"),
        [
            *[
                (66, 65, "18", 2, 1, 3, 1 / 3, 2.0),
                (66, 65, "all", 2, 1, 3, 1 / 3, None),
            ],
            *[(66, 80, "18", 2, 0, 2, 0.0, 2.0), (66, 80, "all", 2, 0, 2, 0.0, None)],
            *[(70, 65, "18", 0, 1, 1, 1.0, 1.0), (70, 65, "25", 0, 1, 1, 1.0, 1.0)],
            *[
                (70, 65, "all", 0, 2, 2, 1.0, None),
                (70, 80, "all", 0, 0, 0, None, None),
            ],
        ],
    )
