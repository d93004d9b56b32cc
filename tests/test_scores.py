"""Tests for classifier score thresholds and rankings, using small hand-computed cases."""

from math import nan

from panelwise.operators import scores
from tests.support import assert_rows, make_df


def make_gender_scores_df(spark, *rows):
    return make_df(
        spark, [(uid, "gender", *fields) for uid, *fields in rows], "model_scores"
    )


def make_gender_panel_df(spark, genders):
    return make_df(
        spark,
        [(uid, gender, None) for uid, gender in enumerate(genders)],
        "panel_users",
    )


def test_no_fallback_label_when_top_prediction_misses_threshold(spark):
    rows = [
        (1, "f", 0.815),
        (1, "m", 0.81),
        (2, "f", 0.9),
        (2, "m", 0.9),
        (3, "m", 0.8),
    ]
    rows += [(4, "f", nan), (4, "f", 1.5), (4, "u", 0.99), (4, "m", 0.81)]
    labels_df = scores.assign_label(
        scores.get_top_predictions(make_gender_scores_df(spark, *rows))
    )
    assert_rows(labels_df, [(2, "gender", "f", 0.9), (4, "gender", "m", 0.81)])


def test_chooses_lowest_threshold_meeting_inclusive_minimum_accuracy(spark):
    # Above 0.70, 19 of 25 predictions are correct, exactly the minimum accuracy for f.
    # A lower threshold would include one more incorrect prediction.
    rows = [(uid, "f", 0.8) for uid in range(25)] + [(25, "f", 0.7)]
    predictions_df = scores.get_top_predictions(make_gender_scores_df(spark, *rows))
    thresholds_df = scores.choose_threshold(
        predictions_df, make_gender_panel_df(spark, "f" * 19 + "m" * 7)
    )
    expected = [("gender", "f", 70, 25, 0.76), ("gender", "m", None, None, None)]
    assert_rows(thresholds_df.filter("attribute = 'gender'"), expected)


def test_gender_balance_breaks_ties_by_lower_female_threshold(spark):
    rows = [(1, "m", 0.9), (2, "m", 0.9), (3, "f", 0.6), (4, "f", 0.6), (5, "f", 0.9)]
    balanced_df = scores.balance_genders(
        scores.get_top_predictions(make_gender_scores_df(spark, *rows)), [65, 90]
    )
    assert_rows(balanced_df, [(65, 2, 50, 3, 0.6), (90, 0, 90, 0, None)])


def test_auc_counts_ties_as_half_and_missing_scores_as_zero(spark):
    rows = [(0, "f", 0.9), (1, "f", 0.5), (2, "f", 0.5), (3, "m", 0.7), (4, "f", 0.1)]
    auc_df = scores.ranking_auc(
        make_gender_scores_df(spark, *rows), make_gender_panel_df(spark, "ffmmu")
    )
    expected = [("f", 2, 2, 3.5 / 4), ("m", 2, 2, 3 / 4), ("18", 0, 0, None)]
    assert_rows(auc_df.filter("label IN ('f', 'm', '18')").drop("attribute"), expected)
