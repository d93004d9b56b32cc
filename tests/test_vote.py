"""Tests for bundle ratings and weighted age voting, using small hand-verifiable cases."""

from collections import defaultdict
from fractions import Fraction
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwise.domain import AGE_BRACKETS
from panelwise.operators import bundles, supply, vote_analysis, voting
from panelwise.plans.inputs import read_voted_ages
from tests.support import assert_rows, make_df, physical_plan, supply_record, stats_row

OBSERVATIONS_SCHEMA = "uid BIGINT, bundle STRING, label STRING"


def rate(spark, stats):
    return bundles.bundle_ratings(
        bundles.parse_bundle_measurements(make_df(spark, stats, "bundle_stats"))
    )


def vote(spark, observations, ratings, **options):
    observations_df = make_df(spark, observations, OBSERVATIONS_SCHEMA)
    return voting.infer_age(
        observations_df, make_df(spark, ratings, "bundle_ratings"), **options
    )


def test_rating_adds_one_fifth_of_adjacent_bracket_shares(spark):
    shares = (0.1, 0.8, 0.05, 0.03, 0.02)
    rows = [
        stats_row(f"check_app_{label}", 10, *shares)
        for label in ("18", "25", "65", "13")
    ]
    ratings = rate(spark, rows)
    assert_rows(
        ratings, [("app", "18", 0.26), ("app", "25", 0.83), ("app", "65", 0.004)]
    )


def test_rating_uses_valid_measurement_with_largest_sample(spark):
    measurements = [(900, nan), (50, 0.9), (50, 0.6), (7, 0.1), (None, 0.2)]
    rows = [
        stats_row("check_app_18", matched, share) for matched, share in measurements
    ]
    ratings = rate(spark, rows)
    assert_rows(ratings, [("app", "18", 0.6)])


def test_highest_sum_wins_with_youngest_tiebreak_and_strict_threshold(spark):
    ratings = [("a", "25", 0.5), ("b", "25", 0.4), ("c", "35", 0.8), ("d", "18", 0.7)]
    ratings += [("d", "25", 0.7), ("e", "45", 0.22), ("f", "55", nan), ("f", "65", inf)]
    observations = [
        (1, "a", "25"),
        (1, "b", "25"),
        (1, "c", "35"),
        (2, "d", "25"),
        (2, "d", "18"),
    ]
    observations += [(3, "e", "45")] * 3 + [
        (4, "f", "55"),
        (4, "f", "65"),
        (4, "unrated", "18"),
    ]
    assert_rows(
        vote(spark, observations, ratings), [(1, "25", 0.9, 2), (2, "18", 0.7, 1)]
    )


def test_duplicate_observations_count_unless_distinct_is_set(spark):
    ratings = [("a", "25", 0.5), ("b", "35", 0.8)]
    observations = [(1, "a", "25"), (1, "a", "25"), (1, "b", "35")]
    assert_rows(vote(spark, observations, ratings), [(1, "25", 1.0, 2)])
    assert_rows(vote(spark, observations, ratings, distinct=True), [(1, "35", 0.8, 1)])


def test_vote_supports_per_bracket_thresholds(spark):
    ratings = [("a", "18", 0.6), ("a", "65", 0.6)]
    thresholds = {**dict.fromkeys(AGE_BRACKETS, 0.66), "65": 0.5}
    labels = vote(
        spark, [(1, "a", "18"), (2, "a", "65")], ratings, threshold=thresholds
    )
    assert_rows(labels, [(2, "65", 0.6, 1)])


def test_vote_handles_extreme_ratings(spark):
    ratings = [
        ("a", "18", 1e200),
        ("a", "25", -1e200),
        ("b", "35", 0.7),
        ("unused", "18", 1e308),
    ]
    observations = [(1, "a", "18"), (2, "a", "25"), (2, "b", "35")]
    assert_rows(
        vote(spark, observations, ratings), [(1, "18", 1e200, 1), (2, "35", 0.7, 1)]
    )


def test_vote_keeps_precision_when_scaled_sums_exceed_bigint_range(spark):
    ratings = [("huge", "18", 5e9), ("huge", "25", 5e9), ("tiny", "25", 1e-9)]
    observations = [(1, "huge", "18"), (1, "huge", "25")] * 4 + [(1, "tiny", "25")]
    assert_rows(vote(spark, observations, ratings), [(1, "25", 2e10, 5)])


claims = st.tuples(st.sampled_from("abc"), st.sampled_from(AGE_BRACKETS[:3]))
billionths = st.sampled_from([220_000_000, 330_000_000]) | st.integers(-(10**8), 10**9)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    ballots=st.lists(st.tuples(st.integers(0, 9), claims), min_size=30, max_size=80),
    ratings=st.dictionaries(claims, billionths, min_size=5),
)
def test_vote_matches_exact_arithmetic(spark, ballots, ratings):
    votes_by_user = defaultdict(lambda: defaultdict(list))
    for uid, claim in ballots:
        if claim in ratings:
            votes_by_user[uid][claim[1]].append(Fraction(ratings[claim], 10**9))
    expected = []
    for uid, votes_by_label in votes_by_user.items():
        label, votes = min(
            votes_by_label.items(), key=lambda entry: (-sum(entry[1]), entry[0])
        )
        if sum(votes) > Fraction(66, 100):
            expected.append((uid, label, float(sum(votes)), len(votes)))

    observations = [(uid, *claim) for uid, claim in ballots]
    rating_rows = [(*claim, rating / 1e9) for claim, rating in ratings.items()]
    assert_rows(vote(spark, observations, rating_rows), expected, tolerance=0)


def test_vote_reads_three_columns_and_shuffles_once(spark, odd):
    plan = physical_plan(read_voted_ages(spark, odd))
    assert "struct<uid:bigint,bundle:string,age:int>" in plan
    assert "GreaterThanOrEqual(age,18)" in plan
    assert plan.count("hashpartitioning") == 1
    assert "Sort" not in plan and "Python" not in plan


def test_gender_majority_vote_ignores_case_and_whitespace(spark):
    genders_by_user = {
        1: ["F", " f", "m"],
        2: ["M", "f"],
        3: ["m ", "U", "n/a", "", None],
        None: ["f"],
    }
    rows = [
        supply_record(uid, "a", None, gender=gender)
        for uid, genders in genders_by_user.items()
        for gender in genders
    ]
    labels = supply.supplied_genders(make_df(spark, rows, "supply_records"))
    assert_rows(labels, [(1, "f", 2, 3), (3, "m", 1, 1)])


def test_removal_impact_counts_lost_and_changed_labels(spark):
    ratings = make_df(
        spark, [("a", "18", 0.9), ("b", "25", 0.7), ("c", "25", 0.1)], "bundle_ratings"
    )
    observations = [(1, "a", "18"), (1, "b", "25"), (2, "a", "18"), (3, "c", "25")]
    rated_df = voting.join_ratings(
        make_df(spark, observations, OBSERVATIONS_SCHEMA), ratings
    )
    assert_rows(
        vote_analysis.removal_impact(rated_df), [("a", 2, 1, 1), ("b", 1, 0, 0)]
    )
    with pytest.raises(ValueError, match="negative"):
        vote_analysis.removal_impact(rated_df, threshold=-1)


def test_held_out_accuracy_excludes_user_from_own_bundle_rating(spark):
    rows = [(1, "solo", "18"), (2, "duo", "25"), (3, "duo", "25")]
    observations = make_df(spark, rows, OBSERVATIONS_SCHEMA)
    panel = make_df(
        spark, [(1, "f", "18"), (2, "f", "25"), (3, "m", "65")], "panel_users"
    )
    # Only user 3 gets a label. It is based on user 2's panel data and is incorrect.
    accuracy = vote_analysis.held_out_accuracy(observations, panel, thresholds=[66])
    assert_rows(accuracy, [(66, 1, 0, 0.0)])
