"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from panelwise.functions.dates import (
    to_epoch_day,
    utc_date,
    utc_month_end,
    within_utc_days,
)
from panelwise.functions.labels import age_to_bracket, leader, get_adjacent_brackets
from panelwise.functions.literals import to_sql_literal
from panelwise.functions.numeric import (
    exceeds,
    finite_or_null,
    highest_percent_exceeded,
    with_highest_total,
)
from panelwise.functions.segment_names import (
    SegmentNameParser,
    extract_bundle_id,
    extract_bundle_label,
    stamp_to_date,
)
from tests.support import make_df


def evaluate_column(spark, column, values, schema):
    return [
        row[0] for row in make_df(spark, zip(values), schema).select(column).collect()
    ]


def test_age_to_bracket_boundaries(spark):
    expected = {
        None: None,
        -1: None,
        17: None,
        18: "18",
        24: "18",
        25: "25",
        34: "25",
        35: "35",
    }
    expected |= {44: "35", 45: "45", 54: "45", 55: "55", 64: "55", 65: "65", 1985: "65"}
    assert evaluate_column(spark, age_to_bracket(), expected, "age INT") == list(
        expected.values()
    )


def test_first_and_last_brackets_have_one_adjacent_bracket():
    assert [get_adjacent_brackets(bracket) for bracket in ("18", "35", "65")] == [
        ["25"],
        ["25", "45"],
        ["55"],
    ]


def test_non_finite_values_become_null(spark):
    values = [nan, inf, -inf, None, -1e308, 0.0]
    assert evaluate_column(spark, finite_or_null("x"), values, "x DOUBLE") == [
        None
    ] * 4 + [-1e308, 0.0]


def test_thresholds_are_strict_and_tolerate_floating_point_error(spark):
    inexact_value = 0.8 + 0.2 * (0.1 + 0.05)
    assert inexact_value > 0.83
    values = [inexact_value, 0.8300000004, 0.830000001, 1e300, -1e300]
    assert evaluate_column(spark, exceeds("x", 0.83), values, "x DOUBLE") == [
        0,
        0,
        1,
        1,
        0,
    ]
    assert evaluate_column(
        spark, highest_percent_exceeded("x"), values[:3], "x DOUBLE"
    ) == [82, 82, 83]


def test_leader_picks_first_label_on_tie_and_skips_nulls(spark):
    rows = [(0.5, 0.5), (0.1, 0.2), (None, -1.0), (None, None)]
    scores = make_df(spark, rows, "a DOUBLE, b DOUBLE")
    top_labels = scores.select(leader({"first": "a", "second": "b"}).label).collect()
    assert [row[0] for row in top_labels] == ["first", "second", "second", None]


def test_extracts_bundle_id_and_label_from_segment_name(spark):
    names = [
        "check_com.a_b_25",
        "short",
        "x_18",
        "\U0001f600test_news_25_65",
        "check_a_25\n",
        None,
    ]
    bundle_ids = evaluate_column(
        spark, extract_bundle_id(), names[:4], "segment STRING"
    )
    assert bundle_ids == ["com.a_b", "", "", "news_25"]
    labels = evaluate_column(spark, extract_bundle_label(), names, "segment STRING")
    assert labels == ["25", None, "18", "65", None, None]


def test_segment_name_match_rejects_trailing_whitespace_and_wrong_case(spark):
    names = ["vote_66_25", "vote_66_25\n", "vote_66_25 ", "VOTE_66_25"]
    matches = evaluate_column(
        spark, SegmentNameParser("vote_sweep").matches(), names, "segment STRING"
    )
    assert matches == [True, False, False, False]


def test_invalid_date_stamps_parse_to_null(spark):
    stamps = ["240229", "991231", "230229", "241301"]
    dates = evaluate_column(spark, stamp_to_date(), stamps, "stamp STRING")
    assert dates == [date(2024, 2, 29), date(2099, 12, 31), None, None]


def test_date_functions_use_utc_regardless_of_session_time_zone(cramped):
    timestamps = [
        datetime(2023, 10, 31, 23, 59, 59, 999999, UTC),
        datetime(2023, 11, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    dates = evaluate_column(cramped, utc_date("t"), timestamps, "t TIMESTAMP")
    assert dates == [date(2023, 10, 31), date(2023, 11, 1), date(1969, 12, 31)]
    assert evaluate_column(
        cramped, utc_month_end("t"), timestamps[1:2], "t TIMESTAMP"
    ) == [date(2023, 11, 30)]
    is_in_october = within_utc_days(
        "t", to_epoch_day(date(2023, 10, 1)), to_epoch_day(date(2023, 10, 31))
    )
    assert evaluate_column(cramped, is_in_october, timestamps, "t TIMESTAMP") == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\z", "${spark.master}", 7, -0.1, 1e-300]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).select(F.expr(to_sql_literal(value))).first()[0] == value


def test_highest_total_carries_fine_into_coarse_and_picks_first_on_tie(spark):
    cases = {
        (1.0, 1_000_000, 2.0, 0): (0, 0.002),
        (2.0, 0, 1.0, 1_000_001): (1, 0.002000001),
        (None, None, -1.0, 5): (1, -0.000999995),
        (None, None, None, None): (None, None),
    }
    sums = make_df(spark, cases, "a DOUBLE, a_fine BIGINT, b DOUBLE, b_fine BIGINT")
    rows = with_highest_total(sums, [("a", "a_fine"), ("b", "b_fine")]).collect()
    assert {row[:4]: row[4:] for row in rows} == cases
