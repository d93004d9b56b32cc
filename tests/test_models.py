"""Tests that evaluate the classifiers on held-out users."""

from datetime import UTC, date, datetime
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelwise.domain import AGE_SHARE_COLUMNS, AGE_BRACKETS, GENDERS
from panelwise.plans import saved_models
from panelwise.sources.tables import read_table
from tests.support import (
    assert_rows,
    fixture_tables_path,
    supply_record,
    run_sql,
    write_tables,
)

AGE_PROBABILITIES = list(AGE_SHARE_COLUMNS.values())
APP_USERS_SQL = """
    SELECT DISTINCT uid FROM (SELECT uid, unnest(apps) AS app FROM user_store)
    WHERE app.bundle IS NOT NULL AND app.requests > 0"""


def auc(is_positive: pd.Series, scores: pd.Series) -> float:
    pairwise_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def mean_age_auc(predictions: pd.DataFrame) -> float:
    labeled = predictions.dropna(subset="actual")
    return np.mean(
        [
            auc(labeled.actual == bracket, labeled[f"p{bracket}"])
            for bracket in AGE_BRACKETS
        ]
    )


def query_uids(data_dir: str, sql: str) -> list[int]:
    return sorted(uid for (uid,) in run_sql(data_dir, sql).fetchall())


def assert_age_distributions(predictions: pd.DataFrame) -> None:
    probabilities = predictions[AGE_PROBABILITIES].to_numpy()
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert list(predictions.label) == [
        AGE_BRACKETS[index] for index in probabilities.argmax(axis=1)
    ]


def test_saved_models_exceed_minimum_auc_on_later_month_holdout(spark):
    data_dir = fixture_tables_path("sf0.1")
    predictions = saved_models.saved_model_scoring(spark, data_dir).toPandas()
    assert not predictions.isna().any(axis=None) and np.allclose(
        predictions[AGE_PROBABILITIES].sum(axis=1), 1
    )
    holdout = predictions[predictions.uid % 5 == 0].merge(
        pd.read_parquet(f"{data_dir}/panel_users.parquet")
    )
    known_gender = holdout[holdout.gender.isin(GENDERS)]
    assert (
        len(known_gender) > 1000
        and auc(known_gender.gender == "f", known_gender.p_f) > 0.65
    )
    adults = holdout[holdout.bracket.isin(AGE_BRACKETS)]
    assert mean_age_auc(adults.rename(columns={"bracket": "actual"})) > 0.6


def test_scoring_needs_only_saved_models_and_overwrites_only_target_month(
    spark, tmp_path
):
    def make_records(month, *uid_bundle_pairs):
        seen_at = datetime(2023 if month == 12 else 2024, month, 1, tzinfo=UTC)
        return [
            supply_record(uid, bundle, None, seen_at=seen_at)
            for uid, bundle in uid_bundle_pairs
        ]

    def snapshot_files(table_name):
        return {
            path: path.read_bytes()
            for path in (tmp_path / table_name).rglob("*.parquet")
        }

    history = make_records(
        12, (1, "a"), (1, "a"), (1, "b"), (2, "b"), (5, "c"), (None, "a"), (7, None)
    )
    january = make_records(
        1, (9, "a"), (9, "a"), (9, "b"), (9, "new"), (9, "new"), (8, "new")
    )
    panel = [(1, "f", "18"), (2, "f", "25"), (5, "m", "65"), (9, "m", "65")]
    training_dir = write_tables(
        tmp_path / "old", supply_records=history + january, panel_users=panel
    )
    idf = saved_models.train_usage_models(spark, training_dir, str(tmp_path))
    assert_rows(idf, [("a", log(4 / 2)), ("b", log(4 / 3)), ("c", log(4 / 2))])
    model_files = snapshot_files("usage_models")

    scoring_dir = write_tables(
        tmp_path / "new", supply_records=january + make_records(2, (9, "c"))
    )
    predictions = saved_models.score_months(spark, scoring_dir, str(tmp_path))
    feature_totals = predictions.select("uid", "tfidf_sum", "unseen_bundles")
    assert_rows(feature_totals, [(8, 0.0, 1), (9, 2 * log(2) + log(4 / 3), 1)])
    assert_rows(
        predictions.where("uid = 8").select("p_f", "p18", "p65"),
        [(3 / 4, 2 / 8, 1 / 8)],
    )

    january_files = snapshot_files("monthly_scores")
    saved_models.score_months(
        spark, scoring_dir, str(tmp_path), periods=[date(2024, 2, 1)]
    )
    assert (
        snapshot_files("monthly_scores").items() > january_files.items()
        and snapshot_files("usage_models") == model_files
    )
    monthly_scores = spark.read.parquet(str(tmp_path / "monthly_scores"))
    assert monthly_scores.columns == ["uid", "attribute", "label", "score", "period"]
    assert monthly_scores.count() == 24
