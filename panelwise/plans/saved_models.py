"""Saved-model jobs: train once on past months, then score each new month with the same model.

Scores are comparable and thresholds reusable across months only if the model and the apps' IDF
weights stay fixed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.domain import (
    AGE_SHARE_COLUMNS,
    DEFAULT_PERIOD,
    LABELS_BY_ATTRIBUTE,
    month_end,
)
from panelwise.functions.dates import to_epoch_day, within_utc_days
from panelwise.functions.labels import is_one_of
from panelwise.models.predictions import as_model_scores, is_held_out
from panelwise.models.usage import UsageModels
from panelwise.operators.measure import get_panel_ground_truth
from panelwise.operators.months import with_period
from panelwise.operators.totals import union_all
from panelwise.plans.inputs import read_panel
from panelwise.sources.scratch import checkpoint, resolve_output_folder
from panelwise.sources.sinks import DatePartitionedTable
from panelwise.sources.tables import Inputs, read_table

DEFAULT_CUTOFF = DEFAULT_PERIOD.replace(day=1)


def train_usage_models(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train gender and age models on records before ``cutoff`` and return the apps' IDF weights.

    Both models and the weights are saved in ``usage_models``. Held-out users' labels are not used.
    """
    path = f"{resolve_output_folder(spark, output)}/usage_models"
    training_labels = get_panel_ground_truth(
        read_panel(spark, inputs).filter(~is_held_out())
    )
    UsageModels.fit(
        _read_records(spark, inputs).filter(_seen_before(cutoff)), training_labels
    ).save(path)
    return UsageModels.load(spark, path).idf


def score_months(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    models: str | None = None,
    periods: Sequence[date] = (DEFAULT_PERIOD,),
) -> DataFrame:
    """Score users for each given month with saved models, using only that month's records.

    ``models`` is the model folder, by default ``usage_models`` under the output folder, and is not
    modified. Scores overwrite the matching partitions of ``monthly_scores`` and follow the
    ``model_scores`` schema.
    """
    periods = sorted(map(month_end, periods))
    first_day = to_epoch_day(periods[0].replace(day=1))
    last_day = to_epoch_day(periods[-1])
    in_date_range = within_utc_days("seen_at", first_day, last_day)
    records = _read_records(spark, inputs).filter(
        in_date_range & is_one_of("period", periods)
    )
    return _score_records(
        records, resolve_output_folder(spark, output), models, periods
    )


def saved_model_scoring(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save models on records before ``cutoff``, then reload them to score the rest."""
    output = resolve_output_folder(spark, output)
    train_usage_models(spark, inputs, output, cutoff=cutoff)
    return _score_records(
        _read_records(spark, inputs).filter(~_seen_before(cutoff)), output
    )


def _read_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    records = read_table(spark, inputs, "supply_records")
    return with_period(records.filter("uid IS NOT NULL AND bundle IS NOT NULL"))


def _seen_before(cutoff: date) -> Column:
    return F.expr(f"seen_at < TIMESTAMP '{cutoff} 00:00:00Z'")


def _score_records(
    records: DataFrame,
    output: str,
    models: str | None = None,
    periods: Sequence[date] = (),
) -> DataFrame:
    spark = records.sparkSession
    saved_models = UsageModels.load(spark, models or f"{output}/usage_models")
    predictions = checkpoint(saved_models.predict(records))
    scores = (
        as_model_scores(predictions, attribute, labels, ["period"])
        for attribute, labels in LABELS_BY_ATTRIBUTE.items()
    )
    DatePartitionedTable(spark, f"{output}/monthly_scores", "period").replace(
        union_all(scores), periods
    )
    return predictions.selectExpr(
        "period",
        "uid",
        "tfidf_sum",
        "unseen_bundles",
        "pf AS p_f",
        *AGE_SHARE_COLUMNS.values(),
    )
