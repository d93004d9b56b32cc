"""Streaming jobs over panel measurements and classifier scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.domain import LABEL_THRESHOLDS, apply_label_overrides
from panelwise.functions.labels import score_exceeds_threshold
from panelwise.operators.profiles import (
    PROFILE_KEY,
    apply_predictions,
    get_latest_profile,
)
from panelwise.operators.scores import get_top_predictions
from panelwise.operators.segments import FILE_KEYS, best_measurements
from panelwise.operators.skew import build_key_filter
from panelwise.sources.scratch import checkpoint, resolve_output_folder
from panelwise.sources.tables import FILES_PER_BATCH, Inputs, read_table, stream_table
from panelwise.sources.versioned import DELETED, KeyedTable
from panelwise.streaming.batches import upsert_batches

LIVE_PROFILE_SCHEMA = (
    "uid BIGINT, attribute STRING, label STRING, source STRING, action STRING"
)


def stream_best_measurements(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the measurement with the most matched users per segment as panel results arrive.

    A newer measurement with fewer matched users never replaces the stored one.
    """
    measurements = best_measurements(
        stream_table(spark, inputs, "audience_stats", files_per_batch)
    )
    path = f"{resolve_output_folder(spark, output)}/best_measurements"
    table = KeyedTable(
        spark, path, measurements.schema.toDDL(), [*FILE_KEYS, "segment"]
    )
    return upsert_batches(measurements, table)


def stream_profile_updates(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    thresholds: Mapping[str, float] | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge incoming classifier scores into a copy of the latest published profile.

    A supplied label is never overridden. Thresholds differ by label, so a higher score for another
    label can retract a prediction; the row then reverts to its published label, or is deleted if
    there is none. The stored profile is filtered to the batch's users before the join.
    """
    path = f"{resolve_output_folder(spark, output)}/live_profile"
    table = KeyedTable(spark, path, LIVE_PROFILE_SCHEMA, PROFILE_KEY)
    if table.version() < 0:
        latest_profile = get_latest_profile(
            read_table(spark, inputs, "profile_history")
        )
        table.start_with(latest_profile.withColumn("action", F.lit("kept")))

    top_predictions = get_top_predictions(
        stream_table(spark, inputs, "model_scores", files_per_batch)
    )
    exceeds_threshold = score_exceeds_threshold(
        apply_label_overrides(LABEL_THRESHOLDS, thresholds)
    )
    predictions = top_predictions.withColumn(
        "label", F.when(exceeds_threshold, F.col("label"))
    )

    def compute_profile_changes(batch_df: DataFrame, _: int) -> DataFrame:
        batch_predictions = checkpoint(batch_df)
        key_filter = build_key_filter(batch_predictions.select(PROFILE_KEY))
        stored = table.read(key_filter).selectExpr(
            *PROFILE_KEY, "label AS had", "action AS did"
        )
        merged = apply_predictions(key_filter(table.starting_rows()), batch_predictions)
        changes = merged.join(stored, PROFILE_KEY, "left").filter(
            "NOT label <=> had OR action != did"
        )
        return changes.withColumn(DELETED, F.isnull("label"))

    return upsert_batches(predictions, table, compute_profile_changes)
