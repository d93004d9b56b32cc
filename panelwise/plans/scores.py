"""Score jobs: convert classifier scores to labels and select the decision thresholds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.domain import ACCURACY_FLOORS, SCORE_THRESHOLDS, apply_label_overrides
from panelwise.functions.labels import lookup_constant
from panelwise.models import calibration
from panelwise.operators import scores
from panelwise.plans.inputs import read_panel, read_top_predictions
from panelwise.sources.scratch import resolve_output_folder
from panelwise.sources.sinks import write_result
from panelwise.sources.tables import Inputs, read_table


def predicted_labels(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Convert classifier scores to age and gender labels using per-label thresholds.

    A user's top label is assigned only if its score is strictly above the threshold. ``thresholds``
    overrides the defaults of 0.82 for f, 0.80 for m and 0.65 for each bracket.
    """
    labels = scores.assign_label(read_top_predictions(spark, inputs), thresholds)
    return write_result(
        labels, f"{resolve_output_folder(spark, output)}/predicted_labels"
    )


def score_threshold_sweep(
    spark: SparkSession, inputs: Inputs, *, thresholds: Sequence[int] = SCORE_THRESHOLDS
) -> DataFrame:
    """Compute coverage, precision and recall for every predicted label at each score threshold."""
    top_predictions = read_top_predictions(spark, inputs)
    return scores.sweep_thresholds(
        top_predictions, read_panel(spark, inputs), thresholds
    )


def choose_thresholds(
    spark: SparkSession, inputs: Inputs, *, floors: Mapping[str, float] | None = None
) -> DataFrame:
    """Select the score threshold per label that maximizes coverage subject to a minimum accuracy.

    ``floors`` overrides the default minimums of 0.76 for f, 0.78 for m and 0.75 for each bracket.
    """
    return scores.choose_threshold(
        read_top_predictions(spark, inputs), read_panel(spark, inputs), floors
    )


def balance_gender_thresholds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """For each male threshold, find the female threshold that best balances predicted genders."""
    gender_scores = read_table(spark, inputs, "model_scores").filter(
        "attribute = 'gender'"
    )
    return scores.balance_genders(scores.get_top_predictions(gender_scores))


def score_ranking_auc(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute ROC AUC per label. At 0.5 the classifier ranks no better than chance."""
    return scores.ranking_auc(
        read_table(spark, inputs, "model_scores"), read_panel(spark, inputs)
    )


def approx_score_cutoffs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the score thresholds that retain 10 to 90 percent of each label's predictions."""
    return scores.score_cutoffs(read_top_predictions(spark, inputs))


def score_calibration(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Fit and save a non-decreasing calibration curve from score to panel accuracy per label."""
    curves = calibration.fit_calibration_curves(
        read_top_predictions(spark, inputs), read_panel(spark, inputs)
    )
    return write_result(
        curves, f"{resolve_output_folder(spark, output)}/calibration_curves"
    )


def calibrated_labels(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    curves: str | None = None,
    floors: Mapping[str, float] | None = None,
) -> DataFrame:
    """Keep the predictions whose calibrated score meets their label's minimum accuracy.

    Thresholds are expressed as expected accuracies instead of raw scores. ``curves`` is the path to
    saved calibration curves; if omitted, the curves are first fitted on the inputs.
    """
    output = resolve_output_folder(spark, output)
    if curves is None:
        fitted_curves = score_calibration(spark, inputs, output)
    else:
        fitted_curves = spark.read.schema(calibration.CURVE_SCHEMA).parquet(curves)
    min_accuracy = lookup_constant(apply_label_overrides(ACCURACY_FLOORS, floors))
    calibrated_predictions = calibration.calibrate_scores(
        read_top_predictions(spark, inputs), fitted_curves
    )
    return write_result(
        calibrated_predictions.filter(F.col("calibrated") >= min_accuracy),
        f"{output}/calibrated_labels",
    )
