"""Per-label isotonic calibration curves that map classifier scores to panel accuracy."""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.operators.measure import count_against_panel, with_ground_truth

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are binned to the nearest thousandth, which limits each curve to 1,001 points.
SCORE_STEPS = 1000
CURVE_SCHEMA = (
    "attribute STRING, label STRING, score_milli INT, matched BIGINT, correct BIGINT, "
    "calibrated DOUBLE"
)

_SCORE_MILLI_EXPR = f"int(floor(score * {SCORE_STEPS} + 0.5D))"


def fit_calibration_curves(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Fit an isotonic regression of accuracy on score per label, weighted by user count."""
    matched = with_ground_truth(predictions, panel).where("actual IS NOT NULL")
    points = count_against_panel(
        matched.withColumn("score_milli", F.expr(_SCORE_MILLI_EXPR)),
        ["attribute", "label", "score_milli"],
    )
    grouped = points.drop("coverage").groupBy("attribute", "label")
    return grouped.applyInPandas(_pool_adjacent_violators, CURVE_SCHEMA)


def calibrate_scores(predictions: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``calibrated``, the estimated accuracy at each prediction's score.

    Uses the nearest curve point at or below the score, or the first point if the score is below
    the curve's range. Labels without a curve get null.
    """
    window = "OVER (PARTITION BY attribute, label ORDER BY score_milli)"
    score_ranges = curves.selectExpr(
        "attribute",
        "label",
        "calibrated",
        f"IF(lag(score_milli) {window} IS NULL, 0, score_milli) AS low",
        f"nvl(lead(score_milli) {window} - 1, {SCORE_STEPS}) AS high",
    )
    # Small enough to broadcast: one row per label and score bin.
    lookup = score_ranges.selectExpr(
        "attribute",
        "label",
        "explode(sequence(low, high)) AS score_milli",
        "calibrated",
    )
    return (
        predictions.withColumn("score_milli", F.expr(_SCORE_MILLI_EXPR))
        .join(F.broadcast(lookup), ["attribute", "label", "score_milli"], "left")
        .select(*predictions.columns, "calibrated")
    )


def _pool_adjacent_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent score bins until accuracy is non-decreasing in score."""
    points = points.sort_values("score_milli")
    pools = []
    for matched, correct in zip(
        points.matched.tolist(), points.correct.tolist(), strict=True
    ):
        n_bins = 1
        while pools and pools[-1][1] * matched > correct * pools[-1][0]:
            prev_matched, prev_correct, prev_n_bins = pools.pop()
            matched += prev_matched
            correct += prev_correct
            n_bins += prev_n_bins
        pools.append((matched, correct, n_bins))
    fitted = [
        correct / matched for matched, correct, n_bins in pools for _ in range(n_bins)
    ]
    return points.assign(calibrated=fitted)
