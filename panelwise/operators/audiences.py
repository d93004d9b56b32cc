"""Build the audience segments that are sent to the panel for measurement."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.domain import AGE_BRACKETS
from panelwise.functions.labels import is_one_of
from panelwise.operators.ranking import get_top_n_per_group
from panelwise.operators.totals import expand_thresholds, sum_above_thresholds


def score_segment_name(period: date, country: str) -> Column:
    """Build the segment name for users predicted to have ``label`` above ``threshold_pct``."""
    date_str = F.lit(f"{period:%y%m%d}")
    age = F.concat_ws("_", F.lit("age"), "label", date_str, "threshold_pct")
    gender = F.concat_ws(
        "_", F.lit("gender"), date_str, "label", F.lit(country), "threshold_pct"
    )
    return F.when(is_one_of("label", AGE_BRACKETS), age).otherwise(gender)


def vote_segment_name() -> Column:
    """Build the segment name for users assigned ``label`` by a vote above ``threshold_pct``."""
    return F.concat_ws("_", F.lit("vote"), "threshold_pct", "label")


def filter_sweep_predictions(
    predictions: DataFrame, users: DataFrame, country: str
) -> DataFrame:
    """Filter predictions for a score sweep: age for all users, gender only within ``country``."""
    residents = users.filter(F.col("country") == country).selectExpr(
        "uid", "true AS resident"
    )
    eligible = predictions.join(residents, "uid", "left").filter(
        "attribute = 'age' OR resident"
    )
    return eligible.select("uid", "label", "score")


def assign_sweep_segments(
    predictions: DataFrame, name: Column, thresholds: Sequence[int]
) -> DataFrame:
    """Assign each user to their predicted label's ``segment`` for every threshold they pass."""
    return expand_thresholds(predictions, "score", thresholds).select(
        name.alias("segment"), "uid"
    )


def compute_sweep_coverage(
    predictions: DataFrame,
    name: Column,
    labels: Sequence[str],
    thresholds: Sequence[int],
) -> DataFrame:
    """Return the ``coverage`` of each :func:`assign_sweep_segments` segment, even if empty."""
    sizes = sum_above_thresholds(
        predictions, "score", thresholds, {"label": labels}, {"coverage": "1"}
    )
    return sizes.select(name.alias("segment"), "label", "threshold_pct", "coverage")


def sample_age_labels(labels: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Randomly sample ``sample_size`` users per age bracket, or all if the bracket has fewer.

    Selects the users with the lowest seeded hash, so the sample is deterministic regardless of row
    order, partitioning or task retries.
    """
    candidates = labels.filter(is_one_of("label", AGE_BRACKETS)).select("uid", "label")
    hashed = candidates.withColumn("lot", F.xxhash64(F.lit(seed).cast("bigint"), "uid"))
    # Small enough to broadcast: one row per bracket.
    bracket_sizes = candidates.groupBy("label").agg(F.expr("count(*) AS candidates"))
    return (
        get_top_n_per_group(hashed, ["label"], ["lot", "uid"], sample_size)
        .join(F.broadcast(bracket_sizes), "label")
        .selectExpr(
            "uid", "label", "concat('age_', label, '_samp') AS segment", "candidates"
        )
    )
