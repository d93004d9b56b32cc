"""Reach jobs: count the distinct users reached through trusted apps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwise.domain import ACCURACY_LEVELS, TRUST_THRESHOLD
from panelwise.operators import reach
from panelwise.operators.bundles import filter_quality
from panelwise.plans.inputs import read_measurements, read_observations
from panelwise.sources.scratch import resolve_output_folder
from panelwise.sources.sinks import write_result
from panelwise.sources.tables import Inputs, read_table


def distinct_reach_curve(
    spark: SparkSession, inputs: Inputs, *, levels: Sequence[int] = ACCURACY_LEVELS
) -> DataFrame:
    """Count the distinct users per bracket reached through apps above each accuracy level.

    Unlike the coverage curve, this deduplicates users reported by multiple apps.
    """
    return reach.compute_distinct_reach_curve(
        read_observations(spark, inputs), read_measurements(spark, inputs), levels
    )


def approx_reach_curve(
    spark: SparkSession, inputs: Inputs, *, levels: Sequence[int] = ACCURACY_LEVELS
) -> DataFrame:
    """Compute a fast approximation of the distinct reach curve, usually within one percent."""
    return reach.estimate_reach_curve(
        read_observations(spark, inputs), read_measurements(spark, inputs), levels
    )


def approx_coverage_rollup(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Estimate the distinct users with supplied ages by month and bracket, with totals.

    One compact sketch per month and bracket is stored in ``coverage_sketches``. Totals are computed
    from the sketches alone, which can later be merged for any other combination of months.
    """
    sketches = reach.build_monthly_sketches(read_observations(spark, inputs))
    stored_sketches = write_result(
        sketches, f"{resolve_output_folder(spark, output)}/coverage_sketches"
    )
    return reach.roll_up_sketches(stored_sketches)


def greedy_bundle_selection(
    spark: SparkSession,
    inputs: Inputs,
    *,
    picks: int = 10,
    min_rating: float = TRUST_THRESHOLD,
) -> DataFrame:
    """Greedily select the trusted apps with the highest incremental reach in each bracket."""
    trusted_ratings = filter_quality(
        read_table(spark, inputs, "bundle_ratings"), min_rating, "rating"
    )
    return reach.select_claims_greedily(
        read_observations(spark, inputs), trusted_ratings, picks
    )
