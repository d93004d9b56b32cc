"""Bundle jobs that evaluate app-supplied ages against the latest panel measurement.

``inputs`` can point to Parquet tables or to the panel's headerless text files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwise.domain import ACCURACY_LEVELS, NEIGHBOR_WEIGHT, TRUST_THRESHOLD
from panelwise.operators import bundles, distributions
from panelwise.plans.inputs import read_measurements, read_prior
from panelwise.sources import schemas
from panelwise.sources.scratch import resolve_output_folder
from panelwise.sources.sinks import write_result
from panelwise.sources.tables import Inputs, read_table
from panelwise.sources.versioned import VersionedTable


def rating_list(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned ratings table that :func:`bundle_rating_refresh` keeps in ``output``."""
    schema = f"{schemas.TABLES['bundle_ratings']}, action STRING"
    return VersionedTable(spark, f"{output}/bundle_ratings", schema)


def bundle_quality_report(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Report accuracy, matched users and coverage per app and claimed age bracket."""
    coverage = read_table(spark, inputs, "bundle_coverage")
    report = bundles.join_coverage(read_measurements(spark, inputs), coverage)
    return write_result(
        report, f"{resolve_output_folder(spark, output)}/bundle_quality_report"
    )


def matched_by_label(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the sample size of each claimed bracket, in panel-matched users."""
    return bundles.matched_by_label(read_measurements(spark, inputs))


def bundle_accuracy_box_stats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute unweighted quartiles, whiskers and outliers of app accuracy per bracket."""
    return distributions.compute_box_plot_stats(
        read_measurements(spark, inputs), "accuracy"
    )


def bundle_accuracy_histogram(
    spark: SparkSession, inputs: Inputs, *, bins: int = 10
) -> DataFrame:
    """Compute a histogram of app accuracy per bracket, weighted by panel-matched users."""
    measurements = _read_measurements_with_coverage(spark, inputs)
    return distributions.compute_weighted_histogram(
        measurements, "accuracy", "matched * pairs", bins
    )


def coverage_curve(
    spark: SparkSession, inputs: Inputs, *, levels: Sequence[int] = ACCURACY_LEVELS
) -> DataFrame:
    """Compute coverage per bracket from the apps above each accuracy level."""
    return bundles.compute_coverage_curve(
        _read_measurements_with_coverage(spark, inputs), levels
    )


def label_mix_by_level(
    spark: SparkSession,
    inputs: Inputs,
    *,
    levels: Sequence[int] = ACCURACY_LEVELS,
    prior: Mapping[str, float] | None = None,
    population_segment: str | None = None,
) -> DataFrame:
    """Compare the bracket distribution of trusted coverage at each level with the population's.

    Pass the population distribution as shares in ``prior``, or use ``population_segment`` to name
    its row in ``audience_stats``.
    """
    population_prior = read_prior(spark, inputs, prior, population_segment)
    return bundles.compute_label_distribution(
        coverage_curve(spark, inputs, levels=levels), population_prior
    )


def top_trusted_bundles(
    spark: SparkSession,
    inputs: Inputs,
    *,
    top: int = 20,
    min_accuracy: float = TRUST_THRESHOLD,
) -> DataFrame:
    """Return each bracket's ``top`` apps by coverage among those above ``min_accuracy``."""
    coverage = read_table(spark, inputs, "bundle_coverage")
    return bundles.get_top_trusted_bundles(
        read_measurements(spark, inputs), coverage, top, min_accuracy
    )


def bundle_rating_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    neighbor_weight: float = NEIGHBOR_WEIGHT,
) -> DataFrame:
    """Recompute ratings per app and claimed bracket, and upsert them into the stored table.

    The first run in an ``output`` folder starts from the ``bundle_ratings`` input, later runs from
    the stored table. The previous version stays current until the new one is fully written.
    """
    ratings_table = rating_list(spark, resolve_output_folder(spark, output))
    current_ratings = (
        ratings_table.read()
        if ratings_table.versions()
        else read_table(spark, inputs, "bundle_ratings")
    )
    new_ratings = bundles.bundle_ratings(
        read_measurements(spark, inputs), neighbor_weight
    )
    ratings_table.write(
        bundles.upsert_ratings(current_ratings, new_ratings).drop("previous")
    )
    return ratings_table.read()


def _read_measurements_with_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    coverage = read_table(spark, inputs, "bundle_coverage")
    return bundles.join_summed_coverage(read_measurements(spark, inputs), coverage)
