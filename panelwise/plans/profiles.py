"""Profile jobs: measure coverage and accuracy of the published profiles from user-level data."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from panelwise.domain import HOME_COUNTRY
from panelwise.operators import profile_analysis
from panelwise.plans.inputs import read_panel
from panelwise.sources.scratch import resolve_output_folder
from panelwise.sources.sinks import write_result
from panelwise.sources.tables import Inputs, read_table


def profile_scorecard(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Compute a country's coverage and accuracy per month, label and source, with weighted totals.

    ``profile_scorecard`` is partitioned by country. A rerun overwrites only that country's data.
    """
    labels = _read_published_labels(spark, inputs, country)
    scorecard = profile_analysis.build_scorecard(labels, read_panel(spark, inputs))
    path = f"{resolve_output_folder(spark, output)}/profile_scorecard/country={quote(country, safe='')}"
    return write_result(scorecard, path, partition_by=["period"])


def month_over_month_change(
    spark: SparkSession, inputs: Inputs, *, country: str = HOME_COUNTRY
) -> DataFrame:
    """Compute a country's month-over-month coverage and accuracy changes per label and source."""
    labels = _read_published_labels(spark, inputs, country)
    return profile_analysis.compute_monthly_changes(labels, read_panel(spark, inputs))


def label_transitions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count users whose label or source was added, removed, retained or changed between periods."""
    return profile_analysis.label_transitions(_read_published_labels(spark, inputs))


def profile_confusion_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare published labels with panel ground truth. The diagonal gives precision and recall."""
    history = read_table(spark, inputs, "profile_history")
    return profile_analysis.compute_confusion_matrix(history, read_panel(spark, inputs))


def binary_age_accuracy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each source's accuracy with ages binarized as younger or older at every split age."""
    return profile_analysis.binary_age_accuracy(
        _read_published_labels(spark, inputs), read_panel(spark, inputs)
    )


def profile_coverage_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate monthly coverage by country, label and source, with subtotals for each."""
    return profile_analysis.roll_up_coverage(_read_published_labels(spark, inputs))


def gender_balance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the female-to-male ratio of published labels by month, country and source."""
    return profile_analysis.gender_balance(_read_published_labels(spark, inputs))


def _read_published_labels(
    spark: SparkSession, inputs: Inputs, country: str | None = None
) -> DataFrame:
    return profile_analysis.get_published_labels(
        read_table(spark, inputs, "profile_history"), country
    )
