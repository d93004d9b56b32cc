"""Validation jobs: measure label accuracy after blending supplied and predicted labels.

``inputs`` can point to Parquet tables or to the panel's headerless text files.
"""

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators import blending, quality
from panelwise.plans.inputs import read_run_files
from panelwise.sources.scratch import checkpoint, resolve_output_folder
from panelwise.sources.sinks import write_result
from panelwise.sources.tables import Inputs, read_table


def source_validation_report(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    weighting: str = "true_class",
    by_position: bool = False,
) -> DataFrame:
    """Report per-source accuracy, blended accuracy and true-positive rate by run and bracket.

    Blending requires shares and coverage for all twelve (bracket, source) cells. Incomplete runs
    are excluded and written to ``incomplete_validation_runs``. ``weighting`` is ``true_class`` or
    ``segment``. ``by_position`` matches panel rows by order, for files with nonstandard segment
    names.
    """
    output = resolve_output_folder(spark, output)
    stats, counts = read_run_files(spark, inputs, "validation", by_position)
    cells = checkpoint(blending.build_weighted_cells(stats, counts))
    metrics = blending.build_source_validation(cells, weighting)
    incomplete_runs = blending.find_incomplete_runs(stats, counts, cells)
    write_result(incomplete_runs, f"{output}/incomplete_validation_runs")
    return write_result(metrics, f"{output}/source_validation_report")


def validation_gender_accuracy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the accuracy of supplied and predicted labels per validation run and gender."""
    stats = read_table(spark, inputs, "audience_stats", "validation")
    return quality.parse_gender_segments(stats).select(
        "run_id", "label", "source", "matched", "accuracy"
    )


def source_mix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the blend weights: the share of each run's age labels by bracket and source."""
    return blending.source_mix(read_table(spark, inputs, "run_counts", "validation"))


def weighted_confusion(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the coverage-weighted confusion matrix of the two sources under both weightings."""
    cells = blending.build_weighted_cells(*read_run_files(spark, inputs, "validation"))
    return blending.weighted_confusion(cells)


def tpr_by_bracket(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each bracket's true-positive rate under both weightings for comparison."""
    return blending.tpr_by_bracket(weighted_confusion(spark, inputs))
