"""Benchmark jobs that evaluate training label quality and prediction quality by threshold.

``inputs`` can point to Parquet tables or to the panel's headerless text files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.domain import HOME_COUNTRY, SCORE_THRESHOLDS
from panelwise.operators import quality
from panelwise.sources import schemas
from panelwise.sources.inline import empty_table
from panelwise.sources.scratch import checkpoint, resolve_output_folder
from panelwise.sources.sinks import write_result
from panelwise.sources.tables import Inputs, has_table, read_count_files, read_table


def training_label_quality(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Report precision and recall of each age bracket's training labels, per run.

    Label quality limits classifier quality, so check this first.
    """
    metrics = quality.compute_precision_recall(_read_benchmark_stats(spark, inputs))
    return write_result(
        metrics, f"{resolve_output_folder(spark, output)}/training_label_quality"
    )


def gender_sweep_report(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    country: str = HOME_COUNTRY,
    female_counts: str | None = None,
    male_counts: str | None = None,
    thresholds: Sequence[int] = SCORE_THRESHOLDS,
) -> DataFrame:
    """Report the count and accuracy of gender predictions at each score threshold, per run.

    Accuracies come from the panel and from manual entries in ``run_counts``. Counts also come
    from ``run_counts``, unless overridden by ``female_counts`` or ``male_counts``. Those files
    hold one count per line in ``thresholds`` order, and make ``run_counts`` optional.
    """
    if (female_counts or male_counts) and not has_table(spark, inputs, "run_counts"):
        counts = empty_table(spark, schemas.TABLES["run_counts"])
    else:
        counts = read_table(spark, inputs, "run_counts", "benchmark")
    for label, path in {"f": female_counts, "m": male_counts}.items():
        if path is not None:
            masked_counts = counts.withColumn(
                "coverage", F.expr(f"IF(label = '{label}', NULL, coverage)")
            )
            counts = masked_counts.unionByName(
                read_count_files(spark, path, label, thresholds), True
            )
    sweep = quality.gender_sweep(_read_benchmark_stats(spark, inputs), counts, country)
    return write_result(
        sweep, f"{resolve_output_folder(spark, output)}/gender_sweep_report"
    )


def age_sweep_report(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    country: str = HOME_COUNTRY,
    population_segment: str | None = None,
) -> DataFrame:
    """Report accuracy and population-weighted recall of predicted brackets per threshold and run.

    Recall requires the country's population segment for the same date, or the run's row named
    ``population_segment``. Sweeps without it get a null recall and are written to
    ``runs_without_population``.
    """
    output = resolve_output_folder(spark, output)
    sweep = checkpoint(
        quality.age_sweep(
            _read_benchmark_stats(spark, inputs), country, population_segment
        )
    )
    write_result(
        quality.runs_without_population(sweep), f"{output}/runs_without_population"
    )
    return write_result(sweep.drop("stamp", "has_prior"), f"{output}/age_sweep_report")


def sweep_regressions(
    spark: SparkSession, inputs: Inputs, *, country: str = HOME_COUNTRY
) -> DataFrame:
    """Find the steps of an age sweep where a higher threshold lowers accuracy or recall.

    Higher-scoring predictions should be more accurate, so a regression suggests a poor classifier.
    """
    return quality.sweep_regressions(_read_benchmark_stats(spark, inputs), country)


def _read_benchmark_stats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs, "audience_stats", "benchmark")
