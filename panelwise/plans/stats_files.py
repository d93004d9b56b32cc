"""Jobs that validate, parse and preview the panel's result files across all runs."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators import segments, stats_checks
from panelwise.operators.segments import FILE_KEYS
from panelwise.operators.totals import union_all
from panelwise.sources.scratch import resolve_output_folder
from panelwise.sources.sinks import write_result
from panelwise.sources.tables import Inputs, read_table


def stats_row_validation(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    tolerance: float = stats_checks.SUM_TOLERANCE,
) -> DataFrame:
    """Validate the distributions in each panel row and count rows per file and verdict.

    Invalid rows are written to ``quarantined_stats`` with their verdict.
    """
    validated = stats_checks.validate_rows(_read_stats(spark, inputs), tolerance)
    invalid_rows = validated.filter("verdict != 'ok'")
    write_result(
        invalid_rows, f"{resolve_output_folder(spark, output)}/quarantined_stats"
    )
    return stats_checks.count_verdicts(validated)


def report_completeness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find missing, duplicate and unexpected segments in each run's vote and monthly files."""
    return stats_checks.find_segment_mismatches(_read_stats(spark, inputs))


def parse_segment_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse the label, source, threshold, date and country from each segment name."""
    return stats_checks.parse_segment_keys(_read_stats(spark, inputs))


def label_by_position(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Label the rows of monthly and validation files by position when sorted by segment name.

    This is the fallback for files whose segment names cannot be parsed. One missing row shifts all
    later labels, so check completeness first.
    """
    return union_all(
        stats_checks.label_by_position(_read_stats(spark, inputs, report), report)
        for report in ("monthly", "validation")
    )


def first_segments(spark: SparkSession, inputs: Inputs, *, rows: int = 5) -> DataFrame:
    """Preview each file's first segments by name and top segments by matched users."""
    return stats_checks.select_top_segments(_read_stats(spark, inputs), rows)


def best_measurements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate and sort each file by segment, keeping the row with the most matched users."""
    return segments.sort_segments(
        segments.best_measurements(_read_stats(spark, inputs))
    )


def segment_age_profiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each segment's age distribution, summed over gender, in long format for charts."""
    marginals = segments.with_age_marginals(_read_stats(spark, inputs))
    return segments.unpivot_age_shares(marginals, [*FILE_KEYS, "segment", "matched"])


def _read_stats(
    spark: SparkSession, inputs: Inputs, report: str | None = None
) -> DataFrame:
    return read_table(spark, inputs, "audience_stats", report)
