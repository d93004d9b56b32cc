"""Panel jobs: export audience segments and measure them against the panel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwise.domain import (
    ALL_LABELS,
    AGE_BRACKETS,
    DEFAULT_PERIOD,
    GENDERS,
    HOME_COUNTRY,
    SCORE_THRESHOLDS,
    VOTE_THRESHOLDS,
)
from panelwise.operators import audiences, measure, reweighting, voting
from panelwise.operators.profiles import get_latest_profile
from panelwise.plans.inputs import read_panel, read_votes, read_top_predictions
from panelwise.sources.panel_files import (
    write_audience_stats,
    write_sweep_counts,
    write_threshold_counts,
    write_uid_lists,
)
from panelwise.sources.scratch import checkpoint, resolve_output_folder
from panelwise.sources.tables import Inputs, read_table


def sweep_segment_export(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    period: date = DEFAULT_PERIOD,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Export the segments of a score threshold sweep as uid lists and return their sizes.

    Each non-empty segment is written to a folder of the same name in ``sweep_segments``.
    ``sweep_counts`` gets one file per gender with a count per threshold. Gender segments are
    restricted to ``country``.
    """
    output = resolve_output_folder(spark, output)
    users = read_table(spark, inputs, "user_store")
    top_predictions = checkpoint(
        audiences.filter_sweep_predictions(
            read_top_predictions(spark, inputs), users, country
        )
    )
    segment_name = audiences.score_segment_name(period, country)

    members = audiences.assign_sweep_segments(
        top_predictions, segment_name, SCORE_THRESHOLDS
    )
    write_uid_lists(members, f"{output}/sweep_segments")
    segment_sizes = checkpoint(
        audiences.compute_sweep_coverage(
            top_predictions, segment_name, ALL_LABELS, SCORE_THRESHOLDS
        )
    )
    write_threshold_counts(segment_sizes, f"{output}/sweep_counts", GENDERS)
    return segment_sizes


def vote_segment_export(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Export the segments of a vote threshold sweep as uid lists and return their sizes.

    The vote sweep report takes two inputs: the panel's measurement of ``vote_segments`` and the
    segment sizes in ``vote_counts_csv``.
    """
    output = resolve_output_folder(spark, output)
    vote_results = voting.vote_leaders(read_votes(spark, inputs))
    top_labels = checkpoint(vote_results.select("uid", "label", "score"))
    segment_name = audiences.vote_segment_name()

    members = audiences.assign_sweep_segments(top_labels, segment_name, VOTE_THRESHOLDS)
    write_uid_lists(members, f"{output}/vote_segments")
    segment_sizes = checkpoint(
        audiences.compute_sweep_coverage(
            top_labels, segment_name, AGE_BRACKETS, VOTE_THRESHOLDS
        )
    )
    write_sweep_counts(segment_sizes, f"{output}/vote_counts_csv")
    return segment_sizes


def training_label_sample(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Draw an equal-sized random sample per supplied age label for validation against the panel.

    Users are sampled from the latest profile. Each sample is written to ``label_samples`` as a
    uid list under its segment name. Sampling is deterministic for a given seed and input.
    """
    latest_profile = get_latest_profile(read_table(spark, inputs, "profile_history"))
    supplied_ages = latest_profile.filter("attribute = 'age' AND source = 'cs'")
    sample = checkpoint(audiences.sample_age_labels(supplied_ages, size, seed))
    write_uid_lists(sample, f"{resolve_output_folder(spark, output)}/label_samples")
    return sample


def measure_segments(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Join segment members to the panel and write segment stats in the panel's 17-column format."""
    members = read_table(spark, inputs, "segment_members")
    stats = checkpoint(measure.measure_segments(members, read_panel(spark, inputs)))
    write_audience_stats(
        stats, f"{resolve_output_folder(spark, output)}/segment_stats_tsv"
    )
    return stats


def panel_reweighting(
    spark: SparkSession, inputs: Inputs, *, iterations: int = 20
) -> DataFrame:
    """Estimate the gender and age distribution of the full user base from panel users.

    The panel overrepresents some countries and operating systems, so its users are reweighted by
    raking to match the user store's marginal totals for both.
    """
    users = read_table(spark, inputs, "user_store")
    return reweighting.compute_reweighted_distribution(
        users, read_panel(spark, inputs), iterations
    )
