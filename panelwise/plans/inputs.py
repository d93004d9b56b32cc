"""Input readers and preprocessing shared across job modules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelwise.domain import (
    AGE_BRACKETS,
    POPULATION_AGE_MIX,
    VOTE_THRESHOLD,
    apply_label_overrides,
)
from panelwise.operators import bundles, quality, scores, stats_checks, supply, voting
from panelwise.sources.tables import Inputs, read_table


def read_panel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the ground-truth gender and age bracket of panel users."""
    return read_table(spark, inputs, "panel_users")


def read_run_files(
    spark: SparkSession, inputs: Inputs, report: str, by_position: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the panel stats and analyst counts for one report across all runs.

    With ``by_position``, rows are identified by their position in name order instead of by name.
    """
    stats = read_table(spark, inputs, "audience_stats", report)
    if by_position:
        stats = stats_checks.rename_by_position(stats, report)
    return stats, read_table(spark, inputs, "run_counts", report)


def read_measurements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read ``bundle_stats`` and derive each row's bundle, bracket, age shares and accuracy."""
    return bundles.parse_bundle_measurements(read_table(spark, inputs, "bundle_stats"))


def read_observations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the ``supply_records`` where a bundle reports an adult age, labelled by age bracket."""
    return supply.age_observations(read_table(spark, inputs, "supply_records"))


def read_votes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the age observations eligible for voting, joined to the stored bundle ratings."""
    observations = read_observations(spark, inputs).select("uid", *bundles.CLAIM_KEYS)
    return voting.join_ratings(
        observations, read_table(spark, inputs, "bundle_ratings")
    )


def read_voted_ages(
    spark: SparkSession,
    inputs: Inputs,
    threshold: float | Mapping[str, float] = VOTE_THRESHOLD,
) -> DataFrame:
    """Return the age labels inferred by voting with the stored bundle ratings."""
    ratings = read_table(spark, inputs, "bundle_ratings")
    return voting.infer_age(read_observations(spark, inputs), ratings, threshold)


def read_top_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the highest-scoring label per user and attribute from ``model_scores``."""
    return scores.get_top_predictions(read_table(spark, inputs, "model_scores"))


def read_prior(
    spark: SparkSession,
    inputs: Inputs,
    overrides: Mapping[str, float] | None,
    segment: str | None,
) -> dict[str, float]:
    """Return the population share of each age bracket, with ``overrides`` applied.

    Defaults come from the age distribution of ``segment`` in the latest ``audience_stats`` run that
    has one, or from the built-in distribution if no segment is given.
    """
    if segment is None:
        return apply_label_overrides(POPULATION_AGE_MIX, overrides)
    priors = quality.get_population_priors(
        read_table(spark, inputs, "audience_stats"), segment=segment
    )
    if (latest := priors.dropna().sort("run_id", ascending=False).first()) is None:
        raise ValueError(f"No run has a usable segment named {segment!r}")
    return apply_label_overrides(
        {bracket: latest[f"prior{bracket}"] for bracket in AGE_BRACKETS}, overrides
    )
