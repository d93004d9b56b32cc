"""Monthly jobs: build and publish the profile and its scorecards."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.domain import (
    AGE_BRACKETS,
    DEFAULT_PERIOD,
    HOME_COUNTRY,
    SCORE_THRESHOLDS,
    VOTE_THRESHOLD,
    VOTE_THRESHOLDS,
    month_end,
    apply_label_overrides,
)
from panelwise.operators import profile_analysis, profiles, quality, tuning
from panelwise.operators.measure import get_panel_ages
from panelwise.operators.scores import get_top_predictions
from panelwise.operators.voting import vote_leaders
from panelwise.plans.bundles import bundle_rating_refresh
from panelwise.plans.inputs import read_panel, read_prior, read_run_files, read_votes
from panelwise.sources.scratch import checkpoint, resolve_output_folder
from panelwise.sources.sinks import DatePartitionedTable, write_result
from panelwise.sources.tables import Inputs, read_table
from panelwise.sources.versioned import VersionedTable

PROFILE = "uid BIGINT, attribute STRING, label STRING, source STRING, country STRING, period DATE"
CURRENT_PROFILE = f"{PROFILE}, first_period DATE, periods BIGINT, label_changes BIGINT"


def monthly_profile_build(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    period: date = DEFAULT_PERIOD,
    vote_threshold: float = VOTE_THRESHOLD,
    bracket_thresholds: Mapping[str, float] | None = None,
    score_thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Refresh ratings, merge supplied and predicted labels, and publish the monthly profile.

    Ratings are written first because stale ratings silently reduce coverage. Supplied labels take
    precedence over predicted ones, so the sources never overlap. The profile is validated before
    it overwrites only this period's partition of ``profiles``. An interrupted run is safe to retry.

    ``bracket_thresholds`` overrides ``vote_threshold`` per bracket, and ``score_thresholds``
    overrides the classifier's default threshold per label.
    """
    output = resolve_output_folder(spark, output)
    period = month_end(period)
    vote_thresholds = apply_label_overrides(
        dict.fromkeys(AGE_BRACKETS, vote_threshold), bracket_thresholds
    )
    ratings = bundle_rating_refresh(spark, inputs, output)
    records = read_table(spark, inputs, "supply_records")
    scores = read_table(spark, inputs, "model_scores")
    labels_by_source = {
        "cs": profiles.aggregate_supplied_labels(records, ratings, vote_thresholds),
        "pred": profiles.predicted_labels(scores, score_thresholds),
    }
    countries = read_table(spark, inputs, "user_store").select("uid", "country")
    profile = checkpoint(profiles.merge_sources(labels_by_source, countries))
    profiles.validate_unique_labels(profile)

    profiles_table = DatePartitionedTable(spark, f"{output}/profiles", "period")
    profiles_table.replace(profile.withColumn("period", F.lit(period)), [period])
    return profiles.filter_by_period(profiles_table.read(PROFILE), period)


def current_profile_upsert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert the monthly profiles, oldest first, into a table of each user's latest labels.

    ``current_profile`` gets one version per period, numbered yyyymmdd. Periods already applied are
    skipped, so the job is resumable and idempotent. A late-arriving period older than an applied
    one is rejected because it would overwrite newer labels.
    """
    path = f"{resolve_output_folder(spark, output)}/current_profile"
    current_table = VersionedTable(spark, path, CURRENT_PROFILE)
    history = read_table(spark, inputs, "profile_history")
    applied_versions = current_table.versions()
    for period in profiles.list_periods(history):
        version = int(f"{period:%Y%m%d}")
        if version not in applied_versions:
            monthly_profile = profiles.filter_by_period(history, period)
            current_table.write(
                profiles.apply_period(current_table.read(), monthly_profile), version
            )
    return current_table.read()


def source_overlap(
    spark: SparkSession,
    inputs: Inputs,
    *,
    vote_threshold: float = VOTE_THRESHOLD,
    score_thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Count users with supplied labels, predicted labels or both, with each source's accuracy."""
    records = read_table(spark, inputs, "supply_records")
    ratings = read_table(spark, inputs, "bundle_ratings")
    return profile_analysis.source_overlap(
        profiles.aggregate_supplied_labels(records, ratings, vote_threshold),
        profiles.predicted_labels(
            read_table(spark, inputs, "model_scores"), score_thresholds
        ),
        read_panel(spark, inputs),
    )


def profile_threshold_tuning(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    country: str = HOME_COUNTRY,
    vote_percents: Sequence[int] = VOTE_THRESHOLDS,
    model_percents: Sequence[int] = SCORE_THRESHOLDS,
    prior: Mapping[str, float] | None = None,
    population_segment: str | None = None,
) -> DataFrame:
    """Compute one country's profile coverage, accuracy and age distribution per threshold pair.

    The vote and model thresholds are tuned jointly because a higher vote threshold makes more users
    fall back to the classifier. ``lift`` compares the age distribution with the population's, given
    either as shares in ``prior`` or as a ``population_segment`` name from ``audience_stats``.
    """
    country_users = read_table(spark, inputs, "user_store").filter(
        F.col("country") == country
    )
    metrics = tuning.evaluate_threshold_pairs(
        country_users.select("uid").join(
            get_panel_ages(read_panel(spark, inputs)), "uid", "left"
        ),
        vote_leaders(read_votes(spark, inputs)),
        get_top_predictions(
            read_table(spark, inputs, "model_scores").filter("attribute = 'age'")
        ),
        vote_percents,
        model_percents,
        read_prior(spark, inputs, prior, population_segment),
    )
    return write_result(
        metrics, f"{resolve_output_folder(spark, output)}/profile_threshold_tuning"
    )


def monthly_age_scorecard(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    by_position: bool = False,
) -> DataFrame:
    """Compute accuracy, coverage and observed age shares per age label and source, with run totals.

    ``by_position`` identifies panel rows by position, for files with nonstandard segment names.
    """
    scorecard = quality.build_age_scorecard(
        *read_run_files(spark, inputs, "monthly", by_position)
    )
    return write_result(
        scorecard, f"{resolve_output_folder(spark, output)}/monthly_age_scorecard"
    )


def monthly_gender_scorecard(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    by_position: bool = False,
) -> DataFrame:
    """Compute accuracy and coverage per gender label and source, with run totals.

    ``by_position`` identifies panel rows by position, for files with nonstandard segment names.
    """
    scorecard = quality.build_gender_scorecard(
        *read_run_files(spark, inputs, "monthly", by_position)
    )
    return write_result(
        scorecard, f"{resolve_output_folder(spark, output)}/monthly_gender_scorecard"
    )


def scorecard_run_comparison(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    by_position: bool = False,
) -> DataFrame:
    """Compare each run's age and gender scorecards with those of the previous run.

    Requires only the panel stats and run counts, not user-level tables. Runs are ordered by
    ``run_id``. ``status`` indicates whether a row is in ``both`` runs, ``new`` or ``gone``.
    """
    run_inputs = read_run_files(spark, inputs, "monthly", by_position)
    scorecards = {
        "age": quality.build_age_scorecard(*run_inputs),
        "gender": quality.build_gender_scorecard(*run_inputs),
    }
    path = f"{resolve_output_folder(spark, output)}/scorecard_run_comparison"
    return write_result(quality.compute_scorecard_changes(scorecards), path)
