"""Vote jobs: assign age labels by a trust-weighted vote across apps, and tune its parameters."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwise.domain import (
    AGE_BRACKETS,
    NEIGHBOR_WEIGHT,
    VOTE_THRESHOLD,
    VOTE_THRESHOLDS,
    month_end,
    apply_label_overrides,
)
from panelwise.functions.labels import age_to_bracket
from panelwise.operators import (
    bundles,
    propagation,
    quality,
    scores,
    vote_analysis,
    voting,
)
from panelwise.operators.months import Month, list_months, filter_by_months, with_period
from panelwise.plans.inputs import (
    read_measurements,
    read_observations,
    read_panel,
    read_prior,
    read_run_files,
    read_voted_ages,
    read_votes,
)
from panelwise.sources.inline import empty_table
from panelwise.sources.scratch import resolve_output_folder
from panelwise.sources.sinks import DatePartitionedTable, write_result
from panelwise.sources.tables import Inputs, read_table

MONTHLY_LABELS_SCHEMA = "uid BIGINT, label STRING, score DOUBLE, period DATE"
# Incorrect device clocks spread a few records over many months. A month with at most this fraction
# of the largest month's row count is considered sparse and does not justify a separate scan.
SPARSE_MONTH_SHARE = 0.1


def infer_age_by_vote(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    threshold: float = VOTE_THRESHOLD,
    bracket_thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Assign each user an age bracket by a vote of their records, weighted by app rating.

    The bracket with the highest summed rating is selected, with ties going to the youngest. It is
    assigned only if that sum is strictly above ``threshold``, or the bracket's override in
    ``bracket_thresholds``. The result overwrites the ``voted_age_labels`` table.
    """
    thresholds = apply_label_overrides(
        dict.fromkeys(AGE_BRACKETS, threshold), bracket_thresholds
    )
    labels = read_voted_ages(spark, inputs, thresholds)
    return write_result(
        labels, f"{resolve_output_folder(spark, output)}/voted_age_labels"
    )


def monthly_vote_backfill(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    threshold: float = VOTE_THRESHOLD,
    rerun: Sequence[date] = (),
    months_per_pass: int = 3,
) -> DataFrame:
    """Backfill each month's voted age labels from the records seen in that month.

    Months already in ``monthly_age_labels`` are skipped, so an interrupted backfill can resume. To
    recompute a month, pass any of its dates in ``rerun``. ``months_per_pass`` sets the batch size:
    larger batches need fewer scans, while smaller ones lose less work on interruption.
    """
    table = DatePartitionedTable(
        spark, f"{resolve_output_folder(spark, output)}/monthly_age_labels", "period"
    )
    ratings = read_table(spark, inputs, "bundle_ratings")
    observations = with_period(read_observations(spark, inputs))

    months = list_months(observations)
    rerun_periods = {str(month_end(day)) for day in rerun}
    if empty_periods := rerun_periods - {month.name for month in months}:
        table.replace(empty_table(spark, MONTHLY_LABELS_SCHEMA), empty_periods)
    for batch in _batch_pending_months(
        months, table.dates() - rerun_periods, months_per_pass
    ):
        claims = filter_by_months(observations, batch)
        labels = voting.infer_age(claims, ratings, threshold, by=["period", "uid"])
        table.replace(labels.drop("votes"), [month.name for month in batch])
    return table.read(MONTHLY_LABELS_SCHEMA).select("period", "uid", "label", "score")


def vote_sweep_report(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    by_position: bool = False,
) -> DataFrame:
    """Report the vote's panel accuracy and coverage per run, threshold and bracket.

    ``by_position`` matches panel rows by order, for files with nonstandard segment names.
    """
    sweep = quality.vote_sweep(*read_run_files(spark, inputs, "vote", by_position))
    return write_result(
        sweep, f"{resolve_output_folder(spark, output)}/vote_sweep_report"
    )


def vote_threshold_sweep(
    spark: SparkSession, inputs: Inputs, *, thresholds: Sequence[int] = VOTE_THRESHOLDS
) -> DataFrame:
    """Compute the vote's coverage and panel accuracy at each threshold from user-level records."""
    top_brackets = voting.vote_leaders(read_votes(spark, inputs))
    return vote_analysis.threshold_sweep(
        top_brackets, read_panel(spark, inputs), thresholds
    )


def vote_label_mix(
    spark: SparkSession,
    inputs: Inputs,
    *,
    thresholds: Sequence[int] = VOTE_THRESHOLDS,
    prior: Mapping[str, float] | None = None,
    population_segment: str | None = None,
) -> DataFrame:
    """Compare the distribution of voted labels at each threshold with the population prior.

    A ``lift`` far below 1 suggests lowering that bracket's threshold. The prior can be passed as
    shares in ``prior``, or as the name of an ``audience_stats`` segment in ``population_segment``.
    """
    top_brackets = voting.vote_leaders(read_votes(spark, inputs))
    population = read_prior(spark, inputs, prior, population_segment)
    return bundles.compute_label_distribution(
        vote_analysis.coverage_by_threshold(top_brackets, thresholds), population
    )


def vote_settings_grid(
    spark: SparkSession, inputs: Inputs, *, threshold: float = VOTE_THRESHOLD
) -> DataFrame:
    """Evaluate vote coverage and accuracy by neighbour weight, with and without deduplication."""
    return vote_analysis.evaluate_settings_grid(
        read_observations(spark, inputs),
        read_measurements(spark, inputs),
        read_panel(spark, inputs),
        threshold=threshold,
    )


def held_out_vote_accuracy(
    spark: SparkSession, inputs: Inputs, *, neighbor_weight: float = NEIGHBOR_WEIGHT
) -> DataFrame:
    """Compute held-out vote accuracy, labelling each panel user with ratings from other users only.

    Rating the apps and evaluating the vote on the same users would overestimate accuracy.
    """
    panel = read_panel(spark, inputs)
    return vote_analysis.held_out_accuracy(
        read_observations(spark, inputs), panel, neighbor_weight
    )


def rating_refresh_impact(
    spark: SparkSession, inputs: Inputs, *, threshold: float = VOTE_THRESHOLD
) -> DataFrame:
    """Count the users who would gain, lose or change their age label after a ratings refresh."""
    merged_ratings = bundles.upsert_ratings(
        read_table(spark, inputs, "bundle_ratings"),
        bundles.bundle_ratings(read_measurements(spark, inputs)),
    )
    return vote_analysis.refresh_impact(
        read_observations(spark, inputs), merged_ratings, threshold
    )


def bundle_removal_impact(
    spark: SparkSession, inputs: Inputs, *, threshold: float = VOTE_THRESHOLD
) -> DataFrame:
    """For each app, count users who would lose or change their age label if it alone is removed."""
    return vote_analysis.removal_impact(read_votes(spark, inputs), threshold)


def age_model_comparison(
    spark: SparkSession, inputs: Inputs, *, threshold: float = VOTE_THRESHOLD
) -> DataFrame:
    """Compare the coverage and accuracy of labels from stored ages, the classifier and the vote."""
    stored_labels = read_table(spark, inputs, "user_store").select(
        "uid", age_to_bracket().alias("label")
    )
    age_scores = read_table(spark, inputs, "model_scores").filter("attribute = 'age'")
    labels_by_model = {
        "stored": stored_labels.dropna(),
        "classifier": scores.assign_label(scores.get_top_predictions(age_scores)),
        "vote": read_voted_ages(spark, inputs, threshold),
    }
    return vote_analysis.compare_age_models(labels_by_model, read_panel(spark, inputs))


def age_propagation(
    spark: SparkSession,
    inputs: Inputs,
    *,
    threshold: float = VOTE_THRESHOLD,
    iterations: int = 5,
) -> DataFrame:
    """Propagate voted age labels to unlabelled users through shared apps."""
    users = read_table(spark, inputs, "user_store")
    return propagation.propagate_ages(
        users, read_voted_ages(spark, inputs, threshold), iterations
    )


def _batch_pending_months(
    months: list[Month], completed_periods: set[str], months_per_pass: int
) -> Iterator[list[Month]]:
    """Yield pending months in batches of ``months_per_pass``.

    Sparse months are included but do not count towards the batch size.
    """
    max_sparse_rows = SPARSE_MONTH_SHARE * max(
        (month.rows for month in months), default=0
    )
    batch = []
    for month in (month for month in months if month.name not in completed_periods):
        batch.append(month)
        if sum(m.rows > max_sparse_rows for m in batch) >= months_per_pass:
            yield batch
            batch = []
    if batch:
        yield batch
