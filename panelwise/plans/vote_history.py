"""Monthly vote jobs: replay the rating cycle and identify the causes of coverage loss."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.domain import NEIGHBOR_WEIGHT, VOTE_THRESHOLD
from panelwise.models.predictions import is_held_out
from panelwise.operators import bundles, measure, vote_history, voting
from panelwise.operators.months import list_months, filter_by_months, with_period
from panelwise.plans.inputs import read_observations, read_panel
from panelwise.sources import schemas
from panelwise.sources.scratch import checkpoint, resolve_output_folder
from panelwise.sources.sinks import DatePartitionedTable, write_result
from panelwise.sources.tables import Inputs, read_table
from panelwise.sources.versioned import VersionedTable

MONTHLY_RATINGS_SCHEMA = f"{schemas.TABLES['bundle_ratings']}, previous DOUBLE"
CYCLE_METRICS_SCHEMA = (
    "rating_list STRING, rated_pairs BIGINT, coverage BIGINT, matched BIGINT, accuracy DOUBLE, "
    "period DATE"
)


def monthly_rating_cycle(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    threshold: float = VOTE_THRESHOLD,
    neighbor_weight: float = NEIGHBOR_WEIGHT,
) -> DataFrame:
    """Replay each monthly ratings refresh and measure its effect on that month's vote.

    Each month's claims are rated on 80% of the panel, and the votes with stale and refreshed
    ratings are evaluated on the held-out 20%. ``monthly_ratings`` stores one version per month,
    numbered yyyymmdd; jobs that read it as ``bundle_ratings`` get the latest version. Refreshed
    labels are written to ``refreshed_age_labels``. An interrupted run resumes from the first
    incomplete month.
    """
    output = resolve_output_folder(spark, output)
    ratings_table = VersionedTable(
        spark, f"{output}/monthly_ratings", MONTHLY_RATINGS_SCHEMA
    )
    labels_table = DatePartitionedTable(
        spark, f"{output}/refreshed_age_labels", "period"
    )
    metrics_table = DatePartitionedTable(
        spark, f"{output}/monthly_rating_cycle", "period"
    )
    observations = with_period(read_observations(spark, inputs))
    panel = read_panel(spark, inputs)
    train_panel = panel.filter(~is_held_out())
    held_out_ages = measure.get_panel_ages(panel.filter(is_held_out()))

    completed_periods = metrics_table.dates()
    for month in (
        month
        for month in list_months(observations)
        if month.name not in completed_periods
    ):
        claim_counts = checkpoint(
            voting.count_claim_records(filter_by_months(observations, [month]))
        )
        if month.number not in (versions := ratings_table.versions()):
            current_ratings = (
                ratings_table.read()
                if versions
                else read_table(spark, inputs, "bundle_ratings")
            )
            new_ratings = measure.measure_claims(
                claim_counts, train_panel, neighbor_weight
            )
            ratings_table.write(
                bundles.upsert_ratings(current_ratings, new_ratings), month.number
            )
        ratings = ratings_table.read_versions([month.number])

        votes = checkpoint(
            vote_history.stale_and_refreshed_votes(claim_counts, ratings, threshold)
        )
        labels = votes.selectExpr("uid", "refreshed AS label", "score").dropna(
            subset="label"
        )
        labels_table.replace(labels.select("*", month.period), [month.name])
        month_metrics = vote_history.compute_refresh_metrics(
            votes, ratings, held_out_ages
        )
        metrics_table.replace(month_metrics.select("*", month.period))
    all_metrics = metrics_table.read(CYCLE_METRICS_SCHEMA)
    return all_metrics.select("period", *all_metrics.drop("period").columns)


def coverage_loss_causes(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    threshold: float = VOTE_THRESHOLD,
) -> DataFrame:
    """List every user who lost the previous month's voted age label, with the cause.

    The cause is ``not_seen``, ``no_claim``, ``unrated``, ``partly_unrated`` or ``below_threshold``;
    ``unrated`` and ``partly_unrated`` mean the ratings need a refresh. The users are written to
    ``lost_labels``, and counts per period, old label and cause to ``lost_label_counts``.
    """
    output = resolve_output_folder(spark, output)
    records = with_period(read_table(spark, inputs, "supply_records"))
    lost_labels = vote_history.lost_labels(
        records, read_table(spark, inputs, "bundle_ratings"), threshold
    )
    result = write_result(lost_labels, f"{output}/lost_labels")
    counts = result.groupBy("period", "old_label", "cause").count()
    write_result(
        counts.withColumnRenamed("count", "users"), f"{output}/lost_label_counts"
    )
    return result
