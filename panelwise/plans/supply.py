"""Supply jobs: ingest app-supplied records and measure their quality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwise.domain import NEIGHBOR_WEIGHT
from panelwise.functions.dates import to_epoch_day, within_utc_days
from panelwise.functions.labels import is_one_of
from panelwise.operators import measure, propagation, supply
from panelwise.operators.bundles import CLAIM_KEYS
from panelwise.plans.inputs import read_observations, read_panel
from panelwise.sources.panel_files import write_bundle_coverage
from panelwise.sources.scratch import checkpoint, resolve_output_folder
from panelwise.sources.sinks import DatePartitionedTable, write_result
from panelwise.sources.tables import Inputs, read_table


def supply_record_intake(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    load_dates: Sequence[date] = (),
) -> DataFrame:
    """Validate raw app records, quarantine those unusable for age labels, and count each outcome.

    Records are written with their ``outcome`` to ``screened_records``, partitioned by ``status``
    (``accepted`` or ``quarantined``) and load date. Only the dates in the input, or the given
    ``load_dates``, are overwritten. The input is scanned once; the counts are computed from three
    narrow columns of the written table.
    """
    validated = supply.validate_records(read_table(spark, inputs, "supply_records"))
    if load_dates:
        first_day = to_epoch_day(min(load_dates))
        last_day = to_epoch_day(max(load_dates))
        in_date_range = within_utc_days("received_at", first_day, last_day)
        validated = validated.filter(in_date_range & is_one_of("load_date", load_dates))
    with_status = validated.selectExpr(
        "*", "IF(outcome = 'accepted', outcome, 'quarantined') AS status"
    )

    path = f"{resolve_output_folder(spark, output)}/screened_records"
    table = DatePartitionedTable(spark, path, "load_date", section="status")
    replaced_dates = table.replace(
        with_status.hint("rebalance", "load_date"), load_dates
    )
    return checkpoint(
        supply.count_outcomes(table.read(with_status.schema.toDDL(), replaced_dates))
    )


def supplied_gender_labels(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Assign each user a gender by majority vote of their records. Ties get no label."""
    labels = supply.supplied_genders(read_table(spark, inputs, "supply_records"))
    return write_result(
        labels, f"{resolve_output_folder(spark, output)}/supplied_gender_labels"
    )


def count_bundle_coverage(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Count distinct users per app and claimed bracket, and write the coverage file."""
    coverage = checkpoint(
        measure.count_coverage(read_observations(spark, inputs), CLAIM_KEYS)
    )
    write_bundle_coverage(
        coverage, f"{resolve_output_folder(spark, output)}/bundle_coverage_csv"
    )
    return coverage


def measure_bundle_brackets(
    spark: SparkSession, inputs: Inputs, *, neighbor_weight: float = NEIGHBOR_WEIGHT
) -> DataFrame:
    """Measure the age distribution, accuracy and rating of each app's claims against the panel."""
    panel = read_panel(spark, inputs)
    return measure.measure_claims(
        read_observations(spark, inputs), panel, neighbor_weight
    )


def iterative_bundle_trust(
    spark: SparkSession, inputs: Inputs, *, iterations: int = 10
) -> DataFrame:
    """Estimate the trust in each app's claims without a panel, from agreement with other apps."""
    return propagation.estimate_bundle_trust(
        read_observations(spark, inputs), iterations
    )


def age_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find users whose records claim conflicting age brackets, which the vote must resolve."""
    return supply.age_conflicts(read_observations(spark, inputs))


def unreached_users(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find known users with no app-supplied age, who cannot be labelled by the vote."""
    return supply.unreached_users(
        read_table(spark, inputs, "user_store"),
        read_table(spark, inputs, "supply_records"),
    )


def unrated_supply(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find unrated (app, bracket) pairs and count the users left without a vote as a result."""
    ratings = read_table(spark, inputs, "bundle_ratings")
    return supply.find_unrated_claims(read_observations(spark, inputs), ratings)
