"""Streaming jobs over supply records sent by apps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.domain import AGE_BRACKETS, VOTE_THRESHOLD
from panelwise.functions.dates import utc_date, utc_month_end
from panelwise.functions.labels import score_exceeds_threshold
from panelwise.functions.numeric import ratio
from panelwise.operators import voting
from panelwise.operators.bundles import CLAIM_KEYS
from panelwise.operators.measure import count_against_panel, get_panel_ages
from panelwise.operators.supply import age_observations
from panelwise.sources.ledger import DailyAppendTable
from panelwise.sources.scratch import checkpoint, resolve_output_folder
from panelwise.sources.tables import (
    FILES_PER_BATCH,
    Inputs,
    build_stream_reader,
    read_table,
    stream_table,
)
from panelwise.sources.versioned import BatchTable, KeyedTable
from panelwise.streaming.batches import add_to_stored, run_batches, upsert_batches

AGE_VOTES_SCHEMA = "uid BIGINT, leader STRING, score DOUBLE, votes BIGINT, label STRING"
DAILY_COVERAGE_SCHEMA = (
    "seen_date DATE, label STRING, records BIGINT, users BIGINT, late_records BIGINT"
)
BUNDLE_ACCURACY_SCHEMA = "period DATE, bundle STRING, label STRING, matched BIGINT, correct BIGINT, accuracy DOUBLE"
_TALLIES_SCHEMA = "uid BIGINT, " + ", ".join(
    f"rating_coarse{bracket} DOUBLE, rating_fine{bracket} BIGINT, votes{bracket} BIGINT"
    for bracket in AGE_BRACKETS
)

# A record is late if its earliest arrival is more than this long after its event time.
LATENESS_THRESHOLD = timedelta(hours=24)


def stream_age_votes(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    threshold: float = VOTE_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each user's age vote and label as app records arrive.

    Each batch is joined to the ratings like a static table and stored as one tally per user. If
    the ratings are too large to broadcast, the batch is pre-aggregated by user and claim, and only
    that batch's hot keys are handled separately. A second stream sums the tallies using fixed-size
    state per user. ``label`` is set to ``leader`` when its score is strictly above ``threshold``,
    so the labelled rows match the output of the batch job.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/age_votes",
        AGE_VOTES_SCHEMA,
        ["uid"],
    )
    tally_table = BatchTable(spark, f"{table.path}/tallies", _TALLIES_SCHEMA)
    ratings = read_table(spark, inputs, "bundle_ratings")

    def append_tallies(batch_df: DataFrame, batch_id: int) -> None:
        tally_table.append(
            voting.sum_votes(voting.join_ratings(batch_df, ratings)), batch_id
        )

    claims = _stream_observations(spark, inputs, files_per_batch).select(
        "uid", *CLAIM_KEYS
    )
    run_batches(claims, f"{table.path}/tallies_checkpoint", append_tallies)
    if not tally_table.exists():
        return table.read()

    tally_stream = (
        build_stream_reader(spark, files_per_batch)
        .schema(_TALLIES_SCHEMA)
        .parquet(f"{table.path}/tallies/*")
    )
    sum_exprs = (F.sum(name).alias(name) for name in tally_stream.drop("uid").columns)
    leaders = voting.leaders_from_tallies(tally_stream.groupBy("uid").agg(*sum_exprs))
    votes = leaders.selectExpr("uid", "label AS leader", "score", "all_votes AS votes")
    label = F.when(score_exceeds_threshold(threshold), F.col("leader"))
    return upsert_batches(votes.withColumn("label", label), table)


def stream_daily_coverage(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain record and user counts per day and age bracket, handling late and duplicate rows.

    Rows that differ only in arrival time are duplicates. Each record is counted once, and each
    user once per day and bracket. A late record is reclassified as on time if a later file holds
    a duplicate that arrived on time. Previously seen records are stored by day in a history table;
    each batch reads only its own days and shuffles only its own users.
    """
    path = f"{resolve_output_folder(spark, output)}/daily_coverage"
    table = KeyedTable(spark, path, DAILY_COVERAGE_SCHEMA, ["seen_date", "label"])
    history_table = DailyAppendTable(spark, f"{path}/records")
    user_keys = ["day", "label", "uid"]
    record_keys = [*user_keys, "bundle", "age", "gender", "seen_micros"]
    max_delay_micros = LATENESS_THRESHOLD // timedelta(microseconds=1)
    observations = (
        _stream_observations(spark, inputs, files_per_batch)
        .filter("seen_at IS NOT NULL")
        .withColumn("day", F.unix_date(utc_date("seen_at")))
        .withColumn("seen_micros", F.unix_micros("seen_at"))
        .selectExpr(
            *record_keys,
            f"unix_micros(received_at) - {max_delay_micros} <= seen_micros AS on_time",
        )
    )

    def compute_coverage(batch_df: DataFrame, batch_id: int) -> DataFrame:
        history = history_table.earlier(batch_df, ["uid"], batch_id).withColumn(
            "old", F.lit(True)
        )
        combined = batch_df.withColumn("old", F.lit(False)).unionByName(history)
        deduplicated = checkpoint(
            combined.groupBy(record_keys).agg(
                F.expr("bool_or(on_time) AS on_time"),
                F.expr("bool_or(old) AS was_seen"),
                F.expr("bool_or(old) AND NOT bool_or(old AND on_time) AS was_late"),
            )
        )
        changes = deduplicated.filter("NOT was_seen OR was_late AND on_time")
        history_table.append(changes.select(batch_df.columns), batch_id)
        user_increments = deduplicated.groupBy(user_keys).agg(
            F.expr("count_if(NOT was_seen) AS records"),
            F.expr("int(NOT bool_or(was_seen)) AS users"),
            F.expr("count_if(NOT on_time) - count_if(was_late) AS late_records"),
        )
        increments = user_increments.groupBy(
            F.date_from_unix_date("day").alias("seen_date"), "label"
        ).agg(
            *(
                F.sum(name).alias(name)
                for name in user_increments.drop(*user_keys).columns
            )
        )
        return add_to_stored(increments, table)

    return upsert_batches(observations, table, compute_coverage)


def stream_bundle_accuracy(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor each app's monthly age accuracy against the panel to detect stale ratings.

    Each user is counted once per month, app and bracket, and late rows count toward their
    event-time month. Previously counted claims, which cover only panel users, are stored by month
    in a history table.
    """
    path = f"{resolve_output_folder(spark, output)}/bundle_accuracy"
    table = KeyedTable(spark, path, BUNDLE_ACCURACY_SCHEMA, ["period", *CLAIM_KEYS])
    history_table = DailyAppendTable(spark, f"{path}/claims")
    panel_ages = get_panel_ages(read_table(spark, inputs, "panel_users"))
    observations = _stream_observations(spark, inputs, files_per_batch).filter(
        "seen_at IS NOT NULL"
    )
    claim_stream = observations.select(
        F.unix_date(utc_month_end("seen_at")).alias("day"), *CLAIM_KEYS, "uid"
    )

    def compute_accuracy(batch_df: DataFrame, batch_id: int) -> DataFrame:
        claims = checkpoint(batch_df.distinct().join(panel_ages, "uid"))
        history = history_table.earlier(claims, ["uid"], batch_id)
        new_claims = checkpoint(claims.join(history, batch_df.columns, "left_anti"))
        history_table.append(new_claims, batch_id)
        monthly_claims = new_claims.withColumn("period", F.date_from_unix_date("day"))
        counts = count_against_panel(monthly_claims, table.keys)
        totals = add_to_stored(counts.drop("coverage"), table)
        return totals.withColumn("accuracy", ratio("correct", "matched"))

    return upsert_batches(claim_stream, table, compute_accuracy)


def _stream_observations(
    spark: SparkSession, inputs: Inputs, files_per_batch: int
) -> DataFrame:
    return age_observations(
        stream_table(spark, inputs, "supply_records", files_per_batch)
    )
