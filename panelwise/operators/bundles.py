"""Accuracy, coverage and trust ratings for each app (bundle) and age bracket it claims."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import (
    ACCURACY_LEVELS,
    AGE_SHARE_COLUMNS,
    AGE_BRACKETS,
    NEIGHBOR_WEIGHT,
    POPULATION_AGE_MIX,
    TRUST_THRESHOLD,
)
from panelwise.functions.evaluation import once
from panelwise.functions.labels import (
    get_adjacent_brackets,
    lookup_expr,
    lookup_constant,
)
from panelwise.functions.numeric import (
    exceeds,
    finite_or_null,
    round_to_nine_decimals,
    ratio,
)
from panelwise.functions.segment_names import extract_bundle_id, extract_bundle_label
from panelwise.operators.ranking import get_top_n_per_group
from panelwise.operators.segments import (
    with_age_marginals,
    deduplicate_by_max_matched,
    with_label_accuracy,
)
from panelwise.operators.skew import join_lookup
from panelwise.operators.totals import (
    share_of_total,
    sum_above_thresholds,
    sum_over_grid,
)

# A claim is a (bundle, bracket) pair: the key for measurements, counts and ratings.
CLAIM_KEYS = ["bundle", "label"]


def parse_bundle_measurements(stats: DataFrame) -> DataFrame:
    """Add ``bundle``, ``label``, age shares and ``accuracy`` to bundle segment stats.

    Rows whose name does not end in an adult bracket are dropped.
    """
    parsed = stats.withColumns(
        {"bundle": extract_bundle_id(), "label": once(extract_bundle_label())}
    )
    return with_label_accuracy(with_age_marginals(parsed.filter("label IS NOT NULL")))


def filter_quality(
    df: DataFrame, threshold: float, value_col: str = "accuracy"
) -> DataFrame:
    """Keep rows where ``value_col`` is finite and exceeds ``threshold`` at nine decimals."""
    return df.filter(
        finite_or_null(value_col).isNotNull() & exceeds(value_col, threshold)
    )


def matched_by_label(measurements: DataFrame) -> DataFrame:
    """Count measured segments and matched users per bracket, with zeros for empty brackets."""
    measures = {"segments": "1", "matched": "matched"}
    return sum_over_grid(measurements, {"label": AGE_BRACKETS}, measures)


def join_coverage(measurements: DataFrame, coverage: DataFrame) -> DataFrame:
    """Inner-join measurements to coverage rows on the claim keys (many-to-many).

    Both sides are joined directly from their scans, so adaptive query execution (AQE) can split
    skewed partitions on either side.
    """
    joined = measurements.join(coverage, CLAIM_KEYS)
    return joined.select(*CLAIM_KEYS, "accuracy", "matched", "coverage")


def join_summed_coverage(measurements: DataFrame, coverage: DataFrame) -> DataFrame:
    """Like :func:`join_coverage`, but sum coverage per claim first; ``pairs`` is its row count."""
    coverage_totals = coverage.groupBy(CLAIM_KEYS).agg(
        F.expr("count(*) AS pairs"), F.expr("sum(coverage) AS coverage")
    )
    return join_lookup(
        measurements.select(*CLAIM_KEYS, "accuracy", "matched"),
        coverage_totals,
        CLAIM_KEYS,
    )


def compute_coverage_curve(
    joined: DataFrame, thresholds: Sequence[int] = ACCURACY_LEVELS
) -> DataFrame:
    """Sum pairs and coverage per bracket for the bundles above each accuracy threshold.

    A user counts once for every bundle that covers them.
    """
    measures = {"pairs": "pairs", "coverage": "coverage"}
    return sum_above_thresholds(
        joined, "accuracy", thresholds, {"label": AGE_BRACKETS}, measures
    )


def compute_label_distribution(
    curve: DataFrame, prior: Mapping[str, float] = POPULATION_AGE_MIX
) -> DataFrame:
    """Compute each bracket's coverage share per threshold and its ``lift`` over ``prior``."""
    shares = curve.select(
        "threshold_pct",
        "label",
        share_of_total("coverage", ["threshold_pct"]).alias("share"),
        lookup_constant(prior).alias("prior"),
    )
    return shares.withColumn("lift", ratio("share", "prior"))


def get_top_trusted_bundles(
    measurements: DataFrame,
    coverage: DataFrame,
    n: int,
    threshold: float = TRUST_THRESHOLD,
) -> DataFrame:
    """Return each bracket's top ``n`` bundles by coverage with accuracy above ``threshold``.

    Duplicate measurements are resolved by highest ``matched``, then by lowest accuracy.
    """
    valid = measurements.select(*CLAIM_KEYS, "matched", "accuracy").filter(
        "accuracy IS NOT NULL"
    )
    deduplicated = deduplicate_by_max_matched(valid, CLAIM_KEYS).withColumn(
        "accuracy", round_to_nine_decimals("accuracy")
    )
    max_coverage = (
        coverage.groupBy(CLAIM_KEYS).agg(F.expr("max(coverage) AS coverage")).dropna()
    )
    trusted = filter_quality(deduplicated, threshold).join(max_coverage, CLAIM_KEYS)
    ranked = get_top_n_per_group(
        trusted, ["label"], [F.desc("coverage"), F.desc("accuracy"), "bundle"], n
    )
    return ranked.select("label", "place", "bundle", "accuracy", "coverage")


def with_rating(
    shares: DataFrame, neighbor_weight: float | str = NEIGHBOR_WEIGHT
) -> DataFrame:
    """Add ``rating``: the claimed bracket's share plus the weighted shares of adjacent brackets.

    ``neighbor_weight`` is a number or a SQL expression. Non-finite ratings become null.
    """
    rating_exprs = {
        bracket: f"{share_col} + double({neighbor_weight}) * "
        f"({' + '.join(AGE_SHARE_COLUMNS[neighbor] for neighbor in get_adjacent_brackets(bracket))})"
        for bracket, share_col in AGE_SHARE_COLUMNS.items()
    }
    return shares.withColumn("rating", once(lookup_expr(rating_exprs))).withColumn(
        "rating", finite_or_null("rating")
    )


def bundle_ratings(
    measurements: DataFrame, neighbor_weight: float = NEIGHBOR_WEIGHT
) -> DataFrame:
    """Return one non-null rating per claim, chosen by highest ``matched``, then lowest rating."""
    rated = with_rating(measurements, neighbor_weight).filter("rating IS NOT NULL")
    return deduplicate_by_max_matched(
        rated.select(*CLAIM_KEYS, "matched", "rating"), CLAIM_KEYS
    ).drop("matched")


def upsert_ratings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` ratings, keeping each claim's ``previous`` rating.

    ``action`` records whether the claim was ``inserted``, ``updated`` or ``kept``.
    """
    previous = existing.selectExpr(*CLAIM_KEYS, "rating AS previous", "true AS listed")
    return previous.join(updates, CLAIM_KEYS, "full").selectExpr(
        *CLAIM_KEYS,
        "coalesce(rating, previous) AS rating",
        "CASE WHEN rating IS NULL THEN 'kept' WHEN listed THEN 'updated' "
        "ELSE 'inserted' END AS action",
        "previous",
    )
