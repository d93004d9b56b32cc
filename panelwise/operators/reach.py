"""Distinct user reach of supplied age labels: exact, HyperLogLog and incremental per bundle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.domain import ACCURACY_LEVELS, AGE_BRACKETS, TOTAL_LABEL
from panelwise.functions.dates import utc_date
from panelwise.operators.bundles import CLAIM_KEYS
from panelwise.operators.ranking import get_top_n_per_group
from panelwise.operators.skew import SkewAwareGroups, join_lookup
from panelwise.operators.totals import expand_levels, sum_over_grid, with_level
from panelwise.sources.inline import inline_table
from panelwise.sources.scratch import cached, checkpoint

# A HyperLogLog sketch of 2**14 buckets takes at most 16 KB and has a standard error under 1%.
SKETCH_PRECISION = 14


def compute_distinct_reach_curve(
    observations: DataFrame,
    measurements: DataFrame,
    levels: Sequence[int] = ACCURACY_LEVELS,
) -> DataFrame:
    """Count distinct users per bracket and accuracy level, using the claims that pass that level."""
    trusted = _with_trust_level(observations, measurements, levels)
    user_max_levels = trusted.groupBy("uid", "label").agg(F.expr("max(level) AS level"))
    level_counts = user_max_levels.groupBy("label", "level").agg(
        F.expr("count(*) AS users")
    )
    return _densify_curve(expand_levels(level_counts, levels), levels)


def estimate_reach_curve(
    observations: DataFrame,
    measurements: DataFrame,
    levels: Sequence[int] = ACCURACY_LEVELS,
) -> DataFrame:
    """Approximate :func:`compute_distinct_reach_curve`, shuffling sketches instead of user rows."""
    trusted = _with_trust_level(observations, measurements, levels)
    level_sketches = trusted.groupBy("label", "level").agg(_user_sketch_agg())
    reach = (
        expand_levels(level_sketches, levels)
        .groupBy("label", "threshold_pct")
        .agg(_estimate_distinct_users())
    )
    return _densify_curve(reach, levels)


def build_monthly_sketches(observations: DataFrame) -> DataFrame:
    """Build a mergeable user ``sketch`` per UTC ``seen_month`` and bracket."""
    month = F.trunc(utc_date("seen_at"), "month").alias("month")
    timestamped = observations.filter("seen_at IS NOT NULL")
    sketches = timestamped.groupBy(month, "label").agg(_user_sketch_agg())
    return sketches.selectExpr(
        "date_format(month, 'yyyy-MM') AS seen_month", "label", "sketch"
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per month and bracket, with deduplicated totals."""
    return (
        sketches.cube("seen_month", "label")
        .agg(_estimate_distinct_users())
        .fillna(TOTAL_LABEL)
    )


def select_claims_greedily(
    observations: DataFrame, candidates: DataFrame, max_claims: int
) -> DataFrame:
    """Greedily select up to ``max_claims`` candidate claims per bracket by incremental reach.

    All brackets are processed together. Each iteration makes one pass over the cached user-claim
    pairs and collects one row per bracket to the driver.
    """
    candidate_pairs = join_lookup(
        observations.select("uid", *CLAIM_KEYS),
        candidates.select(CLAIM_KEYS),
        CLAIM_KEYS,
    )
    distinct_pairs = checkpoint(candidate_pairs.distinct())
    user_groups = SkewAwareGroups(distinct_pairs, ["uid", "label"], member=["bundle"])
    selected = []
    with cached(user_groups.colocate(distinct_pairs)) as pairs:
        uncovered_pairs = pairs
        for step in range(1, max_claims + 1):
            gains = uncovered_pairs.groupBy(CLAIM_KEYS).agg(F.expr("count(*) AS added"))
            best_claims = get_top_n_per_group(
                gains, ["label"], [F.desc("added"), "bundle"], 1
            ).collect()
            if not best_claims:
                break
            selected += [
                (row.label, step, row.bundle, row.added) for row in best_claims
            ]
            is_selected = F.concat("label", "bundle").isin(
                [label + bundle for label, _, bundle, _ in selected]
            )
            pairs_with_coverage = user_groups.with_sums(
                pairs, {"times_covered": is_selected.cast("int")}
            )
            uncovered_pairs = pairs_with_coverage.filter("times_covered = 0")

    schema = "label STRING, step INT, bundle STRING, added BIGINT"
    return inline_table(observations.sparkSession, selected, schema).withColumn(
        "covered", F.expr("sum(added) OVER (PARTITION BY label ORDER BY step)")
    )


def _with_trust_level(
    observations: DataFrame, measurements: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Keep observations whose claim passes any accuracy level, and add the highest as ``level``."""
    passed_levels = expand_levels(with_level(measurements, "accuracy", levels), levels)
    claims = passed_levels.groupBy(CLAIM_KEYS).agg(
        F.expr("max(threshold_pct) AS level")
    )
    return join_lookup(observations.select("uid", *CLAIM_KEYS), claims, CLAIM_KEYS)


def _densify_curve(reach: DataFrame, levels: Sequence[int]) -> DataFrame:
    return sum_over_grid(
        reach, {"label": AGE_BRACKETS, "threshold_pct": levels}, {"users": "users"}
    )


def _user_sketch_agg() -> Column:
    return F.expr(f"hll_sketch_agg(uid, {SKETCH_PRECISION}) AS sketch")


def _estimate_distinct_users() -> Column:
    return F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS users")
