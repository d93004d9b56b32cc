"""Label accuracy, recall and coverage metrics, computed from panel stats and analyst counts.

``stats`` and ``counts`` each contain one file per run, and runs are processed independently.
Metrics are joined to their runs directly after a shuffle, so AQE can split skewed runs.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import AGE_SHARE_COLUMNS, AGE_BRACKETS, HOME_COUNTRY
from panelwise.functions.labels import lookup_expr
from panelwise.functions.numeric import finite_or_null, ratio
from panelwise.functions.segment_names import SegmentNameParser
from panelwise.operators.ranking import with_previous_key
from panelwise.operators.segments import (
    with_age_marginals,
    filter_segments,
    deduplicate_by_max_matched,
    with_label_accuracy,
    select_stats_columns,
    extract_segment_keys,
)
from panelwise.operators.totals import union_all, append_weighted_totals
from panelwise.sources.scratch import checkpoint

_CELL_KEYS = ["run_id", "label", "source"]
_SWEEP_POINT_KEYS = ["run_id", "label", "threshold_pct"]


def parse_age_segments(stats: DataFrame, kind: str) -> DataFrame:
    """Return each run's age segments of ``kind`` with parsed keys, age shares and ``accuracy``."""
    return with_label_accuracy(with_age_marginals(extract_segment_keys(stats, kind)))


def parse_gender_segments(stats: DataFrame) -> DataFrame:
    """Return each run's segments per gender and source, with parsed keys and ``accuracy``."""
    return with_label_accuracy(
        extract_segment_keys(filter_segments(stats, "^gender_"), "monthly"), "gender"
    )


def sum_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return total ``coverage`` and max ``typed_accuracy`` per key, each null if it has no values."""
    return counts.groupBy(*by).agg(
        F.expr("sum(coverage) AS coverage"),
        F.max(finite_or_null("accuracy")).alias("typed_accuracy"),
    )


def join_counts(cells: DataFrame, counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join ``cells``, which has one row per join key, to the :func:`sum_counts` aggregates."""
    return cells.join(sum_counts(counts, on), list(on), "left")


def compute_precision_recall(stats: DataFrame) -> DataFrame:
    """Compute precision and recall for each sample of training labels.

    Recall is the sample's share of the users in its bracket across all of the run's samples.
    """
    samples = parse_age_segments(stats, "label_sample")
    bracket_totals = samples.groupBy("run_id").agg(
        *(
            F.expr(f"sum(matched * p{bracket}) AS users{bracket}")
            for bracket in AGE_BRACKETS
        )
    )
    return (
        samples.join(bracket_totals, "run_id")
        .withColumn(
            "found",
            lookup_expr({bracket: f"users{bracket}" for bracket in AGE_BRACKETS}),
        )
        .withColumn("recall", ratio("matched * accuracy", "found"))
        .selectExpr(
            "run_id", "segment", "label", "matched", "accuracy AS precision", "recall"
        )
    )


def append_manual_points(measured_points: DataFrame, counts: DataFrame) -> DataFrame:
    """Append manually entered accuracies from ``counts`` to a sweep, tagging rows by ``origin``."""
    manual_points = counts.select(
        *_SWEEP_POINT_KEYS, finite_or_null("accuracy").alias("accuracy")
    ).dropna()
    return measured_points.selectExpr(
        *_SWEEP_POINT_KEYS, "accuracy", "'panel' AS origin"
    ).unionByName(manual_points.withColumn("origin", F.lit("typed")))


def gender_sweep(
    stats: DataFrame, counts: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Compute the prediction count and accuracy for each gender at each score threshold."""
    counts = counts.filter("label IN ('f', 'm')")
    segments = extract_segment_keys(stats, "gender_sweep", country=re.escape(country))
    points = append_manual_points(with_label_accuracy(segments, "gender"), counts)
    coverage = sum_counts(counts, _SWEEP_POINT_KEYS).drop("typed_accuracy")
    return points.join(coverage, _SWEEP_POINT_KEYS, "left").select(
        *_SWEEP_POINT_KEYS, "origin", "coverage", "accuracy"
    )


def get_population_priors(
    stats: DataFrame, country: str = HOME_COUNTRY, segment: str | None = None
) -> DataFrame:
    """Return the population age distribution (``prior18`` to ``prior65``) per run and date stamp.

    If ``segment`` names the population row, each run uses one distribution for all date stamps.
    """
    prior_exprs = [f"p{bracket} AS prior{bracket}" for bracket in AGE_BRACKETS]
    if segment is not None:
        segment_stats = select_stats_columns(
            stats.filter(F.col("segment") == segment), ["run_id"]
        )
        return with_age_marginals(
            deduplicate_by_max_matched(segment_stats, ["run_id"])
        ).selectExpr("run_id", *prior_exprs)
    population = with_age_marginals(
        extract_segment_keys(stats, "population", country=re.escape(country))
    )
    return population.selectExpr("run_id", "stamp", *prior_exprs)


def prior_weighted_recall(segments: DataFrame, priors: DataFrame) -> DataFrame:
    """Add the label's fraction of each segment's prior-weighted age shares.

    Unlike true recall, this ignores segment size. It is null unless ``has_prior`` is true.
    """
    weighted_shares = {
        bracket: f"p{bracket} * prior{bracket}" for bracket in AGE_BRACKETS
    }
    flagged_priors = priors.withColumn("found", F.lit(True))
    return (
        segments.join(
            flagged_priors,
            [key for key in ("run_id", "stamp") if key in priors.columns],
            "left",
        )
        .withColumn("own", lookup_expr(weighted_shares))
        .withColumn(
            "prior_weighted_recall", ratio("own", " + ".join(weighted_shares.values()))
        )
        .selectExpr(
            *segments.columns, "prior_weighted_recall", "found IS NOT NULL AS has_prior"
        )
    )


def age_sweep(
    stats: DataFrame, country: str = HOME_COUNTRY, population_segment: str | None = None
) -> DataFrame:
    """Compute accuracy and prior-weighted recall per predicted bracket and score threshold."""
    segments = parse_age_segments(stats, "age_sweep")
    keys = ["run_id", "segment", "label", "stamp", "threshold_pct"]
    priors = get_population_priors(stats, country, population_segment)
    metrics = prior_weighted_recall(segments, priors)
    return metrics.selectExpr(*keys, "accuracy", "prior_weighted_recall", "has_prior")


def runs_without_population(sweep: DataFrame) -> DataFrame:
    """Return the runs and date stamps in an :func:`age_sweep` that have no population segment."""
    return sweep.filter("NOT has_prior").select("run_id", "stamp").distinct()


def sweep_regressions(stats: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Find the steps in an age sweep where a metric decreases as the threshold increases."""
    exact_name_pattern = SegmentNameParser("age_sweep").pattern + r"\z"
    points = filter_segments(age_sweep(stats, country), exact_name_pattern).unpivot(
        ["run_id", "segment", "label", "stamp", "threshold_pct"],
        ["accuracy", "prior_weighted_recall"],
        "metric",
        "figure",
    )
    # Thresholds have two digits, so each window partition has at most 100 rows.
    window_spec = "(PARTITION BY run_id, label, stamp, metric ORDER BY threshold_pct)"
    steps = points.filter("figure IS NOT NULL").selectExpr(
        "run_id",
        "segment",
        "metric",
        "label",
        "threshold_pct",
        f"lag(threshold_pct) OVER {window_spec} AS previous_threshold_pct",
        "round(figure, 9) AS value",
        f"lag(round(figure, 9)) OVER {window_spec} AS previous_value",
    )
    return steps.filter("value < previous_value")


def vote_sweep(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute coverage and accuracy of the age vote per bracket and threshold, with totals."""
    cells = join_counts(
        parse_age_segments(stats, "vote_sweep"), counts, _SWEEP_POINT_KEYS
    )
    metrics = cells.select("run_id", "threshold_pct", "label", "coverage", "accuracy")
    return append_weighted_totals(metrics, ["run_id", "threshold_pct"], ["label"])


def build_age_scorecard(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Return accuracy, coverage and observed age shares per age label and source, with a total."""
    cells = join_counts(
        parse_age_segments(filter_segments(stats, "^age_"), "monthly"),
        counts,
        _CELL_KEYS,
    )
    metrics = cells.selectExpr(
        *_CELL_KEYS, "accuracy", "coverage", *AGE_SHARE_COLUMNS.values()
    )
    return append_weighted_totals(metrics, ["run_id"], ["label", "source"])


def build_gender_scorecard(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Return accuracy and coverage per gender label and source, with a total.

    A manually entered accuracy in ``counts`` overrides the measured value.
    """
    cells = join_counts(parse_gender_segments(stats), counts, _CELL_KEYS)
    metrics = cells.selectExpr(
        *_CELL_KEYS, "coalesce(typed_accuracy, accuracy) AS accuracy", "coverage"
    )
    return append_weighted_totals(metrics, ["run_id"], ["label", "source"])


def compute_scorecard_changes(scorecards: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each attribute's scorecard with the latest earlier run that has any scorecard rows."""
    row_keys = ["attribute", "label", "source"]
    current = checkpoint(
        union_all(
            scorecard.selectExpr(
                f"'{attribute}' AS attribute",
                *_CELL_KEYS,
                "struct(coverage, accuracy) AS now",
            )
            for attribute, scorecard in scorecards.items()
        )
    )
    run_pairs = with_previous_key(current, "run_id")
    previous = current.withColumnsRenamed(
        {"run_id": "previous_run_id", "now": "before"}
    )
    join_keys = ["run_id", *row_keys, "previous_run_id"]
    joined = current.join(run_pairs, "run_id").join(
        previous.join(run_pairs, "previous_run_id"), join_keys, "full"
    )
    return joined.selectExpr(
        *join_keys,
        "IF(before IS NULL, 'new', IF(now IS NULL, 'gone', 'both')) AS status",
        "now.coverage",
        "now.accuracy",
        "now.coverage - before.coverage AS coverage_change",
        "round(now.accuracy - before.accuracy, 9) AS accuracy_change",
        "try_divide(now.coverage - before.coverage, before.coverage) AS coverage_growth",
    )
