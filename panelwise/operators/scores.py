"""Label assignment and threshold selection for classifier scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import (
    ACCURACY_FLOORS,
    ALL_LABELS,
    GENDERS,
    LABEL_THRESHOLDS,
    LABELS_BY_ATTRIBUTE,
    SCORE_THRESHOLDS,
    apply_label_overrides,
    threshold_grid,
)
from panelwise.functions.labels import (
    label_to_attribute,
    score_exceeds_threshold,
    has_valid_label,
    leader,
    lookup_constant,
)
from panelwise.functions.literals import to_sql_literal_list
from panelwise.functions.numeric import highest_percent_exceeded, ratio
from panelwise.operators.measure import (
    PANEL_COUNT_EXPRS,
    get_panel_ground_truth,
    with_accuracy,
    with_ground_truth,
)
from panelwise.operators.ranking import get_top_n_per_group, with_cumulative_weight
from panelwise.operators.totals import (
    expand_levels,
    sum_above_thresholds,
    sum_over_grid,
)
from panelwise.sources.scratch import checkpoint

# Candidate thresholds, in percent, for per-label threshold selection and for gender balancing.
CANDIDATE_THRESHOLDS = threshold_grid(65, 90)
BALANCING_THRESHOLDS = threshold_grid(50, 99)
# Percentages of a label's predictions to retain when estimating score cutoffs.
KEEP_PERCENTS = threshold_grid(10, 90, 10)
# Accuracy for percentile_approx: a cutoff's relative rank error is at most 1 / this value.
CUTOFF_RANK_ACCURACY = 2000


def pivot_max_scores(scores: DataFrame) -> DataFrame:
    """Pivot to one row per user, with the max score for each valid label as ``score_<label>``.

    Missing scores and scores outside [0, 1] are ignored. Retries are treated like any other score.
    """
    valid_scores = scores.filter(has_valid_label()).filter("score >= 0 AND score <= 1")
    return valid_scores.groupBy("uid").agg(
        *(
            F.expr(f"max(score) FILTER (WHERE label = '{label}') AS score_{label}")
            for label in ALL_LABELS
        )
    )


def get_top_predictions(scores: DataFrame) -> DataFrame:
    """Return the top ``label`` and ``score`` per user and attribute. Supports streaming input."""
    top_scores = pivot_max_scores(scores).withColumns(
        {
            attribute: leader({label: f"score_{label}" for label in labels})
            for attribute, labels in LABELS_BY_ATTRIBUTE.items()
        }
    )
    stack_args = ", ".join(
        f"'{attribute}', {attribute}" for attribute in LABELS_BY_ATTRIBUTE
    )
    return (
        top_scores.selectExpr(
            "uid",
            f"stack({len(LABELS_BY_ATTRIBUTE)}, {stack_args}) AS (attribute, leader)",
        )
        .filter("leader IS NOT NULL")
        .selectExpr("uid", "attribute", "leader.label", "leader.score")
    )


def assign_label(
    predictions: DataFrame, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Keep the top predictions whose score is strictly above their label's threshold.

    ``thresholds`` overrides the defaults per label. There is no fallback to the second-best label.
    """
    return predictions.filter(
        score_exceeds_threshold(apply_label_overrides(LABEL_THRESHOLDS, thresholds))
    )


def sweep_thresholds(
    predictions: DataFrame,
    panel: DataFrame,
    thresholds: Sequence[int] = SCORE_THRESHOLDS,
) -> DataFrame:
    """Compute coverage, precision and recall for every label at every threshold.

    The recall denominator is all scored users with that ground truth label, regardless of prediction.
    """
    cells = checkpoint(
        with_ground_truth(predictions, panel)
        .groupBy("label", "actual", highest_percent_exceeded("score").alias("level"))
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in PANEL_COUNT_EXPRS.items()
            )
        )
    )
    actual_positives = cells.filter("actual IS NOT NULL").selectExpr(
        "actual AS label", f"{max(thresholds)} AS level", "matched AS positives"
    )
    expanded = expand_levels(
        cells.unionByName(actual_positives, allowMissingColumns=True), thresholds
    )
    counts = sum_over_grid(
        expanded,
        {"label": ALL_LABELS, "threshold_pct": thresholds},
        {name: name for name in (*PANEL_COUNT_EXPRS, "positives")},
    )
    return counts.select(
        label_to_attribute().alias("attribute"),
        "label",
        "threshold_pct",
        *PANEL_COUNT_EXPRS,
        ratio("correct", "matched").alias("precision"),
        ratio("correct", "positives").alias("recall"),
    )


def choose_threshold(
    predictions: DataFrame,
    panel: DataFrame,
    accuracy_floors: Mapping[str, float] | None = None,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """For each label, choose the threshold that maximises coverage and meets its minimum accuracy.

    Ties are broken by higher accuracy, then lower threshold. If no threshold qualifies, the label's
    threshold, coverage and accuracy are null.
    """
    predictions_with_truth = with_ground_truth(predictions, panel)
    sweep = sum_above_thresholds(
        predictions_with_truth,
        "score",
        thresholds,
        {"label": ALL_LABELS},
        PANEL_COUNT_EXPRS,
    )
    min_accuracy = lookup_constant(
        apply_label_overrides(ACCURACY_FLOORS, accuracy_floors)
    )
    candidates = with_accuracy(sweep).withColumn(
        "qualifies", F.col("accuracy") >= min_accuracy
    )
    order_by = [
        F.desc("qualifies"),
        F.desc("coverage"),
        F.desc("accuracy"),
        "threshold_pct",
    ]
    return get_top_n_per_group(candidates, ["label"], order_by, 1).select(
        label_to_attribute().alias("attribute"),
        "label",
        *(
            F.expr(f"IF(qualifies, {name}, NULL) AS {name}")
            for name in ("threshold_pct", "coverage", "accuracy")
        ),
    )


def balance_genders(
    predictions: DataFrame,
    male_thresholds: Sequence[int] = SCORE_THRESHOLDS,
    female_thresholds: Sequence[int] = BALANCING_THRESHOLDS,
) -> DataFrame:
    """For each male threshold, find the lowest female threshold with the closest prediction count."""
    gender_predictions = predictions.filter("attribute = 'gender'")
    thresholds = sorted({*male_thresholds, *female_thresholds})
    sweep = sum_above_thresholds(
        gender_predictions, "score", thresholds, {"label": GENDERS}, {"users": "1"}
    )
    # Each list has one entry per threshold.
    curves = sweep.selectExpr(
        *(
            f"collect_list(struct(threshold_pct, users)) FILTER "
            f"(WHERE label = '{label}' AND threshold_pct IN ({to_sql_literal_list(label_thresholds)})) AS {label}"
            for label, label_thresholds in {
                "m": male_thresholds,
                "f": female_thresholds,
            }.items()
        )
    )
    closest_point_expr = (
        "array_min(transform(f, point -> struct(abs(point.users - male) AS gap, "
        "point.threshold_pct AS threshold_pct, point.users AS users)))"
    )
    return (
        curves.selectExpr("inline(m) AS (male_threshold_pct, male)", "f")
        .withColumn("closest", F.expr(closest_point_expr))
        .selectExpr(
            "male_threshold_pct",
            "male",
            "closest.threshold_pct AS female_threshold_pct",
            "closest.users AS female",
        )
        .withColumn("female_share", ratio("female", "female + male"))
    )


def ranking_auc(scores: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per label over scored users with panel ground truth.

    A missing label score is treated as 0. Users are counted per distinct score, and positives are
    multiplied by the cumulative count of lower-scoring negatives, which avoids a pairwise join.
    """
    has_score_exprs = {
        attribute: f"coalesce({', '.join(f'score_{label}' for label in labels)}) IS NOT NULL"
        for attribute, labels in LABELS_BY_ATTRIBUTE.items()
    }
    stack_args = ", ".join(
        f"'{label}', nvl(score_{label}, 0D), IF({has_score_exprs[attribute]}, actual_{attribute}, NULL)"
        for attribute, labels in LABELS_BY_ATTRIBUTE.items()
        for label in labels
    )
    counts = (
        pivot_max_scores(scores)
        .join(get_panel_ground_truth(panel), "uid")
        .selectExpr(f"stack({len(ALL_LABELS)}, {stack_args}) AS (label, score, actual)")
        .filter("actual IS NOT NULL")
        .groupBy("label", "score")
        .agg(
            F.expr("count_if(label = actual) AS positives"),
            F.expr("count_if(label != actual) AS negatives"),
        )
    )
    measures = {
        "positives": "positives",
        "negatives": "negatives",
        "wins": "positives * (below + negatives / 2)",
    }
    cumulative_counts = with_cumulative_weight(counts, "score", "negatives")
    return sum_over_grid(cumulative_counts, {"label": ALL_LABELS}, measures).select(
        label_to_attribute().alias("attribute"),
        "label",
        "positives",
        "negatives",
        ratio("wins", "double(positives) * negatives").alias("auc"),
    )


def score_cutoffs(
    predictions: DataFrame, keep_percents: Sequence[int] = KEEP_PERCENTS
) -> DataFrame:
    """Estimate the score cutoffs that retain each given percentage of a label's top predictions."""
    quantiles = to_sql_literal_list((100 - percent) / 100 for percent in keep_percents)
    summaries = predictions.groupBy("attribute", "label").agg(
        F.expr("count(*) AS winners"),
        F.expr(
            f"percentile_approx(score, array({quantiles}), {CUTOFF_RANK_ACCURACY}) AS cutoffs"
        ),
    )
    return summaries.selectExpr(
        "*",
        f"posexplode(array({to_sql_literal_list(keep_percents)})) AS (place, keep_pct)",
    ).selectExpr(
        "attribute", "label", "keep_pct", "winners", "cutoffs[place] AS cutoff"
    )
