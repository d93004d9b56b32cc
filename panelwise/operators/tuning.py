"""Evaluation of the merged age profile for each pair of vote and classifier thresholds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import AGE_BRACKETS, SOURCES, TOTAL_LABEL
from panelwise.functions.labels import lookup_constant
from panelwise.operators.totals import expand_grid, sum_over_grid, with_level

_THRESHOLD_PAIR_COLUMNS = ["vote_pct", "model_pct"]


def evaluate_threshold_pairs(
    users: DataFrame,
    vote_predictions: DataFrame,
    model_predictions: DataFrame,
    vote_percents: Sequence[int],
    model_percents: Sequence[int],
    prior: Mapping[str, float],
) -> DataFrame:
    """Compute coverage by source, accuracy and ``lift`` per threshold pair and bracket, with totals.

    ``lift`` is relative to ``prior``, and ``users`` holds each user's ``actual`` bracket or null.
    ``vote_predictions`` take precedence over ``model_predictions``. Users are pre-aggregated by
    their two labels and the highest threshold each exceeds, so only the counts are exploded per
    threshold pair.
    """
    for source, predictions, percents in zip(
        SOURCES,
        (vote_predictions, model_predictions),
        (vote_percents, model_percents),
        strict=True,
    ):
        candidates = with_level(predictions, "score", percents)
        candidates = candidates.selectExpr(
            "uid", f"label AS {source}", f"level AS {source}_level"
        )
        users = users.join(candidates, "uid", "left")
    user_counts = users.groupBy(
        "cs", "cs_level", "pred", "pred_level", "actual"
    ).count()

    threshold_grid = {"vote_pct": vote_percents, "model_pct": model_percents}
    source = "CASE WHEN cs_level >= vote_pct THEN 'cs' WHEN pred_level >= model_pct THEN 'pred' END"
    labelled = (
        expand_grid(user_counts, threshold_grid)
        .withColumn("source", F.expr(source))
        .dropna(subset="source")
    )
    counts = sum_over_grid(
        labelled.withColumn("label", F.expr("IF(source = 'cs', cs, pred)")),
        {**threshold_grid, "label": AGE_BRACKETS, "source": SOURCES},
        {
            "users": "count",
            "matched": "IF(actual IS NULL, 0, count)",
            "correct": "IF(label = actual, count, 0)",
        },
    )
    metrics = counts.groupingSets(
        [[*_THRESHOLD_PAIR_COLUMNS, "label"], _THRESHOLD_PAIR_COLUMNS],
        *_THRESHOLD_PAIR_COLUMNS,
        "label",
    ).agg(
        *(
            F.expr(f"sum(IF(source = '{name}', users, 0)) AS coverage_{name}")
            for name in SOURCES
        ),
        F.expr("sum(users) AS coverage"),
        F.expr(
            "sum(users * try_divide(correct, matched)) / sum(IF(matched > 0, users, NULL)) "
            "AS accuracy"
        ),
    )
    coverage_share = F.expr(
        f"try_divide(coverage, max(coverage) OVER (PARTITION BY {', '.join(_THRESHOLD_PAIR_COLUMNS)}))"
    )
    return metrics.withColumn(
        "lift", F.try_divide(coverage_share, lookup_constant(prior))
    ).fillna(TOTAL_LABEL, "label")
