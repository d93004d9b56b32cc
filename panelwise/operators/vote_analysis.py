"""Accuracy of the age vote and its sensitivity to thresholds, ratings and suppliers."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import (
    AGE_SHARE_COLUMNS,
    AGE_BRACKETS,
    NEIGHBOR_WEIGHT,
    NO_LABEL,
    SHARE_COLUMNS,
    VOTE_THRESHOLD,
    VOTE_THRESHOLDS,
)
from panelwise.functions.labels import score_exceeds_threshold, lookup_constant
from panelwise.functions.literals import to_sql_literal, to_sql_literal_list
from panelwise.functions.numeric import FIXED_POINT_PARTS, ratio
from panelwise.operators.bundles import CLAIM_KEYS, with_rating
from panelwise.operators.measure import PANEL_COUNT_EXPRS, get_panel_ages, with_accuracy
from panelwise.operators.segments import with_age_marginals, deduplicate_by_max_matched
from panelwise.operators.skew import SkewAwareGroups
from panelwise.operators.totals import (
    compare_runs,
    sum_above_thresholds,
    sum_over_grid,
    union_all,
    append_weighted_totals,
)
from panelwise.operators.voting import (
    count_claim_records,
    join_ratings,
    sum_votes,
    tally_columns,
    vote_leaders,
    with_leader,
    with_vote_labels,
)
from panelwise.sources.scratch import checkpoint

# Neighbour weights, in percent, evaluated by the grid search.
NEIGHBOR_PERCENTS = (0, 10, 20, 30, 40)


def coverage_by_threshold(
    predictions: DataFrame, thresholds: Sequence[int] = VOTE_THRESHOLDS
) -> DataFrame:
    """Count the users assigned to each bracket at each threshold."""
    return sum_above_thresholds(
        predictions, "score", thresholds, {"label": AGE_BRACKETS}, {"coverage": "1"}
    )


def threshold_sweep(
    predictions: DataFrame,
    panel: DataFrame,
    thresholds: Sequence[int] = VOTE_THRESHOLDS,
) -> DataFrame:
    """Compute coverage and panel accuracy per threshold and bracket, with per-threshold totals."""
    with_actuals = predictions.join(get_panel_ages(panel), "uid", "left")
    counts = sum_above_thresholds(
        with_actuals, "score", thresholds, {"label": AGE_BRACKETS}, PANEL_COUNT_EXPRS
    )
    metrics = with_accuracy(counts.select("threshold_pct", "label", *PANEL_COUNT_EXPRS))
    return append_weighted_totals(
        metrics, ["threshold_pct"], ["label"], ["coverage", "matched"]
    )


def evaluate_settings_grid(
    observations: DataFrame,
    measurements: DataFrame,
    panel: DataFrame,
    neighbor_percents: Sequence[int] = NEIGHBOR_PERCENTS,
    threshold: float = VOTE_THRESHOLD,
) -> DataFrame:
    """Compute coverage and accuracy per neighbour weight and counting mode.

    The ``every_record`` mode counts all records, while ``once`` counts distinct claims.

    Records are scanned and aggregated to distinct claims once, so even a shared device has only
    one row per rated claim. One shuffle and one sort co-locate each user's claims. A sort-based
    aggregation then tallies all settings, so a task holds only one user's tallies at a time.
    """
    counting_modes = {"every_record": "records", "once": "1"}
    grid = {"neighbor_pct": neighbor_percents, "counting": list(counting_modes)}
    weights = {
        percent: f"rating{index}" for index, percent in enumerate(neighbor_percents)
    }
    complete = measurements.dropna(subset=list(AGE_SHARE_COLUMNS.values()))
    deduplicated = deduplicate_by_max_matched(
        complete.selectExpr(
            *CLAIM_KEYS, "app_id", "segment", "matched", *SHARE_COLUMNS
        ),
        CLAIM_KEYS,
    )
    ratings = with_age_marginals(deduplicated)
    for percent, name in weights.items():
        ratings = with_rating(ratings, percent / 100).withColumnRenamed("rating", name)

    sum_exprs, stack_rows = [], []
    for (percent, weight), (mode, count_expr) in product(
        weights.items(), counting_modes.items()
    ):
        parts = [f"{weight}_{part}" for part in FIXED_POINT_PARTS]
        sum_exprs += [f"sum({part} * {count_expr}) AS {mode}_{part}" for part in parts]
        tally_fields = (
            f"sums{bracket}.{mode}_{part}" for bracket in AGE_BRACKETS for part in parts
        )
        stack_rows.append(
            ", ".join([to_sql_literal_list([percent, mode]), *tally_fields])
        )
    stack_aliases = ", ".join([*grid, *tally_columns()])

    rated = join_ratings(
        count_claim_records(observations), ratings, list(weights.values())
    )
    # Strings and structs force a sort-based aggregation; sums alone would fill a hash table.
    bracket_index = lookup_constant(
        {bracket: index for index, bracket in enumerate(AGE_BRACKETS)}
    )
    bracket_sums = (
        rated.repartition("uid")
        .groupBy("uid", bracket_index.alias("place"))
        .agg(
            F.expr("first(label) AS label"),
            F.expr(f"struct({', '.join(sum_exprs)}) AS sums"),
        )
    )
    user_sums = bracket_sums.groupBy("uid").agg(
        *(
            F.expr(f"first(sums) FILTER (WHERE label = '{name}') AS sums{name}")
            for name in AGE_BRACKETS
        )
    )
    tallies = user_sums.join(get_panel_ages(panel), "uid", "left").selectExpr(
        "actual",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({stack_aliases})",
    )
    labelled = with_leader(tallies).filter(score_exceeds_threshold(threshold))
    return with_accuracy(sum_over_grid(labelled, grid, PANEL_COUNT_EXPRS))


def held_out_accuracy(
    observations: DataFrame,
    panel: DataFrame,
    neighbor_weight: float = NEIGHBOR_WEIGHT,
    thresholds: Sequence[int] = VOTE_THRESHOLDS,
) -> DataFrame:
    """Compute leave-one-out accuracy, excluding each panel user from the ratings that label them.

    Excluding a user decrements the count of their actual bracket. Each claim therefore has only
    six leave-one-out ratings, and no pairwise comparison of users is needed.
    """
    panel_claims = checkpoint(
        count_claim_records(observations).join(get_panel_ages(panel), "uid")
    )
    claim_window = "OVER (PARTITION BY bundle, label)"
    leave_one_out_shares = {
        share_col: ratio(
            f"sum(IF(actual = '{bracket}', users, 0)) {claim_window} - int(actual = '{bracket}')",
            f"sum(users) {claim_window} - 1",
        )
        for bracket, share_col in AGE_SHARE_COLUMNS.items()
    }
    actual_counts = panel_claims.groupBy(*CLAIM_KEYS, "actual").agg(
        F.expr("count(*) AS users")
    )
    ratings = with_rating(
        actual_counts.withColumns(leave_one_out_shares), neighbor_weight
    )

    rated = join_ratings(panel_claims, ratings, on=[*CLAIM_KEYS, "actual"])
    predictions = vote_leaders(rated, ["uid", "actual"])
    measures = {"labelled": "1", "correct": PANEL_COUNT_EXPRS["correct"]}
    counts = sum_above_thresholds(predictions, "score", thresholds, {}, measures)
    return counts.withColumn("accuracy", ratio("correct", "labelled"))


def refresh_impact(
    observations: DataFrame,
    merged_ratings: DataFrame,
    threshold: float = VOTE_THRESHOLD,
) -> DataFrame:
    """Count users by their label under the ``previous`` ratings and under the new ones.

    Both votes are computed in a single pass over the records.
    """
    weights = ["old", "new"]
    ratings = merged_ratings.selectExpr(*CLAIM_KEYS, "previous AS old", "rating AS new")
    rated = join_ratings(observations.select("uid", *CLAIM_KEYS), ratings, weights)
    return (
        with_vote_labels(sum_votes(rated, weights=weights), weights, threshold)
        .groupBy("old_label", "new_label")
        .agg(F.expr("count(coalesce(old_label, new_label)) AS users"))
        .filter("users > 0")
        .fillna(NO_LABEL)
    )


def removal_impact(rated: DataFrame, threshold: float = VOTE_THRESHOLD) -> DataFrame:
    """Count each bundle's labelled users and how many would lose or change label without it.

    Subtracting a bundle's contribution from each user's total tally avoids recomputing the vote
    for every bundle.
    """
    if threshold < 0:
        raise ValueError(
            "The threshold must not be negative, as a bracket without votes sums to 0"
        )
    columns = list(
        zip(tally_columns("rating"), tally_columns("whole"), tally_columns("rest"))
    )
    bundle_tallies = checkpoint(
        sum_votes(rated, ["uid", "bundle"]).selectExpr(
            "uid", "bundle", *tally_columns()
        )
    )
    tallies = (
        SkewAwareGroups(bundle_tallies, ["uid"], member=["bundle"])
        .with_sums(
            bundle_tallies,
            {total_col: bundle_col for bundle_col, total_col, _ in columns},
        )
        .selectExpr(
            "*",
            *(
                f"{total_col} - nvl({bundle_col}, 0) AS {remainder_col}"
                for bundle_col, total_col, remainder_col in columns
            ),
        )
    )
    return (
        with_vote_labels(tallies, ["whole", "rest"], threshold)
        .groupBy("bundle")
        .agg(
            F.expr("count(whole_label) AS labelled_users"),
            F.expr("count_if(whole_label IS NOT NULL AND rest_label IS NULL) AS lost"),
            F.expr("count_if(whole_label != rest_label) AS changed"),
        )
        .filter("labelled_users > 0")
    )


def compare_age_models(
    labels_by_model: Mapping[str, DataFrame], panel: DataFrame
) -> DataFrame:
    """Compute each age model's coverage and accuracy, and the change from the previous model."""
    labels = union_all(
        labelled.selectExpr(
            "uid", "label", "'age' AS attribute", f"{to_sql_literal(name)} AS model"
        )
        for name, labelled in labels_by_model.items()
    )
    with_actuals = labels.join(get_panel_ages(panel), "uid", "left")
    counts = sum_over_grid(
        with_actuals,
        {"attribute": ["age"], "model": list(labels_by_model)},
        PANEL_COUNT_EXPRS,
    )
    order_by = f"array_position(array({to_sql_literal_list(labels_by_model)}), model)"
    return compare_runs(with_accuracy(counts), order_by, ["attribute"]).drop(
        "attribute"
    )
