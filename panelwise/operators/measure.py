"""Evaluate user labels against the panel's ground truth.

The panel has one row per user and grows with the user base, so it never gets a broadcast hint.
Rows are deduplicated by user and key before the join. Both sides are then joined directly from a
shuffle, so adaptive query execution (AQE) can handle any remaining skew on the user key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import AGE_SHARE_COLUMNS, AGE_BRACKETS, GENDERS, NEIGHBOR_WEIGHT
from panelwise.functions.labels import is_one_of, null_unless_in, lookup_expr
from panelwise.functions.numeric import ratio
from panelwise.operators.bundles import CLAIM_KEYS, with_rating
from panelwise.operators.segments import with_label_accuracy

# Per-row SQL expressions summed for each count, based on ``label`` and the panel's ``actual``.
PANEL_COUNT_EXPRS = {
    "coverage": "1",
    "matched": "int(actual IS NOT NULL)",
    "correct": "int(label <=> actual)",
}


def get_panel_ages(panel: DataFrame) -> DataFrame:
    """Return panel users with a valid adult bracket, as ``uid`` and ``actual``."""
    return panel.filter(is_one_of("bracket", AGE_BRACKETS)).selectExpr(
        "uid", "bracket AS actual"
    )


def get_panel_genders(panel: DataFrame) -> DataFrame:
    """Return panel users with a valid gender, as ``uid`` and ``actual``."""
    return panel.filter(is_one_of("gender", GENDERS)).selectExpr(
        "uid", "gender AS actual"
    )


def get_panel_ground_truth(panel: DataFrame) -> DataFrame:
    """Return each panel user's ``actual_age`` and ``actual_gender``, with invalid values nulled."""
    return panel.select(
        "uid",
        null_unless_in("bracket", AGE_BRACKETS).alias("actual_age"),
        null_unless_in("gender", GENDERS).alias("actual_gender"),
    )


def get_complete_panel_users(panel: DataFrame) -> DataFrame:
    """Return panel users with both a valid ``gender`` and an adult ``bracket``."""
    return panel.filter(
        is_one_of("gender", GENDERS) & is_one_of("bracket", AGE_BRACKETS)
    )


def with_ground_truth(labels: DataFrame, panel: DataFrame) -> DataFrame:
    """Add ``actual``: the panel's valid value for the row's user and ``attribute``, or null."""
    actual = lookup_expr({"age": "actual_age", "gender": "actual_gender"}, "attribute")
    joined = labels.join(get_panel_ground_truth(panel), "uid", "left")
    return joined.withColumn("actual", actual).drop("actual_age", "actual_gender")


def count_against_panel(
    labelled: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts defined in :data:`PANEL_COUNT_EXPRS` for each group."""
    return labelled.groupBy(*group_cols).agg(
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in PANEL_COUNT_EXPRS.items()
        )
    )


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Replace ``correct`` with ``accuracy``, the ratio of ``correct`` to ``matched``."""
    return counts.withColumn("accuracy", ratio("correct", "matched")).drop("correct")


def count_coverage(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count distinct users (``coverage``) and rows (``records``) per group."""
    return members.groupBy(*group_cols).agg(
        F.expr("count(DISTINCT uid) AS coverage"), F.expr("count(*) AS records")
    )


def measure_segments(
    members: DataFrame, panel: DataFrame, group_cols: Sequence[str] = ("segment",)
) -> DataFrame:
    """Compute ``coverage``, ``matched`` users and their 14 demographic shares per group.

    A gender with no users gets age shares of 0, so marginalizing over gender stays defined.
    All shares are null if the group has no matched users.
    """
    gender_counts = {gender: f"count_if(gender = '{gender}')" for gender in GENDERS}
    share_exprs = [
        f"try_divide({gender_counts[gender]}, count(gender)) AS {gender}"
        for gender in GENDERS
    ]
    share_exprs += [
        f"IF(count(gender) > 0, count_if(gender = '{gender}' AND bracket = '{bracket}') "
        f"/ greatest({gender_counts[gender]}, 1), NULL) AS {gender}{bracket}"
        for gender in GENDERS
        for bracket in AGE_BRACKETS
    ]
    return (
        members.select(*group_cols, "uid")
        .distinct()
        .join(get_complete_panel_users(panel), "uid", "left")
        .groupBy(*group_cols)
        .agg(
            *map(
                F.expr,
                ["count(uid) AS coverage", "count(gender) AS matched", *share_exprs],
            )
        )
    )


def measure_claims(
    observations: DataFrame, panel: DataFrame, neighbor_weight: float = NEIGHBOR_WEIGHT
) -> DataFrame:
    """Compute the actual age distribution, accuracy and rating of each claim with panel users."""
    matched_users = (
        observations.select("uid", *CLAIM_KEYS)
        .distinct()
        .join(get_panel_ages(panel), "uid")
    )
    age_shares = matched_users.groupBy(CLAIM_KEYS).agg(
        F.expr("count(*) AS matched"),
        *(
            F.expr(f"count_if(actual = '{bracket}') / count(*) AS {share_col}")
            for bracket, share_col in AGE_SHARE_COLUMNS.items()
        ),
    )
    return with_rating(with_label_accuracy(age_shares), neighbor_weight)
