"""Build profiles: one label per user and attribute, from the highest-priority available source."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import (
    LABEL_THRESHOLDS,
    LABELS_BY_ATTRIBUTE,
    VOTE_THRESHOLD,
    apply_label_overrides,
)
from panelwise.functions.evaluation import once
from panelwise.functions.labels import age_to_bracket, score_exceeds_threshold, leader
from panelwise.functions.literals import to_sql_literal
from panelwise.operators.bundles import CLAIM_KEYS
from panelwise.operators.scores import pivot_max_scores
from panelwise.operators.supply import gender_claim_counts, majority_gender
from panelwise.operators.voting import join_ratings, weight_sums, with_vote_labels

PROFILE_KEY = ["uid", "attribute"]


def aggregate_supplied_labels(
    records: DataFrame,
    ratings: DataFrame,
    threshold: float | Mapping[str, float] = VOTE_THRESHOLD,
) -> DataFrame:
    """Return each user's ``age`` by weighted vote and ``gender`` by majority, or null if undecided.

    Both are computed in one aggregation, so the records are read and shuffled once.
    """
    claims = records.filter("uid IS NOT NULL").withColumn("label", age_to_bracket())
    rated = join_ratings(
        claims.select("uid", *CLAIM_KEYS, "gender"), ratings, how="left"
    )
    vote_totals = rated.groupBy("uid").agg(
        *weight_sums(), *gender_claim_counts("records")
    )
    return with_vote_labels(vote_totals, ["rating"], threshold).select(
        "uid", F.col("rating_label").alias("age"), majority_gender().alias("gender")
    )


def predicted_labels(
    scores: DataFrame, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Return each user's top-scoring ``age`` and ``gender``, or null if not above its threshold."""
    users = pivot_max_scores(scores)
    accepted_label = F.when(
        score_exceeds_threshold(apply_label_overrides(LABEL_THRESHOLDS, thresholds)),
        F.col("label"),
    )
    for attribute, labels in LABELS_BY_ATTRIBUTE.items():
        top_scores = users.withColumn(
            "top", once(leader({label: f"score_{label}" for label in labels}))
        )
        users = top_scores.select("*", "top.*").select(
            *users.columns, accepted_label.alias(attribute)
        )
    return users.select("uid", *LABELS_BY_ATTRIBUTE)


def align_sources(
    sources: Mapping[str, DataFrame], user_details: DataFrame | None = None
) -> DataFrame:
    """Return one row per labelled user and ``attribute``, with a label column for each source.

    Each source has one row per ``uid`` and a column per attribute. ``user_details``, such as
    country, are joined before unpivoting, while there is still one row per user.
    """
    source_dfs = (
        labels.select("uid", F.struct(*LABELS_BY_ATTRIBUTE).alias(name))
        for name, labels in sources.items()
    )
    users = reduce(lambda left, right: left.join(right, "uid", "full"), source_dfs)
    users = users if user_details is None else users.join(user_details, "uid", "left")
    stack_args = ", ".join(
        ", ".join(
            [to_sql_literal(attribute), *(f"{name}.{attribute}" for name in sources)]
        )
        for attribute in LABELS_BY_ATTRIBUTE
    )
    stack_sql = f"stack({len(LABELS_BY_ATTRIBUTE)}, {stack_args}) AS (attribute, {', '.join(sources)})"
    labels = users.selectExpr(*users.drop(*sources).columns, stack_sql)
    return labels.dropna(how="all", subset=list(sources))


def merge_sources(
    sources: Mapping[str, DataFrame], user_details: DataFrame | None = None
) -> DataFrame:
    """Coalesce :func:`align_sources` output to the first non-null ``label`` and its ``source``."""
    source_names = (F.when(F.isnotnull(name), F.lit(name)) for name in sources)
    merged_cols = {"label": F.coalesce(*sources), "source": F.coalesce(*source_names)}
    return align_sources(sources, user_details).withColumns(merged_cols).drop(*sources)


def validate_unique_labels(profile: DataFrame) -> None:
    """Raise ``ValueError`` if any user has more than one row for an attribute."""
    duplicate_count = profile.groupBy(PROFILE_KEY).count().filter("count > 1").count()
    if duplicate_count:
        raise ValueError(
            f"{duplicate_count} pairs of uid and attribute have more than one row"
        )


def list_periods(df: DataFrame) -> list[date]:
    """Return the distinct ``period`` values (one per month), oldest first."""
    return sorted(
        row.period for row in df.select("period").dropna().distinct().collect()
    )


def filter_by_period(history: DataFrame, period: date) -> DataFrame:
    """Return the rows for the given period."""
    return history.filter(f"period = {to_sql_literal(period)}")


def get_latest_profile(history: DataFrame) -> DataFrame:
    """Return the latest period's rows. The date is collected first so scans skip other periods."""
    latest_period = history.agg(F.max("period")).first()[0]
    return (
        history if latest_period is None else filter_by_period(history, latest_period)
    )


def apply_period(current: DataFrame, month: DataFrame) -> DataFrame:
    """Upsert a month's profile into the current labels, updating period and label change counts."""
    update_cols = ["label", "source", "country", "period"]
    updates = month.selectExpr(
        *PROFILE_KEY, *(f"{name} AS new_{name}" for name in update_cols)
    )
    return current.join(updates, PROFILE_KEY, "full").selectExpr(
        *PROFILE_KEY,
        *(
            f"IF(new_period IS NULL, {name}, new_{name}) AS {name}"
            for name in update_cols
        ),
        "coalesce(first_period, new_period) AS first_period",
        "nvl(periods, 0) + IF(new_period IS NULL, 0, 1) AS periods",
        "nvl(label_changes, 0) + IF(label != new_label, 1, 0) AS label_changes",
    )


def apply_predictions(profile: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the resulting profile row and upsert ``action`` for each row in ``predictions``.

    Supplied labels are never overwritten. A null label means no prediction: the row falls back to
    the label in ``profile``, which may also be missing.
    """
    published = profile.selectExpr(
        *PROFILE_KEY, "label AS old_label", "source AS old_source"
    )
    keep_existing = "label IS NULL OR old_source <=> 'cs'"
    return predictions.join(published, PROFILE_KEY, "left").selectExpr(
        *PROFILE_KEY,
        f"IF({keep_existing}, old_label, label) AS label",
        f"IF({keep_existing}, old_source, 'pred') AS source",
        f"CASE WHEN {keep_existing} THEN 'kept' WHEN old_source IS NULL THEN 'inserted' "
        "ELSE 'updated' END AS action",
    )
