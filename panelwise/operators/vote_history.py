"""Month-over-month analysis of the age vote: rating refresh impact and causes of label loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import VOTE_THRESHOLD
from panelwise.functions.labels import age_to_bracket, score_exceeds_threshold
from panelwise.functions.numeric import finite_or_null
from panelwise.operators import voting
from panelwise.operators.bundles import CLAIM_KEYS
from panelwise.operators.measure import PANEL_COUNT_EXPRS, with_accuracy
from panelwise.operators.totals import sum_over_grid
from panelwise.sources.scratch import checkpoint

# The columns of an updated rating list that hold its ratings before and after the update.
RATING_LISTS = {"stale": "previous", "refreshed": "rating"}


def stale_and_refreshed_votes(
    observations: DataFrame, ratings: DataFrame, threshold: float = VOTE_THRESHOLD
) -> DataFrame:
    """Return each user's nullable ``stale`` and ``refreshed`` labels and refreshed ``score``."""
    weights = list(RATING_LISTS.values())
    rated = voting.join_ratings(observations, ratings, weights)
    tallies = rated.groupBy("uid").agg(*voting.weight_sums(weights))
    for name, weight in RATING_LISTS.items():
        scored = voting.with_leader(tallies, weight)
        tallies = scored.withColumn(
            name, F.when(score_exceeds_threshold(threshold), F.col("label"))
        )
    return tallies.select("uid", *RATING_LISTS, "score")


def compute_refresh_metrics(
    votes: DataFrame, ratings: DataFrame, panel_ages: DataFrame
) -> DataFrame:
    """Compute ``rated_pairs``, coverage and accuracy against ``panel_ages`` per ``rating_list``."""
    with_actuals = votes.join(panel_ages, "uid", "left")
    labels = with_actuals.unpivot("actual", list(RATING_LISTS), "rating_list", "label")
    counts = labels.filter("label IS NOT NULL").selectExpr(
        "rating_list",
        *(f"{expr} AS {name}" for name, expr in PANEL_COUNT_EXPRS.items()),
    )
    rating_counts = ratings.agg(
        *(
            F.count(finite_or_null(rating_col)).alias(list_name)
            for list_name, rating_col in RATING_LISTS.items()
        )
    )
    combined = counts.unionByName(
        rating_counts.unpivot([], None, "rating_list", "rated_pairs"), True
    )
    measures = {name: name for name in ("rated_pairs", *PANEL_COUNT_EXPRS)}
    return with_accuracy(
        sum_over_grid(combined, {"rating_list": list(RATING_LISTS)}, measures)
    )


def lost_labels(
    records: DataFrame, ratings: DataFrame, threshold: float = VOTE_THRESHOLD
) -> DataFrame:
    """Return users who have no vote label in a ``period`` but had one in the previous month.

    A single aggregation per user and month computes both the vote and the counts used to
    determine why a label is missing.
    """
    is_claim = "bundle IS NOT NULL AND label IS NOT NULL"
    labelled = records.filter("uid IS NOT NULL").withColumn("label", age_to_bracket())
    tallies = (
        voting.join_ratings(
            labelled.select("period", "uid", *CLAIM_KEYS), ratings, how="left"
        )
        .groupBy("period", "uid")
        .agg(
            *voting.weight_sums(),
            F.expr(f"sum(IF({is_claim}, records, 0)) AS claims"),
            F.expr("sum(IF(rating_coarse IS NULL, 0, records)) AS rated"),
        )
    )
    cause = (
        F.when(score_exceeds_threshold(threshold), None)
        .when(F.expr("claims = 0"), "no_claim")
        .when(F.expr("rated = 0"), "unrated")
        .when(F.expr("rated < claims"), "partly_unrated")
        .otherwise("below_threshold")
    )
    monthly_votes = checkpoint(
        voting.with_leader(tallies).select(
            "period", "uid", "label", "score", cause.alias("cause")
        )
    )
    with_next_period = monthly_votes.selectExpr(
        "*",
        "last_day(period + 1) AS next_period",
        "lead(struct(period, cause, score)) OVER (PARTITION BY uid ORDER BY period) AS next",
    )
    outcomes = with_next_period.filter("cause IS NULL").selectExpr(
        "next_period AS period",
        "uid",
        "label AS old_label",
        "IF(next.period = next_period, next.cause, 'not_seen') AS cause",
        "IF(next.period = next_period, next.score, NULL) AS score",
    )
    # Safe to broadcast: there is only one row per month.
    periods = F.broadcast(monthly_votes.select("period").distinct())
    return outcomes.filter("cause IS NOT NULL").join(periods, "period", "left_semi")
