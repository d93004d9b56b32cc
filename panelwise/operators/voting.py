"""Weighted age voting: each record votes for its bracket with the rating of its bundle's claim.

A user's tally is one row with a column per bracket, so the vote is a single hash aggregation.
Partial aggregation reduces even a device with billions of records to one row per task before
the only shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.domain import AGE_BRACKETS, VOTE_THRESHOLD
from panelwise.functions.labels import (
    score_exceeds_threshold,
    lookup_expr,
    lookup_constant,
)
from panelwise.functions.numeric import (
    FIXED_POINT_PARTS,
    split_fixed_point,
    finite_or_null,
    with_highest_total,
)
from panelwise.operators.bundles import CLAIM_KEYS
from panelwise.operators.skew import join_lookup


def join_ratings(
    observations: DataFrame,
    ratings: DataFrame,
    weights: Sequence[str] = ("rating",),
    on: Sequence[str] = CLAIM_KEYS,
    how: str = "inner",
) -> DataFrame:
    """Join each observation to its claim's rating, split into fixed-point parts for exact sums.

    ``weights`` names the rating columns, one for each vote computed in the same pass.
    Observations without any finite rating are dropped unless ``how`` is ``left``.

    The ``records`` column holds each row's record count. If the input lacks this column and the
    ratings are too large to broadcast, duplicate observations are aggregated before the join.
    """
    valid_ratings = ratings.select(
        *on, *(finite_or_null(weight).alias(weight) for weight in weights)
    )
    parts = [
        part.alias(name)
        for weight in weights
        for name, part in split_fixed_point(weight).items()
    ]
    valid_ratings = valid_ratings.dropna(how="all", subset=list(weights)).select(
        *on, *parts
    )
    if "records" in observations.columns:
        return join_lookup(observations, valid_ratings, on, how)

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(observations.columns).agg(F.expr("count(*) AS records"))

    with_counts = observations.selectExpr("*", "1L AS records")
    return join_lookup(with_counts, valid_ratings, on, how, aggregate_duplicates)


def count_claim_records(observations: DataFrame) -> DataFrame:
    """Count ``records`` per user and claim."""
    return observations.groupBy("uid", *CLAIM_KEYS).agg(F.expr("count(*) AS records"))


def tally_columns(weight: str = "rating") -> list[str]:
    """Return the names of the sum columns that :func:`sum_votes` produces for ``weight``."""
    return [
        f"{weight}_{part}{bracket}"
        for bracket in AGE_BRACKETS
        for part in FIXED_POINT_PARTS
    ]


def weight_sums(
    weights: Sequence[str] = ("rating",), count_expr: str = "records"
) -> list[Column]:
    """Build aggregates that sum each weight per bracket, named as in :func:`tally_columns`."""
    parts = [f"{weight}_{part}" for weight in weights for part in FIXED_POINT_PARTS]
    return [
        F.expr(
            f"sum({part} * {count_expr}) FILTER (WHERE label = '{bracket}') AS {part}{bracket}"
        )
        for part in parts
        for bracket in AGE_BRACKETS
    ]


def sum_votes(
    rated: DataFrame, by: Sequence[str] = ("uid",), weights: Sequence[str] = ("rating",)
) -> DataFrame:
    """Compute :func:`weight_sums` and vote counts ``votes18`` to ``votes65`` per ``by`` group."""
    count_exprs = [
        f"sum(IF(label = '{bracket}', records, 0)) AS votes{bracket}"
        for bracket in AGE_BRACKETS
    ]
    return rated.groupBy(*by).agg(*weight_sums(weights), *map(F.expr, count_exprs))


def with_leader(tallies: DataFrame, weight: str = "rating") -> DataFrame:
    """Add the ``label`` and ``score`` of the top-scoring bracket, choosing the youngest on ties."""
    total_cols = [
        (f"{weight}_coarse{bracket}", f"{weight}_fine{bracket}")
        for bracket in AGE_BRACKETS
    ]
    scored = with_highest_total(tallies, total_cols)
    return scored.withColumn(
        "label", lookup_constant(dict(enumerate(AGE_BRACKETS)), "place")
    ).drop("place")


def with_vote_labels(
    tallies: DataFrame, weights: Sequence[str], threshold: float | Mapping[str, float]
) -> DataFrame:
    """Add ``<weight>_label`` per weight: the top bracket if it exceeds ``threshold``, else null."""
    label_expr = F.when(score_exceeds_threshold(threshold), F.col("label"))
    for weight in weights:
        tallies = with_leader(tallies, weight).withColumn(f"{weight}_label", label_expr)
    return tallies.drop("label", "score")


def vote_leaders(rated: DataFrame, by: Sequence[str] = ("uid",)) -> DataFrame:
    """Return the top ``label``, its ``score`` and ``votes``, and ``all_votes`` per ``by`` group."""
    return leaders_from_tallies(sum_votes(rated, by), by)


def leaders_from_tallies(tallies: DataFrame, by: Sequence[str] = ("uid",)) -> DataFrame:
    """Compute :func:`vote_leaders` from the output of :func:`sum_votes`."""
    vote_cols = {bracket: f"votes{bracket}" for bracket in AGE_BRACKETS}
    all_votes = F.expr(" + ".join(vote_cols.values()))
    return with_leader(tallies).select(
        *by,
        "label",
        "score",
        lookup_expr(vote_cols).alias("votes"),
        all_votes.alias("all_votes"),
    )


def infer_age(
    observations: DataFrame,
    ratings: DataFrame,
    threshold: float | Mapping[str, float] = VOTE_THRESHOLD,
    by: Sequence[str] = ("uid",),
    distinct: bool = False,
) -> DataFrame:
    """Label every user whose top bracket has a summed rating strictly above ``threshold``.

    ``threshold`` is a single value or a per-bracket mapping. Each record counts as one vote; with
    ``distinct``, records are deduplicated to one vote per bundle, user and bracket.
    """
    claims = observations.select(*by, *CLAIM_KEYS)
    rated = join_ratings(claims.distinct() if distinct else claims, ratings)
    return (
        vote_leaders(rated, by)
        .filter(score_exceeds_threshold(threshold))
        .drop("all_votes")
    )
