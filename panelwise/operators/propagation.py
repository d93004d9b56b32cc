"""Iterative algorithms on the bipartite graph of users and bundles.

Edges are partitioned by user once and cached. The iteration state is one row per bundle, which
``join_lookup`` checkpoints to truncate the lineage and avoid recomputing earlier iterations after
an executor loss. As long as that state can be broadcast, the edges are not shuffled again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import AGE_SHARE_COLUMNS, AGE_BRACKETS
from panelwise.operators.skew import SkewAwareGroups, join_lookup
from panelwise.operators.supply import pivot_claimed_brackets
from panelwise.sources.scratch import cached, checkpoint

# Default trust for a claim with no supporting or conflicting evidence.
NEUTRAL_TRUST = 0.5


def estimate_bundle_trust(observations: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate the trust in every claim from its agreement with other bundles, without a panel.

    A claim about a user is checked if other bundles make claims about that user too. Its support
    is the trust-weighted share of those that name the same bracket. The new trust is the mean
    support with Laplace smoothing (one pseudo-count each for agreement and disagreement).
    """
    all_edges = checkpoint(pivot_claimed_brackets(observations))
    user_groups = SkewAwareGroups(all_edges, ["uid"], member=["bundle"])
    edges_with_degree = user_groups.with_sums(all_edges, {"bundles": F.lit(1)})
    with cached(
        user_groups.colocate(edges_with_degree.filter("bundles > 1").drop("bundles"))
    ) as edges:
        trust = edges.groupBy("bundle").agg(
            *(
                F.expr(f"count_if(claims{bracket}) AS checked{bracket}")
                for bracket in AGE_BRACKETS
            ),
            *(
                F.expr(f"{NEUTRAL_TRUST}D AS trust{bracket}")
                for bracket in AGE_BRACKETS
            ),
        )
        for _ in range(iterations):
            trust = _update_trust(edges, user_groups, trust)
        trust = checkpoint(trust)

    claim_counts = all_edges.groupBy("bundle").agg(
        *(
            F.expr(f"count_if(claims{bracket}) AS claims{bracket}")
            for bracket in AGE_BRACKETS
        )
    )
    stack_args = ", ".join(
        f"'{bracket}', claims{bracket}, checked{bracket}, trust{bracket}"
        for bracket in AGE_BRACKETS
    )
    return (
        claim_counts.join(trust, "bundle", "left")
        .selectExpr(
            "bundle",
            f"stack({len(AGE_BRACKETS)}, {stack_args}) AS (label, claims, checked, trust)",
        )
        .filter("claims > 0")
        .fillna({"checked": 0, "trust": NEUTRAL_TRUST})
    )


def propagate_ages(
    users: DataFrame, seeds: DataFrame, iterations: int = 5
) -> DataFrame:
    """Propagate age labels from ``seeds`` to other users through shared bundles.

    Each iteration sets a bundle's age distribution to the mean over its users, then each non-seed
    user's to the mean over their bundles. Non-seed users start with a uniform distribution.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    share_cols = list(AGE_SHARE_COLUMNS.values())
    # Each bundle's contribution to the mean over a user's bundles.
    contributions = {name: F.expr(f"mean_{name} / bundles") for name in share_cols}
    user_bundles = users.selectExpr(
        "uid", "array_distinct(array_compact(apps.bundle)) AS used"
    )
    labelled = checkpoint(
        user_bundles.join(seeds.select("uid", "label"), "uid", "left")
    )
    all_edges = labelled.selectExpr(
        "uid", "label", "bigint(size(used)) AS bundles", "explode(used) AS bundle"
    )

    # Seed labels are fixed, so aggregate their contribution to each bundle once.
    seed_totals = checkpoint(
        all_edges.filter("label IS NOT NULL")
        .groupBy("bundle")
        .agg(
            F.expr("count(*) AS users"),
            *(
                F.expr(f"double(count_if(label = '{bracket}')) AS p{bracket}")
                for bracket in AGE_BRACKETS
            ),
        )
    )
    unlabelled = all_edges.filter("label IS NULL").drop("label")
    user_groups = SkewAwareGroups(unlabelled, ["uid"], member=["bundle"])
    with cached(user_groups.colocate(unlabelled)) as edges:
        user_shares = edges.withColumns(
            dict.fromkeys(share_cols, F.lit(1 / len(share_cols)))
        )
        for _ in range(iterations):
            members = user_shares.selectExpr(
                "bundle", "1L AS users", *share_cols
            ).unionByName(seed_totals)
            bundle_means = members.groupBy("bundle").agg(
                *(
                    F.expr(f"sum({name}) / sum(users) AS mean_{name}")
                    for name in share_cols
                )
            )
            edges_with_means = join_lookup(edges, bundle_means, ["bundle"])
            user_shares = user_groups.with_sums(edges_with_means, contributions)
        share_aggs = [F.sum(expr).alias(name) for name, expr in contributions.items()]
        return checkpoint(edges_with_means.groupBy("uid", "bundles").agg(*share_aggs))


def _update_trust(
    edges: DataFrame, user_groups: SkewAwareGroups, trust: DataFrame
) -> DataFrame:
    """Run one iteration using leave-one-out sums: the user's total minus the bundle's weight."""
    claim_weights = {
        bracket: f"IF(claims{bracket}, trust{bracket}, 0D)" for bracket in AGE_BRACKETS
    }
    current_trust = trust.drop(*(f"checked{bracket}" for bracket in AGE_BRACKETS))
    edges_with_totals = user_groups.with_sums(
        join_lookup(edges, current_trust, ["bundle"]),
        {
            f"total{bracket}": F.expr(weight)
            for bracket, weight in claim_weights.items()
        },
    )
    leave_one_out = edges_with_totals.selectExpr(
        "*",
        *(
            f"total{bracket} - {weight} AS others{bracket}"
            for bracket, weight in claim_weights.items()
        ),
    ).withColumn(
        "others", F.expr(" + ".join(f"others{bracket}" for bracket in AGE_BRACKETS))
    )
    return leave_one_out.groupBy("bundle").agg(
        *(
            F.expr(f"count_if(claims{bracket}) AS checked{bracket}")
            for bracket in AGE_BRACKETS
        ),
        *(
            F.expr(
                f"(1 + sum(IF(claims{bracket}, others{bracket} / others, 0D))) "
                f"/ (2 + count_if(claims{bracket})) AS trust{bracket}"
            )
            for bracket in AGE_BRACKETS
        ),
    )
