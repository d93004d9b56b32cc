"""Raking (iterative proportional fitting) to correct the panel's country and OS sampling bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import AGE_BRACKETS, GENDERS
from panelwise.operators.measure import get_complete_panel_users
from panelwise.operators.skew import SkewAwareGroups, get_hot_key_threshold
from panelwise.operators.totals import sum_over_grid
from panelwise.sources.scratch import checkpoint

# Columns whose population totals the weights are fitted to, in the order they are applied.
MARGINS = ("country", "os")
_CELL_KEYS = (*MARGINS, "gender", "bracket")


def compute_reweighted_distribution(
    users: DataFrame, panel: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute the panel's gender and age distribution, raw and raked to the totals of ``users``.

    Users with the same margin values always have the same weight, so they are aggregated into
    cells once and only the cells are raked.
    """
    joined = users.select("uid", *MARGINS).join(
        get_complete_panel_users(panel), "uid", "left"
    )
    cells = joined.groupBy(*_CELL_KEYS).agg(
        F.expr("count(*) AS users"),
        F.expr("count(gender) AS matched"),
        F.expr("double(count(gender)) AS weight"),
    )
    raked = _rake(checkpoint(cells), iterations).filter("matched > 0")
    grid = {"gender": GENDERS, "bracket": AGE_BRACKETS}
    distribution = checkpoint(
        sum_over_grid(raked, grid, {"matched": "matched", "weight": "weight"})
    )
    total_matched, total_weight = distribution.agg(
        F.sum("matched"), F.sum("weight")
    ).first()
    return distribution.select(
        *grid,
        "matched",
        F.try_divide("matched", F.lit(total_matched)).alias("raw_share"),
        F.try_divide("weight", F.lit(total_weight)).alias("weighted_share"),
    )


def _rake(cells: DataFrame, iterations: int) -> DataFrame:
    """Scale ``weight`` to each margin's ``users`` totals in turn, skipping zero-weight groups."""
    if cells.count() <= get_hot_key_threshold(cells.sparkSession):
        # Common case: the cells fit in one partition, so all iterations run without a shuffle.
        cells = cells.coalesce(1)
        for margin in MARGINS * iterations:
            over_clause = f"OVER (PARTITION BY {margin})"
            cells = _rescale(
                cells, f"sum(users) {over_clause}", f"sum(weight) {over_clause}"
            )
        return cells

    margins = [
        SkewAwareGroups(cells, [margin], member=_CELL_KEYS) for margin in MARGINS
    ]
    for margin in margins * iterations:
        cells_with_totals = margin.with_sums(
            cells, {"wanted": "users", "reached": "weight"}
        )
        cells = checkpoint(_rescale(cells_with_totals, "wanted", "reached"))
    return cells


def _rescale(cells: DataFrame, target_total: str, current_total: str) -> DataFrame:
    weight_expr = (
        f"weight * nvl(try_divide({target_total}, {current_total}), 1) AS weight"
    )
    return cells.selectExpr(*_CELL_KEYS, "users", "matched", weight_expr)
