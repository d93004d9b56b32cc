"""Aggregations over fixed key grids, threshold sweeps, total rows and run-over-run changes."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.domain import TOTAL_LABEL
from panelwise.functions.evaluation import once
from panelwise.functions.literals import Constant, to_sql_literal_list
from panelwise.functions.numeric import highest_percent_exceeded, ratio
from panelwise.sources.inline import single_row

# Maps each key column to its possible values. The grid's cells are their Cartesian product.
Grid = Mapping[str, Sequence[Constant]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def expand_grid(df: DataFrame, grid: Grid) -> DataFrame:
    """Explode each row into one row per cell of ``grid``."""
    for key, values in grid.items():
        df = df.withColumn(
            key, F.expr(f"explode(array({to_sql_literal_list(dict.fromkeys(values))}))")
        )
    return df


def sum_over_grid(
    df: DataFrame, grid: Grid, measures: Mapping[str, str], per: Sequence[str] = ()
) -> DataFrame:
    """Sum each measure per cell of ``grid``, filling empty cells with zero.

    If ``per`` is given, return a full grid for each distinct combination of those columns.
    """
    keys = [*per, *grid]
    groups = df.select(*per).distinct() if per else single_row(df.sparkSession)
    measure_rows = df.selectExpr(
        *keys, *(f"{expr} AS {name}" for name, expr in measures.items())
    )
    return (
        measure_rows.unionByName(expand_grid(groups, grid), allowMissingColumns=True)
        .groupBy(keys)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
    )


def with_level(df: DataFrame, value_col: str, thresholds: Sequence[int]) -> DataFrame:
    """Keep rows above any threshold and add the highest percentage exceeded as ``level``."""
    return (
        df.withColumn("level", once(highest_percent_exceeded(value_col)))
        .filter(f"level >= {min(thresholds)}")
        .withColumn("level", F.expr(f"int(least(level, {max(thresholds)}))"))
    )


def expand_levels(df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``threshold_pct`` at or below its ``level``."""
    expanded = expand_grid(df, {"threshold_pct": thresholds})
    return expanded.filter("threshold_pct <= level").drop("level")


def expand_thresholds(
    df: DataFrame, value_col: str, thresholds: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per ``threshold_pct`` that ``value_col`` strictly exceeds."""
    return expand_levels(with_level(df, value_col, thresholds), thresholds)


def sum_above_thresholds(
    df: DataFrame,
    value_col: str,
    thresholds: Sequence[int],
    grid: Grid,
    measures: Mapping[str, str],
) -> DataFrame:
    """Sum each measure over the rows above each ``threshold_pct``, per cell of ``grid``.

    Rows are pre-aggregated by the highest level they exceed. Only that small result is exploded
    per threshold, so a fine-grained sweep costs no more than a single threshold.
    """
    level_sums = (
        with_level(df, value_col, thresholds)
        .groupBy(*grid, "level")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()))
    )
    return sum_over_grid(
        expand_levels(level_sums, thresholds),
        {**grid, "threshold_pct": thresholds},
        {name: name for name in measures},
    )


def share_of_total(value_col: str, by: Sequence[str]) -> Column:
    """Divide ``value_col`` by its group total. Intended for aggregated rows in small groups."""
    return ratio(value_col, f"sum({value_col}) OVER (PARTITION BY {', '.join(by)})")


def append_weighted_totals(
    df: DataFrame,
    by: Sequence[str],
    detail_cols: Sequence[str],
    count_cols: Sequence[str] = ("coverage",),
) -> DataFrame:
    """Append a total row per ``by``. ``df`` must have one row per ``by`` and ``detail_cols``.

    Total rows have ``all`` in ``detail_cols`` and the sums of ``count_cols``. Their ``accuracy``
    is weighted by ``coverage``, over rows where both are non-null. Other metrics are null.
    """
    keys = [*by, *detail_cols]
    total_weight = "sum(IF(accuracy IS NULL, NULL, coverage))"
    total_exprs = {name: f"sum({name})" for name in count_cols}
    total_exprs["accuracy"] = f"try_divide(sum(accuracy * coverage), {total_weight})"
    agg_exprs = [
        F.expr(
            f"IF(grouping_id() = 0, max({name}), {total_exprs.get(name, 'NULL')}) AS {name}"
        )
        for name in df.columns
        if name not in keys
    ]
    aggregated = df.groupingSets([keys, by], *keys).agg(*agg_exprs)
    return aggregated.fillna(TOTAL_LABEL, list(detail_cols)).selectExpr(*df.columns)


def compare_runs(metrics: DataFrame, order_by: str, by: Sequence[str]) -> DataFrame:
    """Add the change in ``coverage`` and ``accuracy`` since the previous month or model.

    ``metrics`` must have one row per ``by`` and run. The ``order_by`` expression sorts the runs.
    """
    window_spec = f"(PARTITION BY {', '.join(by)} ORDER BY {order_by})"
    return metrics.selectExpr(
        "*",
        f"coverage - lag(coverage) OVER {window_spec} AS coverage_change",
        f"accuracy - lag(accuracy) OVER {window_spec} AS accuracy_change",
    )
