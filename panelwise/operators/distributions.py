"""Exact box-plot statistics and histograms of a numeric column per ``label``.

Label cardinality is low, so per-label statistics are broadcast, and a label's values are never
shuffled into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.numeric import round_to_nine_decimals
from panelwise.operators.ranking import with_cumulative_weight
from panelwise.operators.totals import expand_grid
from panelwise.sources.scratch import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
WHISKER_IQR_MULTIPLIER = 1.5


def compute_box_plot_stats(df: DataFrame, value_col: str) -> DataFrame:
    """Compute the count, linearly interpolated quartiles, whiskers and outlier count per label."""
    values = _prepare_values(df, value_col).select("label", "value")
    counts = values.groupBy("label", "value").agg(F.expr("count(*) AS copies"))
    ranked = with_cumulative_weight(counts, "value", "copies")
    quartiles = ranked.groupBy("label").agg(
        F.expr("max(total) AS n"),
        *(
            F.expr(f"{_quantile_sql(quantile)} AS {name}")
            for name, quantile in QUARTILES.items()
        ),
    )
    fences = quartiles.withColumns(
        {
            "low_fence": round_to_nine_decimals(
                f"q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
            ),
            "high_fence": round_to_nine_decimals(
                f"q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
            ),
        }
    )
    return (
        values.join(F.broadcast(fences), "label")
        .groupBy(*quartiles.columns)
        .agg(
            F.expr(
                "least(min(IF(value >= low_fence, value, NULL)), q1) AS whisker_low"
            ),
            F.expr(
                "greatest(max(IF(value <= high_fence, value, NULL)), q3) AS whisker_high"
            ),
            F.expr("count_if(value < low_fence OR value > high_fence) AS outliers"),
        )
    )


def compute_weighted_histogram(
    df: DataFrame, value_col: str, weight_col: str, num_bins: int = 10
) -> DataFrame:
    """Sum ``weight_col`` in equal-width bins over each label's value range, including empty bins.

    A value on an edge belongs to the upper bin, and the largest value to the last one. If all of a
    label's values are equal, its range is padded by 0.5 on each side.
    """
    values = _prepare_values(df, value_col).selectExpr(
        "label", "value", f"{weight_col} AS weight"
    )
    bounds = values.groupBy("label").agg(
        F.expr("min(value) - IF(min(value) = max(value), 0.5D, 0D) AS low"),
        F.expr("max(value) + IF(min(value) = max(value), 0.5D, 0D) AS high"),
    )
    ranges = checkpoint(
        bounds.selectExpr("label", "low", f"(high - low) / {num_bins} AS width")
    )

    # Edges are compared one by one, because dividing by the width misplaces values on an edge.
    edge_indicators = [
        "0",
        *(f"int(low + {edge} * width <= value)" for edge in range(1, num_bins)),
    ]
    binned = values.join(F.broadcast(ranges), "label").selectExpr(
        *ranges.columns, f"{' + '.join(edge_indicators)} AS bin", "weight"
    )
    return (
        binned.unionByName(
            expand_grid(ranges, {"bin": range(num_bins)}), allowMissingColumns=True
        )
        .groupBy(*ranges.columns, "bin")
        .agg(F.expr("coalesce(sum(weight), 0) AS weight"))
        .selectExpr(
            "label",
            "bin",
            "low + bin * width AS bin_low",
            "low + (bin + 1) * width AS bin_high",
            "weight",
        )
    )


def _prepare_values(df: DataFrame, value_col: str) -> DataFrame:
    return df.filter(f"{value_col} IS NOT NULL").withColumn(
        "value", round_to_nine_decimals(value_col)
    )


def _quantile_sql(quantile: float) -> str:
    """Build SQL that interpolates between the sorted values around index ``(n - 1) * quantile``."""
    position = f"(total - 1) * {quantile}D"
    lower = f"max(IF(below <= floor({position}), value, NULL))"
    upper = f"max(IF(below <= ceil({position}), value, NULL))"
    return f"{lower} + max({position} % 1) * ({upper} - {lower})"
