"""Mergeable quantile sketches for non-negative values, stored as DataFrame rows.

A sketch counts values in logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019), so every
quantile is accurate to within :data:`RELATIVE_ERROR`. Merging sums the bucket counts, so it is
exact and order-independent, and a stored sketch can be updated incrementally with a later crawl.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(
    df: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Count non-null values per group and ``bucket``. Zeros go in the null bucket."""
    bucket = F.ceil(F.log(_BUCKET_GROWTH_FACTOR, value_col)).alias("bucket")
    return df.filter(F.isnotnull(value_col)).groupBy(*group_cols, bucket).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, summing their bucket counts."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total ``count`` and one quantile column per entry in ``levels``.

    A quantile is the smallest value whose cumulative fraction is at least the requested level.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_df = sketches.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bucket"))
            / F.sum("count").over(window),
            "middle": F.coalesce(
                2
                * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
                / (_BUCKET_GROWTH_FACTOR + 1),
                F.lit(0.0),
            ),
        }
    )
    quantile_cols = (
        F.min(F.when(F.col("reached") >= level, F.col("middle"))).alias(name)
        for name, level in levels.items()
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
