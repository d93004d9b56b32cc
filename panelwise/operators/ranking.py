"""Ranking and cumulative sums over groups that may be too large for a single task."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.labels import lookup_constant
from panelwise.sources.scratch import checkpoint

_PRESELECTION_SHARDS = 256


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, with a 1-based rank in ``place``.

    For ``n`` up to ``windowGroupLimitThreshold``, Spark limits each task to ``n`` rows per group
    before the shuffle. For larger ``n``, a first pass over shards of each group does the same.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        shard = F.pmod(
            F.hash(*df.columns, F.spark_partition_id()), F.lit(_PRESELECTION_SHARDS)
        )
        sharded = df.withColumn("_shard", shard)
        df = _rank_and_limit(sharded, [*by, "_shard"], order_by, n).drop(
            "_shard", "place"
        )
    return _rank_and_limit(df, by, order_by, n)


def with_cumulative_weight(
    counts: DataFrame, value_col: str, weight_col: str
) -> DataFrame:
    """Add the cumulative weight of smaller values (``below``) and the ``total`` weight per label.

    ``counts`` has one row per ``label`` and ``value_col``. A window over a whole label would run in
    a single task, so the values are range partitioned into partitions of similar size. Each one
    computes its own running sum, offset by the total weight of the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned = checkpoint(
        counts.repartitionByRange("label", value_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    # At most one row per label and shuffle partition.
    offsets = (
        partitioned.groupBy("label", "_slice")
        .agg(F.sum(weight_col).alias("_weight"))
        .selectExpr(
            "label",
            "_slice",
            "sum(_weight) OVER (PARTITION BY label ORDER BY _slice) - _weight AS _offset",
            "sum(_weight) OVER (PARTITION BY label) AS total",
        )
    )
    running_window = (
        f"PARTITION BY label, _slice ORDER BY {value_col} ROWS UNBOUNDED PRECEDING"
    )
    return (
        partitioned.join(F.broadcast(offsets), ["label", "_slice"])
        .withColumn(
            "below",
            F.expr(
                f"_offset + sum({weight_col}) OVER ({running_window}) - {weight_col}"
            ),
        )
        .drop("_slice", "_offset")
    )


def with_previous_key(df: DataFrame, key: str) -> DataFrame:
    """Pair each distinct ``key`` with the next smaller one, ``previous_<key>``, by range partition."""
    keys = df.select(key).distinct()
    partitioned = checkpoint(
        keys.repartitionByRange(key).withColumn("_slice", F.spark_partition_id())
    )
    # At most one row per shuffle partition.
    partition_maxima = partitioned.groupBy("_slice").max(key).collect()
    boundary_keys = {
        next_partition: max_key
        for (_, max_key), (next_partition, _) in pairwise(sorted(partition_maxima))
    }
    previous_partition_max = (
        lookup_constant(boundary_keys, "_slice") if boundary_keys else F.lit(None)
    )
    lagged_key = F.lag(key).over(Window.partitionBy("_slice").orderBy(key))
    return partitioned.select(
        key, F.coalesce(lagged_key, previous_partition_max).alias(f"previous_{key}")
    )


def _rank_and_limit(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")
