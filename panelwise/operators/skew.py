"""Skew-aware joins and group totals for data with hot keys.

Most operators do not need these helpers, because partial aggregation already reduces hot keys before
the shuffle. Use them when a per-key value must be attached to every row.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.functions.literals import to_sql_literal_list
from panelwise.sources.scratch import checkpoint

# Maximum in-memory size, in bytes, of a broadcast lookup table.
BROADCAST_BYTES_SETTING = "spark.panelwise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Maximum number of rows per key to process in a single task.
HOT_KEY_ROWS_SETTING = "spark.panelwise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Skew handling is limited to this many of the largest keys. Any other key holds a tiny share of all
# rows and is treated as a regular key.
_MAX_HOT_KEYS = 4096
# Partitions with fewer rows than this are not worth the task overhead.
_MIN_PARTITION_ROWS = 10_000
# Per-row memory overhead in a hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def build_hot_key_condition(df: DataFrame, by: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    Keys are matched by hash. A collision is harmless: it only treats a regular key as hot.
    """
    key_hash_expr = f"xxhash64({', '.join(by)})"
    hot_key_counts = (
        df.groupBy(*by)
        .count()
        .filter(f"count > {get_hot_key_threshold(df.sparkSession)}")
    )
    hot_key_hashes = (
        hot_key_counts.orderBy(F.desc("count"))
        .selectExpr(key_hash_expr)
        .take(_MAX_HOT_KEYS)
    )
    if not hot_key_hashes:
        return None
    return F.expr(
        f"{key_hash_expr} IN ({to_sql_literal_list(row[0] for row in hot_key_hashes)})"
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    reduce_input: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` table that has one row per join key.

    The lookup is eagerly checkpointed and its size estimated. A small lookup is broadcast, so ``df``
    is not shuffled. A larger one uses :func:`skew_join`, which scans its input several times. In
    that case, if ``reduce_input`` is given, it is applied to ``df`` and the result checkpointed first.
    """
    lookup = checkpoint(lookup)
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return skew_join(
        checkpoint(reduce_input(df)) if reduce_input else df, lookup, on, how
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using a broadcast join for hot keys and a shuffle join for the remaining keys."""
    is_hot_key = build_hot_key_condition(df, on)
    if is_hot_key is None:
        return df.join(lookup, list(on), how)
    # Safe to broadcast: there is one lookup row per hot key, and the number of hot keys is capped.
    hot_joined = df.filter(is_hot_key).join(
        F.broadcast(lookup.filter(is_hot_key)), list(on), how
    )
    return df.filter(~is_hot_key).join(lookup, list(on), how).unionByName(hot_joined)


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame with a left semi join against ``keys``.

    The keys are checkpointed and sized once. If small enough, they are broadcast to avoid a shuffle.
    """
    keys = checkpoint(keys)
    right_side = F.broadcast(keys) if _fits_broadcast(keys) else keys
    return lambda df: df.join(right_side, keys.columns, "left_semi")


class SkewAwareGroups:
    """Adds group totals to each row without processing a hot group in a single task.

    Hot groups in ``df``, which should be checkpointed, are detected once and can be reused for new
    totals in every iteration of a loop. ``member`` lists the columns that identify a row in its group.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], member: Sequence[str]):
        self._by = list(by)
        self._size = df.count()
        self._hot = (
            build_hot_key_condition(df, by)
            if self._size > get_hot_key_threshold(df.sparkSession)
            else None
        )
        self._placement = list(by)
        if self._hot is not None:
            self._placement.append(F.when(self._hot, F.hash(*member)).otherwise(0))

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df`` so that, once cached, :meth:`with_sums` need not shuffle it."""
        # AQE does not coalesce partitions of cached data, so set the partition count explicitly.
        max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = min(max_partitions, self._size // _MIN_PARTITION_ROWS + 1)
        return df.repartition(num_partitions, *self._placement).sortWithinPartitions(
            *self._placement
        )

    def with_sums(
        self, df: DataFrame, sum_exprs: Mapping[str, Column | str]
    ) -> DataFrame:
        """Add one column per entry in ``sum_exprs``, summing its expression over the row's group."""
        window_spec = Window.partitionBy(*self._placement)
        window_sums = {
            name: F.sum(expr).over(window_spec) for name, expr in sum_exprs.items()
        }
        if self._hot is None:
            return df.withColumns(window_sums)

        hot_rows = df.filter(self._hot).withColumn("_group", F.struct(*self._by))
        # Safe to broadcast: there is one row per hot group, and the number of hot groups is capped.
        totals = hot_rows.groupBy("_group").agg(
            *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
        )
        hot_joined = hot_rows.join(F.broadcast(totals), "_group").drop("_group")
        return df.filter(~self._hot).withColumns(window_sums).unionByName(hot_joined)


def _fits_broadcast(df: DataFrame) -> bool:
    size_exprs = [
        _estimated_bytes_sql(col_name, dtype) for col_name, dtype in df.dtypes
    ]
    size_estimate = df.selectExpr(
        f"nvl(sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)}), 0)"
    )
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return size_estimate.first()[0] <= int(max_bytes)


def _estimated_bytes_sql(col_name: str, dtype: str) -> str:
    """Return SQL that estimates a value's in-memory size in bytes.

    Nested types are deliberately overestimated from their string length.
    """
    if dtype.startswith(("array", "map", "struct")):
        return f"8 + nvl(4L * octet_length(cast({col_name} AS STRING)), 0)"
    return (
        f"8 + nvl(octet_length({col_name}), 0)"
        if dtype in ("string", "binary")
        else "8"
    )
