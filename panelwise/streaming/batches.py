"""Micro-batch processing helpers with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators.skew import build_key_filter
from panelwise.sources.scratch import checkpoint
from panelwise.sources.versioned import KeyedTable

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_STATE_STORE = "spark.sql.streaming.stateStore"
# State has an entry per user or segment, so it is kept on disk instead of the executors' heap.
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available files, passing each batch's new or updated rows to ``process_batch``.

    On restart, an uncommitted batch is replayed with the same batch ID and rows.
    """
    spark = stream_df.sparkSession
    # Spark would otherwise launch one task per file just to list a batch's files.
    listing_settings = {_LISTING_TASKS: str(spark.sparkContext.defaultParallelism)}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    with _temporary_defaults(spark, STATE_SETTINGS | listing_settings):
        query = writer.start(outputMode="update", checkpointLocation=checkpoint_path)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def upsert_batches(
    stream_df: DataFrame,
    table: KeyedTable,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, _: batch_df,
) -> DataFrame:
    """Transform each batch of ``stream_df``, upsert it into ``table``, and return the table.

    ``transform_batch`` receives a batch and its ID. It must fully evaluate the batch exactly once,
    because evaluation is what updates any streaming state. Batch n is written as version n + 1,
    reserving version 0 for the table's initial rows.
    """

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() <= batch_id:
            table.upsert(transform_batch(batch_df, batch_id), batch_id + 1)
        else:
            # This replayed batch is already in the table. Evaluate it only to update the state.
            batch_df.write.format("noop").mode("append").save()

    run_batches(stream_df, f"{table.path}/checkpoint", upsert)
    return table.read()


def add_to_stored(increments: DataFrame, table: KeyedTable) -> DataFrame:
    """Return running totals for the keys in ``increments`` by adding the counts in ``table``."""
    count_cols = [name for name in increments.columns if name not in table.keys]
    stored = table.read()
    if table.version() >= 0:
        increments = checkpoint(increments)
        stored = table.read(build_key_filter(increments.select(table.keys)))
    stored = stored.selectExpr(
        *table.keys, *(f"{name} AS stored_{name}" for name in count_cols)
    )
    return increments.join(stored, table.keys, "left").selectExpr(
        *table.keys,
        *(f"{name} + nvl(stored_{name}, 0) AS {name}" for name in count_cols),
    )


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
