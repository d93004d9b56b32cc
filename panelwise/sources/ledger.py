"""Track a stream's processed records in shared storage instead of in executor state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.skew import build_key_filter
from panelwise.sources.folders import FileSystem


class DailyAppendTable:
    """An append-only Parquet table partitioned by ``day`` number, then by batch.

    A batch reads and writes only the days it has rows for, so late data is always accepted and
    history is never rewritten. Retries are idempotent: a replayed batch overwrites its own
    partitions and never reads them, so the state it sees depends only on batch IDs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)

    def earlier(self, df: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
        """Return the rows from earlier batches that match ``df`` on ``day`` and ``keys``."""
        partitions = self._files.names_in(self._path)
        days = df.select("day").distinct().collect() if partitions else []
        paths = [
            f"{self._path}/day={day}" for (day,) in days if f"day={day}" in partitions
        ]
        if not paths:
            return df.filter("false")
        reader = self._spark.read.schema(f"{df.schema.toDDL()}, batch BIGINT")
        history_df = reader.option("basePath", self._path).parquet(*paths)
        key_filter = build_key_filter(df.select("day", *keys).distinct())
        return key_filter(history_df.filter(f"batch < {batch_id}")).select(df.columns)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df``, which must have a ``day`` column, as batch ``batch_id``."""
        batch_df = df.hint("rebalance", "day").withColumn("batch", F.lit(batch_id))
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("day", "batch").parquet(self._path)
