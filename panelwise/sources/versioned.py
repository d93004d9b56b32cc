"""Versioned Parquet tables that remain readable if a job fails during an update.

Each update is written to a new numbered folder and is committed once Spark writes its ``_SUCCESS``
marker. Earlier versions are immutable. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwise.sources.folders import FileSystem
from panelwise.sources.inline import empty_table

_log = logging.getLogger(__name__)

# Tombstone column that marks keys for deletion in an upsert.
DELETED = "deleted"


class VersionedTable:
    """A table with numbered versions, where the latest committed version is current."""

    # Name of the partition column that holds the version number.
    counter = "version"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._files = FileSystem(spark, path)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = self._files.matching(f"{self._folder('*')}/_SUCCESS")
        return sorted(
            int(path.removesuffix("/_SUCCESS").rpartition("=")[2]) for path in markers
        )

    def exists(self) -> bool:
        """Return whether any version exists, committed or not."""
        return bool(self._files.matching(self._folder("*")))

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as ``version``, which defaults to the next version number."""
        versions = self.versions()
        version = max(versions, default=-1) + 1 if version is None else version
        if versions and version <= versions[-1]:
            raise ValueError(
                f"{self._path} is at {versions[-1]}; cannot write version {version}"
            )
        df = df.selectExpr(*StructType.fromDDL(self._schema).names)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._folder(version))
        _log.info("Wrote version %d of %s", version, self._path)

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none."""
        return self.read_versions(self.versions()[-1:]).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the version partition column."""
        schema = f"{self._schema}, {self.counter} BIGINT"
        if not versions:
            return empty_table(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*(self._folder(version) for version in versions))

    def _folder(self, version: int | str) -> str:
        return f"{self._path}/{self.counter}={version}"


class BatchTable(VersionedTable):
    """An append-only table made up of all committed batches."""

    counter = "batch"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, so retries are idempotent."""
        if batch_id not in self.versions():
            self.write(df, batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_versions(self.versions()).drop(self.counter)


class KeyedTable:
    """A merge-on-read table with one row per non-null key, designed for frequent small upserts.

    Upserts write only the changed rows. Reads merge the latest change per key with the last full
    snapshot. After ``compact_every`` upserts, the changes are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 24,
    ):
        self.path = path
        self.keys = list(keys)
        self._compact_every = compact_every
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema)
        self._changes = VersionedTable(
            spark, f"{path}/changes", f"{schema}, {DELETED} BOOLEAN"
        )

    def version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return max([*self._snapshots.versions(), *self._changes.versions()], default=-1)

    def start_with(self, df: DataFrame) -> None:
        """Initialize a new table with ``df`` as snapshot version 0."""
        self._snapshots.write(df, 0)

    def starting_rows(self) -> DataFrame:
        """Read the initial snapshot written by :meth:`start_with`, ignoring later upserts."""
        return self._snapshots.read_versions([0]).drop("version")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key.

        If ``df`` has a :data:`DELETED` column, keys for which it is true are deleted instead.
        """
        changes_df = (
            df if DELETED in df.columns else df.withColumn(DELETED, F.lit(False))
        )
        self._changes.write(changes_df, version)
        if len(self._pending()) >= self._compact_every:
            self._snapshots.write(self.read(), version)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key, applying ``key_filter`` before any shuffle."""
        pending_versions = self._pending()
        snapshot_df = self._snapshots.read()
        changes_df = key_filter(self._changes.read_versions(pending_versions))
        if len(pending_versions) > 1:
            row = F.struct(changes_df.drop("version", *self.keys).columns)
            latest_df = changes_df.groupBy(self.keys).agg(
                F.max_by(row, "version").alias("newest")
            )
            changes_df = latest_df.select(*self.keys, "newest.*")
        unchanged_df = key_filter(snapshot_df).join(changes_df, self.keys, "left_anti")
        upserted_df = changes_df.filter(f"{DELETED} IS NOT TRUE")
        return upserted_df.select(snapshot_df.columns).unionByName(unchanged_df)

    def _pending(self) -> list[int]:
        snapshot_version = max(self._snapshots.versions(), default=-1)
        return [
            version
            for version in self._changes.versions()
            if version > snapshot_version
        ]
