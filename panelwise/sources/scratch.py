"""Checkpointing, caching and temporary storage that tolerate executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from panelwise.sources.sinks import write_result

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines share, as the session names it in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if provided, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Spark recomputes lost partitions."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class Workspace:
    """Context manager that eagerly cleans up shuffle files and intermediate tables.

    Spark retains checkpoints and shuffle files until the driver runs garbage collection, so they
    accumulate in iterative jobs. In this context, shuffle files are deleted when their query ends.
    Intermediate tables are written to a subfolder of the shared folder, and deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_shared_folder(spark)}/workspace-{uuid.uuid4().hex}"
        self._slots: dict[str, str] = {}

    def __enter__(self) -> Self:
        self._cleanup = self._spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, self._cleanup)
        self._remove()

    def store(
        self, df: DataFrame, slot: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``df``, then delete any table previously stored in the same ``slot``."""
        name = uuid.uuid4().hex
        stored_df = write_result(
            df, f"{self._folder}/{name}", partition_by=partition_by
        )
        if slot in self._slots:
            self._remove(self._slots[slot])
        self._slots[slot or name] = name
        return stored_df

    def _remove(self, name: str = "") -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self._folder}/{name}"
        )
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
