"""Input table locations and their batch and streaming readers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from panelwise.sources import panel_files, schemas
from panelwise.sources.deliveries import read_threshold_counts
from panelwise.sources.folders import FileSystem
from panelwise.sources.text_lines import Dialect
from panelwise.sources.versioned import VersionedTable

# Readers for tables that can also be loaded directly from delivered text files.
TEXT_READERS = {
    "audience_stats": panel_files.read_audience_stats,
    "run_counts": panel_files.read_run_counts,
    "bundle_stats": panel_files.read_audience_stats,
    "bundle_coverage": panel_files.read_bundle_coverage,
    "segment_members": lambda spark, path, _: panel_files.read_uid_lists(spark, path),
}
# Run ID assigned to text files outside a ``run_id=...`` partition.
DEFAULT_RUN_ID = 0
# Maximum files per micro-batch, so a backlog is processed in separately committed batches.
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Locations:
    """The locations of input tables.

    Tables default to the Parquet file or folder ``<folder>/<name>.parquet``, unless listed in:

    * ``tables``, with a custom Parquet path. For versioned tables, such as the stored ratings,
      only the latest committed version is read.
    * ``catalog``, with a table name in the session catalog. Catalog tables bucketed by ``uid`` are
      not shuffled when joined on it.
    * ``files``, with a path to text files in ``dialect``. Files from multiple runs must be
      partitioned as ``run_id=<number>/report=<name>``.
    """

    folder: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    files: Mapping[str, str] = field(default_factory=dict)
    catalog: Mapping[str, str] = field(default_factory=dict)
    dialect: Dialect = Dialect()

    def __post_init__(self):
        if unknown := {*self.tables, *self.catalog} - schemas.TABLES.keys():
            raise ValueError(f"Unknown tables: {sorted(unknown)}")
        if unknown := self.files.keys() - TEXT_READERS.keys():
            raise ValueError(f"These tables have no text format: {sorted(unknown)}")

    def parquet_path(self, name: str) -> str:
        """Return the path to a table's Parquet files."""
        if name in self.files or name in self.catalog:
            raise ValueError(f"This job needs the table {name} as Parquet files")
        if name in self.tables:
            return self.tables[name]
        if self.folder is None:
            raise ValueError(f"No location is given for the table {name}")
        return f"{self.folder.rstrip('/')}/{name}.parquet"


# Jobs accept either a base folder containing all their tables or per-table locations.
Inputs = str | Locations


def read_table(
    spark: SparkSession, inputs: Inputs, name: str, report: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema.

    ``report`` filters ``audience_stats`` or ``run_counts`` to one report per run. Text files
    outside a ``report=...`` partition are assigned to that report.
    """
    locations = _as_locations(inputs)
    schema = schemas.TABLES[name]
    if name in locations.files:
        df = TEXT_READERS[name](spark, locations.files[name], locations.dialect)
        if schema.startswith(schemas.RUN_KEYS):
            df = _with_run_keys(df, report)
    elif name in locations.catalog:
        df = spark.table(locations.catalog[name]).to(StructType.fromDDL(schema))
    else:
        path = locations.parquet_path(name)
        table = VersionedTable(spark, path, schema)
        df = table.read() if table.exists() else spark.read.schema(schema).parquet(path)
    return df.filter(F.col("report") == report) if report else df


def has_table(spark: SparkSession, inputs: Inputs, name: str) -> bool:
    """Return whether a table has an explicit location or exists in the base folder."""
    locations = _as_locations(inputs)
    if name in {*locations.tables, *locations.files, *locations.catalog}:
        return True
    folder = locations.folder
    return folder is not None and FileSystem(spark, folder).exists(
        locations.parquet_path(name)
    )


def build_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Build a streaming reader that picks up unprocessed files regardless of their age.

    The default ``maxFileAge`` of one week would skip copies that preserve older timestamps.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, inputs: Inputs, name: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet table as a streaming file source."""
    path = _as_locations(inputs).parquet_path(name)
    if FileSystem(spark, path).is_file(path):
        # File sources require a folder or a glob, so express a single file as a glob.
        folder, slash, file_name = path.rpartition("/")
        path = f"{folder}{slash}{{{file_name}}}"
    return (
        build_stream_reader(spark, files_per_batch)
        .schema(schemas.TABLES[name])
        .parquet(path)
    )


def read_count_files(
    spark: SparkSession, path: str, label: str, thresholds: Sequence[int]
) -> DataFrame:
    """Read one-count-per-line files for ``label`` as coverage per run and threshold."""
    run_id_sql = (
        "try_cast(regexp_extract(file_path, '/run_id=(-?[0-9]+)/', 1) AS BIGINT)"
    )
    return read_threshold_counts(spark, path, label, thresholds).selectExpr(
        f"coalesce({run_id_sql}, {DEFAULT_RUN_ID}) AS run_id",
        "label",
        "threshold_pct",
        "coverage",
    )


def _as_locations(inputs: Inputs) -> Locations:
    return inputs if isinstance(inputs, Locations) else Locations(str(inputs))


def _with_run_keys(df: DataFrame, report: str | None) -> DataFrame:
    """Prepend ``run_id`` and ``report``, using the partition columns when present."""
    run_id_col = F.col("run_id") if "run_id" in df.columns else F.lit(DEFAULT_RUN_ID)
    report_col = F.col("report") if "report" in df.columns else F.lit(report)
    cols = [name for name in df.columns if name not in ("run_id", "report")]
    return df.select(
        run_id_col.cast("bigint").alias("run_id"),
        report_col.cast("string").alias("report"),
        *cols,
    )
