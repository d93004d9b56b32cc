"""Output tables that reruns overwrite, either in full or by date partition."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelwise.sources.folders import FileSystem
from panelwise.sources.inline import empty_table

_log = logging.getLogger(__name__)

# CSV output includes a header and preserves leading and trailing whitespace.
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}


def write_result(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    options = _FORMAT_OPTIONS.get(file_format, {})
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.save(path, file_format, "overwrite", **options)
    _log.info("Wrote %s", path)
    stored_df = df.sparkSession.read.load(path, file_format, df.schema, **options)
    return stored_df.select(*df.columns) if partition_by else stored_df


class DatePartitionedTable:
    """A date-partitioned Parquet table whose dates can be overwritten independently.

    Dates are handled as strings to support years outside Python's date range. ``section`` is an
    optional top-level partition column, so each section can be read on its own. Its values must
    be plain words that need no path escaping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str,
        section: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._columns = [section, date_column] if section else [date_column]
        self._files = FileSystem(spark, path)

    def dates(self) -> set[str]:
        """Return the dates of all existing partitions."""
        return {partition[-1] for partition in self._partitions()}

    def replace(self, df: DataFrame, dates: Iterable[date | str] = ()) -> set[str]:
        """Overwrite every date in ``df`` or ``dates`` with ``df``, and return those dates.

        Spark stages the files and commits partitions only after the whole write succeeds, so an
        interrupted job leaves no partially written date. Dates with no rows are left empty.
        """
        observation = Observation()
        partition = F.array([F.col(name).cast("string") for name in self._columns])
        writer = df.observe(
            observation, F.collect_set(partition).alias("partitions")
        ).write
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(self._columns)
        writer.parquet(self._path, "overwrite")
        written_partitions = set(map(tuple, observation.get["partitions"]))
        replaced_dates = {
            *map(str, dates),
            *(partition[-1] for partition in written_partitions),
        }

        empty_df = df.drop(*self._columns).filter("false")
        for partition in self._partitions() - written_partitions:
            if partition[-1] in replaced_dates:
                empty_df.write.parquet(self._folder(partition), "overwrite")
        if len(self._columns) == 1:
            for day in replaced_dates:
                self._files.make_folder(self._folder([day]))
        _log.info("Replaced %d date(s) of %s", len(replaced_dates), self._path)
        return replaced_dates

    def read(self, schema: str, dates: Iterable[date | str] | None = None) -> DataFrame:
        """Read ``dates`` (default: all). Return an empty DataFrame if the table does not exist."""
        if not self._files.exists(self._path):
            return empty_table(self._spark, schema)
        df = self._spark.read.schema(schema).parquet(self._path)
        if dates is None:
            return df
        return df.filter(
            F.col(self._columns[-1]).cast("string").isin(list(map(str, dates)))
        )

    def _partitions(self) -> set[tuple[str, ...]]:
        paths = self._files.matching(self._folder("*" * len(self._columns)))
        partition_specs = (path.split("/")[-len(self._columns) :] for path in paths)
        return {
            tuple(part.partition("=")[2] for part in spec) for spec in partition_specs
        }

    def _folder(self, partition_values: Sequence[str]) -> str:
        return "/".join(
            [self._path, *map("{}={}".format, self._columns, partition_values)]
        )
