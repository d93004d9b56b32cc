"""Read and write the headerless delimited files exchanged with the panel and with analysts.

Lines with too few fields are padded with nulls. Extra fields or invalid numbers fail the job.
To quarantine malformed lines instead, use :mod:`panelwise.plans.deliveries`.
The writers quote values where needed, so their output must be read with a quoted dialect.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwise.domain import SHARE_COLUMNS
from panelwise.functions.evaluation import once
from panelwise.sources import schemas
from panelwise.sources.folders import FileSystem
from panelwise.sources.text_lines import Dialect

_log = logging.getLogger(__name__)

# Quote values only where needed, and escape embedded quotes by doubling them.
_QUOTING = {"quote": '"', "escape": '"'}


def read_audience_stats(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read the panel's 17-column tab-separated result files. NaN shares become null."""
    df = _read_delimited(spark, path, schemas.STATS, "\t", dialect)
    return df.withColumns(
        {share: F.expr(f"nanvl({share}, NULL)") for share in SHARE_COLUMNS}
    )


def read_bundle_coverage(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read CSV files of bundle, bracket and count. Keys stay strings to preserve leading zeros."""
    return _read_delimited(spark, path, schemas.COVERAGE, ",", dialect)


def read_run_counts(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read manually supplied CSV files of label, source, threshold, coverage and accuracy."""
    return _read_delimited(spark, path, schemas.COUNTS, ",", dialect)


def read_uid_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read files with one uid per line, taking ``segment`` from the parent folder name."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter("value != ''")
    folder_sql = "element_at(split(file_path, '/'), -2)"
    return lines_df.select("value", "_metadata.file_path").select(
        F.expr(f"url_decode(replace({folder_sql}, '+', '%2B')) AS segment"),
        _parse_field("value", "bigint").alias("uid"),
    )


def write_audience_stats(df: DataFrame, path: str) -> None:
    """Write segment statistics in the panel's 17-column layout, leaving ``app_id`` empty."""
    output_df = df.selectExpr(
        "string(NULL) AS app_id", "segment", "matched", *SHARE_COLUMNS
    )
    _write_delimited(output_df, path, "\t")


def write_bundle_coverage(coverage_df: DataFrame, path: str) -> None:
    """Write bundle, bracket and count as CSV."""
    _write_delimited(coverage_df.select("bundle", "label", "coverage"), path, ",")


def write_sweep_counts(counts_df: DataFrame, path: str) -> None:
    """Write the ``coverage`` of each label and threshold as CSV for :func:`read_run_counts`."""
    output_df = counts_df.selectExpr(
        "label",
        "string(NULL) AS source",
        "threshold_pct",
        "coverage",
        "double(NULL) AS accuracy",
    )
    _write_delimited(output_df, path, ",")


def write_uid_lists(members_df: DataFrame, path: str) -> None:
    """Write the uids of each ``segment``, one per line, to ``<path>/<segment>``.

    Each task writes its own part files, so a large segment is never shuffled to a single task.
    """
    output_df = members_df.selectExpr("segment", "string(uid) AS uid")
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("segment").text(path)
    fs = FileSystem(members_df.sparkSession, path)
    for name in fs.names_in(path):
        if name.startswith("segment="):
            fs.rename(f"{path}/{name}", f"{path}/{name.removeprefix('segment=')}")
    _log.info("Wrote %s", path)


def write_threshold_counts(
    counts_df: DataFrame, path: str, labels: Sequence[str]
) -> None:
    """Write ``counts_<label>.txt`` per label, with one ``coverage`` per line in threshold order."""
    rows = sorted(counts_df.select("threshold_pct", "label", "coverage").collect())
    fs = FileSystem(counts_df.sparkSession, path)
    for label in labels:
        content = "".join(f"{row.coverage}\n" for row in rows if row.label == label)
        fs.write_text(f"{path}/counts_{label}.txt", content)


def _read_delimited(
    spark: SparkSession, path: str, schema: str, separator: str, dialect: Dialect
) -> DataFrame:
    fields = StructType.fromDDL(schema)
    lines_df = dialect.lines(dialect.scan(spark.read, path))
    validated_df = lines_df.withColumn(
        "fields", once(dialect.fields(separator))
    ).filter(
        f"IF(size(fields) <= {len(fields)}, true, {_raise_error_sql('too many fields')})"
    )
    columns = [
        _parse_field(f"get(fields, {index})", field.dataType.simpleString()).alias(
            field.name
        )
        for index, field in enumerate(fields)
    ]
    return validated_df.select(
        *columns, *lines_df.drop("line", "file_path", "file_name").columns
    )


def _parse_field(field_sql: str, dtype: str) -> Column:
    cast_sql = f"coalesce(try_cast({field_sql} AS {dtype}), {_raise_error_sql('a bad number')})"
    return F.expr(f"IF({field_sql} IS NULL, NULL, {cast_sql})")


def _raise_error_sql(reason: str) -> str:
    return f"raise_error('A line has {reason} in ' || file_path)"


def _write_delimited(df: DataFrame, path: str, separator: str) -> None:
    df.write.csv(
        path,
        mode="overwrite",
        sep=separator,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_QUOTING,
    )
    _log.info("Wrote %s", path)
