"""Ingestion jobs: load folders of text files into typed tables and quarantine invalid lines.

Fields are read literally by default. Set ``quoted`` for files exported by this library, and also
set ``multi_line`` if the names in them contain line breaks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwise.domain import GENDERS, SCORE_THRESHOLDS
from panelwise.operators.totals import union_all
from panelwise.sources import deliveries
from panelwise.sources.deliveries import COVERAGE_LAYOUT, STATS_LAYOUT, LineLayout
from panelwise.sources.scratch import cached, resolve_output_folder
from panelwise.sources.sinks import write_result
from panelwise.sources.tables import build_stream_reader
from panelwise.sources.text_lines import Dialect
from panelwise.sources.versioned import BatchTable
from panelwise.streaming.batches import run_batches


def load_stats_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    quoted: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Incrementally load the panel's TSV result files and return all rows loaded so far.

    Valid rows go to ``stats`` and invalid rows to ``stats_quarantine``. Reruns load only new files.
    """
    path = f"{resolve_output_folder(spark, output)}/stats"
    return _load_new_files(
        spark, folder, STATS_LAYOUT, Dialect(quoted, multi_line), path
    )


def load_coverage_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    quoted: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Incrementally load CSVs of coverage per app and bracket and return all rows loaded so far.

    Valid rows go to ``coverage`` and invalid rows to ``coverage_quarantine``. Reruns load only new
    files.
    """
    path = f"{resolve_output_folder(spark, output)}/coverage"
    return _load_new_files(
        spark, folder, COVERAGE_LAYOUT, Dialect(quoted, multi_line), path
    )


def load_threshold_count_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    thresholds: Sequence[int] = SCORE_THRESHOLDS,
) -> DataFrame:
    """Load the count files in ``counts_f`` and ``counts_m``, mapping line position to threshold.

    Counts are written to ``threshold_counts``. Files without exactly one number per threshold are
    also listed in ``incomplete_count_files``. A missing folder is treated as empty.
    """
    output = resolve_output_folder(spark, output)
    counts = union_all(
        deliveries.read_threshold_counts(
            spark, f"{folder}/counts_{label}", label, thresholds, missing_ok=True
        )
        for label in GENDERS
    )
    stored_counts = write_result(counts, f"{output}/threshold_counts")
    incomplete_files = (
        stored_counts.filter("NOT complete")
        .select("file_id", "file_path", "label")
        .distinct()
    )
    write_result(incomplete_files, f"{output}/incomplete_count_files")
    return stored_counts.drop("file_path")


def _load_new_files(
    spark: SparkSession, folder: str, layout: LineLayout, dialect: Dialect, path: str
) -> DataFrame:
    """Append rows from unprocessed files to a typed table and its quarantine table.

    The folder is read as a stream, and the checkpoint tracks which files have been processed.
    """
    metadata_schema = "file_name STRING, file_id BIGINT, status STRING"
    valid_table = BatchTable(spark, path, f"{metadata_schema}, {layout.schema}")
    quarantine_table = BatchTable(
        spark, f"{path}_quarantine", f"{metadata_schema}, raw_line STRING"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            deliveries.parse_lines(dialect.lines(batch_df), layout, dialect)
        ) as parsed:
            valid_table.append(parsed.filter("status = 'ok'"), batch_id)
            quarantine_table.append(parsed.filter("status != 'ok'"), batch_id)

    run_batches(
        dialect.scan(build_stream_reader(spark), folder),
        f"{path}_checkpoint",
        write_batch,
    )
    return (
        valid_table.read()
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
        .drop("file_name")
    )
