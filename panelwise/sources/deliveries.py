"""Parse delivered text files, validating each line so malformed records never fail a load."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwise.domain import SCORE_THRESHOLDS
from panelwise.functions.literals import to_sql_literal, to_sql_literal_list
from panelwise.sources import schemas
from panelwise.sources.folders import FileSystem, list_input_files
from panelwise.sources.inline import empty_table
from panelwise.sources.text_lines import Dialect

_LINE_ENDING = r"\r?\n"
_COUNT_PATTERN = "[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Valid formats for non-empty fields, by numeric data type.
_NUMBER_PATTERNS = {"bigint": _COUNT_PATTERN, "double": f"NaN|{_DECIMAL_PATTERN}"}
# The delivery ID is the numeric prefix of the file name, e.g. 4711.tsv.
_FILE_ID = "try_cast(regexp_extract(file_name, '^-?[0-9]+', 0) AS BIGINT) AS file_id"
_FILE_CONTENTS_SCHEMA = "file_path STRING, body STRING"


@dataclass(frozen=True)
class LineLayout:
    """Schema and field separator of a delimited line."""

    schema: str
    separator: str


STATS_LAYOUT = LineLayout(schemas.STATS, "\t")
COVERAGE_LAYOUT = LineLayout(schemas.COVERAGE, ",")


def parse_lines(
    lines_df: DataFrame, layout: LineLayout, dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse lines into typed columns with a ``status``, keeping invalid lines in ``raw_line``.

    The status is ``ok``, ``bad_field_count`` or ``bad_number``. Empty fields, NaN and all fields
    of an invalid line become null.
    """
    schema = StructType.fromDDL(layout.schema)
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    invalid_number_flags = [
        ~F.get("fields", index).rlike(rf"^(?:{_NUMBER_PATTERNS[dtype]})\z")
        for index, dtype in enumerate(dtypes.values())
        if dtype in _NUMBER_PATTERNS
    ]
    status = (
        F.when(F.size("fields") != len(dtypes), "bad_field_count")
        .when(F.array_contains(F.array(invalid_number_flags), True), "bad_number")
        .otherwise("ok")
    )
    split_df = lines_df.withColumn("fields", dialect.fields(layout.separator))
    return split_df.withColumn("status", status).selectExpr(
        "file_name",
        _FILE_ID,
        "status",
        *(
            _cast_field_sql(i, name, dtype)
            for i, (name, dtype) in enumerate(dtypes.items())
        ),
        "IF(status = 'ok', NULL, line) AS raw_line",
    )


def read_threshold_counts(
    spark: SparkSession,
    path: str,
    label: str,
    thresholds: Sequence[int] = SCORE_THRESHOLDS,
    missing_ok: bool = False,
) -> DataFrame:
    """Read files containing one count for ``label`` per line, in the order of ``thresholds``.

    Each file yields one row per threshold. An invalid or missing line keeps its position and has
    null ``coverage``. ``complete`` is true if the file has exactly one valid line per threshold.
    With ``missing_ok``, a nonexistent ``path`` is treated as an empty folder.
    """
    missing = missing_ok and not FileSystem(spark, path).exists(path)
    df = (
        empty_table(spark, _FILE_CONTENTS_SCHEMA)
        if missing
        else _read_whole_files(spark, path)
    )
    count_regex = to_sql_literal(rf"^{_COUNT_PATTERN}\z")
    files_df = df.selectExpr(
        "file_path",
        "substring_index(file_path, '/', -1) AS file_name",
        f"array_remove(split(body, {to_sql_literal(_LINE_ENDING)}), '') AS lines",
    )
    counts_df = files_df.selectExpr(
        "file_path",
        _FILE_ID,
        f"transform(lines, line -> IF(line RLIKE {count_regex}, bigint(line), NULL)) AS counts",
    )
    return counts_df.selectExpr(
        "*",
        f"posexplode(array({to_sql_literal_list(thresholds)})) AS (place, threshold_pct)",
    ).selectExpr(
        "file_path",
        "file_id",
        "threshold_pct",
        f"{to_sql_literal(label)} AS label",
        "get(counts, place) AS coverage",
        f"size(counts) = {len(thresholds)} AND forall(counts, n -> n IS NOT NULL) AS complete",
    )


def _cast_field_sql(index: int, name: str, dtype: str) -> str:
    cast_sql = f"try_cast(get(fields, {index}) AS {dtype})"
    cast_sql = f"nanvl({cast_sql}, NULL)" if dtype == "double" else cast_sql
    return f"IF(status = 'ok', {cast_sql}, NULL) AS {name}"


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row of ``file_path`` and ``body``.

    Spark scans skip empty files, so they are recovered by joining with the file listing.
    """
    scan_df = spark.read.text(path, wholetext=True)
    contents_df = scan_df.selectExpr("_metadata.file_path", "value AS body")
    return (
        list_input_files(scan_df)
        .join(contents_df, "file_path", "left")
        .fillna({"body": ""})
    )
