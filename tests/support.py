"""Helpers for building small tables and comparing results."""

import importlib.util
import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwise.domain import AGE_BRACKETS
from panelwise.jobs import JOBS
from panelwise.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from panelwise.sources import schemas

# Force small tables through the large-table code paths, in a time zone far from UTC.
CONSTRAINED_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    HOT_KEY_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.optimizer.windowGroupLimitThreshold": "2",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}

# Maps the Spark types used in results to DuckDB type names.
DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
}


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a separate session on the same SparkContext with ``settings`` applied."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def fixture_tables_path(scale_factor: str) -> str:
    """Return the directory of the pre-generated fixture tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def stats_row(
    segment: str | None, matched: int | None, *age_shares: float, female: float = 0.5
) -> tuple:
    """Build a 17-column stats row using the zero-padded ``age_shares`` for both genders."""
    padded_shares = [
        *map(float, age_shares),
        *[0.0] * (len(AGE_BRACKETS) - len(age_shares)),
    ]
    return (
        "account",
        segment,
        matched,
        female,
        1 - female,
        *padded_shares,
        *padded_shares,
    )


def supply_record(
    uid: int | None, bundle: str | None, age: int | None, **overrides: object
) -> tuple:
    """Build a ``supply_records`` row. Gender defaults to null, ``received_at`` to ``seen_at``."""
    seen_at = overrides.get("seen_at", datetime(2024, 1, 15, tzinfo=UTC))
    return (
        uid,
        bundle,
        age,
        overrides.get("gender"),
        seen_at,
        overrides.get("received_at", seen_at),
    )


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    schema = schemas.TABLES.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each input table as a single Parquet file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, schemas.TABLES[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def load_reference_queries() -> dict[str, str]:
    """Load each job's SQL, if any, from the constant named after it in its ``_sql`` module."""
    queries = {}
    for name, job in JOBS.items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            module = importlib.import_module(f"{job.__module__}_sql")
            if hasattr(module, name.upper()):
                queries[name] = getattr(module, name.upper())
    return queries


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL with every table in ``folder`` registered as a view of the same name."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


@contextmanager
def stopped_at(
    owner: object, step: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject and expect a failure just before or after the ``call``-th call to ``step``."""
    original = getattr(owner, step)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with patch.object(owner, step, inject_failure):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss: drop cached blocks and shuffle output after each checkpoint or collect."""
    jsc = spark.sparkContext._jsc
    intercepted_actions = []

    def with_executor_loss(action):
        def wrapper(df):
            result, spark_env = action(df), jsc.sc().env()
            for rdd_id in jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            intercepted_actions.append(action)
            return result

        return wrapper

    with patch.multiple(
        ClassicDataFrame,
        checkpoint=with_executor_loss(ClassicDataFrame.checkpoint),
        collect=with_executor_loss(ClassicDataFrame.collect),
    ):
        yield
    assert intercepted_actions


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return _sort_rows(tuple(row) for row in df.collect())


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the ``expected`` rows in any order, with doubles within tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        rows_match = len(got) == len(wanted) and all(
            map(_is_close, got, wanted, [tolerance] * len(got))
        )
        assert rows_match, f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql`` run on the tables in ``folder``."""
    expected = run_sql(folder, sql)
    actual_schema = [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
    expected_schema = list(zip(expected.columns, map(str, expected.types), strict=True))
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, expected {expected_schema}"
    assert_rows(df, expected.fetchall())


def _is_close(got: object, wanted: object, tolerance: float) -> bool:
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=tolerance, abs_tol=tolerance
        )
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 7))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
