"""Build small DataFrames from literal values."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows of strings, numbers and dates.

    The rows are embedded in the query plan as a single literal. Unlike ``createDataFrame``, this
    avoids starting Python workers, which takes longer than most small queries.
    """
    row_type = StructType.fromDDL(schema)
    records = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(F.lit(records), ArrayType(row_type), {"mode": "FAILFAST"})
    return single_row(spark).select(F.inline(parsed))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from joins and unions."""
    return inline_table(spark, [], schema).filter("false")


def single_row(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for exploding literals."""
    return spark.range(1, numPartitions=1).select()
