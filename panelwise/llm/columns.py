"""Wrap vectorized text functions as Spark column expressions."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Texts are processed in chunks of roughly this size to bound per-task memory usage.
CHUNK_BYTES = 2**20


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert ``text`` to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about :data:`CHUNK_BYTES`, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    for start, stop in zip([0, *boundaries], [*boundaries, len(texts)], strict=True):
        yield texts[start:stop]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It is called on chunks without nulls."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    # The optimizer would inline a deterministic UDF into every filter on it and evaluate it twice.
    udf = F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()
    return udf(sanitize_text(text))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
