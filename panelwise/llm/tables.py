"""Read corpus tables, each stored as a Parquet file or directory at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.sources.folders import FileSystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20
# Minimum input size that justifies the overhead of a separate task.
_TASK_BYTES = 2**20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    A single file that is too small to split is repartitioned so it is not processed on just one core.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    fs = FileSystem(spark, path)
    if (
        fs.is_file(path)
        and 2 * _TASK_BYTES <= (file_size := fs.size(path)) < _ROW_GROUP_BYTES
    ):
        return df.repartition(
            min(file_size // _TASK_BYTES, spark.sparkContext.defaultParallelism)
        )
    return df
