"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file in the scan's file index, including empty files."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).selectExpr(
        "replace(value, ':///', ':/') AS file_path"
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including its scheme and authority."""
        return self._files.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return (
            self.exists(path) and self._files.getFileStatus(self._path(path)).isFile()
        )

    def size(self, path: str) -> int:
        return self._files.getFileStatus(self._path(path)).getLen()

    def names_in(self, folder: str) -> set[str]:
        """Return the names of the direct children of ``folder``; empty if it does not exist."""
        if not self.exists(folder):
            return set()
        return {
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        }

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [entry.getPath().toString() for entry in statuses]

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
