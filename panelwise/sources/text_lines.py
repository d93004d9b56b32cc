"""Split headerless text files into lines and fields for the delivery readers.

Lines end in LF or CRLF, the final line ending is optional, and empty lines are skipped. All other
characters are preserved, and results do not depend on how files are split across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from panelwise.operators.skew import join_lookup
from panelwise.sources.scratch import checkpoint

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class Dialect:
    """Quoting options for delimited files. The default matches the panel's unquoted format.

    This library's exports are ``quoted`` where needed, with embedded quotes doubled. Also set
    ``multi_line`` if quoted values contain line breaks; each file is then read by a single task.
    """

    quoted: bool = False
    multi_line: bool = False

    def __post_init__(self):
        if self.multi_line and not self.quoted:
            raise ValueError("Only quoted files can have values that span lines")

    def scan(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        """Read raw text and file metadata for :meth:`lines`, in batch or streaming mode."""
        raw_df = reader.text(path, wholetext=self.multi_line, lineSep="\n")
        metadata_fields = ("file_path", "file_name", "file_size", "file_block_start")
        return raw_df.select("*", *(f"_metadata.{name}" for name in metadata_fields))

    def lines(self, raw_df: DataFrame) -> DataFrame:
        """Return each non-empty ``line`` with its source file and any partition columns.

        ``raw_df`` must contain complete files.
        """
        if self.multi_line:
            record_pattern = rf"(?:{_QUOTED_FIELD_PATTERN}|\r(?!\n)|[^\r\n])++"
            records = F.regexp_extract_all("value", F.lit(record_pattern), 0)
            lines_df = raw_df.withColumn("line", F.explode(records))
        else:
            lines_df = _restore_raw_lines(raw_df)
        return lines_df.filter("line != ''").drop(
            "value", "file_size", "file_block_start"
        )

    def fields(self, separator: str) -> Column:
        """Split ``line`` into fields. Empty fields become null; quoted empty strings are kept."""
        if not self.quoted:
            return F.transform(
                F.split("line", separator), lambda field: F.when(field != "", field)
            )

        def unquote(field: Column) -> Column:
            value = F.replace(
                F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
            )
            return F.when(field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), value).when(
                field != "", field
            )

        field_pattern = F.lit(f"({_QUOTED_FIELD_PATTERN}|[^{separator}]*+){separator}")
        terminated_line = F.concat("line", F.lit(separator))
        return F.transform(
            F.regexp_extract_all(terminated_line, field_pattern), unquote
        )


def _restore_raw_lines(raw_df: DataFrame) -> DataFrame:
    """Add a ``line`` column with the exact original text, excluding the line ending.

    Hadoop's splittable reader strips the byte-order mark (BOM) and hides whether the last line
    ended in LF. Both are inferred from the file size minus the total size of its lines: a BOM
    adds 3 bytes, and a missing final LF subtracts 1.
    """
    position = F.struct("file_block_start", F.monotonically_increasing_id())
    df = checkpoint(raw_df.withColumn("place", position))
    files_df = df.groupBy("file_path").agg(
        F.expr("max(file_size) - sum(octet_length(value) + 1) AS unexplained"),
        F.expr("min(place) AS first"),
        F.expr("max(place) AS last"),
    )
    joined_df = join_lookup(
        df, files_df.filter("unexplained IN (-1, 2, 3)"), ["file_path"], "left"
    )
    bom = F.when(
        F.expr("place = first AND unexplained > 0"), _BYTE_ORDER_MARK
    ).otherwise("")
    is_unterminated = F.expr("place = last AND unexplained < 3")
    text = F.when(is_unterminated, F.col("value")).otherwise(
        F.regexp_replace("value", r"\r\z", "")
    )
    return joined_df.select(*raw_df.columns, F.concat(bom, text).alias("line"))
