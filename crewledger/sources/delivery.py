"""Read CSV deliveries into a DataFrame with one row per CSV record."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from crewledger.operators.frames import alias_columns
from crewledger.sources.files import (
    fingerprint_files,
    get_fs_and_path,
    qualify_path,
    fingerprint_rows,
)
from crewledger.sources.records import MAX_RECORD_LINES, assemble_records
from crewledger.sources.table import MissingTableError

# Reader options that discover a delivery's files and split lines on LF only.
DELIVERY_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{csv,CSV,csv.gz}",
    "lineSep": "\n",
}


@dataclass(frozen=True)
class Delivery:
    """A CSV delivery with lazily loaded ``lines`` and a ``fingerprint`` for change detection."""

    spark: SparkSession
    fingerprint: str | None
    lines: Callable[[], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Delivery:
        """Create a delivery from a directory, fingerprinted by file paths, sizes and mtimes."""
        fingerprint = fingerprint_files(spark, folder, **DELIVERY_READ_OPTIONS)
        return cls(spark, fingerprint, lambda: read_delivery(spark, folder))

    @classmethod
    def of_lines(cls, lines: DataFrame) -> Delivery:
        """Create a delivery from lines already loaded into a landing table."""
        return cls(lines.sparkSession, fingerprint_rows(lines), lambda: lines)


def read_delivery(
    spark: SparkSession, folder: str, max_record_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Read the records in ``<folder>/<table>.csv`` and ``<folder>/<table>/*.csv``.

    Records end in LF or CRLF, and quoted fields may span lines; see ``assemble_records``.
    An empty delivery raises ``MissingTableError``, since loading it would truncate every table.
    """
    text_df = spark.read.options(**DELIVERY_READ_OPTIONS).text(folder)
    if text_df.isEmpty():
        raise MissingTableError(f"{folder} holds no CSV lines")
    return assemble_records(with_source_metadata(text_df, folder), max_record_lines)


def with_source_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Add table name, file name and block offset to each line of a batch or streaming text scan."""
    _, root = get_fs_and_path(
        text_df.sparkSession, qualify_path(text_df.sparkSession, folder)
    )
    encoded_path = regexp_replace("_metadata.file_path", r"^[\w+.-]+:(//[^/]*)?", "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    file_name = substr(decoded_path, lit(len(root.toUri().getPath().rstrip("/")) + 2))
    return text_df.select(
        *alias_columns(
            table_name=regexp_extract(file_name, "^[^/.]*", 0),
            file_name=file_name,
            block_start=col("_metadata.file_block_start"),
            line_text=col("value"),
        )
    )
