"""Load and export queries that run on the delivery and tables in an input directory.

Each query writes under ``target``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from crewledger.ingest.export import export_tables
from crewledger.ingest.inferred import describe_columns, load_inferred
from crewledger.ingest.lines import parse_lines
from crewledger.ingest.loads import (
    load_all_or_nothing,
    load_with_quarantine,
    write_parsed_lines,
)
from crewledger.operators.frames import union_all
from crewledger.schemas import RAW_SCHEMAS
from crewledger.sources.folder import DataFolder
from crewledger.sources.scratch import new_scratch_path
from crewledger.sources.table import Table


def raw_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the delivery, all-or-nothing per table, and report the row counts."""
    return load_all_or_nothing(
        _read_landing_lines(spark, data_dir), target or new_scratch_path(spark, "raw")
    )


def raw_load_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the delivery's good lines and return the quarantined bad lines."""
    tables = load_with_quarantine(
        _read_landing_lines(spark, data_dir), target or new_scratch_path(spark, "raw")
    )
    return union_all(table.quarantine.read() for table in tables.values())


def raw_load_inferred(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the delivery with schema inference and describe the resulting columns."""
    tables = load_inferred(
        _read_landing_lines(spark, data_dir), target or new_scratch_path(spark, "raw")
    )
    return describe_columns(tables)


def employee_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the employee file as typed rows with their line IDs, and quarantine bad lines."""
    table = Table(spark, target or new_scratch_path(spark, "roster"))
    parsed_df = parse_lines(_read_landing_lines(spark, data_dir), "employees")
    write_parsed_lines(table, parsed_df, ["line_id", *RAW_SCHEMAS["employees"].names])
    return table.read()


def csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the raw tables as CSV and return the read-back validation report."""
    return export_tables(
        DataFolder(spark, data_dir), target or new_scratch_path(spark, "export")
    )


def _read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir)["landing_lines"]
