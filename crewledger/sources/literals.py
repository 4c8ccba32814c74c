"""Helpers for small in-memory DataFrames, such as rule lists and fixed-size reports."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small number of literal rows.

    An Arrow table becomes a local relation of known size; a plain list would need Python workers.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def materialize_report(report: DataFrame) -> DataFrame:
    """Collect a fixed-size report to the driver so it can be reused without recomputation."""
    return create_literal_df(report.sparkSession, report.collect(), report.schema)
