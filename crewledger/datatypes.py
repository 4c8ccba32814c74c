"""The column types in use, and a short way to write a schema."""

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(required: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a schema in which only the ``required`` columns may not be null."""
    return StructType(
        [
            StructField(name, kind, name not in required)
            for name, kind in columns.items()
        ]
    )
