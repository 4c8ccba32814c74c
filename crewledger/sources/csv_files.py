"""Read and write RFC 4180 CSV files with headers, with lossless round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import BooleanType, StructType

# Spark's defaults would trim whitespace, escape with backslashes and quote empty strings.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the number of records in each one.
_RECORDS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, schema: StructType, folder: str, header: bool = True
) -> None:
    """Write the ``schema`` columns of ``df`` to a new directory, with booleans as True and False."""
    columns = [
        (
            when(col(field.name), "True")
            .when(~col(field.name), "False")
            .alias(field.name)
            if isinstance(field.dataType, BooleanType)
            else field.name
        )
        for field in schema
    ]
    writer = df.select(*columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.csv(folder, header=header)


def read_csv(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header mismatch or a malformed value."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(folder)
    )
