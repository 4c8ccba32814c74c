"""Load a delivery with schema inference: column names come from headers and types from values."""

import logging
from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    collect_set,
    count,
    inline,
    lit,
    map_from_arrays,
    min_by,
    regexp_replace,
    size,
)

from crewledger.functions.csv_fields import (
    infer_narrowest_type,
    parse_value,
    split_fields,
)
from crewledger.ingest.lines import with_fields
from crewledger.operators.frames import quoted_col, alias_columns, union_all
from crewledger.schemas import RAW_SCHEMAS
from crewledger.session import run_concurrently
from crewledger.sources.files import join_path
from crewledger.sources.scratch import new_scratch_path
from crewledger.sources.table import PendingWrite, MissingTableError, Table

log = logging.getLogger(__name__)

# Maps the value types seen in a column to their common type. Any other combination is a string.
_COMMON_TYPES = {
    frozenset({"bigint"}): "bigint",
    frozenset({"double"}): "double",
    frozenset({"bigint", "double"}): "double",
    frozenset({"boolean"}): "boolean",
}

# Columns with this suffix are parsed as dates, and invalid values become null.
DATE_SUFFIX = "_date"
# Each table runs its own Spark jobs, so a delivery with more tables is rejected as corrupt.
MAX_TABLES = 10_000


def infer_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Parse each delivered table with an inferred schema. Fails if any of the nine raw tables is missing.

    Each line is split once, and inference uses every value without sampling. Lines are skipped if
    they are empty, have malformed quoting or differ in field count from the table's first header.
    Any additional table is skipped with a warning unless its header names every column uniquely.
    """
    headers = _collect_headers(lines)
    if missing := [name for name in RAW_SCHEMAS if name not in headers]:
        raise MissingTableError(f"the delivery has no file for {', '.join(missing)}")
    spark = lines.sparkSession
    table_names = list(headers)
    field_counts = map_from_arrays(
        lit(table_names), lit([len(h) for h in headers.values()])
    )
    records = with_fields(lines.filter("line_no <> 1 AND line_text <> ''")).filter(
        size("fields") == field_counts[col("table_name")]
    )
    scratch_table = Table(spark, new_scratch_path(spark, "fields"))
    partition_col = array_position(lit(table_names), col("table_name"))
    partition_by_table = {
        name: str(position) for position, name in enumerate(table_names, start=1)
    }
    pending_write = PendingWrite(
        scratch_table, records.select("table_name", "fields"), split_by=partition_col
    )
    scratch_table.publish_splits(pending_write, partition_by_table.values())

    def parse_table(table_name: str) -> DataFrame:
        return _with_inferred_types(
            scratch_table.read([partition_by_table[table_name]]), headers[table_name]
        )

    return run_concurrently(spark, parse_table, table_names)


def load_inferred(lines: DataFrame, target_dir: str) -> dict[str, DataFrame]:
    """Overwrite each delivered table under ``target_dir`` and return the stored tables."""
    spark = lines.sparkSession
    tables = infer_tables(lines)

    def write_table(name: str) -> DataFrame:
        # The table name comes from the delivery, so escape it to prevent path traversal.
        dir_name = quote(name, safe="").replace(".", "%2E") or "%"
        table = Table(spark, join_path(target_dir, dir_name)).replace(tables[name])
        table.free_own_folders()
        return table.read()

    return run_concurrently(spark, write_table, tables)


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, with its data type, row count and null count."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        non_null_counts = array(*[count(quoted_col(name)) for name in df.columns])
        column_names, data_types = map(list, zip(*df.dtypes))
        column_stats = arrays_zip(
            *alias_columns(name=lit(column_names), kind=lit(data_types)), "filled"
        )
        return (
            df.agg(
                *alias_columns(
                    table_name=lit(table_name),
                    row_count=count("*"),
                    filled=non_null_counts,
                )
            )
            .select("table_name", "row_count", inline(column_stats))
            .selectExpr(
                "table_name",
                "name AS column_name",
                "kind AS data_type",
                "row_count",
                "row_count - filled AS null_count",
            )
        )

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def _collect_headers(lines: DataFrame) -> dict[str, list[str]]:
    first_header = regexp_replace(min_by("line_text", "line_id"), "^\ufeff", "").alias(
        "text"
    )
    headers_df = lines.filter("line_no = 1").groupBy("table_name").agg(first_header)
    header_rows = headers_df.select("table_name", split_fields(col("text"))).take(
        MAX_TABLES + 1
    )
    if len(header_rows) > MAX_TABLES:
        raise ValueError(f"the delivery names more than {MAX_TABLES} tables")
    headers = {}
    for table_name, fields in header_rows:
        column_names = [name.lower() for name in fields or []]
        error_message = (
            f"the header of {table_name} does not give every column a name of its own"
        )
        if (
            column_names
            and "" not in column_names
            and len(set(column_names)) == len(column_names)
        ):
            headers[table_name] = column_names
        elif table_name in RAW_SCHEMAS:
            raise ValueError(error_message)
        else:
            log.warning("%s, so the table is left out", error_message)
    return headers


def _with_inferred_types(records: DataFrame, column_names: list[str]) -> DataFrame:
    raw_values = {
        name: col("fields")[position] for position, name in enumerate(column_names)
    }
    non_date_cols = [name for name in column_names if not name.endswith(DATE_SUFFIX)]
    observed_types = records.agg(
        array(
            *[collect_set(infer_narrowest_type(raw_values[n])) for n in non_date_cols]
        )
    ).first()
    column_types = {
        name: _COMMON_TYPES.get(frozenset(types), "string")
        for name, types in zip(non_date_cols, observed_types[0])
    }
    return records.select(
        *[
            parse_value(raw_values[n], column_types.get(n, "date")).alias(n)
            for n in column_names
        ]
    )
