"""Parse the lines of a delivery into typed rows and record a reason for each rejected line."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, isnull, lit, when
from pyspark.sql.types import StructType

from crewledger.datatypes import STRING
from crewledger.functions.csv_fields import is_header_for, parse_value, split_fields
from crewledger.operators.frames import any_of, with_columns_no_inline
from crewledger.schemas import INPUT_SCHEMAS, RAW_SCHEMAS

GOOD, BAD, SKIPPED, WRONG_HEADER = STATUSES = "good", "bad", "skipped", "wrong_header"
LINE_COLUMNS = tuple(INPUT_SCHEMAS["landing_lines"].names)
QUARANTINE_COLUMNS = (*LINE_COLUMNS, "reason", "column_name")

# Sources put placeholders such as "pending" in these columns, which are treated as null.
LENIENT_COLUMNS = ("exit_date",)


class DamagedDeliveryError(ValueError):
    """Raised when loading a delivery would misalign columns or leave a table empty."""


def validate_delivery(
    lines: DataFrame, expected: Iterable[str] = RAW_SCHEMAS
) -> DataFrame:
    """Check that all headers are valid and each ``expected`` table has a file; return ``lines``."""
    table_name = col("table_name")
    text = col("line_text")
    is_invalid_header = any_of(
        (table_name == name) & ~is_header_for(text, schema.names)
        for name, schema in RAW_SCHEMAS.items()
    )
    headers = lines.filter((col("line_no") == 1) & table_name.isin(*RAW_SCHEMAS))
    invalid_file_by_table = dict(
        headers.groupBy(table_name)
        .agg(F.min(when(is_invalid_header, col("file_name"))))
        .collect()
    )
    errors = [
        f"{file} does not have the header of {name}"
        for name, file in invalid_file_by_table.items()
        if file
    ]
    errors += [
        f"there is no file for {name}"
        for name in expected
        if name not in invalid_file_by_table
    ]
    if errors:
        raise DamagedDeliveryError("; ".join(sorted(errors)))
    return lines


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array, which is null for malformed quoting or truncated (``is_cut``) lines."""
    is_truncated = col("is_cut") if "is_cut" in lines.columns else lit(False)
    return with_columns_no_inline(
        lines, fields=when(~is_truncated, split_fields(col("line_text")))
    )


def parse_lines(lines: DataFrame, table_name: str) -> DataFrame:
    """Parse every line of a raw table into its typed columns and add a ``status``.

    A ``BAD`` line has a ``reason``, the first of ``malformed``, ``missing_required`` and
    ``bad_value`` that applies, and the leftmost ``column_name`` it applies to. Headers and empty
    lines are ``SKIPPED``. The raw text of a ``GOOD`` line is redundant, so it is set to null.
    """
    schema = RAW_SCHEMAS[table_name]
    parsed_cols = {
        field.name: parse_value(get("fields", position), field.dataType.simpleString())
        for position, field in enumerate(schema)
    }
    text = col("line_text")
    is_header = col("line_no") == 1
    status = (
        when(is_header & ~is_header_for(text, schema.names), WRONG_HEADER)
        .when(is_header | (text == ""), SKIPPED)
        .when(isnull("fault"), GOOD)
        .otherwise(BAD)
    )
    return (
        with_columns_no_inline(
            with_fields(lines.filter(col("table_name") == table_name)), **parsed_cols
        )
        .withColumn("fault", _first_parse_error(schema))
        .withColumn("status", status)
        .selectExpr(
            *[
                name
                for name in (*LINE_COLUMNS[:-1], "line_count")
                if name in lines.columns
            ],
            f"if(status = '{GOOD}', NULL, line_text) AS line_text",
            "fault[0] AS reason",
            "fault[1] AS column_name",
            "status",
            *schema.names,
        )
    )


def _first_parse_error(schema: StructType) -> Column:
    """Return the first error as ``[reason, column]``, or null. Requires ``fields`` and parsed columns."""
    malformed_check = (
        f"fields IS NULL OR size(fields) <> {len(schema)}",
        "'malformed', NULL",
    )
    required_checks, type_checks = [], []
    for position, field in enumerate(schema):
        raw_value = f"get(fields, {position})"
        name = field.name
        if not field.nullable:
            required_checks.append(
                (f"{raw_value} = ''", f"'missing_required', '{name}'")
            )
        if field.dataType != STRING and name not in LENIENT_COLUMNS:
            type_checks.append(
                (f"{raw_value} <> '' AND {name} IS NULL", f"'bad_value', '{name}'")
            )
    cases = [
        f"WHEN {condition} THEN array({error})"
        for condition, error in (malformed_check, *required_checks, *type_checks)
    ]
    return expr(f"CASE {' '.join(cases)} END")
