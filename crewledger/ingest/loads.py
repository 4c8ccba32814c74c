"""Load a delivery into the nine typed raw tables under ``target``.

Each table's lines are parsed once and written once, partitioned by status (good, bad or skipped).
The load strategies differ only in which splits they publish. A load deletes superseded data only
if the current run wrote it.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, desc, isnull, row_number, when

from crewledger.datatypes import BIGINT, BOOLEAN, STRING, build_schema
from crewledger.ingest.export import get_export_glob
from crewledger.ingest.lines import (
    BAD,
    GOOD,
    QUARANTINE_COLUMNS,
    STATUSES,
    WRONG_HEADER,
    parse_lines,
    validate_delivery,
)
from crewledger.operators.frames import any_of
from crewledger.schemas import RAW_SCHEMAS
from crewledger.session import run_concurrently
from crewledger.sources.csv_files import read_csv
from crewledger.sources.delivery import read_delivery
from crewledger.sources.files import join_path
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import working_files
from crewledger.sources.table import FULL_LOAD_LABEL, PendingWrite, Table

log = logging.getLogger(__name__)

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_LOAD_REPORT_SCHEMA = build_schema(
    table_name=STRING,
    data_lines=BIGINT,
    bad_lines=BIGINT,
    loaded=BOOLEAN,
    loaded_rows=BIGINT,
)


class LoadResult(NamedTuple):
    """The nine raw tables, with the loaded and quarantined row counts for each."""

    tables: dict[str, Table]
    counts: DataFrame


def load_all_or_nothing(lines: DataFrame, target: str) -> DataFrame:
    """Overwrite each table in full or leave it unchanged, and return one report row per table.

    A table's load is rejected if it has no file, a file with the wrong header, or any bad line.
    """
    spark = lines.sparkSession

    def load_table(name: str) -> tuple:
        table = Table(spark, join_path(target, name))
        pending = _write_draft(table, parse_lines(lines, name))
        good_count = pending.count(GOOD)
        bad_count = pending.count(BAD)
        is_valid = bool(pending.splits) and pending.splits.isdisjoint(
            {BAD, WRONG_HEADER}
        )
        if is_valid:
            table.publish(pending, split=GOOD, columns=RAW_SCHEMAS[name].names)
            table.free_own_folders()
        else:
            pending.discard()
        return (
            name,
            good_count + bad_count,
            bad_count,
            is_valid,
            good_count if is_valid else 0,
        )

    return create_literal_df(
        spark,
        run_concurrently(spark, load_table, RAW_SCHEMAS).values(),
        _LOAD_REPORT_SCHEMA,
    )


def load_export(spark: SparkSession, export_dir: str, target: str) -> DataFrame:
    """Load the output of ``export_tables``.

    An invalid header or value fails the load. A table with a null in a required field is rejected.
    """

    def load_table(name: str) -> tuple:
        schema = RAW_SCHEMAS[name]
        table = Table(spark, join_path(target, name))
        pending = PendingWrite(
            table, read_csv(spark, schema, get_export_glob(spark, export_dir, name))
        )
        missing_required = any_of(
            isnull(field.name) for field in schema if not field.nullable
        )
        row_count, bad_count = (
            pending.read().agg(count("*"), count_if(missing_required)).first()
        )
        if bad_count:
            pending.discard()
        else:
            table.publish(pending)
            table.free_own_folders()
        return name, row_count, bad_count, not bad_count, 0 if bad_count else row_count

    return create_literal_df(
        spark,
        run_concurrently(spark, load_table, RAW_SCHEMAS).values(),
        _LOAD_REPORT_SCHEMA,
    )


def load_with_quarantine(
    lines: DataFrame, target: str, last_per_key: bool = False
) -> dict[str, Table]:
    """Overwrite each table with its good lines, and its quarantine with its bad lines.

    With ``last_per_key``, good lines are deduplicated by key, keeping the last one delivered. Rows
    that come from ``read_delivery`` keep their ``file_name``, ``first_line`` and ``line_count``.
    """

    def load_table(name: str) -> Table:
        parsed_df = parse_lines(lines, name)
        if last_per_key:
            parsed_df = _deduplicate_by_key(parsed_df, RAW_SCHEMAS[name].names[0])
        table = Table(lines.sparkSession, join_path(target, name))
        columns = RAW_SCHEMAS[name].names
        if "line_count" in lines.columns:
            parsed_df = parsed_df.withColumn("first_line", col("line_no"))
            columns = [*columns, "file_name", "first_line", "line_count"]
        write_parsed_lines(table, parsed_df, columns)
        table.free_own_folders()
        return table

    with _concurrent_output_writers(lines.sparkSession):
        return run_concurrently(lines.sparkSession, load_table, RAW_SCHEMAS)


def load_delivery(
    spark: SparkSession, delivery_dir: str, target: str, accept_damaged: bool = False
) -> LoadResult:
    """Load a directory of CSV files with ``load_with_quarantine`` and report the row counts.

    Unless ``accept_damaged`` is set, a wrong header or a table without a file fails the load
    before anything is overwritten.
    """
    with working_files():
        lines_df = read_delivery(spark, delivery_dir)
        tables = load_with_quarantine(
            lines_df if accept_damaged else validate_delivery(lines_df), target
        )

    def count_rows(name: str) -> tuple:
        counts = (
            name,
            tables[name].read().count(),
            tables[name].quarantine.read().count(),
        )
        log.info("%s: %d rows loaded, %d quarantined", *counts)
        return counts

    schema = build_schema(
        table_name=STRING, loaded_rows=BIGINT, quarantined_rows=BIGINT
    )
    return LoadResult(
        tables,
        create_literal_df(
            spark, run_concurrently(spark, count_rows, tables).values(), schema
        ),
    )


def write_parsed_lines(
    table: Table,
    parsed_df: DataFrame,
    columns: Sequence[str],
    part_label: str | None = None,
) -> PendingWrite:
    """Publish ``columns`` of the good lines and quarantine the bad lines.

    Overwrites the whole table unless ``part_label`` is given, in which case other parts are kept.
    """
    pending = _write_draft(table, parsed_df)
    label = part_label or FULL_LOAD_LABEL
    keep_other_parts = part_label is not None
    table.quarantine.publish(pending, label, BAD, QUARANTINE_COLUMNS, keep_other_parts)
    table.publish(pending, label, GOOD, columns, keep_other_parts)
    return pending


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the session already configures them.

    By default a task keeps one file open, so it must buffer and sort its rows by status before
    writing. Spark falls back to that sort on reaching the limit, hence the one extra writer.
    """
    was_unset = spark.conf.get(_MAX_WRITERS_CONF, None) is None
    if was_unset:
        spark.conf.set(_MAX_WRITERS_CONF, len(STATUSES) + 1)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_MAX_WRITERS_CONF)


def _write_draft(table: Table, parsed_df: DataFrame) -> PendingWrite:
    pending = PendingWrite(table, parsed_df, split_by=col("status"))
    if not pending.splits:
        log.warning("the delivery has no file for %s", table.folder)
    elif WRONG_HEADER in pending.splits:
        log.warning("a file for %s does not have the declared header", table.folder)
    return pending


def _deduplicate_by_key(parsed_df: DataFrame, key: str) -> DataFrame:
    """Keep the last good line per key. Other lines each get their own partition, so all are kept."""
    window = Window.partitionBy(key, when(col("status") != GOOD, col("line_id")))
    ranked_df = parsed_df.withColumn(
        "from_end", row_number().over(window.orderBy(desc("line_id")))
    )
    return ranked_df.filter("from_end = 1").drop("from_end")
