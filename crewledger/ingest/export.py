"""Export the raw tables as CSV and verify them with a round-trip check."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from crewledger.datatypes import BIGINT, STRING, build_schema
from crewledger.operators.frames import Tables, total, union_all
from crewledger.schemas import RAW_SCHEMAS
from crewledger.session import run_concurrently
from crewledger.sources.csv_files import read_csv, write_csv
from crewledger.sources.files import (
    Journal,
    exists,
    join_path,
    list_dir,
    get_fs_and_path,
    move,
    qualify_path,
)
from crewledger.sources.literals import create_literal_df
from crewledger.sources.table import MissingTableError

# Empty marker file, present if and only if a table's directory contains one complete export.
_COMPLETE = "_COMPLETE"
_EXPORT_REPORT_SCHEMA = build_schema(
    table_name=STRING,
    header=STRING,
    row_count=BIGINT,
    empty_fields=BIGINT,
    differing_rows=BIGINT,
)

# File names from this run's most recent export, keyed by directory.
_exported_files_cache: dict[str, set[str]] = {}


class RoundTripResult(NamedTuple):
    """Metrics from reading an export back and comparing it with its source."""

    row_count: int
    empty_fields: int
    differing_rows: int


def export_tables(raw_tables: Tables, target_dir: str) -> DataFrame:
    """Export each raw table as CSV to ``<target_dir>/<table>`` and return a verification report.

    Files are written to a staging directory and read back, and replace the previous export only if
    every row matches. The previous files are deleted if this run wrote them, and otherwise archived
    under ``<target_dir>/_exports``. Files not written by an export are left in place.
    """
    spark = raw_tables["employees"].sparkSession

    def export_table(name: str) -> tuple:
        schema = RAW_SCHEMAS[name]
        staging_dir = _staging_path(target_dir, name, f"new-{uuid4().hex}")
        write_csv(raw_tables[name], schema, staging_dir)
        result = compare_round_trip(
            raw_tables[name], read_csv(spark, schema, staging_dir), schema
        )
        if not result.differing_rows:
            _publish_export(spark, staging_dir, target_dir, name)
        return name, ",".join(schema.names), *result

    return create_literal_df(
        spark,
        run_concurrently(spark, export_table, RAW_SCHEMAS).values(),
        _EXPORT_REPORT_SCHEMA,
    )


def get_export_glob(spark: SparkSession, target_dir: str, table_name: str) -> str:
    """Return a glob for a table's exported files. Fails if the export is missing or incomplete."""
    if not exists(spark, join_path(target_dir, table_name, _COMPLETE)):
        raise MissingTableError(
            f"{target_dir} holds no complete export of {table_name}"
        )
    return join_path(target_dir, table_name, "part-*.csv")


def compare_round_trip(
    source_df: DataFrame, reloaded_df: DataFrame, schema: StructType
) -> RoundTripResult:
    """Compare two DataFrames as multisets of rows, treating empty strings as null like CSV does.

    Each row is reduced to a 64-bit hash. If the hash sums match, the rows are considered equal and
    need not be shuffled. Otherwise the rows are grouped by hash to count those that differ.
    """
    value_exprs = [
        f"nullif({f.name}, '')" if f.dataType == STRING else f.name for f in schema
    ]
    null_flags = [f"int({expr} IS NULL)" for expr in value_exprs]
    hash_expr = f"xxhash64({', '.join(value_exprs + null_flags)}) AS digest"
    hashes_df = union_all(
        [
            source_df.selectExpr(hash_expr, "-1 AS sign"),
            reloaded_df.selectExpr(
                hash_expr, "1 AS sign", f"{' + '.join(null_flags)} AS blanks"
            ),
        ]
    )
    row_count, empty_fields, checksum_diff = hashes_df.agg(
        count("blanks"),
        total("blanks"),
        F.expr("sum(sign * CAST(digest AS DECIMAL(20)))"),
    ).first()
    if not checksum_diff:
        return RoundTripResult(row_count, empty_fields, 0)
    count_diff_df = hashes_df.groupBy("digest").agg(F.sum("sign").alias("n"))
    extra_count, missing_count = count_diff_df.selectExpr(
        "sum(greatest(n, 0))", "sum(greatest(-n, 0))"
    ).first()
    return RoundTripResult(row_count, empty_fields, max(extra_count, missing_count))


def _publish_export(
    spark: SparkSession, staging_dir: str, target_dir: str, table_name: str
) -> None:
    """Swap in the staged directory, or only the exported files if unmanaged files are present."""
    table_dir = join_path(target_dir, table_name)
    archive_dir = _staging_path(target_dir, table_name, f"superseded-{uuid4().hex}")
    file_system, marker = get_fs_and_path(spark, join_path(staging_dir, _COMPLETE))
    file_system.createNewFile(marker)

    # Journal the new file names first, so that the next export can complete an interrupted swap.
    journal = Journal(spark, _staging_path(target_dir, table_name, "files"))
    existing_files = (
        set(list_dir(spark, table_dir)) if exists(spark, table_dir) else None
    )
    old_files = (existing_files or set()).intersection(
        (journal.latest() or {"names": []})["names"]
    )
    unmanaged_files = (existing_files or set()) - old_files
    new_files = set(list_dir(spark, staging_dir)) - unmanaged_files
    journal.append({"names": sorted(old_files | new_files)})

    if unmanaged_files:
        for name in sorted(old_files, key=lambda name: name != _COMPLETE):
            move(spark, join_path(table_dir, name), join_path(archive_dir, name))
        for name in sorted(new_files, key=lambda name: name == _COMPLETE):
            move(spark, join_path(staging_dir, name), join_path(table_dir, name))
    else:
        if existing_files is not None:
            move(spark, table_dir, archive_dir)
        move(spark, staging_dir, table_dir)

    if old_files == _exported_files_cache.get(
        cache_key := qualify_path(spark, table_dir)
    ):
        file_system.delete(get_fs_and_path(spark, archive_dir)[1], True)
    _exported_files_cache[cache_key] = new_files


def _staging_path(target_dir: str, table_name: str, name: str) -> str:
    return join_path(target_dir, "_exports", table_name, name)
