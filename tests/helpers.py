"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from crewledger.datatypes import DATE, TIMESTAMP
from crewledger.ingest.export import _exported_files_cache
from crewledger.schemas import INPUT_SCHEMAS
from crewledger.sources.table import _folders_written_by_run

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_DEFAULTS = {"birth_date": "1990-01-01", "age_at_hire": 30}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pyarrow.Table:
    """Build an Arrow input table, parsing date strings and filling in omitted required columns."""
    schema = INPUT_SCHEMAS[table_name]
    parsers = {DATE: date.fromisoformat, TIMESTAMP: datetime.fromisoformat}
    records = []
    for index, row in enumerate(rows):
        assert set(row) <= set(
            schema.names
        ), f"{table_name} has no {set(row) - set(schema.names)}"
        record = {**_DEFAULTS, schema.names[0]: f"ID_{index:04d}", **row}
        for field in schema:
            if field.dataType in parsers and isinstance(record.get(field.name), str):
                record[field.name] = parsers[field.dataType](record[field.name])
        records.append(record)
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def frame(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame from the given rows using the input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name].toNullable()
    )


def write_input_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        pyarrow.parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_text_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write the given lines to each text file and return the folder path."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def simulate_new_run() -> None:
    """Clear the library's write-tracking caches to simulate a new process."""
    _folders_written_by_run.clear()
    _exported_files_cache.clear()


def inject_write_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises at execution time, so writing the DataFrame fails."""
    return df.where("assert_true(rand() < 0, 'stopped') IS NULL")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[tuple[str, str]]]:
    """Capture the path and physical plan of every Parquet write in the block, across threads."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, folder: str) -> None:
        plans.append((folder, get_physical_plan(writer._df)))
        original_write(writer, folder)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def measure_shuffled_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, int]:
    """Run ``action`` and return its result and the number of shuffle records written."""
    return measure_stage_metric(spark, action, "shuffleWriteRecords")


def measure_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> tuple[object, int]:
    """Run ``action`` and return its result and the sum of a Spark metric over its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long session Spark evicts skipped stages first. They contribute nothing to the sum.
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return result, sum(
        getattr(store.lastStageAttempt(stage), metric)() for stage in stages
    )


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(query)
        spark_types = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
        types = [
            spark_types.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by a key that tolerates nulls and floating-point error."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, with floats within tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
