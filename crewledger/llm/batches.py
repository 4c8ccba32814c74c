"""Helpers for running Arrow and NumPy code over text columns in size-bounded slices."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakMethod
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.sources.files import get_fs_and_path
from crewledger.sources.scratch import new_scratch_path

SLICE_BYTES = 2 << 20
# Added to each row's text size so that slices of very short texts are also bounded.
_ROW_OVERHEAD_BYTES = 512
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 << 20
_shipped_app_ids: set[str] = set()


def text_or_empty(name: str) -> Column:
    """Return the named column cast to string, with nulls replaced by empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Iterable[Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of ``inputs``.

    Only the input columns are serialized to the Python workers, and no shuffle is needed.
    """
    _configure_arrow_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _iter_slices(batch.flatten(), slice_bytes):
                yield _to_record_batch(
                    compute(*columns), arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # Wrap the UDF in explode so that a downstream filter on its result does not re-evaluate it.
    temp_col = unique_column_name(df, "_computed_columns")
    result_df = df.withColumn(temp_col, explode(array(compute_udf(input_struct))))
    return (
        result_df.drop(*spark_schema.names).select("*", f"{temp_col}.*").drop(temp_col)
    )


def reduce_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[list[pa.Array]]], Iterable[Iterable[Any]]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Reduce each partition: ``compute`` consumes its slices and yields columns of ``schema``."""
    _configure_arrow_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in _iter_slices(batch.columns, slice_bytes)
        )
        for columns in compute(slices):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(reduce_partition, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    source_files = sorted(package_dir.rglob("*.py"))
    # No source files are found when running from an archive, which Spark has already distributed.
    if source_files:
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for source_file in source_files:
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        fs, zip_path = get_fs_and_path(
            spark, new_scratch_path(spark, package_dir.name) + ".zip"
        )
        stream = fs.create(zip_path, False)
        try:
            stream.write(bytearray(buffer.getvalue()))
        finally:
            stream.close()
        sc.addPyFile(fs.makeQualified(zip_path).toUri().toString())
    _shipped_app_ids.add(sc.applicationId)


class BoundedCache(dict):
    """Memoizes up to ``capacity`` results of a method, evicting all entries when full.

    The method is weakly referenced, so a worker frees both its instance and the cache as soon as
    a job finishes.
    """

    def __init__(
        self, method: Callable[[Any], Any], capacity: int, max_key_length: int = 48
    ):
        super().__init__()
        self.method = WeakMethod(method)
        self.capacity = capacity
        self.longest_key = max_key_length

    def __missing__(self, key: Sequence) -> Any:
        value = self.method()(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value


def _configure_arrow_session(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size if none is configured.

    Batches are kept small because the JVM and Python each hold a whole batch off-heap.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    row_bytes = np.full(len(columns[0]), _ROW_OVERHEAD_BYTES)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(row_bytes) // slice_bytes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(row_bytes)]):
        yield [column[start:end] for column in columns]


def _to_record_batch(columns: Iterable[Any], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
