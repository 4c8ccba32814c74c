"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.files import join_path, get_fs_and_path, qualify_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_tracked_scratch_paths: ContextVar[list[tuple]] = ContextVar("made_in_block")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the shared folder that the session names in ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder; on a cluster that is an error.
    """
    scratch_root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_root = _get_local_temp_folder()
    return join_path(scratch_root, f"{prefix}-{uuid4().hex}")


def create_working_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder that is cleaned up in the same way as a materialized result."""
    folder = new_scratch_path(spark, prefix)
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    _track_scratch_path(spark, folder)
    return folder


def materialize(rows: DataFrame, prefix: str, split_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage.

    Unlike a cache, the result survives executor loss and has a known size. It is deleted when the
    application exits. ``split_by`` partitions the output by that column for partition pruning.
    """
    folder = new_scratch_path(rows.sparkSession, prefix)
    (rows.write.partitionBy(split_by) if split_by else rows.write).parquet(folder)
    _track_scratch_path(rows.sparkSession, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_in_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that a join on it does not shuffle them.

    Writes one bucket per shuffle partition. Spark only gets bucketing metadata from the catalog, so
    a table is registered temporarily and dropped once the DataFrame has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"buckets_{uuid4().hex}"
    folder = new_scratch_path(spark, key)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, folder))
    _track_scratch_path(spark, folder)
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_with_cleanup(
    compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate scratch data."""
    with _scratch_tracking_scope() as intermediate_paths:
        df = compute()
    result_df = materialize(df, prefix)
    _delete_paths(intermediate_paths)
    return result_df


def materialize_steps(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply named steps in order, deleting each result once the next one is materialized."""
    previous_paths: list[tuple] = []
    for step_name, step in steps:
        with _scratch_tracking_scope() as current_paths:
            rows = materialize_with_cleanup(partial(step, rows), step_name)
        _delete_paths(previous_paths)
        previous_paths = current_paths
    _tracked_scratch_paths.get([]).extend(previous_paths)
    return rows


@contextmanager
def working_files() -> Iterator[None]:
    """Delete the scratch data this thread creates in the block, once the block has succeeded."""
    with _scratch_tracking_scope() as scratch_paths:
        yield
    _delete_paths(scratch_paths)


def _track_scratch_path(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    _tracked_scratch_paths.get([]).append((file_system, hadoop_path))


@contextmanager
def _scratch_tracking_scope() -> Iterator[list[tuple]]:
    token = _tracked_scratch_paths.set([])
    try:
        yield _tracked_scratch_paths.get()
    finally:
        _tracked_scratch_paths.reset(token)


def _delete_paths(paths: list[tuple]) -> None:
    for file_system, hadoop_path in paths:
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="crewledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"
