"""Streaming sources for input tables and CSV deliveries."""

from collections.abc import Iterator
from math import ceil

from pyarrow import RecordBatch, compute
from pyspark.sql import DataFrame, SparkSession

from crewledger.schemas import INPUT_SCHEMAS
from crewledger.sources.delivery import DELIVERY_READ_OPTIONS, with_source_metadata
from crewledger.sources.folder import DataFolder, require_columns
from crewledger.sources.scratch import new_scratch_path

FILES_PER_BATCH = 1000


def read_feed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of an input table.

    Raises if the existing files are missing a declared column.
    """
    schema = INPUT_SCHEMAS[table_name]
    if spark.read.schema(schema).parquet(folder).inputFiles():
        require_columns(spark.read.parquet(folder).schema, table_name, folder)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder).select(*schema.names)


def read_csv_feed(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw CSV lines from a delivery folder, without assembling them into records."""
    reader = spark.readStream.options(
        **DELIVERY_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return with_source_metadata(reader.text(folder), folder)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` sends all rows for a key to one task, with no partial aggregation
    before the shuffle. Duplicates are therefore first dropped map-side, within each Arrow batch.
    """

    def deduplicate_within_batches(
        batches: Iterator[RecordBatch],
    ) -> Iterator[RecordBatch]:
        for batch in batches:
            yield batch.take(compute.index_in(compute.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [key]
    )


def replay_as_stream(
    data: DataFolder, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a job.

    Files are streamed in place, even across multiple folders. A file stream reads whole files, so
    the table is first rewritten into smaller files only if it has fewer than ``num_batches``.
    """
    df = data[table_name]
    folder = data.path_of(table_name)
    files = df.inputFiles()
    if len(files) < num_batches:
        folder = new_scratch_path(data.spark, "feed")
        df.write.option("maxRecordsPerFile", ceil(df.count() / num_batches)).parquet(
            folder
        )
        files = data.spark.read.schema(df.schema).parquet(folder).inputFiles()
    return read_feed(
        data.spark,
        folder,
        table_name,
        min(ceil(len(files) / num_batches), FILES_PER_BATCH),
    )
