"""Exactly-once streaming sinks for Parquet tables.

Spark replays the last micro-batch after a restart. Each batch's rows are committed atomically with
a label containing its batch ID, so replays are detected and writes are idempotent. Superseded data
is cleaned up by a later batch of the same run, which gives active readers time to finish.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from crewledger.operators.frames import alias_columns, total, union_all
from crewledger.operators.latest import get_latest_records
from crewledger.sources.files import join_path
from crewledger.sources.table import PendingWrite, Table

_BATCH_PREFIX = "batch-"
_QUERY_START_LOCK = Lock()

# These jobs accept arbitrarily late data, so their state is unbounded and must be kept off-heap.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def format_batch_label(batch_id: int) -> str:
    """Return the label of the table part written by a micro-batch."""
    return f"{_BATCH_PREFIX}{batch_id}"


def _parse_batch_id(label: str) -> int:
    return (
        int(label.removeprefix(_BATCH_PREFIX))
        if label.startswith(_BATCH_PREFIX)
        else -1
    )


class StreamJob(ABC):
    """Base class for a streaming job that incrementally maintains one table.

    The checkpoint is stored inside the table directory: batch IDs are only meaningful relative to
    it, so the table and checkpoint are retained, copied or dropped together.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = Table(spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of ``prepare`` output into the table, labelled by ``format_batch_label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the consumer-facing view of the table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` if given, else with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.table.folder, "_checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self.process)
        )
        with _QUERY_START_LOCK, _apply_state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it has already been committed."""
        if any(
            _parse_batch_id(label) >= batch_id for label in self.table.newest_labels()
        ):
            # Spark only commits its state store once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)


class TotalsJob(StreamJob):
    """Maintains additive totals for low-cardinality keys, overwriting the table on each batch."""

    keys: Sequence[str]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch's non-key columns to the stored totals. A key may have multiple rows."""
        self.table.free_own_folders()
        amounts = batch_df
        if self.table.exists():
            amounts = union_all([amounts, self.table.read()])
        sums = [
            total(name).alias(name) for name in amounts.columns if name not in self.keys
        ]
        self.table.replace(
            amounts.groupBy(*self.keys).agg(*sums), format_batch_label(batch_id)
        )


class UpsertJob(StreamJob):
    """Upserts by key into a merge-on-read table that is too large to rewrite on every batch.

    Each batch writes only changed rows, and readers take the latest record per key. Compaction is
    tiered: every ``most_parts`` batches become one part, as do every ``most_parts`` of those, and
    so on. The part count and write amplification therefore grow only logarithmically.
    """

    keys: Sequence[str]
    most_parts = 16

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.withColumn("_batch", lit(batch_id).cast("long"))
        batch_span = 1
        while (batch_id + 1) % (batch_span * self.most_parts) == 0:
            batch_span *= self.most_parts
        if batch_span == 1:
            self.table.add(changes, format_batch_label(batch_id))
            return
        self.table.free_own_folders()
        parts = self.table.parts()
        older_parts = {
            label: parts[label]
            for label in parts
            if _parse_batch_id(label) <= batch_id - batch_span
        }
        recent_df = union_all([changes, self.table.read(parts.keys() - older_parts)])
        pending_write = PendingWrite(
            self.table, self.fold(recent_df, is_everything=not older_parts)
        )
        self.table.publish(
            pending_write, format_batch_label(batch_id), beside=older_parts
        )

    def compact(self) -> None:
        """Compact all parts into one containing only current rows. The stream must be stopped."""
        if len(parts := self.table.parts()) > 1:
            self.table.replace(
                self.fold(self.table.read(), True), max(parts, key=_parse_batch_id)
            )

    def result(self) -> DataFrame:
        return self.fold(self.table.read(), is_everything=True).drop("_batch")

    def fold(self, df: DataFrame, is_everything: bool) -> DataFrame:
        """Drop superseded rows. ``df`` holds recent batches, or all batches if ``is_everything``."""
        return get_latest_records(df, self.keys, ["_batch"])


class RetractionJob(UpsertJob):
    """Maintains rows that a later batch can delete by writing a ``_retracted`` tombstone.

    Readers drop retracted rows with an anti join, which avoids grouping or sorting the table as
    long as the tombstones are small enough to broadcast. A full compaction removes all tombstones.
    """

    def fold(self, df: DataFrame, is_everything: bool) -> DataFrame:
        retractions = df.filter("_retracted")
        retracted_keys = retractions.select(
            *alias_columns(key=struct(*self.keys), since=col("_batch"))
        )
        is_retracted = (struct(*self.keys) == col("key")) & (
            col("since") > col("_batch")
        )
        current_df = df.filter("NOT _retracted").join(
            retracted_keys, is_retracted, "left_anti"
        )
        return current_df if is_everything else current_df.unionByName(retractions)

    def result(self) -> DataFrame:
        return super().result().drop("_retracted")


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any missing state store configs; a query captures them when it starts."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
