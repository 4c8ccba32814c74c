"""Feature store backed by a single table partitioned by snapshot date."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger.features.declaration import (
    FEATURE_SCHEMA,
    FEATURE_TAGS,
    enforce_feature_schema,
)
from crewledger.operators.tags import get_tagged_columns
from crewledger.sources.files import join_path, qualify_path
from crewledger.sources.names import CATALOG_LOCK, QualifiedName, ensure_namespace
from crewledger.sources.table import PendingWrite, Table

ROW_KEY = ("employee_id", "snapshot_date")
DATES_PER_BATCH = 12
SQL_TABLE_NAME = "features.attrition_snapshots"


class FeatureStore:
    """Stores feature snapshots in date partitions that are read and overwritten independently."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder)

    def dates(self) -> list[date]:
        """Return the published snapshot dates, including those with no active employees."""
        return sorted(map(date.fromisoformat, self.table.parts()))

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given snapshot dates, or all of them by default."""
        return self.table.read(
            None if dates is None else {day.isoformat() for day in dates}
        )

    def write(self, features: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``features``. Fails on schema drift."""
        partition_col = col("snapshot_date").cast("string")
        pending_write = PendingWrite(
            self.table, enforce_feature_schema(features), split_by=partition_col
        )
        partitions = {day.isoformat() for day in dates}
        if unexpected_partitions := pending_write.splits - partitions:
            pending_write.discard()
            raise ValueError(
                f"the features also hold other dates: {sorted(unexpected_partitions)}"
            )
        self.table.publish_splits(pending_write, partitions)
        self.table.free_own_folders()

    def backfill(
        self,
        build_features: Callable[[Sequence[date]], DataFrame],
        dates: Collection[date],
        rebuild: bool = False,
        dates_per_pass: int = DATES_PER_BATCH,
    ) -> list[date]:
        """Build the missing dates, or all given dates if ``rebuild``, and return the dates built.

        Each batch is committed as it completes, so a restart only builds the remaining dates.
        """
        dates_to_build = sorted(set(dates) - set(() if rebuild else self.dates()))
        for start in range(0, len(dates_to_build), dates_per_pass):
            batch = dates_to_build[start : start + dates_per_pass]
            self.write(build_features(batch), batch)
        return dates_to_build

    def register(self, name: str = SQL_TABLE_NAME) -> None:
        """Register the store as a date-partitioned catalog table that reflects later writes.

        A filter on ``snapshot_date`` then prunes partitions, so only matching files are listed and
        read. Column tags are exposed as the table properties ``mutability.<column>``.
        """
        spark = self.table.spark
        folder = qualify_path(self.table.spark, self.table.folder)
        catalog_table = QualifiedName(spark, name)

        def sync_partitions() -> None:
            partitions = self.table.parts().items()
            paths = {
                day: join_path(folder, subdir) for day, subdir in partitions if subdir
            }
            catalog_table.define_partitions(
                paths, "snapshot_date", FEATURE_SCHEMA, FEATURE_TAGS
            )

        with CATALOG_LOCK:
            ensure_namespace(spark, name.rpartition(".")[0])
            sync_partitions()
            catalog_table.follow(folder, sync_partitions)

    def extract(self, snapshot_date: date, tags: Collection[str]) -> DataFrame:
        """Read one snapshot, selecting the key columns and those tagged with any of ``tags``."""
        df = self.read([snapshot_date])
        return df.select(
            *ROW_KEY, *[c for c in get_tagged_columns(df, tags) if c not in ROW_KEY]
        )
