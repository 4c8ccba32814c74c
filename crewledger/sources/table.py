"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so an interrupted job would leave nothing to read,
and a job could not read the table that it replaces. Instead, every write goes to a new folder, and
a small commit record then lists the folders that make up the table::

    <table>/data-<id>/...          the data files of one write
    <table>/_rows/00000007.json    the schema, and either all current folders or only the added ones

Publishing also refreshes dependent catalog tables and views. Each run (one Python process) tracks
the folders that it creates and can delete them once they are superseded. Data from earlier runs is
never deleted; see ``Table.unused_folders``. Only one job may write to a table at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewledger.sources.files import (
    Journal,
    exists,
    join_path,
    list_dir,
    get_fs_and_path,
    qualify_path,
)
from crewledger.sources.literals import create_literal_df
from crewledger.sources.names import refresh_dependent_relations

FULL_LOAD_LABEL = "all"
_DATA_PREFIX = "data-"
_SPLIT_COLUMN = "split_value"

# Data folders written and published by this run, keyed by table folder.
_folders_written_by_run: dict[str, set[str]] = {}


class MissingTableError(FileNotFoundError):
    """A required table or table part does not exist."""


class PendingWrite:
    """Rows staged in a new folder of a table, invisible to readers until published.

    With ``split_by``, rows are partitioned in one pass into a subfolder (a split) per value.
    """

    def __init__(self, table: Table, rows: DataFrame, split_by: Column | None = None):
        self.schema = rows.schema
        self.splits: set[str] = set()
        self._spark = table.spark
        self._name = f"{_DATA_PREFIX}{uuid4().hex}"
        self._path = join_path(table.folder, self._name)
        try:
            self._write(rows, split_by)
        except Exception:
            self.discard()
            raise

    def folder(self, split: str | None = None) -> str | None:
        """Return the table-relative folder of this write or a split, or None for an empty split."""
        if split is None:
            return self._name
        return f"{self._name}/{_SPLIT_COLUMN}={split}" if split in self.splits else None

    def read(self) -> DataFrame:
        """Read back all staged rows so that they can be audited before publishing."""
        return (
            self._spark.read.schema(self.schema).parquet(self._path).drop(_SPLIT_COLUMN)
        )

    def count(self, split: str) -> int:
        """Count the rows in a split, reading only the Parquet footers."""
        if split not in self.splits:
            return 0
        folder = join_path(self._path, f"{_SPLIT_COLUMN}={split}")
        return self._spark.read.schema(self.schema).parquet(folder).count()

    def discard(self) -> None:
        """Delete the staged folder without publishing it."""
        file_system, hadoop_path = get_fs_and_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)

    def _write(self, rows: DataFrame, split_by: Column | None) -> None:
        if split_by is None:
            rows.write.parquet(self._path)
            return
        with_split_df = rows.withColumn(_SPLIT_COLUMN, split_by)
        with_split_df.write.partitionBy(_SPLIT_COLUMN).parquet(self._path)
        for name in list_dir(self._spark, self._path):
            if name.startswith(f"{_SPLIT_COLUMN}="):
                self.splits.add(name.partition("=")[2])


class Table:
    """A published table made of labelled parts, each a full load, a snapshot date or a batch."""

    def __init__(self, spark: SparkSession, folder: str, journal_name: str = "rows"):
        self.spark = spark
        self.folder = str(folder)
        self._journal = Journal(spark, join_path(folder, f"_{journal_name}"))

    @property
    def quarantine(self) -> Table:
        """The table of rejected rows, stored in the same folder as this table."""
        return Table(self.spark, self.folder, "quarantine")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._journal.latest() is not None

    def parts(self) -> dict[str, str | None]:
        """Return the folder of each current part by label. An empty part may have no folder."""
        return self._current()[1]

    def newest_labels(self) -> list[str]:
        """Return the labels in the latest commit, which always includes the last published part."""
        return list((self._journal.latest() or {"parts": {}})["parts"])

    def path(self) -> str | None:
        """Return the current data folder, a glob if there are several, or None if there is none."""
        folders = list(filter(None, self.parts().values()))
        if len(folders) > 1:
            return join_path(self.folder, f"{{{','.join(folders)}}}")
        return join_path(self.folder, *folders) if folders else None

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the current table, or only the parts in ``labels`` without scanning the others."""
        schema, parts = self._current()
        if schema is None:
            raise MissingTableError(f"no table has been published at {self.folder}")
        labels = parts if labels is None else labels
        if missing_labels := sorted(set(labels) - set(parts)):
            raise MissingTableError(
                f"{self.folder} has no part {', '.join(missing_labels)}"
            )
        paths = [
            join_path(self.folder, parts[label]) for label in labels if parts[label]
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, rows: DataFrame, label: str = FULL_LOAD_LABEL) -> Table:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.publish(PendingWrite(self, rows), label)
        return self

    def add(self, rows: DataFrame, label: str) -> None:
        """Write ``rows`` as one part, replacing any existing part with the same label."""
        self.publish(PendingWrite(self, rows), label, keep_others=True)

    def publish(
        self,
        pending_write: PendingWrite,
        label: str = FULL_LOAD_LABEL,
        split: str | None = None,
        columns: Sequence[str] | None = None,
        keep_others: bool = False,
        beside: Mapping[str, str | None] | None = None,
    ) -> None:
        """Commit a pending write, optionally limited to one split and a subset of columns.

        The parts in ``beside`` are committed with it. Other parts remain only with ``keep_others``.
        """
        schema = StructType(
            [
                pending_write.schema[name]
                for name in columns or pending_write.schema.names
            ]
        )
        self._record(
            pending_write,
            schema,
            {**(beside or {}), label: pending_write.folder(split)},
            keep_others,
        )

    def publish_splits(
        self, pending_write: PendingWrite, splits: Collection[str]
    ) -> None:
        """Atomically commit ``splits`` as parts labelled by split value, retaining other parts."""
        parts = {name: pending_write.folder(name) for name in splits}
        self._record(pending_write, pending_write.schema, parts, keep_others=True)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, safe to delete while no job is using the table."""
        referenced = {*self.parts().values(), *self.quarantine.parts().values()} - {
            None
        }
        partially_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        folders = []
        for name in (
            list_dir(self.spark, self.folder) if exists(self.spark, self.folder) else []
        ):
            if name in partially_referenced:
                entries = list_dir(self.spark, join_path(self.folder, name))
                folders += [
                    f"{name}/{entry}"
                    for entry in entries
                    if entry.startswith(_SPLIT_COLUMN)
                ]
            elif re.fullmatch(_DATA_PREFIX + "[0-9a-f]{32}", name):
                folders.append(name)
        return [
            join_path(self.folder, folder)
            for folder in folders
            if folder not in referenced
        ]

    def free_own_folders(self) -> None:
        """Delete unused folders that were written and published by this run."""
        run_folders = _folders_written_by_run.get(
            qualify_path(self.spark, self.folder), set()
        )
        # A folder can only be superseded by a later write, so this takes at least two writes.
        for folder in self.unused_folders() if len(run_folders) > 1 else ():
            if (
                folder.removeprefix(join_path(self.folder, "")).partition("/")[0]
                in run_folders
            ):
                file_system, hadoop_path = get_fs_and_path(self.spark, folder)
                file_system.delete(hadoop_path, True)

    def _current(self) -> tuple[StructType | None, dict[str, str | None]]:
        commits = []
        for commit in self._journal.newest_first():
            commits.append(commit)
            if not commit.get("keep_others"):
                break
        parts = {
            label: folder
            for entry in commits[::-1]
            for label, folder in entry["parts"].items()
        }
        return StructType.fromJson(commits[0]["schema"]) if commits else None, parts

    def _record(
        self,
        pending_write: PendingWrite,
        schema: StructType,
        parts: Mapping,
        keep_others: bool,
    ) -> None:
        commit = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "keep_others": keep_others,
        }
        self._journal.append(commit)
        refresh_dependent_relations(self.spark, self.folder)
        _folders_written_by_run.setdefault(
            qualify_path(self.spark, self.folder), set()
        ).add(pending_write.folder())


def delete_superseded_data(spark: SparkSession, folder: str) -> None:
    """Delete data that this run wrote and later superseded, for all tables under ``folder``."""
    path_prefix = join_path(qualify_path(spark, folder), "")
    for table_folder in list(_folders_written_by_run):
        if table_folder.startswith(path_prefix):
            Table(spark, table_folder).free_own_folders()
