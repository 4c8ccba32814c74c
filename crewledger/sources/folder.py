"""Read input tables from a directory and validate their schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from crewledger.schemas import INPUT_SCHEMAS, RAW_SCHEMAS
from crewledger.session import run_concurrently
from crewledger.sources.files import exists, join_path
from crewledger.sources.table import MissingTableError, Table

# Stored types that can be upcast losslessly to each declared type.
_NARROWER_TYPES = {"bigint": ("tinyint", "smallint", "int"), "double": ("float",)}


class SourceColumnError(ValueError):
    """Raised when a declared column of an input table is missing or has an incompatible type."""


def require_columns(actual_schema: StructType, table: str, location: str) -> None:
    """Raise on missing or mistyped columns. Spark would otherwise read missing ones as null."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in INPUT_SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] not in (
            expected_type,
            *_NARROWER_TYPES.get(expected_type, ()),
        ):
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SourceColumnError(f"in {location}, {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, table: str, location: str) -> DataFrame:
    """Select and cast a table's declared columns. Raise if any is missing or incompatible."""
    require_columns(df.schema, table, location)
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in INPUT_SCHEMAS[table]
    ]
    if df.dtypes == expected_dtypes:
        return df
    return df.select(
        *[col(name).cast(dtype).alias(name) for name, dtype in expected_dtypes]
    )


class DataFolder:
    """Input tables by name: ``<folder>/<name>.parquet``, or ``<folder>/<name>`` from a loader.

    ``roster`` names the table that ``employees`` resolves to.
    """

    def __init__(self, spark: SparkSession, folder: str, roster: str = "employees"):
        self.spark = spark
        self.folder = str(folder)
        self._stand_ins = {"employees": roster}
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table's declared columns. Raise if any is missing or incompatible."""
        name = self._stand_ins.get(name, name)
        if name not in self._frames:
            self._frames[name] = conform_to_schema(
                self._as_stored(name), name, self.folder
            )
        return self._frames[name]

    def require(self, names: Iterable[str]) -> DataFolder:
        """Open the given tables concurrently, raising if any is missing or has an invalid schema."""
        run_concurrently(self.spark, self.__getitem__, set(names))
        return self

    def loaded(self, name: str) -> Table:
        """Return the ``Table`` that a loader publishes ``name`` to."""
        return Table(
            self.spark, join_path(self.folder, self._stand_ins.get(name, name))
        )

    def path_of(self, name: str) -> str | None:
        """Return the path or glob of a table's files, or None for a loaded table with no files."""
        name = self._stand_ins.get(name, name)
        return (
            self._plain_path(name) if self._is_plain(name) else self.loaded(name).path()
        )

    def raw_tables_as_stored(self) -> dict[str, DataFrame]:
        """Return the nine raw tables with their stored schemas. Raise if any table is missing."""
        missing = [
            n
            for n in RAW_SCHEMAS
            if not self._is_plain(n) and not self.loaded(n).exists()
        ]
        if missing:
            raise MissingTableError(f"{self.folder} lacks {', '.join(missing)}")
        return run_concurrently(self.spark, self._as_stored, RAW_SCHEMAS)

    def _as_stored(self, name: str) -> DataFrame:
        if self._is_plain(name):
            return self.spark.read.parquet(self._plain_path(name))
        return self.loaded(name).read()

    def _plain_path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def _is_plain(self, name: str) -> bool:
        return exists(self.spark, self._plain_path(name))
