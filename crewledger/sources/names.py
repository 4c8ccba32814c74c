"""Register the library's published data as tables and views in the session catalog.

The definitions are plain SQL over Parquet, so with a shared metastore any client can query them
without this package. Tables are external: dropping one never deletes data. Each relation's comment
holds an ownership marker and a version hash, so unchanged definitions are skipped and relations
created outside this library are never replaced.
"""

from collections.abc import Callable, Iterable, Mapping
from hashlib import sha256
from threading import RLock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from crewledger.glossary import DESCRIPTIONS
from crewledger.sources.files import qualify_path
from crewledger.sources.scratch import new_scratch_path

# All sessions of an application share the catalog. Hold this lock to block updates while reading.
CATALOG_LOCK = RLock()

_OWNERSHIP_MARKER = "Published by crewledger"
_TAG_PROPERTY_PREFIX = "mutability."
_sync_callbacks: dict[tuple[str, str], tuple[str, Callable[[], None]]] = {}


class CatalogNameConflictError(ValueError):
    """The name is already used by a table or view that this library did not create."""


class QualifiedName:
    """A catalog table or view, identified as ``namespace.relation``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def exists(self) -> bool:
        """Return whether the relation exists. Raise if it was created outside this library."""
        return self._comment() is not None

    def is_at(self, version: object) -> bool:
        """Return whether the relation's current definition has the given version."""
        return self._comment() == _build_version_comment(version)

    def follow(self, folder: str | None, callback: Callable[[], None]) -> None:
        """Register a callback to run when this application publishes the table in ``folder``."""
        table_path = folder and qualify_path(self.spark, folder)
        _sync_callbacks[self.spark.sparkContext.applicationId, self.name] = (
            table_path,
            callback,
        )

    def define_view(
        self,
        query: str,
        columns: Iterable[str],
        version: object,
        tags: Mapping[str, str],
    ) -> None:
        """Create or replace the view, with column comments and tags, in a single statement."""
        properties = f"TBLPROPERTIES ({_format_table_properties(tags)})" if tags else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} ({', '.join(map(_format_column_ddl, columns))}) "
            f"COMMENT {quote_literal(_build_version_comment(version))} {properties} AS {query}"
        )

    def define_table(
        self, path: str, schema: StructType, version: object, tags: Mapping[str, str]
    ) -> None:
        """Create an external table at ``path``, or atomically repoint an existing one to it."""
        if self.exists():
            self._alter(f"SET LOCATION {quote_literal(path)}")
        else:
            self.spark.catalog.createTable(
                self.name, path, "parquet", schema, description=_OWNERSHIP_MARKER
            )
        self._alter(
            f"SET TBLPROPERTIES ({_format_table_properties(tags, comment=_build_version_comment(version))})"
        )

    def define_partitions(
        self,
        paths: Mapping[str, str],
        column: str,
        schema: StructType,
        tags: Mapping[str, str],
    ) -> None:
        """Create a table partitioned by ``column`` if needed and sync partitions to ``paths``."""
        if not self.exists():
            columns = [
                _format_column_ddl(field.name, field.dataType.simpleString())
                for field in schema
            ]
            self.spark.sql(
                f"CREATE TABLE {self.name} ({', '.join(columns)}) USING parquet "
                f"PARTITIONED BY ({column}) LOCATION {_new_scratch_location(self.spark)} "
                f"COMMENT {quote_literal(_OWNERSHIP_MARKER)} TBLPROPERTIES ({_format_table_properties(tags)})"
            )
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        existing_values = {
            spec.removeprefix(f"{column}=") for (spec,) in partition_rows
        }
        for value in sorted(existing_values.union(paths)):
            partition = f"PARTITION ({column} = {quote_literal(value)})"
            if value not in paths:
                self._alter(f"DROP {partition}")
            elif value in existing_values:
                self._alter(f"{partition} SET LOCATION {quote_literal(paths[value])}")
            else:
                self._alter(f"ADD {partition} LOCATION {quote_literal(paths[value])}")

    def tags(self) -> dict[str, str]:
        """Return the mutability tag of each tagged column."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        tag_properties = [
            (key, tag)
            for key, tag in properties
            if key.startswith(_TAG_PROPERTY_PREFIX)
        ]
        return {
            key.removeprefix(_TAG_PROPERTY_PREFIX): tag for key, tag in tag_properties
        }

    def drop(self) -> None:
        """Drop the table or view if it exists, without deleting its data files."""
        if self.exists():
            is_view = self.spark.catalog.getTable(self.name).tableType == "VIEW"
            self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {self.name}")

    def _comment(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        comment = self.spark.catalog.getTable(self.name).description or ""
        if not comment.startswith(_OWNERSHIP_MARKER):
            raise CatalogNameConflictError(
                f"the catalog already has somebody else's {self.name}"
            )
        return comment

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if needed, in scratch space because dropping it deletes its folder."""
    if not spark.catalog.databaseExists(namespace):
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_new_scratch_location(spark)}"
        )


def refresh_dependent_relations(spark: SparkSession, folder: str) -> None:
    """Run the sync callbacks registered for the newly published table in ``folder``."""
    app_id = spark.sparkContext.applicationId
    table_path = qualify_path(spark, folder)
    for key, (source_path, _) in list(_sync_callbacks.items()):
        if key[0] == app_id and source_path == table_path:
            with CATALOG_LOCK:
                source_path, callback = _sync_callbacks[key]
                if source_path == table_path:
                    callback()


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_version_comment(version: object) -> str:
    return f"{_OWNERSHIP_MARKER}, edition {sha256(repr(version).encode()).hexdigest()[:16]}"


def _format_column_ddl(column: str, kind: str = "") -> str:
    comment = (
        f"COMMENT {quote_literal(DESCRIPTIONS[column])}"
        if column in DESCRIPTIONS
        else ""
    )
    return f"{column} {kind} {comment}"


def _format_table_properties(tags: Mapping[str, str], **extra_properties: str) -> str:
    properties = {
        _TAG_PROPERTY_PREFIX + column: tag for column, tag in tags.items()
    } | extra_properties
    return ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in properties.items()
    )


def _new_scratch_location(spark: SparkSession) -> str:
    return quote_literal(qualify_path(spark, new_scratch_path(spark, "catalog")))
