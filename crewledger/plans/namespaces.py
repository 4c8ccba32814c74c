"""Registration of a published warehouse in the session catalog as ``<layer>.<relation>``.

Only raw and core catalog entries point at files. Staging relations and marts are views over those
entries, so they reflect a replaced table immediately, without being redefined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql.types import StructType

from crewledger.operators.tags import get_column_tags
from crewledger.plans.relations import CORE, LAYERS, MARTS, RAW, RELATIONS, STAGING
from crewledger.schemas import RAW_SCHEMAS
from crewledger.session import run_concurrently
from crewledger.sources.files import qualify_path
from crewledger.sources.literals import create_literal_df
from crewledger.sources.names import CATALOG_LOCK, QualifiedName, ensure_namespace
from crewledger.warehouse.staging import get_staging_expression

if TYPE_CHECKING:
    from crewledger.plans.build import Warehouse

_LAYER_BY_NAME = dict.fromkeys(RAW_SCHEMAS, RAW) | {
    name: rel.layer for name, rel in RELATIONS.items()
}


def get_qualified_name(warehouse: Warehouse, name: str) -> str:
    """Return the qualified SQL name of a relation or raw table."""
    if warehouse.prefix is None or not re.fullmatch(r"\w*", warehouse.prefix, re.ASCII):
        raise ValueError(f"the prefix {warehouse.prefix!r} gives no SQL names")
    return f"{warehouse.prefix}{_LAYER_BY_NAME[name]}.{name}"


def check_name_conflicts(warehouse: Warehouse) -> None:
    """Raise if a catalog name has another owner, in which case the warehouse needs a prefix."""
    if warehouse.prefix is not None:
        names = [
            QualifiedName(warehouse.spark, get_qualified_name(warehouse, name))
            for name in _LAYER_BY_NAME
        ]
        with CATALOG_LOCK:
            run_concurrently(warehouse.spark, QualifiedName.exists, names)


def register(warehouse: Warehouse) -> None:
    """Sync the catalog with the warehouse's published relations and keep it in sync.

    Only stale entries are updated. An entry left by another warehouse and not published by this
    one is dropped so that no query mixes the two. Publishing does this automatically; call it
    directly in a new application whose catalog does not contain the warehouse yet.
    """
    if warehouse.prefix is None:
        return
    with CATALOG_LOCK:
        for layer in (RAW, *LAYERS):
            ensure_namespace(warehouse.spark, warehouse.prefix + layer)
        for layers in ((RAW, CORE), (STAGING,), (MARTS,)):
            names = [name for name, layer in _LAYER_BY_NAME.items() if layer in layers]
            run_concurrently(
                warehouse.spark, partial(_sync_catalog_entry, warehouse), names
            )


@contextmanager
def reading_by_name(warehouse: Warehouse) -> Iterator[dict[str, str]]:
    """Yield the qualified names, locked so that no other job in this application repoints them."""
    with CATALOG_LOCK:
        register(warehouse)
        yield {name: get_qualified_name(warehouse, name) for name in _LAYER_BY_NAME}


def _sync_catalog_entry(warehouse: Warehouse, name: str) -> None:
    entry = QualifiedName(warehouse.spark, get_qualified_name(warehouse, name))
    tracked_folder = None
    if not warehouse.is_published(name):
        entry.drop()
    elif _LAYER_BY_NAME[name] == RAW:
        tracked_folder = _sync_raw_view(warehouse, name, entry)
    elif _LAYER_BY_NAME[name] == CORE:
        tracked_folder = _sync_core_table(warehouse, name, entry)
    else:
        _sync_view(warehouse, name, entry)
    entry.follow(tracked_folder, partial(_sync_catalog_entry, warehouse, name))


def _sync_raw_view(warehouse: Warehouse, name: str, entry: QualifiedName) -> str:
    """Register a raw table as a view and return the folder to track.

    A catalog table would cache its file listing, and a source may overwrite its files in place.
    """
    source = warehouse.source_of(name)
    schema = RAW_SCHEMAS[name]
    path = _ensure_data_files(warehouse, name, source.path_of(name), schema)
    select_exprs = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    ]
    query = f"SELECT {', '.join(select_exprs)} FROM parquet.`{path.replace('`', '``')}`"
    if not entry.is_at(query):
        entry.define_view(query, schema.names, query, {})
    return source.loaded(name).folder


def _sync_core_table(warehouse: Warehouse, name: str, entry: QualifiedName) -> str:
    table = warehouse.table(name)
    version_path = qualify_path(warehouse.spark, table.path() or table.folder)
    if not entry.is_at(version_path):
        df = warehouse[name]
        path = _ensure_data_files(warehouse, name, table.path(), df.schema)
        entry.define_table(path, df.schema, version_path, get_column_tags(df))
    return table.folder


def _sync_view(warehouse: Warehouse, name: str, entry: QualifiedName) -> None:
    spark = warehouse.spark
    relation = RELATIONS[name]
    settings = warehouse.settings_of(name)
    inputs = {table: get_qualified_name(warehouse, table) for table in relation.reads}
    if relation.layer == MARTS:
        date_params = {setting: getattr(settings, setting) for setting in relation.uses}
        query, columns = relation.statement.format(**inputs, **date_params), None
    else:
        (raw_table,) = relation.reads
        columns = relation.build(
            create_literal_df(spark, [], RAW_SCHEMAS[raw_table])
        ).columns
        select_exprs = [
            f"{get_staging_expression(column)} AS {column}" for column in columns
        ]
        query = f"SELECT {', '.join(select_exprs)} FROM {inputs[raw_table]}"
    if not entry.is_at(query):
        entry.define_view(
            query, columns or spark.sql(query).columns, query, relation.tags
        )


def _ensure_data_files(
    warehouse: Warehouse, name: str, path: str | None, schema: StructType
) -> str:
    """Return the qualified data path, falling back to an empty placeholder table.

    An empty table may have no files, but Spark SQL needs at least one to read.
    """
    if path is None:
        placeholder = warehouse.report(f"empty_{name}")
        path = (
            placeholder.path()
            or placeholder.replace(
                create_literal_df(warehouse.spark, [], schema)
            ).path()
        )
    return qualify_path(warehouse.spark, path)
