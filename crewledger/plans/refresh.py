"""Refresh of a published warehouse, with change counts per relation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from crewledger.datatypes import BIGINT, STRING, build_schema
from crewledger.features.parity import TOLERANCE
from crewledger.operators.buckets import TablePatch
from crewledger.operators.compare import count_changes, count_patch_changes
from crewledger.plans.build import FrameCache, Warehouse
from crewledger.plans.relations import MARTS, RELATIONS, BuildSettings
from crewledger.schemas import RAW_SCHEMAS
from crewledger.session import run_concurrently
from crewledger.sources.files import fingerprint_files
from crewledger.sources.folder import conform_to_schema
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize, working_files
from crewledger.sources.table import delete_superseded_data

_CHANGES_SCHEMA = build_schema(
    relation=STRING,
    rows_before=BIGINT,
    rows_after=BIGINT,
    rows_removed=BIGINT,
    rows_added=BIGINT,
)


def refresh(warehouse: Warehouse, settings: BuildSettings) -> DataFrame:
    """Merge the roster into the history, replace the other relations, and return change counts.

    A view's previous rows are read from the source files it was published from. If those were since
    overwritten or deleted, its ``rows_before``, ``rows_removed`` and ``rows_added`` are null.

    Catalog entries are repointed first. After the changes are counted, superseded data written by
    this run is deleted. Data from earlier runs is kept and listed by ``Warehouse.unused_folders``.
    """
    spark = warehouse.spark
    before = _read_published_relations(warehouse)
    old_fingerprints = _get_raw_fingerprints(warehouse)
    patch_counts = {}

    def record_patch_counts(name: str, patch: TablePatch) -> None:
        patch_counts[name] = count_patch_changes(patch, TOLERANCE)

    warehouse.build(settings, free=False, earlier=before, on_patch=record_patch_counts)
    after = FrameCache(warehouse)
    unchanged = _find_unchanged_relations(
        old_fingerprints, _get_raw_fingerprints(warehouse)
    )

    def count_relation_changes(name: str) -> tuple:
        if name not in before:
            return name, None, after[name].count(), None, None
        if name in patch_counts:
            return name, *patch_counts[name]
        if name in unchanged:
            row_count = after[name].count()
            return name, row_count, row_count, 0, 0
        versions = before[name], after[name]
        with working_files():
            # The diff scans each version several times; materialize marts to avoid repeated joins.
            if RELATIONS[name].layer == MARTS:
                versions = [materialize(df, name) for df in versions]
            return name, *count_changes(
                *versions, TOLERANCE, grouped_by=["employee_id"]
            )

    changes = run_concurrently(spark, count_relation_changes, RELATIONS)
    delete_superseded_data(spark, warehouse.target)
    return create_literal_df(spark, changes.values(), _CHANGES_SCHEMA)


def _get_raw_fingerprints(warehouse: Warehouse) -> dict[str, tuple]:
    """Return the path and fingerprint of the files that each raw table was last published from."""
    definitions = {name: warehouse.definition(name) for name in RAW_SCHEMAS}
    return {
        name: (defn.get("path"), defn.get("stamp"))
        for name, defn in definitions.items()
    }


def _find_unchanged_relations(
    before: Mapping[str, tuple], after: Mapping[str, tuple]
) -> set[str]:
    """Return the raw tables with unchanged fingerprints and the views that depend only on them."""
    unchanged = {name for name in RAW_SCHEMAS if before[name] == after[name]}
    for name, relation in RELATIONS.items():
        if (
            relation.kind == "view"
            and not relation.uses
            and unchanged.issuperset(relation.reads)
        ):
            unchanged.add(name)
    return unchanged


def _read_published_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the relations as of the last build, omitting views whose files changed or are gone."""
    spark = warehouse.spark
    frames = FrameCache(warehouse)

    def read_raw_table(name: str) -> None:
        path, fingerprint = map(warehouse.definition(name).get, ("path", "stamp"))
        if path is None:
            frames[name] = create_literal_df(spark, [], RAW_SCHEMAS[name])
        elif fingerprint_files(spark, path) == fingerprint:
            frames[name] = conform_to_schema(spark.read.parquet(path), name, path)

    run_concurrently(spark, read_raw_table, RAW_SCHEMAS)
    unavailable = set(RAW_SCHEMAS).difference(frames)
    for name, relation in RELATIONS.items():
        if relation.kind == "view" and unavailable.intersection(relation.reads):
            unavailable.add(name)
    return {name: frames[name] for name in RELATIONS if name not in unavailable}
