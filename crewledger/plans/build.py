"""Publish the warehouse and read it back in later sessions."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from crewledger.datatypes import BIGINT, STRING, build_schema
from crewledger.operators.buckets import BucketedTable, TablePatch, IncrementalLookup
from crewledger.operators.rules import Rule, RuleObserver
from crewledger.plans.namespaces import register, check_name_conflicts
from crewledger.plans.relations import (
    BUILD_STEPS,
    FACT_TABLES,
    HISTORY_TABLE,
    RAW,
    RELATIONS,
    ROSTER_VIEW,
    BuildSettings,
    Relation,
    select_relations,
)
from crewledger.schemas import RAW_SCHEMAS
from crewledger.session import run_concurrently
from crewledger.sources.files import Journal, fingerprint_files, join_path, qualify_path
from crewledger.sources.folder import DataFolder
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import working_files
from crewledger.sources.table import MissingTableError, Table, delete_superseded_data
from crewledger.warehouse.facts import prepare_roster_lookup
from crewledger.warehouse.history import merge_extracts


class Warehouse:
    """The relations under ``<target>/<layer>/<name>`` and the raw tables they depend on.

    Tables are stored as Parquet. Views store only the settings they were published with, and raw
    tables only their source location; both reflect the current input data whenever they are read.

    Publishing also points the catalog names ``<prefix><layer>.<name>`` at this warehouse's current
    data. A ``prefix`` lets several warehouses share a catalog; None disables registration.
    """

    def __init__(self, spark: SparkSession, target: str, prefix: str | None = ""):
        self.spark = spark
        self.target = str(target)
        self.prefix = prefix

    def __getitem__(self, name: str) -> DataFrame:
        """Read a published relation or raw table."""
        return FrameCache(self)[name]

    def table(self, name: str) -> Table:
        """Return the storage handle for a core table or a warehouse-managed raw table."""
        layer = RAW if name in RAW_SCHEMAS else RELATIONS[name].layer
        return Table(self.spark, join_path(self.target, layer, name))

    def report(self, name: str) -> Table:
        """Return the storage handle for a build report."""
        return Table(self.spark, join_path(self.target, "reports", name))

    def definitions(self, name: str) -> Journal:
        """Return the journal of a relation's publish settings or a raw table's source locations."""
        return Journal(self.spark, join_path(self.target, "definitions", name))

    def definition(self, name: str) -> dict:
        """Return the latest definition, or raise ``MissingTableError`` if there is none."""
        if (latest := self.definitions(name).latest()) is None:
            raise MissingTableError(f"{name} has not been published in {self.target}")
        return latest

    def source_of(self, raw_table: str) -> DataFolder:
        """Return the source folder of a raw table."""
        definition = self.definition(raw_table)
        return DataFolder(self.spark, definition["source"], definition["roster"])

    def settings_of(self, name: str) -> BuildSettings:
        """Return settings with the dates the relation was last published with and no new source."""
        definition = self.definitions(name).latest() or {}
        dates = {
            setting: date.fromisoformat(iso_date)
            for setting, iso_date in definition.items()
        }
        return BuildSettings(**{"source": None, "snapshot_date": None, **dates})

    def is_published(self, name: str) -> bool:
        """Return whether this or a previous build has published the relation."""
        if name in RELATIONS and RELATIONS[name].kind == "table":
            return self.table(name).exists()
        return self.definitions(name).latest() is not None

    def published(self) -> list[str]:
        """List the published relations, or raise ``MissingTableError`` if there are none."""
        if names := list(filter(self.is_published, RELATIONS)):
            return names
        raise MissingTableError(f"nothing has been published in {self.target}")

    def build(
        self,
        settings: BuildSettings,
        only: Collection[str] | None = None,
        free: bool = True,
        earlier: Mapping[str, DataFrame] | None = None,
        on_patch: Callable[[str, TablePatch], None] | None = None,
    ) -> None:
        """Publish all relations, or those in ``only``, in dependency order, without data cleaning.

        Passing previous fact table rows as ``earlier`` can avoid a shuffle and never changes the
        output. When a fact table is built by replacing some of those rows, ``on_patch`` is called
        with the table name and the patch, whose rows are readable only during the callback.
        """
        relations = select_relations(only)
        with self.publishing(settings, relations, free) as publisher:
            for step in BUILD_STEPS:
                step_relations = [
                    relation for relation in step if relation in relations
                ]
                publisher.publish(step_relations, earlier=earlier, on_patch=on_patch)

    @contextmanager
    def publishing(
        self,
        settings: BuildSettings,
        relations: Collection[Relation] = (),
        free: bool = True,
    ) -> Iterator[Publisher]:
        """Yield a publisher, then update the catalog and, if ``free``, delete superseded data.

        All warehouse changes must go through this context manager. Only this run's superseded data
        is deleted, and none of it if the block raises.
        """
        check_name_conflicts(self)
        with working_files():
            yield Publisher(self, settings, relations)
        register(self)
        if free:
            delete_superseded_data(self.spark, self.target)

    def unused_folders(self) -> list[str]:
        """List the superseded data folders of all relations, safe to delete if no job uses them."""
        return [
            folder for name in RELATIONS for folder in self.table(name).unused_folders()
        ]

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each of the given published relations."""
        frames = FrameCache(self)
        marts_first = list(names)[::-1]
        counts = run_concurrently(
            self.spark, lambda name: frames[name].count(), marts_first
        )
        return dict(reversed(counts.items()))

    def inventory(self, names: Iterable[str] = RELATIONS) -> DataFrame:
        """Return the layer, kind and row count of the given published relations."""
        rows = [
            (RELATIONS[name].layer, name, RELATIONS[name].kind, count)
            for name, count in self.row_counts(names).items()
        ]
        schema = build_schema(
            layer=STRING, relation=STRING, kind=STRING, row_count=BIGINT
        )
        return create_literal_df(self.spark, rows, schema)


class FrameCache(dict):
    """Lazily loads a warehouse's relations and raw tables, memoizing each DataFrame by name."""

    def __init__(self, warehouse: Warehouse):
        super().__init__()
        self.warehouse = warehouse

    def __missing__(self, name: str) -> DataFrame:
        if not self.warehouse.is_published(name):
            raise MissingTableError(
                f"{name} has not been published in {self.warehouse.target}"
            )
        if name in RAW_SCHEMAS:
            df = self.warehouse.source_of(name)[name]
        elif RELATIONS[name].kind == "table":
            df = self.warehouse.table(name).read().drop("seen_through")
        else:
            df = RELATIONS[name].compute(self, self.warehouse.settings_of(name))
        return self.setdefault(name, df)


class Publisher:
    """Publishes the relations of one build. Fails fast if a required raw table is unusable."""

    def __init__(
        self, warehouse: Warehouse, settings: BuildSettings, due: Collection[Relation]
    ):
        self.warehouse = warehouse
        self.settings = settings
        self.frames = FrameCache(warehouse)
        self.source = settings.source and settings.tables(warehouse.spark)
        self._planned_facts = FACT_TABLES.intersection(
            relation.name for relation in due
        )
        self._adopted: set[str] = set()
        if self.source:
            self.source.require(_get_input_names(due).intersection(RAW_SCHEMAS))

    def adopt(self, raw_tables: Iterable[str]) -> None:
        """Register raw tables from the build's source, recording their paths and file fingerprints."""
        spark, source = self.warehouse.spark, self.source

        def register_raw_table(name: str) -> None:
            self.frames[name], path = source[name], source.path_of(name)
            location = {
                "source": qualify_path(spark, source.folder),
                "roster": self.settings.roster,
            }
            file_info = {
                "path": path and qualify_path(spark, path),
                "stamp": fingerprint_files(spark, path),
            }
            self.warehouse.definitions(name).append(location | file_info)

        self._adopted.update(
            run_concurrently(spark, register_raw_table, set(raw_tables) - self._adopted)
        )

    def publish(
        self,
        relations: Collection[Relation],
        rules: Sequence[Rule] = (),
        earlier: Mapping[str, DataFrame] | None = None,
        on_patch: Callable[[str, TablePatch], None] | None = None,
    ) -> dict:
        """Publish independent relations concurrently. Views do not trigger a Spark job.

        Returns failure counts for the ``rules`` that could be evaluated during a table write.
        """
        warehouse = self.warehouse
        input_names = _get_input_names(relations)
        dependencies = sorted(input_names.intersection(RELATIONS))
        if missing := ", ".join(
            name for name in dependencies if not warehouse.is_published(name)
        ):
            raise MissingTableError(
                f"{missing} has not been published in {warehouse.target}"
            )
        if self.source:
            self.adopt(input_names.intersection(RAW_SCHEMAS))
        has_facts = any(relation.name in FACT_TABLES for relation in relations)
        roster = self._fact_roster if has_facts else None

        def get_inputs(name: str) -> Mapping:
            if name not in FACT_TABLES:
                return self.frames
            if isinstance(roster, BucketedTable) and name in (earlier or ()):
                callback = on_patch and partial(on_patch, name)
                return ChainMap(
                    {ROSTER_VIEW: IncrementalLookup(roster, earlier[name], callback)},
                    self.frames,
                )
            return ChainMap({ROSTER_VIEW: roster}, self.frames)

        def publish_relation(relation: Relation) -> dict[Rule, int]:
            name, failures = relation.name, {}
            if name == HISTORY_TABLE:
                merge_extracts(
                    warehouse.table(name), relation.compute(self.frames, self.settings)
                )
                return failures
            if relation.kind == "table":
                observer = RuleObserver(rule for rule in rules if rule.table == name)
                with working_files():
                    df = relation.compute(get_inputs(name), self.settings)
                    warehouse.table(name).replace(observer.over(df))
                failures = observer.failures()
            definition = {
                setting: getattr(self.settings, setting).isoformat()
                for setting in relation.uses
            }
            warehouse.definitions(name).append(definition)
            return failures

        return dict(
            ChainMap(
                *run_concurrently(warehouse.spark, publish_relation, relations).values()
            )
        )

    @cached_property
    def _fact_roster(self) -> DataFrame | BucketedTable:
        roster = self.frames[ROSTER_VIEW]
        return prepare_roster_lookup(roster) if len(self._planned_facts) > 1 else roster


def _get_input_names(relations: Iterable[Relation]) -> set[str]:
    return {name for relation in relations for name in relation.reads}
