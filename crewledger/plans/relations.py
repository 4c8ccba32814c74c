"""Warehouse relation definitions: layers, dependencies and build logic."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from crewledger.features.declaration import (
    FEATURE_MART,
    FEATURE_TAGS,
    enforce_feature_schema,
)
from crewledger.glossary import with_descriptions
from crewledger.operators.frames import Tables
from crewledger.operators.tags import with_tags
from crewledger.sources.folder import DataFolder
from crewledger.warehouse import dimensions, facts, history
from crewledger.warehouse.staging import STAGE_BY_TABLE

RAW = "raw"
STAGING, CORE, MARTS = LAYERS = ("staging", "core", "marts")

ROSTER_VIEW = "stg_employees_current"
HISTORY_TABLE = "dim_employee_snapshot"
STAGING_VIEW_BY_TABLE = {table: f"stg_{table}" for table in STAGE_BY_TABLE} | {
    "employees": ROSTER_VIEW
}


@dataclass(frozen=True)
class BuildSettings:
    """Build parameters: the source, the feature snapshot date and the timestamp for history rows.

    If ``source`` is None, the build reads the warehouse's existing raw tables.
    """

    source: str | None
    snapshot_date: date | None
    run_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    calendar_start: date = dimensions.CALENDAR_START
    calendar_end: date = dimensions.CALENDAR_END
    roster: str = "employees"

    def tables(self, spark: SparkSession) -> DataFolder:
        """Return the source's raw tables."""
        return DataFolder(spark, self.source, self.roster)


@dataclass(frozen=True)
class Relation:
    """A table or view in the warehouse.

    ``build`` is called with the DataFrames named in ``reads``, then the settings named in ``uses``.
    A mart has a SQL ``statement`` instead, which is also its view definition in the catalog.
    """

    layer: str
    name: str
    build: Callable[..., DataFrame] | None
    reads: tuple[str, ...]
    uses: tuple[str, ...] = ()

    @property
    def kind(self) -> str:
        """The materialization: a table for core, which many marts read, and otherwise a view."""
        return "table" if self.layer == CORE else "view"

    @property
    def statement(self) -> str:
        """A mart's SQL template, with a placeholder for each name in ``reads`` and ``uses``."""
        return (files("crewledger.plans") / "views" / f"{self.name}.sql").read_text(
            "utf-8"
        )

    @property
    def tags(self) -> Mapping[str, str]:
        """The mutability tags for a view's columns."""
        return FEATURE_TAGS if self.name == FEATURE_MART else {}

    def compute(self, tables: Tables, settings: BuildSettings) -> DataFrame:
        """Compute the relation from the raw tables and its upstream relations."""
        inputs = {name: tables[name] for name in self.reads}
        inputs |= {name: getattr(settings, name) for name in self.uses}
        if self.build:
            return with_descriptions(self.build(*inputs.values()))
        df = tables[self.reads[0]].sparkSession.sql(self.statement, **inputs)
        if self.name == FEATURE_MART:
            df = with_tags(enforce_feature_schema(df), self.tags)
        return with_descriptions(df)


def _define_mart(name: str, *reads: str, uses: tuple[str, ...] = ()) -> Relation:
    return Relation(MARTS, name, None, reads, uses)


_EVENTS = "fact_workforce_events"
_PAY = "fact_compensation_snapshot"
_RATINGS = "fact_performance_ratings"
_SURVEYS = "fact_survey_responses"
FACT_TABLES = frozenset({_EVENTS, _PAY, _RATINGS, _SURVEYS})
_CALENDAR_BOUNDS = ("calendar_start", "calendar_end")

# Relations depend only on raw tables and earlier steps, so those in a step can build concurrently.
BUILD_STEPS = (
    tuple(
        Relation(STAGING, STAGING_VIEW_BY_TABLE[table], stage, (table,))
        for table, stage in STAGE_BY_TABLE.items()
    ),
    (
        Relation(
            CORE, "dim_department", dimensions.department_dimension, ("departments",)
        ),
        Relation(CORE, "dim_job", dimensions.job_dimension, ("jobs",)),
        Relation(CORE, "dim_location", dimensions.location_dimension, ("locations",)),
        # This builds an extract, which is then merged into the history table.
        Relation(
            CORE, HISTORY_TABLE, history.as_extract, (ROSTER_VIEW,), ("run_time",)
        ),
        Relation(
            CORE, _EVENTS, facts.event_fact, ("stg_workforce_events", ROSTER_VIEW)
        ),
        Relation(
            CORE, _RATINGS, facts.rating_fact, ("stg_performance_ratings", ROSTER_VIEW)
        ),
        Relation(
            CORE, _SURVEYS, facts.survey_fact, ("stg_survey_responses", ROSTER_VIEW)
        ),
    ),
    (
        Relation(
            CORE,
            _PAY,
            facts.compensation_fact,
            ("stg_compensation", ROSTER_VIEW, "dim_job"),
        ),
        Relation(
            CORE,
            "dim_date",
            dimensions.calendar_dimension,
            (_EVENTS,),
            _CALENDAR_BOUNDS,
        ),
    ),
    (
        _define_mart("v_monthly_hires", "workforce_events"),
        _define_mart(
            "v_workforce_overview",
            "dim_date",
            ROSTER_VIEW,
            _EVENTS,
            "dim_job",
            "dim_department",
        ),
        _define_mart("v_attrition_analysis", _EVENTS, ROSTER_VIEW, "dim_job", _RATINGS),
        _define_mart(
            FEATURE_MART,
            ROSTER_VIEW,
            "dim_job",
            "succession_plan",
            _SURVEYS,
            uses=("snapshot_date",),
        ),
    ),
)
RELATIONS = {relation.name: relation for step in BUILD_STEPS for relation in step}


def select_relations(only: Collection[str] | None) -> list[Relation]:
    """Return all relations, or those named in ``only``, in build order."""
    if unknown := sorted(set(only or ()) - set(RELATIONS)):
        raise ValueError(f"no such relation: {', '.join(unknown)}")
    return [
        relation for name, relation in RELATIONS.items() if only is None or name in only
    ]


def get_upstream_names(relations: Collection[Relation]) -> set[str]:
    """Return the names of the relations and their transitive dependencies, including raw tables."""
    names = {relation.name for relation in relations}
    for relation in reversed(RELATIONS.values()):
        if relation.name in names:
            names.update(relation.reads)
    return names
