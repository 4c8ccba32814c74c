"""Staging layer: uncleaned raw rows with the column names and flags used by downstream models.

Flags match codes exactly, so an unrecognised code yields false and a null code yields null.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, when

from crewledger import schemas
from crewledger.operators.frames import Tables, alias_columns
from crewledger.operators.latest import get_latest_records
from crewledger.sources.folder import DataFolder

# Staging-to-raw mapping of renamed columns, and SQL expressions for the derived flags.
RAW_COLUMN_NAMES = {"performance_tier": "perf_tier", "performance_rating": "rating"}
_EVENT_FLAGS = {
    "is_voluntary_term": f"event_type = '{schemas.VOLUNTARY_EXIT}'",
    "is_involuntary_term": f"event_type = '{schemas.INVOLUNTARY_EXIT}'",
    "is_any_term": f"event_type IN {schemas.EXIT_TYPES}",
    "is_hire": f"event_type = '{schemas.HIRE}'",
}
_SURVEY_FLAGS = {
    "is_promoter": f"response_category = '{schemas.PROMOTER}'",
    "is_detractor": f"response_category = '{schemas.DETRACTOR}'",
    "is_passive": f"response_category = '{schemas.PASSIVE}'",
}
_SUCCESSION_FLAGS = {
    "is_succession_risk": "is_critical_role AND successor_readiness_count = 0"
}


def get_staging_expression(column: str) -> str:
    """Return the SQL expression that derives a staging column from its raw table."""
    return (RAW_COLUMN_NAMES | _EVENT_FLAGS | _SURVEY_FLAGS | _SUCCESSION_FLAGS).get(
        column, column
    )


def stage_employees(employees: DataFrame) -> DataFrame:
    """Stage the roster, which holds the latest state of all current and former employees."""
    return employees.withColumnRenamed(
        RAW_COLUMN_NAMES["performance_tier"], "performance_tier"
    )


def stage_events(events: DataFrame) -> DataFrame:
    """Stage lifecycle events with flags for hires and for voluntary and involuntary exits."""
    return events.withColumns(_parse_flags(_EVENT_FLAGS))


def stage_compensation(compensation: DataFrame) -> DataFrame:
    """Stage pay records. Each is effective until the employee's next record."""
    return compensation.select(*schemas.RAW_SCHEMAS["compensation"].names)


def stage_ratings(ratings: DataFrame) -> DataFrame:
    """Stage performance reviews."""
    return ratings.withColumnRenamed(
        RAW_COLUMN_NAMES["performance_rating"], "performance_rating"
    )


def stage_surveys(responses: DataFrame) -> DataFrame:
    """Stage survey responses with flags derived from the stored category, not the score."""
    flags = alias_columns(**_parse_flags(_SURVEY_FLAGS))
    insert_index = responses.columns.index("response_category") + 1
    return responses.select(
        *responses.columns[:insert_index], *flags, *responses.columns[insert_index:]
    )


def stage_succession(plans: DataFrame) -> DataFrame:
    """Stage succession plans, flagging critical roles that have no ready successor."""
    return plans.withColumns(_parse_flags(_SUCCESSION_FLAGS))


def _parse_flags(flags: dict[str, str]) -> dict[str, Column]:
    return {name: expr(condition) for name, condition in flags.items()}


STAGE_BY_TABLE = {
    "employees": stage_employees,
    "workforce_events": stage_events,
    "compensation": stage_compensation,
    "performance_ratings": stage_ratings,
    "survey_responses": stage_surveys,
    "succession_plan": stage_succession,
}


def build_staging_views(raw: Tables) -> dict[str, DataFrame]:
    """Build all six staging views, keyed by raw table name."""
    return {table: stage(raw[table]) for table, stage in STAGE_BY_TABLE.items()}


def get_current_plans(plans: DataFrame) -> DataFrame:
    """Return the latest succession plan for each employee. Later revisions have higher IDs."""
    projected_df = plans.select(*schemas.RAW_SCHEMAS["succession_plan"].names)
    return get_latest_records(projected_df, ["employee_id"], ["succession_id"])


def events_from_roster(employees: DataFrame, log_start: date) -> DataFrame:
    """Derive an event log for sources that lack one: hires from ``log_start`` on, and all exits.

    Event IDs combine the event kind and employee ID, so they are deterministic across runs.
    The roster does not record regrettable attrition, so that flag is null for voluntary exits.
    """
    events = employees.selectExpr(
        "employee_id",
        f"stack(2, true, hire_date, '{schemas.HIRE}', false, exit_date, exit_type)"
        " AS (is_hire, event_date, event_type)",
    )
    is_hire = col("is_hire")
    event_date = col("event_date")
    is_voluntary_exit = col("event_type").eqNullSafe(schemas.VOLUNTARY_EXIT)
    return events.filter(
        when(is_hire, event_date >= log_start).otherwise(event_date.isNotNull())
    ).select(
        concat(when(is_hire, "HIRE:").otherwise("EXIT:"), "employee_id").alias(
            "event_id"
        ),
        "*",
        when(~is_voluntary_exit, False).alias("is_regrettable"),
    )


class Staging:
    """Staging views over the raw tables. Use ``raw`` for tables that need no staging."""

    def __init__(self, raw: Tables):
        self.raw = raw

    @cached_property
    def employees(self) -> DataFrame:
        return stage_employees(self.raw["employees"])

    @cached_property
    def events(self) -> DataFrame:
        return stage_events(self.raw["workforce_events"])

    @cached_property
    def compensation(self) -> DataFrame:
        return stage_compensation(self.raw["compensation"])

    @cached_property
    def ratings(self) -> DataFrame:
        return stage_ratings(self.raw["performance_ratings"])

    @cached_property
    def surveys(self) -> DataFrame:
        return stage_surveys(self.raw["survey_responses"])

    @cached_property
    def succession(self) -> DataFrame:
        return stage_succession(self.raw["succession_plan"])


def load_staging(spark: SparkSession, data_dir: str, *required_tables: str) -> Staging:
    """Return the staging views over a directory of input tables.

    Opening a table triggers a small Spark job, so ``required_tables`` are opened concurrently.
    """
    return Staging(DataFolder(spark, data_dir).require(required_tables))
