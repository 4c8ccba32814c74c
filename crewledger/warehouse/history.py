"""SCD Type 2 history of each employee's job, department, manager and location."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, substring, when

from crewledger.functions.dates import ceil_to_date, utc_literal
from crewledger.glossary import with_descriptions
from crewledger.operators.asof import join_as_of
from crewledger.operators.frames import alias_columns
from crewledger.operators.skew import HotKeys
from crewledger.operators.tags import IMMUTABLE, MUTABLE, SLOWLY_MUTABLE, with_tags
from crewledger.operators.versions import OPEN_END_TIMESTAMP, Scd2Versioning
from crewledger.schemas import NO_DEPT, NO_LOCATION, NO_MANAGER
from crewledger.sources.table import PendingWrite, Table

PERSONAL_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "hire_date",
    "gender",
    "birth_date",
    "age_at_hire",
)
TRACKED_COLUMNS = ("job_id", "dept_id_safe", "manager_id_safe", "location_id_safe")
EMPLOYEE_VERSIONING = Scd2Versioning("employee_id", TRACKED_COLUMNS)
_WORKING_COLUMNS = ("previous", "problem")
_OPEN, _CLOSED = "open", "closed"

HISTORY_TAGS = {
    **dict.fromkeys(PERSONAL_COLUMNS, IMMUTABLE),
    "job_id": SLOWLY_MUTABLE,
    "dept_id_safe": SLOWLY_MUTABLE,
    "manager_id_safe": MUTABLE,
    "location_id_safe": SLOWLY_MUTABLE,
}


class ExtractRejectedError(ValueError):
    """Raised when an extract cannot be merged into the history."""


def as_extract(roster: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run timestamp to a roster snapshot as ``extracted_at``."""
    return roster.withColumn("extracted_at", utc_literal(run_time))


def to_observations(extracts: DataFrame) -> DataFrame:
    """Map extracts to the history schema, using sentinels for missing dimension members."""
    return extracts.select(
        *PERSONAL_COLUMNS,
        "job_id",
        *alias_columns(
            dept_id_safe=coalesce("dept_id", lit(NO_DEPT)),
            manager_id_safe=coalesce("manager_id", lit(NO_MANAGER)),
            location_id_safe=coalesce("location_id", lit(NO_LOCATION)),
            valid_from=col("extracted_at"),
        ),
    )


def select_tracked_columns(extracts: DataFrame) -> DataFrame:
    """Select only the tracked columns for each employee and extract run."""
    return to_observations(extracts).select(
        "employee_id", *TRACKED_COLUMNS, "valid_from"
    )


def employee_history(extracts: DataFrame) -> DataFrame:
    """Build the SCD2 history from the given extracts alone."""
    versions = EMPLOYEE_VERSIONING.versions(to_observations(extracts))
    return with_tags(versions.drop(*_WORKING_COLUMNS), HISTORY_TAGS)


def merge_extracts(history: Table, extracts: DataFrame) -> Table:
    """Merge any number of runs into the history table in one pass, closing and inserting versions.

    The merge is idempotent, and an employee's absence from a run does not close their version.
    Extracts are rejected, leaving the history unchanged, if a run has conflicting rows for one
    employee or if a late-arriving row contradicts the history already merged.

    Open versions are stored in one table part, and the versions closed by each merge in another.
    Closed parts are immutable and are read only to validate extracts that predate them.
    """
    bounds = [agg_func("extracted_at").cast("string") for agg_func in (F.min, F.max)]
    earliest, latest = extracts.agg(*bounds).first()
    parts = history.parts()
    existing_df = (
        _read_versions_since(history, earliest or str(OPEN_END_TIMESTAMP))
        if parts
        else None
    )
    observations = to_observations(extracts).withColumn("is_settled", lit(False))
    merged_df = EMPLOYEE_VERSIONING.versions(observations, existing_df)
    changed_df = merged_df.where("NOT is_settled OR problem IS NOT NULL")
    status = when(col("valid_to") == utc_literal(OPEN_END_TIMESTAMP), _OPEN).otherwise(
        _CLOSED
    )
    pending_write = PendingWrite(
        history, with_descriptions(with_tags(changed_df, HISTORY_TAGS)), split_by=status
    )
    conflicts = pending_write.read().where("problem IS NOT NULL")
    if conflict := conflicts.select("valid_from", "problem", "employee_id").first():
        pending_write.discard()
        raise ExtractRejectedError("the extract of {} {} {}".format(*conflict))

    closed_parts = {
        label: folder for label, folder in parts.items() if label.startswith(_CLOSED)
    }
    if _CLOSED in pending_write.splits:
        closed_parts[f"{_CLOSED} {len(closed_parts)} by {latest}"] = (
            pending_write.folder(_CLOSED)
        )
    columns = merged_df.drop(*_WORKING_COLUMNS, "is_settled").columns
    history.publish(pending_write, _OPEN, _OPEN, columns, beside=closed_parts)
    return history


def _read_versions_since(history: Table, timestamp: str) -> DataFrame:
    """Read the stored versions that were valid at or after ``timestamp``."""
    parts = history.parts()
    closed_labels = [label for label in parts if label.startswith(_CLOSED)]
    recent_df = history.read(
        [label for label in closed_labels if label.partition(" by ")[2] > timestamp]
    )
    closed_df = recent_df.where(col("valid_to") > lit(timestamp).cast("timestamp_ntz"))
    open_df = history.read(parts.keys() - closed_labels).withColumn(
        "is_settled", lit(False)
    )
    return open_df.unionByName(closed_df.withColumn("is_settled", lit(True)))


def to_consumer_view(history: DataFrame) -> DataFrame:
    """Drop internal metadata and cast ``valid_to`` to string, as year 9999 overflows in pandas."""
    valid_to_str = substring(
        col("valid_to").cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")
    )
    return history.drop("seen_through").withColumn("valid_to", valid_to_str)


def join_events_as_of(events: DataFrame, extracts: DataFrame) -> DataFrame:
    """Join each event to the employee version valid at the start of the event date.

    Events that predate an employee's first version use that version, flagged ``before_history``.
    """
    min_date = lit("0001-01-01").cast("date")
    effective_date = when(isnull("previous"), min_date).otherwise(
        ceil_to_date("valid_from")
    )
    versions = EMPLOYEE_VERSIONING.versions(select_tracked_columns(extracts)).select(
        "employee_id", effective_date.alias("first_day"), "valid_from", *TRACKED_COLUMNS
    )
    hot_keys = HotKeys.find_across([events, extracts], "employee_id")
    event_date = col("event_date")
    order_by = ["first_day", "valid_from"]
    joined_df = join_as_of(
        events,
        versions,
        "employee_id",
        event_date,
        order_by,
        inclusive=True,
        hot=hot_keys,
    )
    before_history = event_date.cast("timestamp_ntz") < col("valid_from")
    return joined_df.drop("first_day").withColumn("before_history", before_history)
