"""Fact tables: one row per staged row, enriched with the employee's current attributes.

Duplicates and rows with no matching employee are retained. For point-in-time attributes as of the
event date, see ``history.join_events_as_of``.
"""

from pyspark.sql import DataFrame

from crewledger.operators.buckets import BucketedTable, IncrementalLookup
from crewledger.operators.frames import is_broadcastable
from crewledger.operators.skew import HotKeys, lookup

Roster = DataFrame | BucketedTable | IncrementalLookup
_EMPLOYEE_COLUMNS = ("dept_id", "job_id", "location_id", "gender", "performance_tier")


def prepare_roster_lookup(employees: DataFrame) -> Roster:
    """Build the roster lookup shared by the fact tables, bucketed if too large to broadcast."""
    lookup_df = employees.select("employee_id", *_EMPLOYEE_COLUMNS)
    return (
        lookup_df
        if is_broadcastable(lookup_df)
        else BucketedTable(lookup_df, "employee_id")
    )


def with_employee_columns(
    df: DataFrame, employees: Roster, *columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Left join the given employee columns; they are null if ``employee_id`` has no match."""
    if isinstance(employees, BucketedTable | IncrementalLookup):
        joined_df = employees.lookup(df, *columns)
    else:
        joined_df = lookup(
            df, employees.select("employee_id", *columns), "employee_id", hot
        )
    return joined_df.select(*df.columns, *columns)


def with_job_columns(df: DataFrame, jobs: DataFrame, *columns: str) -> DataFrame:
    """Left join the given job columns; they are null if ``job_id`` is null or has no match."""
    return lookup(df, jobs.select("job_id", *columns), "job_id").select(
        *df.columns, *columns
    )


def event_fact(events: DataFrame, employees: Roster) -> DataFrame:
    """Enrich lifecycle events with department, job, location, gender and performance tier."""
    return with_employee_columns(events, employees, *_EMPLOYEE_COLUMNS)


def compensation_fact(
    compensation: DataFrame, employees: Roster, jobs: DataFrame
) -> DataFrame:
    """Enrich pay records with department, job, location, gender and job level, family and band."""
    enriched_df = with_employee_columns(
        compensation, employees, "dept_id", "job_id", "location_id", "gender"
    )
    return with_job_columns(
        enriched_df, jobs, "job_level", "job_family", "band_midpoint"
    )


def rating_fact(ratings: DataFrame, employees: Roster) -> DataFrame:
    """Enrich performance reviews with department, job and gender."""
    return with_employee_columns(ratings, employees, "dept_id", "job_id", "gender")


def survey_fact(responses: DataFrame, employees: Roster) -> DataFrame:
    """Enrich survey responses with department, location and gender."""
    fact = with_employee_columns(
        responses, employees, "dept_id", "location_id", "gender"
    )
    score_columns = ("engagement_score", "manager_relationship_score")
    return fact.select(*fact.drop(*score_columns).columns, *score_columns)
