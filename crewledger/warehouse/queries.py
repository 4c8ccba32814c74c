"""Entry points that run each warehouse model standalone on a directory of input tables.

Models that publish a core table write it under ``target``, by default a new scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.periods import LOG_START
from crewledger.session import run_concurrently
from crewledger.sources.files import join_path
from crewledger.sources.scratch import new_scratch_path
from crewledger.sources.table import Table
from crewledger.warehouse import dimensions, exits, facts, history, overview, staging
from crewledger.warehouse.staging import load_staging


def stage_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with staging column names."""
    return load_staging(spark, data_dir).employees


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log with hire and exit flags."""
    return load_staging(spark, data_dir).events


def stage_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged pay history used by downstream models."""
    return load_staging(spark, data_dir).compensation


def stage_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance reviews with staging column names."""
    return load_staging(spark, data_dir).ratings


def stage_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survey responses with promoter, detractor and passive flags."""
    return load_staging(spark, data_dir).surveys


def succession_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all succession plans, flagging critical roles that have no ready successor."""
    return load_staging(spark, data_dir).succession


def events_from_roster(
    spark: SparkSession, data_dir: str, log_start: date = LOG_START
) -> DataFrame:
    """Derive a hire and exit event log from the roster alone."""
    return staging.events_from_roster(
        load_staging(spark, data_dir).employees, log_start
    )


def org_dimensions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the department, job and location dimensions and return their members."""
    raw = load_staging(spark, data_dir).raw
    target = target or new_scratch_path(spark, "warehouse")
    dim_dfs = {
        "dim_department": dimensions.department_dimension(raw["departments"]),
        "dim_job": dimensions.job_dimension(raw["jobs"]),
        "dim_location": dimensions.location_dimension(raw["locations"]),
    }
    published_dfs = run_concurrently(
        spark, lambda name: _publish(dim_dfs[name], target, name), dim_dfs
    )
    return dimensions.build_member_directory(*published_dfs.values())


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of the month range covered by the event log."""
    return dimensions.compute_observation_window(load_staging(spark, data_dir).events)


def calendar_dimension(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = dimensions.CALENDAR_START,
    last_day: date = dimensions.CALENDAR_END,
) -> DataFrame:
    """Publish the calendar dimension, flagging the days covered by the event log."""
    calendar = dimensions.calendar_dimension(
        load_staging(spark, data_dir).events, first_day, last_day
    )
    return _publish(calendar, target, "dim_date")


def event_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the lifecycle events with each employee's current organisation."""
    staged = load_staging(spark, data_dir, "employees", "workforce_events")
    return _publish(
        facts.event_fact(staged.events, staged.employees),
        target,
        "fact_workforce_events",
    )


def compensation_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the pay records with each employee's current organisation and pay band."""
    staged = load_staging(spark, data_dir, "employees", "compensation", "jobs")
    fact = facts.compensation_fact(
        staged.compensation, staged.employees, staged.raw["jobs"]
    )
    return _publish(fact, target, "fact_compensation_snapshot")


def rating_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the performance reviews with each employee's current organisation."""
    staged = load_staging(spark, data_dir, "employees", "performance_ratings")
    fact = facts.rating_fact(staged.ratings, staged.employees)
    return _publish(fact, target, "fact_performance_ratings")


def survey_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the survey responses with each employee's current organisation."""
    staged = load_staging(spark, data_dir, "employees", "survey_responses")
    fact = facts.survey_fact(staged.surveys, staged.employees)
    return _publish(fact, target, "fact_survey_responses")


def employee_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the roster extracts into the SCD2 history table and return all versions."""
    table = _get_core_table(spark, target, "dim_employee_snapshot")
    history.merge_extracts(table, load_staging(spark, data_dir).raw["roster_extracts"])
    return history.to_consumer_view(table.read())


def event_fact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the job, department, manager and location as of the event date."""
    staged = load_staging(spark, data_dir)
    events = staged.events.select("event_id", "employee_id", "event_date", "event_type")
    return history.join_events_as_of(events, staged.raw["roster_extracts"])


def monthly_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hire events per calendar month."""
    return overview.count_monthly_hires(
        load_staging(spark, data_dir).raw["workforce_events"]
    )


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview's headcount by month, department, job level and job family."""
    staged = load_staging(spark, data_dir)
    employees = overview.with_job_group(staged.employees, staged.raw["jobs"])
    months = dimensions.get_observed_months(staged.events)
    return overview.compute_monthly_headcount(
        employees, months, overview.ORGANISATION_COLUMNS
    )


def monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overview's hires and exits by month, department, job level and job family."""
    staged = load_staging(spark, data_dir)
    fact = facts.event_fact(staged.events, staged.employees)
    events = overview.with_job_group(fact, staged.raw["jobs"])
    months = dimensions.get_observed_months(staged.events)
    return overview.monthly_flows(events, months, overview.ORGANISATION_COLUMNS)


def workforce_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main dashboard mart: monthly headcount, hires and exits across the organisation."""
    staged = load_staging(spark, data_dir, *overview.SOURCE_TABLES)
    return overview.build_workforce_overview(
        staged.employees,
        facts.with_employee_columns(
            staged.events, staged.employees, "dept_id", "job_id"
        ),
        staged.raw["jobs"],
        staged.raw["departments"],
        dimensions.get_observed_months(staged.events),
    )


def terminations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all voluntary and involuntary exits in the event log."""
    return exits.filter_terminations(load_staging(spark, data_dir).events)


def last_rating_before_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exit with the rating and potential flag from the latest prior review."""
    staged = load_staging(spark, data_dir)
    exit_events = exits.filter_terminations(staged.events).select(
        "event_id", "employee_id", "exit_date"
    )
    return exits.with_last_rating(exit_events, staged.ratings)


def attrition_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exits mart: each termination with tenure, last rating, organisation and job."""
    staged = load_staging(
        spark, data_dir, "employees", "workforce_events", "jobs", "performance_ratings"
    )
    return exits.build_attrition_analysis(
        staged.events, staged.employees, staged.raw["jobs"], staged.ratings
    )


def _get_core_table(spark: SparkSession, target: str | None, name: str) -> Table:
    return Table(
        spark, join_path(target or new_scratch_path(spark, "warehouse"), "core", name)
    )


def _publish(df: DataFrame, target: str | None, name: str) -> DataFrame:
    return _get_core_table(df.sparkSession, target, name).replace(df).read()
