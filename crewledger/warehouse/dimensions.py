"""Department, job, location and calendar dimensions. None of them tracks history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofweek,
    lit,
    month,
    quarter,
    struct,
    trunc,
    weekday,
    when,
    year,
)

from crewledger.functions.dates import MonthRange, quarter_label
from crewledger.operators.frames import alias_columns, union_all
from crewledger.schemas import NO_DEPT, NO_LOCATION, RAW_SCHEMAS
from crewledger.sources.literals import create_literal_df

CALENDAR_START = date(2022, 1, 1)
CALENDAR_END = date(2027, 12, 31)

# Sentinel dimension members for employees with a null department or location.
SENTINEL_NAME = "Sentinel — source NULL"
SENTINEL_DEPARTMENT = (NO_DEPT, SENTINEL_NAME)
SENTINEL_LOCATION = (NO_LOCATION, SENTINEL_NAME, "UNKNOWN", "UNKNOWN")


def department_dimension(departments: DataFrame) -> DataFrame:
    """Build the department dimension, including its sentinel member."""
    return _append_member(departments, "departments", SENTINEL_DEPARTMENT)


def location_dimension(locations: DataFrame) -> DataFrame:
    """Build the location dimension, including its sentinel member."""
    return _append_member(locations, "locations", SENTINEL_LOCATION)


def job_dimension(jobs: DataFrame) -> DataFrame:
    """Build the job dimension. Every employee should have a job, so there is no sentinel."""
    return jobs.select(*RAW_SCHEMAS["jobs"].names)


def build_member_directory(
    departments: DataFrame, jobs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Union the members of the three organisation dimensions for use in filters."""

    def select_members(dimension: str, df: DataFrame, *columns: str) -> DataFrame:
        aliases = ("member_id", "member_name", "member_type", "member_group")
        aliased_columns = [
            col(column).alias(alias) for column, alias in zip(columns, aliases)
        ]
        return df.select(lit(dimension).alias("dimension"), *aliased_columns)

    return union_all(
        [
            select_members("department", departments, "dept_id", "dept_name"),
            select_members(
                "job", jobs, "job_id", "job_title", "job_level", "job_family"
            ),
            select_members("location", locations, *RAW_SCHEMAS["locations"].names),
        ]
    )


def compute_observation_window(events: DataFrame) -> DataFrame:
    """Return one row bounding the whole months from the first hire to the last event of any type.

    The log contains exits from long before hires were recorded, so exits must not set the start.
    """
    first_hire = F.min(when(col("is_hire"), col("event_date")))
    return events.agg(
        *alias_columns(
            observation_window_start=trunc(first_hire, "month"),
            observation_window_end=F.last_day(F.max("event_date")),
        )
    )


def get_observed_months(
    events: DataFrame, first_day: date = CALENDAR_START, last_day: date = CALENDAR_END
) -> MonthRange:
    """Return the calendar months within the observation window of the staged events."""
    bounds = F.min("observation_window_start"), F.max("observation_window_end")
    observed_months = MonthRange.found_in(compute_observation_window(events), *bounds)
    return observed_months & MonthRange.covering(first_day, last_day)


def get_calendar_months(calendar: DataFrame) -> MonthRange:
    """Return the months that a calendar dimension flags as within the observation window."""
    observed_days = calendar.filter("is_in_observation_window")
    return MonthRange.found_in(observed_days, F.min("date_day"), F.max("date_day"))


def calendar_dimension(
    events: DataFrame, first_day: date = CALENDAR_START, last_day: date = CALENDAR_END
) -> DataFrame:
    """Build the calendar: one row per day (bounds inclusive) with the events' observation window."""
    window = compute_observation_window(events).select(struct("*")).scalar()
    offsets = events.sparkSession.range(
        max((last_day - first_day).days + 1, 0), numPartitions=1
    )
    days = offsets.select(
        *alias_columns(
            date_day=date_add(lit(first_day), col("id").cast("int")), window=window
        )
    )
    day = col("date_day")
    return days.select(
        day,
        *alias_columns(
            year=year(day).cast("long"),
            quarter_of_year=quarter(day).cast("long"),
            month_of_year=month(day).cast("long"),
            month_start=trunc(day, "month"),
            quarter_start=trunc(day, "quarter"),
            year_start=trunc(day, "year"),
            month_label=date_format(day, "MMM yyyy"),
            quarter_label=quarter_label(day),
            day_of_week=dayofweek(day).cast("long"),
            day_name=date_format(day, "EEEE"),
            is_weekend=weekday(day) >= 5,
            is_in_observation_window=day.between(
                col("window.observation_window_start"),
                col("window.observation_window_end"),
            ),
        ),
        "window.*",
    )


def _append_member(df: DataFrame, table_name: str, member: tuple) -> DataFrame:
    schema = RAW_SCHEMAS[table_name]
    return df.select(*schema.names).unionByName(
        create_literal_df(df.sparkSession, [member], schema)
    )
