"""The exits mart: termination events enriched with employee attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from crewledger.functions.dates import month_boundaries_between
from crewledger.operators.asof import join_as_of
from crewledger.operators.buckets import bloom_semi_join
from crewledger.operators.frames import is_broadcastable, alias_columns
from crewledger.operators.skew import HotKeys
from crewledger.warehouse.facts import with_employee_columns, with_job_columns

_JOB_COLUMNS = ("job_level", "job_family", "is_critical_role", "skill_scarcity_tier")
_EMPLOYEE_COLUMNS = ("dept_id", "gender", "manager_id", *_JOB_COLUMNS)


def filter_terminations(events: DataFrame) -> DataFrame:
    """Return voluntary and involuntary exits from staged events, keeping all years and duplicates."""
    return events.filter("is_any_term").select(
        "event_id",
        "employee_id",
        *alias_columns(
            exit_date=col("event_date"),
            exit_month=trunc("event_date", "month"),
            exit_type=col("event_type"),
        ),
        "is_regrettable",
        "is_voluntary_term",
        "is_involuntary_term",
    )


def with_tenure(
    exits: DataFrame, employees: DataFrame, *columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add tenure at exit, measured from the roster's hire date, and any requested roster columns."""
    tenure_months = month_boundaries_between("hire_date", "exit_date")
    return (
        with_employee_columns(exits, employees, "hire_date", *columns, hot=hot)
        .withColumns(
            {
                "tenure_months": tenure_months,
                "tenure_years": F.round(tenure_months / 12, 2),
            }
        )
        .drop("hire_date")
    )


def with_last_rating(
    exits: DataFrame, ratings: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the latest review strictly before each exit, matching an employee's exits independently.

    For large inputs, a Bloom filter drops reviews of employees with no exit before the sort.
    """
    if not is_broadcastable(ratings):
        ratings = bloom_semi_join(ratings, exits, "employee_id")
    reviews = ratings.selectExpr(
        "employee_id",
        "review_date",
        "rating_id",
        "performance_rating AS last_performance_rating",
        "potential_flag AS last_potential_flag",
    )
    order_by = ["review_date", "rating_id"]
    return join_as_of(
        exits,
        reviews,
        "employee_id",
        col("exit_date"),
        order_by,
        inclusive=False,
        hot=hot,
    ).drop(*order_by)


def with_rating_and_tenure(
    exits: DataFrame, employees: DataFrame, ratings: DataFrame, *columns: str
) -> DataFrame:
    """Add the last rating and tenure, detecting hot keys once for both joins."""
    hot_keys = HotKeys.find_across([exits, ratings], "employee_id")
    return with_tenure(
        with_last_rating(exits, ratings, hot_keys), employees, *columns, hot=hot_keys
    )


def build_attrition_analysis(
    events: DataFrame, employees: DataFrame, jobs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each exit with tenure, last rating, and the employee's current organisation and job."""
    exits = filter_terminations(events)
    employees_with_jobs = with_job_columns(employees, jobs, *_JOB_COLUMNS)
    return with_rating_and_tenure(
        exits, employees_with_jobs, ratings, *_EMPLOYEE_COLUMNS
    ).select(
        *exits.columns,
        "tenure_months",
        "tenure_years",
        "last_performance_rating",
        "last_potential_flag",
        *_EMPLOYEE_COLUMNS,
    )
