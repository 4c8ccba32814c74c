"""The gender pay gap, both unadjusted and adjusted for job and performance rating."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log

from crewledger.functions.workforce import employed_on, has_usable_salary
from crewledger.operators.latest import get_latest_records
from crewledger.operators.regression import estimate_treatment_effects
from crewledger.reports.pay import RECORD_ORDER, get_compensation_as_of
from crewledger.warehouse.facts import with_job_columns

CONTROL_SETS = (
    (),
    ("job_level", "job_family"),
    ("job_level", "job_family", "performance_rating"),
)


def estimate_pay_gap(
    compensation: DataFrame,
    employees: DataFrame,
    jobs: DataFrame,
    ratings: DataFrame,
    day: date,
) -> DataFrame:
    """Estimate women's log salary relative to men's on ``day``, for each of ``CONTROL_SETS``."""
    active_employees = employees.filter(employed_on(day) & col("gender").isin("F", "M"))
    salaries = compensation.select("employee_id", *RECORD_ORDER, "salary", "currency")
    pay_as_of = get_compensation_as_of(salaries, day)
    order_by = ["review_date", "rating_id"]
    scores = ratings.select("employee_id", *order_by, "performance_rating")
    reviews = scores.filter(col("review_date") <= day)
    sample = (
        with_job_columns(active_employees, jobs, "job_level", "job_family")
        .join(pay_as_of.filter(has_usable_salary()), "employee_id")
        .join(
            get_latest_records(reviews, ["employee_id"], order_by),
            "employee_id",
            "left",
        )
        .withColumns({"log_salary": log("salary"), "is_female": col("gender") == "F"})
    )
    return estimate_treatment_effects(
        sample, "log_salary", "is_female", CONTROL_SETS
    ).selectExpr(
        "spec",
        "n",
        "coefficient AS female_coef",
        "std_error",
        "100 * expm1(coefficient) AS gap_pct",
        "r_squared",
    )
