"""Survival analysis of employee tenure, treating active employees as right-censored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, isnotnull, when

from crewledger.functions.statistics import round_half_away_from_zero
from crewledger.functions.workforce import DAYS_PER_MONTH
from crewledger.operators.frames import alias_columns
from crewledger.operators.survival import kaplan_meier, summarize_survival_curve
from crewledger.warehouse.facts import with_job_columns

HORIZON_MONTHS = (12, 24, 36)

# Benchmark median tenure and the allowed deviation from it, in years.
MEDIAN_YEARS_TARGET = 2.4
MEDIAN_YEARS_TOLERANCE = 0.4


def build_tenure_spells(
    employees: DataFrame, events: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each employee's tenure since their latest hire, in ``days`` and ``tenure_months``.

    A spell ends at the first exit event on or after the hire date (``exited``); otherwise it is
    censored at the latest event date. Spells with a null or negative duration are dropped.
    ``extra_columns`` are passed through from ``employees``.
    """
    exit_dates = events.filter("is_any_term").selectExpr(
        "employee_id AS leaver", "event_date"
    )
    join_condition = expr("leaver = employee_id AND event_date >= hire_date")
    first_exits = (
        employees.filter("hire_date IS NOT NULL")
        .join(exit_dates.distinct(), join_condition, "left")
        .groupBy("employee_id", "hire_date", *extra_columns)
        .agg(F.min("event_date").alias("left_on"))
    )
    censor_date = events.agg(F.max("event_date")).scalar()
    days = datediff(coalesce("left_on", censor_date), "hire_date").cast("long")
    exited = isnotnull("left_on")
    return (
        first_exits.select(
            "employee_id", *extra_columns, *alias_columns(exited=exited, days=days)
        )
        .filter("days >= 0")
        .withColumn(
            "tenure_months",
            round_half_away_from_zero(col("days") / DAYS_PER_MONTH * 10) / 10,
        )
    )


def compute_survival_curve(spells: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate at each tenure with at least one exit."""
    curve = kaplan_meier(spells, [], "tenure_months", "exited")
    return curve.filter("exits > 0").select(
        "tenure_months", "at_risk", "exits", "survival"
    )


def summarize_survival(
    spells: DataFrame,
    target: float = MEDIAN_YEARS_TARGET,
    tolerance: float = MEDIAN_YEARS_TOLERANCE,
) -> DataFrame:
    """Return one row with median tenure, its benchmark verdict and retention at each horizon.

    The median is undefined while survival is above 50%, which gives WARN rather than FAIL.
    """
    median_years = col("median_months") / 12
    verdict = when(median_years.isNull(), "WARN").when(
        F.abs(median_years - target) <= tolerance, "PASS"
    )
    return _summarize_spells(spells, []).select(
        "employees",
        "exits",
        "median_months",
        median_years.alias("median_years"),
        *[f"survival_{horizon}" for horizon in HORIZON_MONTHS],
        verdict.otherwise("FAIL").alias("verdict"),
    )


def survival_by_segment(
    employees: DataFrame, events: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Compute median tenure and retention per department, job level and performance tier."""
    with_job_level = with_job_columns(employees, jobs, "job_level")
    spells = build_tenure_spells(
        with_job_level, events, "dept_id", "job_level", "performance_tier"
    )
    segmented = spells.selectExpr(
        "stack(3, 'department', dept_id, 'level', job_level, 'tier', string(performance_tier))"
        " AS (segment, segment_value)",
        "tenure_months",
        "exited",
    )
    return _summarize_spells(segmented, ["segment", "segment_value"])


def _summarize_spells(spells: DataFrame, group_columns: list[str]) -> DataFrame:
    curve = kaplan_meier(spells, group_columns, "tenure_months", "exited")
    summary = summarize_survival_curve(
        curve, group_columns, "tenure_months", HORIZON_MONTHS
    )
    return summary.withColumnsRenamed(
        {"subjects": "employees", "median": "median_months"}
    )
