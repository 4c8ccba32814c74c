"""Headcount, hires and exits over time and across the organisation.

``activity`` is the workforce overview mart, or the output of ``compute_company_activity`` when no
breakdown is needed. Rates divide a period's hires or exits by its mean monthly headcount and are
not annualised.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    isnotnull,
    lit,
    max_by,
    nullifzero,
    try_divide,
    when,
    year,
)

from crewledger.functions.dates import MonthRange, ceil_to_date, ceil_to_month_number
from crewledger.operators.frames import alias_columns, total, union_all
from crewledger.operators.skew import lookup
from crewledger.schemas import JOB_LEVELS, NO_DEPT
from crewledger.warehouse.history import EMPLOYEE_VERSIONING, select_tracked_columns
from crewledger.warehouse.overview import compute_monthly_headcount


def headcount_trend(activity: DataFrame, months: MonthRange) -> DataFrame:
    """Aggregate company totals by month, zero-filling months with no data."""
    return (
        union_all([activity, months.frame(activity.sparkSession)])
        .groupBy("month_start")
        .agg(total("headcount").alias("headcount"), *_flow_aggregates())
    )


def workforce_kpis(activity: DataFrame, months: MonthRange) -> DataFrame:
    """Compute closing and mean headcount, hires, exits and rates per calendar year and overall."""
    periods = explode(array(year("month_start").cast("string"), lit("all")))
    return (
        headcount_trend(activity, months)
        .withColumn("period", periods)
        .groupBy("period")
        .agg(
            max_by("headcount", "month_start").alias("headcount"),
            avg("headcount").alias("avg_headcount"),
            *[
                F.sum(metric).alias(metric)
                for metric in ("hires", "exits", "net_change")
            ],
        )
        .select("*", *_rate_columns())
    )


def org_breakdown(overview: DataFrame, months: MonthRange) -> DataFrame:
    """Compute KPIs by department, by job level and by both; each slice has the same totals."""
    dept_columns = ["dept_id", "dept_name"]
    level_columns = ["job_level"]
    slice_name = (
        when(grouping("job_level") == 1, "department")
        .when(grouping("dept_id") == 1, "level")
        .otherwise("both")
    )
    closing_headcount = when(
        col("month_start") == months.last_month_start(), col("headcount")
    )
    group_columns = dept_columns + level_columns
    kpis = overview.groupingSets(
        [dept_columns, level_columns, group_columns], *group_columns
    ).agg(
        *alias_columns(
            slice=slice_name,
            headcount=total(closing_headcount),
            avg_headcount=try_divide(total("headcount"), lit(len(months))),
        ),
        *_flow_aggregates(),
    )
    return kpis.select("slice", *kpis.drop("slice").columns, *_rate_columns())


def historical_headcount(
    employees: DataFrame, extracts: DataFrame, months: MonthRange
) -> DataFrame:
    """Compute monthly headcount by point-in-time department, taken from the roster extracts.

    Months before an employee's first extract are backfilled with that extract's department.
    Employees with no extract fall back to their roster department.
    """
    from_month, to_month = (
        ceil_to_month_number(ceil_to_date(c)) for c in ("valid_from", "valid_to")
    )
    dept_intervals = (
        EMPLOYEE_VERSIONING.versions(select_tracked_columns(extracts))
        .withColumns(
            {
                "from_month": when(isnotnull("previous"), from_month),
                "to_month": to_month,
            }
        )
        .filter("NOT from_month <=> to_month")
        .select("employee_id", "dept_id_safe", "from_month", "to_month")
    )
    with_dept_history = employees.join(
        dept_intervals, "employee_id", "left"
    ).withColumn("dept_id_safe", coalesce("dept_id_safe", "dept_id", lit(NO_DEPT)))
    return compute_monthly_headcount(with_dept_history, months, ["dept_id_safe"])


def workforce_movement(extracts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count internal moves per extract and department pair, in total and by type of change."""
    moves = EMPLOYEE_VERSIONING.versions(select_tracked_columns(extracts)).filter(
        "previous IS NOT NULL"
    )
    level_rank = nullifzero(array_position(lit(list(JOB_LEVELS)), col("job_level")))
    for prefix, job_column in (("old", "previous.job_id"), ("new", "job_id")):
        levels = jobs.select(
            col("job_id").alias(f"{prefix}_job"), level_rank.alias(f"{prefix}_level")
        )
        moves = lookup(
            moves.withColumn(f"{prefix}_job", col(job_column)), levels, f"{prefix}_job"
        )

    def count_changes(column: str) -> Column:
        return count_if(~col(column).eqNullSafe(col(f"previous.{column}")))

    return moves.groupBy(
        *alias_columns(
            moved_at=col("valid_from"),
            from_dept=col("previous.dept_id_safe"),
            to_dept=col("dept_id_safe"),
        )
    ).agg(
        *alias_columns(
            moves=count("*"),
            job_changes=count_changes("job_id"),
            promotions=count_if(col("new_level") > col("old_level")),
            manager_changes=count_changes("manager_id_safe"),
            location_changes=count_changes("location_id_safe"),
        )
    )


def _flow_aggregates() -> list[Column]:
    return alias_columns(
        hires=total("hire_count"),
        exits=total("total_term_count"),
        net_change=total("net_change"),
    )


def _rate_columns() -> list[Column]:
    return alias_columns(
        attrition_rate=try_divide("exits", "avg_headcount"),
        hiring_rate=try_divide("hires", "avg_headcount"),
    )
