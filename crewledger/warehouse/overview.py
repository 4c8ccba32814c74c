"""Monthly workforce metrics: headcount at month start, and hires and exits during the month.

Headcount is semi-additive: it can be summed across groups but never across months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, trunc

from crewledger.functions.dates import MonthRange, ceil_to_month_number
from crewledger.operators.frames import alias_columns, total, union_all
from crewledger.operators.spans import count_by_month, with_span
from crewledger.schemas import HIRE
from crewledger.warehouse.facts import with_job_columns

SOURCE_TABLES = ("employees", "workforce_events", "jobs", "departments")
ORGANISATION_COLUMNS = ("dept_id", "job_level", "job_family")
MEASURE_COLUMNS = (
    "headcount",
    "hire_count",
    "voluntary_term_count",
    "involuntary_term_count",
    "total_term_count",
    "net_change",
)


def count_monthly_hires(events: DataFrame) -> DataFrame:
    """Count hire events per month. Null dates form one group; months with no hires are omitted."""
    hires = events.filter(col("event_type") == HIRE)
    by_month = hires.groupBy(trunc("event_date", "month").alias("hire_month"))
    return by_month.agg(count("*").alias("hire_count")).orderBy("hire_month")


def build_employment_spans(employees: DataFrame, months: MonthRange) -> DataFrame:
    """Add the span of months in which each employee was active on the first day of the month.

    An existing span, such as that of a pay record, is intersected with the employment span.
    """
    starts = [lit(months.start), ceil_to_month_number("hire_date")]
    ends = [lit(months.stop), ceil_to_month_number("exit_date")]
    if "from_month" in employees.columns:
        starts.append(col("from_month"))
        ends.append(col("to_month"))
    return with_span(employees.filter("hire_date IS NOT NULL"), starts, ends)


def compute_monthly_headcount(
    employees: DataFrame, months: MonthRange, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count active employees per group on the first day of each month, omitting empty groups."""
    return count_by_month(
        build_employment_spans(employees, months), group_by, "headcount"
    )


def monthly_flows(
    events: DataFrame, months: MonthRange, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count hires and exits for each month and group that has an event of any type."""
    return (
        events.filter(months.contains("event_date"))
        .groupBy(trunc("event_date", "month").alias("month_start"), *group_by)
        .agg(
            *alias_columns(
                hire_count=count_if("is_hire"),
                voluntary_term_count=count_if("is_voluntary_term"),
                involuntary_term_count=count_if("is_involuntary_term"),
                total_term_count=count_if("is_any_term"),
                net_change=count_if("is_hire") - count_if("is_any_term"),
            )
        )
    )


def compute_company_activity(
    employees: DataFrame, events: DataFrame, months: MonthRange
) -> DataFrame:
    """Compute the overview measures at company level, which requires no joins."""
    return union_all(
        [compute_monthly_headcount(employees, months), monthly_flows(events, months)]
    )


def with_job_group(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the job level and job family columns that the overview groups by."""
    return with_job_columns(df, jobs, "job_level", "job_family")


def build_workforce_overview(
    employees: DataFrame,
    event_fact: DataFrame,
    jobs: DataFrame,
    departments: DataFrame,
    months: MonthRange,
) -> DataFrame:
    """Aggregate monthly headcount, hires and exits by current department, job level and job family.

    Headcount and flows are combined into one row per group. If the department or level is null,
    they remain separate rows, because they may not describe the same employees.
    """
    headcount = compute_monthly_headcount(
        with_job_group(employees, jobs), months, ORGANISATION_COLUMNS
    )
    flows = monthly_flows(
        with_job_group(event_fact, jobs), months, ORGANISATION_COLUMNS
    )
    measure_dfs = [
        headcount.withColumn(
            "kept_apart", expr("dept_id IS NULL OR job_level IS NULL")
        ),
        flows.withColumn("kept_apart", lit(False)),
    ]
    return (
        union_all(measure_dfs)
        .groupBy("month_start", *ORGANISATION_COLUMNS, "kept_apart")
        .agg(*[total(measure).alias(measure) for measure in MEASURE_COLUMNS])
        .join(departments, "dept_id", "left")
        .select(
            "month_start",
            "dept_id",
            "dept_name",
            "job_level",
            "job_family",
            *MEASURE_COLUMNS
        )
    )
