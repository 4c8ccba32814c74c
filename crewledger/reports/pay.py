"""Compensation reports: point-in-time pay, compa-ratios and payroll cost.

Records are ordered by effective date. On ties, the highest ID wins because it is a correction.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    percentile_approx,
    try_divide,
    when,
    year,
)

from crewledger.functions.dates import MonthRange, ceil_to_month_number
from crewledger.functions.statistics import bin_number
from crewledger.functions.workforce import DAYS_PER_YEAR, employed_on, has_usable_salary
from crewledger.operators.asof import join_as_of
from crewledger.operators.distributions import count_frequencies
from crewledger.operators.frames import alias_columns, union_all
from crewledger.operators.latest import get_latest_records, get_latest_non_null_values
from crewledger.operators.ranks import mean_and_median
from crewledger.operators.skew import HotKeys
from crewledger.operators.spans import sum_by_month
from crewledger.warehouse.facts import with_employee_columns, with_job_columns
from crewledger.warehouse.overview import build_employment_spans

RECORD_ORDER = ("effective_date", "comp_id")
COMPA_RATIO_BIN_EDGES = (
    0.70,
    0.77,
    0.84,
    0.91,
    0.98,
    1.05,
    1.12,
    1.19,
    1.26,
    1.33,
    1.40,
)
MARKET_GROWTH = 0.03

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def get_compensation_as_of(compensation: DataFrame, as_of_date: date) -> DataFrame:
    """Return each employee's full record in effect on ``as_of_date``, ignoring undated records."""
    effective_records = compensation.filter(col("effective_date") <= as_of_date)
    return get_latest_records(effective_records, ["employee_id"], RECORD_ORDER)


def get_latest_compensation(compensation: DataFrame) -> DataFrame:
    """Return each employee's latest record, with nulls forward-filled from earlier records."""
    return get_latest_non_null_values(compensation, ["employee_id"], RECORD_ORDER)


def get_latest_compa_ratios(compensation: DataFrame) -> DataFrame:
    """The ``latest_compa_ratio`` of each employee who has ever had one."""
    non_null_ratios = compensation.filter("compa_ratio IS NOT NULL").selectExpr(
        "employee_id", *RECORD_ORDER, "compa_ratio AS latest_compa_ratio"
    )
    return get_latest_records(non_null_ratios, ["employee_id"], RECORD_ORDER).drop(
        *RECORD_ORDER
    )


def build_compa_ratio_histogram(
    ratios: DataFrame, edges: Sequence[float] = COMPA_RATIO_BIN_EDGES
) -> DataFrame:
    """Employees per bin of ``latest_compa_ratio``. The end bins also take what lies beyond them."""
    binned = ratios.select(bin_number(col("latest_compa_ratio"), edges).alias("bin"))
    edge_array = lit(list(edges))
    bin_index = col("score")
    return count_frequencies(binned, "bin", range(1, len(edges))).select(
        *alias_columns(
            bin=bin_index,
            lower_edge=edge_array[bin_index - 1],
            upper_edge=edge_array[bin_index],
            employees=col("observations"),
        )
    )


def build_compa_ratio_heatmap(
    compensation: DataFrame, employees: DataFrame, jobs: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute mean and exact median compa-ratio by department and job level.

    Only employees active on ``as_of_date`` are included.
    """
    ratios = compensation.select("employee_id", *RECORD_ORDER, "compa_ratio")
    active_employees = with_job_columns(
        employees.filter(employed_on(as_of_date)), jobs, "job_level"
    ).drop("compa_ratio")
    employee_ratios = active_employees.join(
        get_compensation_as_of(ratios, as_of_date), "employee_id"
    )
    return mean_and_median(
        employee_ratios, ["dept_id", "job_level"], "compa_ratio"
    ).withColumnsRenamed(
        {"n": "employees", "mean": "mean_ratio", "median": "median_ratio"}
    )


def compute_monthly_payroll(
    compensation: DataFrame, employees: DataFrame, months: MonthRange
) -> DataFrame:
    """Compute headcount and payroll cost per department, using the pay in effect at month start.

    An employee whose effective record has no usable salary counts as unpaid; there is no fallback
    to an earlier record.
    """
    from_month = greatest(ceil_to_month_number("effective_date"), lit(months.start))
    records = compensation.filter(
        col("effective_date") <= months.last_month_start()
    ).select(
        "employee_id",
        *RECORD_ORDER,
        *alias_columns(
            from_month=from_month, salary=when(has_usable_salary(), col("salary"))
        ),
    )
    employee_window = Window.partitionBy("employee_id").orderBy("from_month")
    to_month = lead("from_month").over(employee_window)
    salary_spans = (
        get_latest_records(records, ["employee_id", "from_month"], RECORD_ORDER)
        .select("employee_id", "salary", "from_month", to_month.alias("to_month"))
        .filter("salary IS NOT NULL")
    )
    employment_spans = build_employment_spans(employees, months).withColumn(
        "headcount", lit(1)
    )
    paid_spans = build_employment_spans(
        employees.join(salary_spans, "employee_id"), months
    )
    spans = union_all(
        [employment_spans, paid_spans.withColumn("paid_headcount", lit(1))]
    )
    payroll = sum_by_month(
        spans, ["dept_id"], ["headcount", "paid_headcount", "salary"]
    )
    return payroll.withColumn("monthly_cost", col("salary") / 12).drop("salary")


def market_adjusted_compa(
    compensation: DataFrame,
    employees: DataFrame,
    jobs: DataFrame,
    growth_rate: float = MARKET_GROWTH,
) -> DataFrame:
    """Return each record's stored compa-ratio alongside two recomputed ratios.

    ``plain_ratio`` divides salary by the band midpoint; ``market_ratio`` first compounds the
    midpoint at ``growth_rate`` per year from the hire date.
    """
    employees_with_band = with_job_columns(employees, jobs, "band_midpoint")
    records = with_employee_columns(
        compensation, employees_with_band, "hire_date", "band_midpoint"
    )
    years_since_hire = datediff("effective_date", "hire_date") / DAYS_PER_YEAR
    market_midpoint = col("band_midpoint") * F.pow(1 + growth_rate, years_since_hire)
    return records.select(
        "comp_id",
        "employee_id",
        *alias_columns(
            stored_ratio=col("compa_ratio"),
            plain_ratio=try_divide("salary", "band_midpoint"),
            market_ratio=bround(try_divide("salary", market_midpoint), 4),
        ),
    )


def raises_by_rating(compensation: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize salary changes by year and the performance rating at the time of the change.

    A change is the percentage difference between usable salaries on consecutive effective dates.
    """
    salary = when(has_usable_salary(), col("salary")).alias("salary")
    dated_records = compensation.dropna(subset="effective_date").select(
        "employee_id", *RECORD_ORDER, salary
    )
    previous_salary = lag("salary").over(
        Window.partitionBy("employee_id").orderBy("effective_date")
    )
    changes = (
        get_latest_records(
            dated_records, ["employee_id", "effective_date"], ["comp_id"]
        )
        .withColumn("raise_pct", 100 * (col("salary") / previous_salary - 1))
        .filter("raise_pct <> 0")
    )
    order_by = ["review_date", "rating_id"]
    reviews = ratings.select("employee_id", *order_by, "performance_rating")
    # An employee has at most one change per day, so only the reviews can skew the join key.
    hot_keys = HotKeys.find(ratings, "employee_id")
    effective_date = col("effective_date")
    rated_changes = join_as_of(
        changes,
        reviews,
        "employee_id",
        effective_date,
        order_by,
        inclusive=True,
        hot=hot_keys,
    )
    changes_with_year = rated_changes.withColumn(
        "pay_year", year(effective_date).cast("long")
    )
    summary = mean_and_median(
        changes_with_year, ["pay_year", "performance_rating"], "raise_pct"
    )
    return summary.withColumnsRenamed(
        {"n": "changes", "mean": "mean_raise_pct", "median": "median_raise_pct"}
    )


def estimate_pay_percentiles(
    compensation: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate salary percentiles per pay band and year using mergeable sketches."""
    valid_records = compensation.filter(
        has_usable_salary() & isnotnull("effective_date")
    )
    estimates = percentile_approx(
        "salary", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    pay_year = year("effective_date").cast("long").alias("pay_year")
    return valid_records.groupBy("pay_band_id", pay_year).agg(
        count("*").alias("records"),
        *[
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ],
    )
