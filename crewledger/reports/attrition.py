"""Attrition reports. ``exits`` is the exits mart or the subset of it that a report needs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
)

from crewledger.functions.dates import MonthRange
from crewledger.functions.workforce import is_regrettable_exit, regrettable_share
from crewledger.operators.asof import join_as_of
from crewledger.operators.frames import alias_columns, total
from crewledger.schemas import VOLUNTARY_EXIT
from crewledger.warehouse.staging import get_current_plans

# Probability that a resignation is regrettable: a base rate, an increment per factor, and a cap.
BASE_REGRET = 0.05
REGRET_PER_TIER_ABOVE_TWO = 0.15
REGRET_IF_CRITICAL = 0.20
REGRET_IF_NO_SUCCESSOR = 0.20
MAX_REGRET = 0.95


def attrition_kpis(
    exits: DataFrame, activity: DataFrame, months: MonthRange
) -> DataFrame:
    """Summarize ``months`` in one row: exits and rates by type, mean tenure and regrettable share."""
    mean_headcount = activity.agg(
        try_divide(total("headcount"), lit(len(months)))
    ).scalar()
    return (
        exits.filter(months.contains("exit_date"))
        .agg(
            *alias_columns(
                voluntary_exits=count_if("is_voluntary_term"),
                involuntary_exits=count_if("is_involuntary_term"),
                avg_tenure_months=avg("tenure_months"),
                regrettable_share=regrettable_share(),
            )
        )
        .withColumn("avg_headcount", mean_headcount)
        .withColumns(
            {
                "voluntary_rate": try_divide("voluntary_exits", "avg_headcount"),
                "involuntary_rate": try_divide("involuntary_exits", "avg_headcount"),
            }
        )
    )


def attrition_decomposition(exits: DataFrame) -> DataFrame:
    """Count exits per month, split into regrettable, other voluntary and involuntary."""
    regrettable_count = count_if(is_regrettable_exit())
    return exits.groupBy("exit_month").agg(
        *alias_columns(
            regrettable=regrettable_count,
            other_voluntary=count_if("is_voluntary_term") - regrettable_count,
            involuntary=count_if("is_involuntary_term"),
            exits=count("*"),
        )
    )


def exit_tenure_histogram(exits: DataFrame, bin_months: int = 6) -> DataFrame:
    """Count exits per tenure bin. Null tenures are grouped into one row."""
    bin_start = col("tenure_months") - pmod("tenure_months", lit(bin_months))
    return exits.groupBy(bin_start.alias("bin_start_months")).agg(
        count("*").alias("exits")
    )


def attrition_by_performance(exits: DataFrame) -> DataFrame:
    """Aggregate exits, regrettable exits and mean tenure by last rating, including null ratings."""
    return exits.groupBy("last_performance_rating").agg(
        *alias_columns(
            exits=count("*"),
            regrettable_exits=count_if(is_regrettable_exit()),
            avg_tenure_months=avg("tenure_months"),
        )
    )


def rehires(events: DataFrame) -> DataFrame:
    """Return each rehire with the employee's most recent prior exit and the days between them."""
    hires = events.filter("is_hire").selectExpr(
        "event_id", "employee_id", "event_date AS rehire_date"
    )
    exits = events.filter("is_any_term").selectExpr(
        "employee_id",
        "event_date AS exit_date",
        "event_id AS exit_id",
        "event_type AS exit_type",
    )
    order_by = ["exit_date", "exit_id"]
    rehire_date = col("rehire_date")
    return (
        join_as_of(hires, exits, "employee_id", rehire_date, order_by, inclusive=False)
        .filter("exit_id IS NOT NULL")
        .withColumn("days_away", datediff(rehire_date, "exit_date").cast("long"))
        .drop("exit_id")
        .distinct()
    )


def score_regrettable_risk(employees: DataFrame, succession: DataFrame) -> DataFrame:
    """Score the probability that each resignation is regrettable. Null factors contribute zero."""
    voluntary_exits = employees.filter(col("exit_type") == VOLUNTARY_EXIT)
    tiers_above_two = greatest("performance_tier", lit(2)) - 2
    probability = (
        BASE_REGRET
        + REGRET_PER_TIER_ABOVE_TWO * tiers_above_two
        + when(col("is_critical_role"), REGRET_IF_CRITICAL).otherwise(0)
        + when(col("successor_readiness_count") == 0, REGRET_IF_NO_SUCCESSOR).otherwise(
            0
        )
    )
    return voluntary_exits.join(
        get_current_plans(succession), "employee_id", "left"
    ).select("employee_id", least(probability, lit(MAX_REGRET)).alias("probability"))
