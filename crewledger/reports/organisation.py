"""Reporting hierarchy and succession reports.

Reporting chains include former employees and may contain missing managers or cycles.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from crewledger.functions.workforce import (
    employed_on,
    enps_from_categories,
    in_year_ending,
    resigned_in_year_ending,
)
from crewledger.operators.frames import alias_columns
from crewledger.operators.hierarchy import aggregate_descendants, trace_to_root
from crewledger.warehouse.staging import get_current_plans

# Anonymity threshold: survey results from smaller groups could identify individual respondents.
MIN_RESPONDENTS = 5


def direct_reports(employees: DataFrame) -> DataFrame:
    """Count roster rows per manager, including managers who are not on the roster."""
    employees_with_manager = employees.filter("manager_id IS NOT NULL")
    return employees_with_manager.groupBy("manager_id").agg(
        count("*").alias("direct_reports")
    )


def span_of_control(employees: DataFrame) -> DataFrame:
    """Return each manager's direct report count and the mean across all managers."""
    spans = direct_reports(employees)
    return spans.withColumn("mean_span", spans.agg(avg("direct_reports")).scalar())


def resolve_reporting_chain(employees: DataFrame) -> DataFrame:
    """Resolve the root and depth of each employee's reporting chain, or flag it as cyclic."""
    chains = trace_to_root(
        employees.selectExpr("employee_id AS node", "manager_id AS parent")
    )
    return chains.withColumnsRenamed({"node": "employee_id", "root": "root_id"})


def build_org_rollup(employees: DataFrame, as_of_date: date) -> DataFrame:
    """Roll up direct and indirect reports for each manager.

    Counts all reports, those employed on ``as_of_date`` and those who resigned in the trailing year.
    """
    conditions = {
        "total_reports": lit(True),
        "active_reports": employed_on(as_of_date),
        "voluntary_exits": resigned_in_year_ending(as_of_date),
    }
    nodes = employees.select(
        *alias_columns(node=col("employee_id"), parent=col("manager_id")),
        *[
            zeroifnull(condition.cast("long")).alias(name)
            for name, condition in conditions.items()
        ],
    )
    totals = aggregate_descendants(nodes, list(conditions))
    return totals.withColumnsRenamed({"node": "manager_id", "height": "levels_below"})


def build_manager_scorecard(
    employees: DataFrame,
    responses: DataFrame,
    as_of_date: date,
    min_respondents: int = MIN_RESPONDENTS,
) -> DataFrame:
    """Return each manager's direct team size, resignations and survey results.

    Team size is measured on ``as_of_date``; the other metrics cover the trailing year. Respondents
    are weighted equally regardless of how many responses they submitted. Survey results are
    suppressed for teams with fewer than ``min_respondents`` respondents.
    """
    employee_scores = (
        responses.filter(in_year_ending("survey_date", as_of_date))
        .groupBy("employee_id")
        .agg(
            *alias_columns(
                enps=enps_from_categories(), rapport=avg("manager_relationship_score")
            )
        )
    )
    team_members = employees.filter("manager_id IS NOT NULL").filter(
        employed_on(as_of_date) | resigned_in_year_ending(as_of_date)
    )

    def mean_with_suppression(column: str) -> Column:
        return when(count(column) >= min_respondents, avg(column))

    return (
        team_members.join(employee_scores, "employee_id", "left")
        .groupBy("manager_id")
        .agg(
            *alias_columns(
                team_size=count_if(employed_on(as_of_date)),
                resignations=count_if(resigned_in_year_ending(as_of_date)),
                respondents=count("enps"),
                enps=mean_with_suppression("enps"),
                manager_relationship_score=mean_with_suppression("rapport"),
            )
        )
    )


def succession_coverage(succession: DataFrame) -> DataFrame:
    """Return one row with the critical role count and the number and share with a ready successor."""
    covered_count = count_if(col("successor_readiness_count") >= 1)
    critical_roles = get_current_plans(succession).filter("is_critical_role")
    return critical_roles.agg(
        *alias_columns(critical_roles=count("*"), covered_roles=covered_count)
    ).withColumn("coverage", try_divide("covered_roles", "critical_roles"))
