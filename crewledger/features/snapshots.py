"""Feature snapshots: one row per employee and snapshot date, with a forward-looking exit label.

All dates are built in one pass. Each source is aggregated to one row per employee, with an array
of per-date aggregates. Only after the joins is that row exploded to the dates of active employment.
"""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, posexplode, struct, when

from crewledger.features.declaration import FEATURE_TAGS
from crewledger.functions.dates import month_boundaries_between
from crewledger.functions.statistics import round_half_away_from_zero
from crewledger.functions.workforce import (
    age_on,
    employed_between,
    employed_on,
    leaves_voluntarily_after,
)
from crewledger.operators.asof import summarize_as_of
from crewledger.operators.frames import alias_columns
from crewledger.operators.tags import with_tags
from crewledger.warehouse.facts import with_job_columns
from crewledger.warehouse.staging import Staging, get_current_plans, stage_employees

SOURCE_TABLES = ("employees", "jobs", "succession_plan", "survey_responses")


def resolve_snapshot_date(value: date | str | None, today: date | None = None) -> date:
    """Parse a snapshot date. None or blank means a year ago, the latest fully labeled date."""
    if isinstance(value, date):
        return value
    if value and value.strip():
        return date.fromisoformat(value.strip())
    today = today or datetime.now(timezone.utc).date()
    year = today.year - 1
    return date(year, today.month, min(today.day, monthrange(year, today.month)[1]))


def active_cohort(employees: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Explode employees to one row per active snapshot date, with tenure, age and exit label.

    ``date_index`` is the date's position in ``dates``.
    """
    exploded_dates = posexplode(array(*map(lit, dates))).alias(
        "date_index", "snapshot_date"
    )
    snapshot_date = col("snapshot_date")
    return (
        employees.filter(employed_between(min(dates), max(dates)))
        .select("*", exploded_dates)
        .filter(employed_on(snapshot_date))
        .withColumns(
            {
                "tenure_months": month_boundaries_between("hire_date", snapshot_date),
                "age_at_window_close": age_on(snapshot_date),
                "voluntary_exit_label": leaves_voluntarily_after(snapshot_date),
            }
        )
    )


def survey_summary(counts: Column) -> Column:
    """Aggregate the responses matching the ``counts`` predicate to integer eNPS and mean scores."""
    points = when(col("is_promoter"), 1).when(col("is_detractor"), -1).otherwise(0)
    return struct(
        *alias_columns(
            enps=round_half_away_from_zero(avg(when(counts, points)) * 100),
            engagement_score=avg(when(counts, col("engagement_score"))),
            manager_relationship_score=avg(
                when(counts, col("manager_relationship_score"))
            ),
        )
    )


def survey_signals(responses: DataFrame, as_of_date: date) -> DataFrame:
    """Return the survey features of each employee who had responded by ``as_of_date``."""
    signals = _summarize_surveys(responses, [as_of_date]).selectExpr(
        "employee_id", "signals[0] AS signals"
    )
    return signals.select("employee_id", "signals.*")


def attrition_features(
    employees: DataFrame,
    jobs: DataFrame,
    succession: DataFrame,
    responses: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Build the feature mart for the given snapshot dates and tag its columns.

    Tenure, age and survey features are as of the snapshot date. Tier, compa-ratio, job and
    successors are current values and can leak future data; ``point_in_time_features`` avoids that.
    """
    dates = sorted(set(dates))
    successors = get_current_plans(succession).select(
        "employee_id", "successor_readiness_count"
    )
    enriched_df = (
        with_job_columns(employees, jobs, "is_critical_role")
        .join(successors, "employee_id", "left")
        .join(_summarize_surveys(responses, dates), "employee_id", "left")
    )
    features = active_cohort(enriched_df, dates).selectExpr(
        "employee_id",
        "snapshot_date",
        "tenure_months",
        "CAST(performance_tier AS STRING) AS performance_tier",
        "compa_ratio",
        "is_critical_role",
        "coalesce(successor_readiness_count, 0) AS successor_count",
        "age_at_window_close",
        "gender",
        *_snapshot_field_exprs(
            "signals", "enps", "engagement_score", "manager_relationship_score"
        ),
        "voluntary_exit_label",
    )
    return with_tags(features, FEATURE_TAGS)


def features_of(
    data: Staging, dates: Sequence[date], roster: str = "employees"
) -> DataFrame:
    """Build attrition features for ``dates`` from the input tables, without persisting them."""
    employees = stage_employees(data.raw[roster])
    return attrition_features(
        employees, data.raw["jobs"], data.raw["succession_plan"], data.surveys, dates
    )


def point_in_time_features(
    employees: DataFrame,
    extracts: DataFrame,
    jobs: DataFrame,
    compensation: DataFrame,
    ratings: DataFrame,
    responses: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Build features from the job, pay and rating as of each date, ignoring later records."""
    dates = sorted(set(dates))

    def get_latest_as_of(
        output_col: str, df: DataFrame, time_col: str, *columns: str
    ) -> DataFrame:
        record = struct(time_col, *columns)
        record_date = col(time_col).cast("date")
        return summarize_as_of(
            df,
            "employee_id",
            record_date,
            dates,
            lambda is_known: F.max(when(is_known, record)),
            output_col,
        )

    assignment_cols = ("job_id", "dept_id", "manager_id", "is_critical_role")
    enriched_df = employees
    for summary_df in (
        get_latest_as_of(
            "place",
            with_job_columns(extracts, jobs, "is_critical_role"),
            "extracted_at",
            *assignment_cols,
        ),
        get_latest_as_of(
            "pay", compensation, "effective_date", "comp_id", "salary", "compa_ratio"
        ),
        get_latest_as_of(
            "review", ratings, "review_date", "rating_id", "performance_rating"
        ),
        _summarize_surveys(responses, dates),
    ):
        enriched_df = enriched_df.join(summary_df, "employee_id", "left")
    return active_cohort(enriched_df, dates).selectExpr(
        "employee_id",
        "snapshot_date",
        *_snapshot_field_exprs("place", *assignment_cols),
        *_snapshot_field_exprs("pay", "salary", "compa_ratio"),
        *_snapshot_field_exprs("review", "performance_rating"),
        *_snapshot_field_exprs("signals", "engagement_score"),
        "voluntary_exit_label",
    )


def _summarize_surveys(responses: DataFrame, dates: Sequence[date]) -> DataFrame:
    return summarize_as_of(
        responses, "employee_id", col("survey_date"), dates, survey_summary, "signals"
    )


def _snapshot_field_exprs(array_col: str, *fields: str) -> list[str]:
    return [f"{array_col}[date_index].{field} AS {field}" for field in fields]
