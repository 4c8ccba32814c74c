"""Report entry points. Each runs one report against a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.functions.dates import MonthRange
from crewledger.periods import CLOSING_DATE, HISTORY_START, LOG_START, SNAPSHOT_DATE
from crewledger.reports import (
    attrition,
    engagement,
    organisation,
    pay,
    reviews,
    tenure,
    workforce,
)
from crewledger.warehouse import overview
from crewledger.warehouse.dimensions import get_observed_months
from crewledger.warehouse.exits import (
    filter_terminations,
    with_rating_and_tenure,
    with_tenure,
)
from crewledger.warehouse.facts import with_employee_columns
from crewledger.warehouse.staging import Staging, load_staging


def headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide headcount, hires and exits for each observed month."""
    return workforce.headcount_trend(
        *_load_company_activity(load_staging(spark, data_dir))
    )


def workforce_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page KPIs, per year and overall."""
    data = load_staging(spark, data_dir, "employees", "workforce_events")
    return workforce.workforce_kpis(*_load_company_activity(data))


def org_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, hires, exits and attrition by department, by job level and by both."""
    data = load_staging(spark, data_dir, *overview.SOURCE_TABLES)
    months = get_observed_months(data.events)
    events = with_employee_columns(data.events, data.employees, "dept_id", "job_id")
    mart = overview.build_workforce_overview(
        data.employees, events, data.raw["jobs"], data.raw["departments"], months
    )
    return workforce.org_breakdown(mart, months)


def historical_headcount(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = CLOSING_DATE,
) -> DataFrame:
    """Return monthly headcount by each employee's point-in-time department."""
    data = load_staging(spark, data_dir)
    months = MonthRange.covering(first_day, last_day)
    return workforce.historical_headcount(
        data.employees, data.raw["roster_extracts"], months
    )


def workforce_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers, promotions and manager or location changes between roster extracts."""
    raw = load_staging(spark, data_dir).raw
    return workforce.workforce_movement(raw["roster_extracts"], raw["jobs"])


def attrition_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attrition page KPIs over the observed months."""
    data = load_staging(spark, data_dir, "employees", "workforce_events")
    months = get_observed_months(data.events)
    exits = with_tenure(filter_terminations(data.events), data.employees)
    headcount = overview.compute_monthly_headcount(data.employees, months)
    return attrition.attrition_kpis(exits, headcount, months)


def attrition_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly exits, split into regrettable, other voluntary and involuntary."""
    return attrition.attrition_decomposition(
        filter_terminations(load_staging(spark, data_dir).events)
    )


def exit_tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of tenure at exit, in half-year bins."""
    data = load_staging(spark, data_dir)
    return attrition.exit_tenure_histogram(
        with_tenure(filter_terminations(data.events), data.employees)
    )


def attrition_by_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down exits by the employee's last performance rating."""
    data = load_staging(spark, data_dir)
    exits = with_rating_and_tenure(
        filter_terminations(data.events), data.employees, data.ratings
    )
    return attrition.attrition_by_performance(exits)


def rehires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rehired employees with their previous exit type and employment gap."""
    return attrition.rehires(load_staging(spark, data_dir).events)


def regrettable_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each voluntary exit on the roster is to be regrettable attrition."""
    data = load_staging(spark, data_dir)
    return attrition.score_regrettable_risk(data.employees, data.succession)


def enps_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee net promoter score, overall and by department, location and gender."""
    data = load_staging(spark, data_dir)
    return engagement.enps_by_group(data.surveys, data.employees)


def enps_turnover_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly eNPS and turnover."""
    data = load_staging(spark, data_dir)
    return engagement.enps_turnover_trend(data.surveys, *_load_company_activity(data))


def engagement_before_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate survey results by the number of quarters until the respondent resigned."""
    data = load_staging(spark, data_dir)
    return engagement.engagement_before_exit(data.surveys, data.employees)


def survey_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of respondents per department and period."""
    data = load_staging(spark, data_dir)
    return engagement.estimate_survey_reach(
        with_employee_columns(data.surveys, data.employees, "dept_id")
    )


def compensation_as_of(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each employee's effective compensation record as of ``day``."""
    return pay.get_compensation_as_of(load_staging(spark, data_dir).compensation, day)


def latest_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest known compensation values."""
    return pay.get_latest_compensation(load_staging(spark, data_dir).compensation)


def compa_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of employees' latest compa-ratios."""
    return pay.build_compa_ratio_histogram(
        pay.get_latest_compa_ratios(load_staging(spark, data_dir).compensation)
    )


def compa_ratio_heatmap(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Summarize compa-ratios by department and job level."""
    data = load_staging(spark, data_dir)
    return pay.build_compa_ratio_heatmap(
        data.compensation, data.employees, data.raw["jobs"], day
    )


def monthly_payroll(
    spark: SparkSession,
    data_dir: str,
    first_day: date = LOG_START,
    last_day: date = CLOSING_DATE,
) -> DataFrame:
    """Return the monthly payroll cost per department."""
    data = load_staging(spark, data_dir)
    months = MonthRange.covering(first_day, last_day)
    return pay.compute_monthly_payroll(data.compensation, data.employees, months)


def market_adjusted_compa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored compa-ratios with values recomputed with and without market growth."""
    data = load_staging(spark, data_dir)
    return pay.market_adjusted_compa(
        data.compensation, data.employees, data.raw["jobs"]
    )


def raises_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize salary changes by year and point-in-time performance rating."""
    data = load_staging(spark, data_dir)
    return pay.raises_by_rating(data.compensation, data.ratings)


def pay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary percentiles per pay band and year."""
    return pay.estimate_pay_percentiles(load_staging(spark, data_dir).compensation)


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manager's direct report count with the company mean."""
    return organisation.span_of_control(load_staging(spark, data_dir).employees)


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's depth in the hierarchy, flagging broken chains and cycles."""
    return organisation.resolve_reporting_chain(load_staging(spark, data_dir).employees)


def org_rollup(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Roll up headcount and recent resignations over each manager's direct and indirect reports."""
    return organisation.build_org_rollup(load_staging(spark, data_dir).employees, day)


def manager_scorecard(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Return each manager's team size, recent resignations and anonymous survey results."""
    data = load_staging(spark, data_dir)
    return organisation.build_manager_scorecard(data.employees, data.surveys, day)


def succession_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of critical roles that have a ready successor."""
    return organisation.succession_coverage(load_staging(spark, data_dir).succession)


def survival_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's tenure and whether it ended in an exit or is censored."""
    data = load_staging(spark, data_dir)
    return tenure.build_tenure_spells(data.employees, data.events)


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Kaplan-Meier survival curve of tenure."""
    return tenure.compute_survival_curve(survival_durations(spark, data_dir))


def survival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median tenure against its benchmark, and retention at one, two and three years."""
    return tenure.summarize_survival(survival_durations(spark, data_dir))


def survival_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median tenure and retention by department, job level and performance tier."""
    data = load_staging(spark, data_dir)
    return tenure.survival_by_segment(data.employees, data.events, data.raw["jobs"])


def modal_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's most frequent performance rating."""
    return reviews.get_modal_ratings(load_staging(spark, data_dir).ratings)


def employee_analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return modal rating, latest compa-ratio and exit flag per employee for statistical analysis."""
    data = load_staging(spark, data_dir)
    modal_ratings = reviews.get_modal_ratings(data.ratings)
    compa_ratios = pay.get_latest_compa_ratios(data.compensation)
    return reviews.build_analysis_frame(
        data.employees, modal_ratings, compa_ratios, data.events
    )


def score_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distributions of modal ratings and eNPS scores."""
    data = load_staging(spark, data_dir)
    modal_ratings = reviews.get_modal_ratings(data.ratings)
    return reviews.compute_score_shares(
        modal_ratings, reviews.count_enps_scores(data.surveys)
    )


def classify_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive categories from raw scores and flag whether the stored categories match."""
    data = load_staging(spark, data_dir)
    return reviews.classify_scores(data.surveys, data.ratings)


def review_schedule(
    spark: SparkSession, data_dir: str, until: date = CLOSING_DATE
) -> DataFrame:
    """Return each employee's due dates for half-yearly reviews and quarterly surveys."""
    return reviews.build_review_schedule(load_staging(spark, data_dir).employees, until)


def review_compliance(
    spark: SparkSession, data_dir: str, until: date = CLOSING_DATE
) -> DataFrame:
    """Return the completion rate of due reviews and surveys, by department and year."""
    data = load_staging(spark, data_dir)
    return reviews.review_compliance(data.employees, data.ratings, data.surveys, until)


def _load_company_activity(data: Staging) -> tuple[DataFrame, MonthRange]:
    months = get_observed_months(data.events)
    return (
        overview.compute_company_activity(data.employees, data.events, months),
        months,
    )
