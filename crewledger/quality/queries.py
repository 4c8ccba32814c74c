"""Entry points that run the data quality checks on a directory of input tables.

Checks that persist output write it under ``target``, which defaults to a new scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.functions.dates import MonthRange
from crewledger.operators.rules import run_rules, sample_violations
from crewledger.periods import CLOSING_DATE, LOG_START, SNAPSHOT_DATE
from crewledger.plans.build import FrameCache, Warehouse
from crewledger.plans.relations import MARTS, RELATIONS, BuildSettings
from crewledger.quality import benchmarks, integrity
from crewledger.quality.quarantine import quarantine_staging, summarize_quarantine
from crewledger.quality.suites import CORE_RULES, SOURCE_RULES, STAGING_RULES
from crewledger.quality.validation import summarize_check_families, validate
from crewledger.reports.pay import get_latest_compa_ratios
from crewledger.reports.queries import employee_analysis_frame
from crewledger.reports.reviews import get_modal_ratings, count_enps_scores
from crewledger.schemas import RAW_SCHEMAS
from crewledger.sources.folder import DataFolder
from crewledger.sources.scratch import new_scratch_path
from crewledger.sources.table import Table
from crewledger.warehouse.facts import with_employee_columns
from crewledger.warehouse.staging import load_staging, build_staging_views


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests for the raw tables."""
    return run_rules(SOURCE_RULES, DataFolder(spark, data_dir).require(RAW_SCHEMAS))


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests for the staging views."""
    return run_rules(STAGING_RULES, build_staging_views(DataFolder(spark, data_dir)))


def core_tests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the data tests for a warehouse's core tables, building any missing tables first."""
    # A scratch warehouse built only for testing must not replace the real warehouse's SQL names.
    prefix = "" if target else None
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"), prefix)
    required = [name for name, relation in RELATIONS.items() if relation.layer != MARTS]
    missing = [name for name in required if not warehouse.is_published(name)]
    if missing:
        warehouse.build(BuildSettings(data_dir, SNAPSHOT_DATE), only=missing)
    return run_rules(CORE_RULES, FrameCache(warehouse))


def violation_samples(
    spark: SparkSession, data_dir: str, per_rule: int = 5
) -> DataFrame:
    """Return sample keys for each failed source test, for looking up the invalid rows."""
    return sample_violations(SOURCE_RULES, DataFolder(spark, data_dir), per_rule)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values in the raw tables."""
    return integrity.find_duplicate_keys(DataFolder(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each foreign key for values with no parent row."""
    return integrity.orphan_keys(DataFolder(spark, data_dir).raw_tables_as_stored())


def event_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that are inconsistent with the employee's timeline."""
    staging = load_staging(spark, data_dir)
    return integrity.find_event_timeline_issues(staging.events, staging.employees)


def hiring_age_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees recorded as minors when they were hired."""
    return integrity.find_underage_hires(load_staging(spark, data_dir).employees)


def roster_event_reconciliation(
    spark: SparkSession, data_dir: str, log_start: date = LOG_START
) -> DataFrame:
    """Return hires and exits that do not match between the roster and the event log."""
    staging = load_staging(spark, data_dir)
    return integrity.reconcile_roster_with_events(
        staging.employees, staging.events, log_start
    )


def headcount_rollforward(
    spark: SparkSession,
    data_dir: str,
    first_day: date = LOG_START,
    last_day: date = CLOSING_DATE,
) -> DataFrame:
    """Check that opening headcount plus hires minus exits equals each month's closing headcount."""
    staging = load_staging(spark, data_dir)
    events = with_employee_columns(staging.events, staging.employees, "dept_id")
    months = MonthRange.covering(first_day, last_day)
    return integrity.headcount_rollforward(staging.employees, events, months)


def benchmark_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark attrition, regrettable share, eNPS, pay level, pay spread and span of control."""
    staging = load_staging(spark, data_dir)
    ratios = get_latest_compa_ratios(staging.compensation)
    scores = count_enps_scores(staging.surveys)
    metrics = benchmarks.compute_workforce_metrics(
        staging.employees, staging.events, ratios, scores
    )
    return benchmarks.grade_metrics(metrics)


def distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ratings, compa-ratios and survey scores follow their expected distributions."""
    staging = load_staging(spark, data_dir)
    modal_ratings = get_modal_ratings(staging.ratings)
    ratios = get_latest_compa_ratios(staging.compensation)
    return benchmarks.check_distributions(
        modal_ratings, ratios, count_enps_scores(staging.surveys)
    )


def correlation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that performance correlates with fewer exits, higher pay and more regrettable exits."""
    analysis_df = employee_analysis_frame(spark, data_dir)
    return benchmarks.check_correlations(
        analysis_df, load_staging(spark, data_dir).events
    )


def dataset_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Persist each check's value and verdict, and return a summary per check family and overall."""
    checks = validate(DataFolder(spark, data_dir).raw_tables_as_stored())
    report = Table(spark, target or new_scratch_path(spark, "validation")).replace(
        checks
    )
    return summarize_check_families(report.read())


def staging_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split each staging view into clean and quarantine tables, and return the row counts."""
    raw_tables = DataFolder(spark, data_dir)
    tables = quarantine_staging(
        raw_tables, target or new_scratch_path(spark, "screened")
    )
    return summarize_quarantine(raw_tables, tables)
