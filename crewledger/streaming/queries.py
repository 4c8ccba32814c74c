"""Queries that replay an input table through each streaming job, writing to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.folder import DataFolder
from crewledger.sources.scratch import new_scratch_path
from crewledger.streaming import jobs
from crewledger.streaming.feeds import replay_as_stream


def stream_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly hires and exits per department from deduplicated events."""
    data = DataFolder(spark, data_dir)
    job = jobs.MonthlyFlows(
        spark, new_scratch_path(spark, "monthly-flows"), data["employees"]
    )
    return job.catch_up(replay_as_stream(data, "workforce_events"))


def stream_quarterly_enps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly eNPS and engagement per department from deduplicated responses."""
    data = DataFolder(spark, data_dir)
    job = jobs.QuarterlyEnps(
        spark, new_scratch_path(spark, "quarterly-enps"), data["employees"]
    )
    return job.catch_up(replay_as_stream(data, "survey_responses"))


def stream_survey_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's current survey features."""
    job = jobs.SurveySignals(spark, new_scratch_path(spark, "survey-signals"))
    return job.catch_up(
        replay_as_stream(DataFolder(spark, data_dir), "survey_responses")
    )


def stream_current_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest compensation record."""
    job = jobs.CurrentPay(spark, new_scratch_path(spark, "current-pay"))
    return job.catch_up(replay_as_stream(DataFolder(spark, data_dir), "compensation"))


def stream_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 employee history, regardless of the arrival order of extract rows."""
    job = jobs.EmployeeHistory(spark, new_scratch_path(spark, "employee-history"))
    return job.catch_up(
        replay_as_stream(DataFolder(spark, data_dir), "roster_extracts")
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered lines and return the loaded, quarantined and skipped counts per file."""
    job = jobs.FileIngest(spark, new_scratch_path(spark, "raw"), accept_damaged=True)
    return job.catch_up(replay_as_stream(DataFolder(spark, data_dir), "landing_lines"))
