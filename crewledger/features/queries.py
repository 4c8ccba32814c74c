"""Feature jobs that run on a directory of input tables.

Jobs that persist output write it under ``target``, which defaults to a new scratch directory.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewledger import periods
from crewledger.features import declaration, drift, parity, snapshots
from crewledger.features.snapshots import features_of
from crewledger.features.store import ROW_KEY, FeatureStore
from crewledger.operators.compare import diff_rows
from crewledger.operators.tags import LABEL, MUTABLE, build_tag_catalog
from crewledger.periods import SNAPSHOT_DATE
from crewledger.session import run_concurrently
from crewledger.sources.files import join_path
from crewledger.sources.scratch import new_scratch_path
from crewledger.sources.table import Table
from crewledger.warehouse.history import employee_history
from crewledger.warehouse.staging import load_staging

log = logging.getLogger(__name__)


def active_cohort(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return employees active on a date, with tenure, age and a 12-month voluntary exit label."""
    cohort_df = snapshots.active_cohort(
        load_staging(spark, data_dir).employees, [snapshot_date]
    )
    return cohort_df.select(
        *ROW_KEY, "tenure_months", "age_at_window_close", "voluntary_exit_label"
    )


def survey_signals(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each respondent's eNPS and mean survey scores as of the snapshot date."""
    return snapshots.survey_signals(
        load_staging(spark, data_dir).surveys, snapshot_date
    )


def attrition_features(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    snapshot_date: date | str | None = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the feature mart for one date; None or an empty string means twelve months ago."""
    resolved_date = snapshots.resolve_snapshot_date(snapshot_date)
    staging = load_staging(spark, data_dir, *snapshots.SOURCE_TABLES)
    features_df = declaration.enforce_feature_schema(
        features_of(staging, [resolved_date])
    )
    return (
        Table(spark, target or new_scratch_path(spark, "features"))
        .replace(features_df)
        .read()
    )


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dates: Collection[date] = periods.BACKFILL_DATES,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill a feature store for the dates, register it for SQL and return those snapshots."""
    store = FeatureStore(spark, target or new_scratch_path(spark, "feature-store"))
    store.backfill(partial(features_of, load_staging(spark, data_dir)), dates, rebuild)
    store.register()
    return store.read(dates)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    baseline_date: date = periods.TRAINING_DATE,
    dates: Collection[date] = periods.BACKFILL_DATES,
) -> DataFrame:
    """Backfill a feature store and measure each snapshot's drift from the training snapshot."""
    store = FeatureStore(spark, target or new_scratch_path(spark, "feature-store"))
    store.backfill(
        partial(features_of, load_staging(spark, data_dir)), {baseline_date, *dates}
    )
    return drift.feature_drift(
        store.read({baseline_date, *dates}), baseline_date, dates
    )


def training_extract(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    snapshot_date: date = periods.EXTRACT_DATE,
    tags: Collection[str] = (MUTABLE, LABEL),
) -> DataFrame:
    """Backfill the training, scoring and requested snapshots; extract the latter by column tag."""
    store = FeatureStore(spark, target or new_scratch_path(spark, "feature-store"))
    dates = [periods.TRAINING_DATE, snapshot_date, SNAPSHOT_DATE]
    store.backfill(partial(features_of, load_staging(spark, data_dir)), dates)
    store.register()
    return store.extract(snapshot_date, tags)


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[date] = periods.POINT_IN_TIME_DATES,
) -> DataFrame:
    """Build point-in-time features using only the data available at each snapshot date."""
    staging = load_staging(spark, data_dir)
    return snapshots.point_in_time_features(
        staging.employees,
        staging.raw["roster_extracts"],
        staging.raw["jobs"],
        staging.compensation,
        staging.ratings,
        staging.surveys,
        dates,
    )


def mutability_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the employee history and feature tables and list their persisted mutability tags."""
    staging = load_staging(spark, data_dir)
    target = target or new_scratch_path(spark, "tagged")
    tagged_dfs = {
        "employee_history": employee_history(staging.raw["roster_extracts"]),
        "attrition_features": features_of(staging, [SNAPSHOT_DATE]),
    }

    def materialize_table(name: str) -> DataFrame:
        return Table(spark, join_path(target, name)).replace(tagged_dfs[name]).read()

    return build_tag_catalog(run_concurrently(spark, materialize_table, tagged_dfs))


def feature_contract_check(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Validate the feature mart against its declared schema and value rules."""
    return declaration.check_features(
        features_of(load_staging(spark, data_dir), [snapshot_date])
    )


def survey_coverage_check(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Check that enough of the employees active on the snapshot date have an engagement score."""
    staging = load_staging(spark, data_dir)
    cohort_df = snapshots.active_cohort(staging.employees, [snapshot_date])
    signals_df = snapshots.survey_signals(staging.surveys, snapshot_date)
    return declaration.check_coverage(cohort_df.join(signals_df, "employee_id", "left"))


def feature_profile(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute summary statistics for the feature mart."""
    return parity.profile_features(
        features_of(load_staging(spark, data_dir), [snapshot_date])
    )


def warehouse_parity(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compare the profiles of the marts built from the roster and from its mirror."""
    comparison_df = parity.compare_marts(
        *_build_roster_and_mirror_marts(spark, data_dir, snapshot_date)
    )
    log.info(
        "%d metrics passed, %d mismatched",
        *parity.summarize_parity(comparison_df).first()
    )
    return comparison_df


def parity_row_diff(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """List the employees whose features differ between the roster and mirror marts."""
    return diff_rows(
        *_build_roster_and_mirror_marts(spark, data_dir, snapshot_date),
        "employee_id",
        parity.TOLERANCE
    )


def _build_roster_and_mirror_marts(
    spark: SparkSession, data_dir: str, snapshot_date: date
) -> list[DataFrame]:
    staging = load_staging(
        spark, data_dir, *snapshots.SOURCE_TABLES, "mirror_employees"
    )
    return [
        features_of(staging, [snapshot_date], roster_table)
        for roster_table in ("employees", "mirror_employees")
    ]
