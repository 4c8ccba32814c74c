"""Entry points that run each statistical model on a directory of input tables."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewledger.features.snapshots import features_of
from crewledger.features.store import FeatureStore
from crewledger.modeling.backtest import backtest
from crewledger.modeling.counterfactuals import (
    HIGH_RISK_THRESHOLD,
    find_retention_plans,
)
from crewledger.modeling.exit_risk import ExitRiskModel, write_predictions
from crewledger.modeling.outlook import audit_fairness, expected_exits
from crewledger.modeling.pay_equity import estimate_pay_gap
from crewledger.modeling.tenure_model import fit_tenure_by_tier
from crewledger.periods import (
    BACKFILL_DATES,
    BACKTEST_DATES,
    CLOSING_DATE,
    SNAPSHOT_DATE,
    TRAINING_DATE,
)
from crewledger.sources.files import join_path
from crewledger.sources.scratch import new_scratch_path
from crewledger.sources.table import Table
from crewledger.warehouse.staging import load_staging


def attrition_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    train_on: date = TRAINING_DATE,
    score_on: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Train on one snapshot, score a later one, and save the model and predictions under ``target``."""
    target = target or new_scratch_path(spark, "exit-risk")
    train_df, scoring_df = _load_snapshots(spark, data_dir, train_on, score_on)
    model_table = ExitRiskModel.train(train_df).save(
        Table(spark, join_path(target, "model"))
    )
    scored_df = ExitRiskModel.load(model_table).score(scoring_df)
    predictions_table = Table(spark, join_path(target, "predictions"))
    predictions_df = write_predictions(predictions_table, scored_df, score_on)
    return predictions_df.select("employee_id", "risk", "voluntary_exit_label")


def attrition_backtest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_dates: Collection[date] = BACKTEST_DATES,
) -> DataFrame:
    """Backtest the exit risk model on past dates, with survey features and with HR data only."""
    target = target or new_scratch_path(spark, "exit-risk")
    store = FeatureStore(spark, join_path(target, "features"))
    store.backfill(
        partial(features_of, load_staging(spark, data_dir)),
        {*BACKFILL_DATES, *test_dates},
    )
    return backtest(
        store, test_dates, Table(spark, join_path(target, "backtest_predictions"))
    )


def attrition_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date = CLOSING_DATE,
) -> DataFrame:
    """Score employees on ``day`` with the model under ``target``; sum risk by department and level."""
    target = target or new_scratch_path(spark, "exit-risk")
    staging = load_staging(spark, data_dir)
    predictions_df = _predict(spark, data_dir, target, day)
    return expected_exits(
        predictions_df,
        staging.employees,
        staging.raw["jobs"],
        staging.raw["departments"],
    )


def fairness_audit(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Audit the predictions under ``target`` by gender and age, generating them if missing."""
    target = target or new_scratch_path(spark, "exit-risk")
    predictions_table = Table(spark, join_path(target, "predictions"))
    if day.isoformat() not in predictions_table.parts():
        _predict(spark, data_dir, target, day)
    return audit_fairness(predictions_table.read([day.isoformat()]))


def retention_counterfactuals(
    spark: SparkSession,
    data_dir: str,
    train_on: date = TRAINING_DATE,
    score_on: date = SNAPSHOT_DATE,
    high_risk: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Find the smallest changes to pay, engagement and manager score that would lower a high risk."""
    train_df, scoring_df = _load_snapshots(spark, data_dir, train_on, score_on)
    return find_retention_plans(scoring_df, ExitRiskModel.train(train_df), high_risk)


def pay_equity_regression(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Estimate the gender pay gap: unadjusted, adjusted for job, and adjusted for job and rating."""
    staging = load_staging(spark, data_dir)
    return estimate_pay_gap(
        staging.compensation,
        staging.employees,
        staging.raw["jobs"],
        staging.ratings,
        day,
    )


def tenure_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a censored log-normal model of tenure for each performance tier."""
    staging = load_staging(spark, data_dir)
    return fit_tenure_by_tier(staging.employees, staging.events)


def _predict(spark: SparkSession, data_dir: str, target: str, day: date) -> DataFrame:
    model_table = Table(spark, join_path(target, "model"))
    if not model_table.exists():
        ExitRiskModel.train(*_load_snapshots(spark, data_dir, TRAINING_DATE)).save(
            model_table
        )
    scored_df = ExitRiskModel.load(model_table).score(
        features_of(load_staging(spark, data_dir), [day])
    )
    return write_predictions(
        Table(spark, join_path(target, "predictions")), scored_df, day
    )


def _load_snapshots(
    spark: SparkSession, data_dir: str, *dates: date
) -> list[DataFrame]:
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    store.write(features_of(load_staging(spark, data_dir), dates), dates)
    return [store.read([day]) for day in dates]
