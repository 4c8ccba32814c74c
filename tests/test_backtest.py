"""Test backtest metrics against a brute-force pairwise AUC, and check for data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from crewledger.cli import COULD_NOT_RUN, OK, main
from crewledger.features.snapshots import features_of
from crewledger.features.store import FeatureStore
from crewledger.modeling.backtest import measure
from crewledger.modeling.queries import attrition_backtest
from crewledger.plain_sql import load_plain_sql
from crewledger.sources.table import Table
from crewledger.warehouse.staging import load_staging
from tests.helpers import assert_same_rows, collect_sorted, run_sql


def test_metrics_match_stored_predictions(spark, sample_dir, tmp_path):
    report = attrition_backtest(spark, sample_dir, str(tmp_path)).collect()
    predictions = Table(spark, tmp_path / "backtest_predictions").read().toPandas()
    labels = f"SELECT snapshot_date, voluntary_exit_label FROM ({load_plain_sql('feature_backfill')})"
    labels = run_sql(labels, sample_dir)[1]
    assert len({row[:2] for row in report}) == 8
    for test_date, feature_set, *metrics in report:
        train_labels = [
            label
            for as_of, label in labels
            if as_of <= test_date.replace(test_date.year - 1)
        ]
        test_labels = [label for as_of, label in labels if as_of == test_date]
        rows = predictions[
            (predictions.test_date == test_date)
            & (predictions.feature_set == feature_set)
        ]
        risk = rows.risk.to_numpy()
        y_true = rows.voluntary_exit_label.to_numpy()
        auc = (1 + np.sign(risk[y_true, None] - risk[~y_true]).mean()) / 2
        counts = [
            len(train_labels),
            sum(train_labels),
            len(test_labels),
            sum(test_labels),
        ]
        assert metrics == pytest.approx(
            [*counts, risk.mean(), ((risk - y_true) ** 2).mean(), auc]
        )
        assert auc >= {"hybrid": 0.63, "hr_only": 0.55}[feature_set]
        assert abs(risk.mean() - y_true.mean()) < 0.08
    assert {path.name for path in tmp_path.iterdir()} == {
        "features",
        "backtest_predictions",
    }


def test_auc_counts_tied_scores_as_half(spark, as_if_large):
    rows = [
        (0.2, False),
        (0.5, False),
        (0.5, True),
        (0.5, True),
        (0.1, True),
        (0.9, False),
    ]
    df = spark.createDataFrame(rows, "risk double, voluntary_exit_label boolean")
    (row,) = measure(
        df.withColumns({"test_date": lit(1), "feature_set": lit(2)})
    ).collect()
    assert row[2:] == pytest.approx(
        (6, 3, 0.45, (0.04 + 0.75 + 0.81 + 0.81) / 6, 3 / 9)
    )


def test_immature_labels_and_survey_features_do_not_leak_into_hr_model(
    spark, messy_dir, tmp_path
):
    dates = [date(2024, 1, 1), date(2024, 1, 2), date(2025, 1, 1)]
    store = FeatureStore(spark, tmp_path / "store")
    predictions = Table(spark, tmp_path / "risks")

    def run_backtest(test_date):
        return main(
            ["backtest", store.table.folder, predictions.folder, test_date], spark
        )

    def predict_risks(features_df):
        store.write(features_df, dates)
        assert run_backtest("2025-01-01") == OK
        pivoted_df = (
            predictions.read().groupBy("employee_id").pivot("feature_set").max("risk")
        )
        return [
            collect_sorted(pivoted_df, "employee_id", name)
            for name in ("hr_only", "hybrid")
        ]

    features_df = features_of(load_staging(spark, messy_dir), dates)
    flipped_label = col("voluntary_exit_label") != (col("snapshot_date") > dates[0])
    perturbed_df = features_df.withColumns(
        {"voluntary_exit_label": flipped_label, "enps": col("enps") * 0}
    )
    (hr_only, hybrid), (hr_only_after, hybrid_after) = predict_risks(
        features_df
    ), predict_risks(perturbed_df)
    assert_same_rows(hr_only_after, hr_only, tolerance=1e-6)
    assert dict(hybrid_after) != pytest.approx(dict(hybrid), abs=1e-3)
    assert run_backtest("2026-01-01") == COULD_NOT_RUN


@pytest.mark.parametrize(("folder", "staff"), [("empty_dir", 0), ("tidy_dir", 12)])
def test_reports_counts_and_null_metrics_without_both_classes(
    spark, request, folder, staff
):
    report = attrition_backtest(spark, request.getfixturevalue(folder))
    assert [row[3:] for row in report.collect()] == [
        (0, staff, 0, None, None, None)
    ] * 8
