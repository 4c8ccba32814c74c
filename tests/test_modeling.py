"""Validate statistical models against row-level fits, exhaustive search and held-out labels."""

import itertools
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, expr, least, lit, when

from crewledger.features.snapshots import features_of
from crewledger.modeling import queries
from crewledger.modeling.counterfactuals import (
    ACTIONABLE_FEATURES,
    ActionableFeature,
    find_retention_plans,
)
from crewledger.modeling.exit_risk import (
    INTERCEPT,
    MODEL_TERMS,
    ExitRiskModel,
    write_predictions,
)
from crewledger.operators.lognormal import fit_lognormal
from crewledger.operators.regression import estimate_treatment_effects
from crewledger.plain_sql import load_plain_sql
from crewledger.sources.table import Table
from crewledger.warehouse.staging import load_staging
from tests.helpers import assert_same_rows, collect_sorted, run_sql, write_input_tables

DAY = date(2025, 1, 1)

PAY_SAMPLE_SQL = """
    SELECT ln(salary), gender = 'F', job_level, job_family,
           (SELECT rating FROM performance_ratings r
            WHERE r.employee_id = e.employee_id AND review_date <= '2026-03-31'
            ORDER BY review_date DESC, rating_id DESC LIMIT 1)
    FROM employees e LEFT JOIN jobs USING (job_id)
    JOIN LATERAL (FROM compensation c
                  WHERE c.employee_id = e.employee_id AND effective_date <= '2026-03-31'
                  ORDER BY effective_date DESC, comp_id DESC LIMIT 1)
      ON currency = 'USD' AND salary > 0
    WHERE gender IN ('F', 'M') AND hire_date <= '2026-03-31'
      AND (exit_date IS NULL OR exit_date > '2026-03-31')
"""


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_pay_gap_matches_row_level_least_squares(spark, data_dir):
    log_pay, is_female, *controls = zip(*run_sql(PAY_SAMPLE_SQL, data_dir)[1])
    y, expected = np.array(log_pay), []
    for spec, num_controls in enumerate((0, 2, 3), start=1):
        dummies = [
            pd.get_dummies(list(map(repr, control)))
            for control in controls[:num_controls]
        ]
        x = np.column_stack([is_female, np.ones(len(y)), *dummies]).astype(float)
        x_pinv = np.linalg.pinv(x, rcond=1e-10)
        effect = (x_pinv @ y)[0]
        rss = np.sum((y - x @ x_pinv @ y) ** 2)
        std_error = math.sqrt(
            rss / (len(y) - np.linalg.matrix_rank(x)) * x_pinv[0] @ x_pinv[0]
        )
        r_squared = 1 - rss / np.sum((y - y.mean()) ** 2)
        expected.append(
            (
                spec,
                len(y),
                float(effect),
                std_error,
                100 * math.expm1(effect),
                float(r_squared),
            )
        )
    assert_same_rows(queries.pay_equity_regression(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, None, None, None)),
        ([(1.0, True, "a"), (3.0, True, "a")], (2, None, None, 0.0)),
        ([(1.0, True, "a"), (3.0, False, "a")], (2, -2.0, None, 1.0)),
        (
            [(1.0, True, "a"), (3.0, False, None), (5.0, False, None)],
            (3, None, None, 0.75),
        ),
        ([(0.1, True, "a"), *[(0.1, False, "a")] * 3], (4, 0.0, 0.0, None)),
    ],
    ids=["nobody", "one group", "no freedom", "confounded", "equal pay"],
)
def test_non_estimable_statistics_are_null(spark, rows, expected):
    sample_df = spark.createDataFrame(rows, "y double, treated boolean, control string")
    assert_same_rows(
        estimate_treatment_effects(sample_df, "y", "treated", [["control"]]).collect(),
        [(1, *expected)],
    )


def test_regression_supports_high_cardinality_controls(spark):
    """Compare with a fit on within-pair differences, which eliminates the pair fixed effect."""
    rng, num_pairs = np.random.default_rng(3), 5000
    level = rng.integers(0, 3, (num_pairs, 2))
    treated = rng.random((num_pairs, 2)) < 0.5
    y = rng.normal(rng.normal(0, 5, (num_pairs, 1)) + 0.3 * level - 0.1 * treated)
    columns = {
        "y": y,
        "treated": treated,
        "level": level,
        "pair": np.indices((num_pairs, 2))[0],
    }
    sample_df = spark.createDataFrame(
        pd.DataFrame({k: v.ravel() for k, v in columns.items()})
    )

    x = np.column_stack(
        [np.diff(term * 1.0) for term in (treated, level == 1, level == 2)]
    )
    effects, (rss,), *_ = np.linalg.lstsq(x, np.diff(y)[:, 0])
    std_error = math.sqrt(rss / (num_pairs - 3) * np.linalg.inv(x.T @ x)[0, 0])
    r_squared = 1 - rss / 2 / np.sum((y - y.mean()) ** 2)
    assert_same_rows(
        estimate_treatment_effects(
            sample_df, "y", "treated", [["level", "pair"]]
        ).collect(),
        [(1, 2 * num_pairs, float(effects[0]), std_error, float(r_squared))],
    )


def assert_maximizes_likelihood(mu, sigma, observations):
    def log_likelihood(mu, sigma):
        z_scores = [
            ((math.log(time) - mu) / sigma, event_observed)
            for time, event_observed in observations
        ]
        return sum(
            (
                -z * z / 2 - math.log(sigma)
                if event_observed
                else math.log(math.erfc(z / math.sqrt(2)))
            )
            for z, event_observed in z_scores
        )

    perturbations = itertools.product((-1e-5 * sigma, 0, 1e-5 * sigma), repeat=2)
    assert max(
        perturbations, key=lambda delta: log_likelihood(mu + delta[0], sigma + delta[1])
    ) == (0, 0)


def test_tenure_model_fit_is_local_likelihood_maximum(spark, data_dir):
    _, tenures = run_sql(
        f"""SELECT perf_tier, days / 30.44::DOUBLE, exited FROM ({load_plain_sql("survival_durations")})
            JOIN employees USING (employee_id) WHERE days > 0""",
        data_dir,
    )
    fits = queries.tenure_model_fit(spark, data_dir).collect()
    assert sorted(fit.perf_tier for fit in fits) == [1, 2, 3, 4, 5]
    for fit in fits:
        observations = [
            (months, exited)
            for tier, months, exited in tenures
            if tier == fit.perf_tier
        ]
        assert (fit.employees, fit.exits) == (
            len(observations),
            sum(exited for _, exited in observations),
        )
        assert fit.median_months == pytest.approx(math.exp(fit.mu))
        assert_maximizes_likelihood(fit.mu, fit.sigma, observations)


def test_fit_lognormal_handles_imbalanced_groups(spark):
    groups = {
        "all left": [(1.0, True), (math.exp(2), True)],
        "nearly all stayed": [(1.0, True), (2.0, True), *[(4000.0, False)] * 2000],
        "close exits": [(3000.0, True), (3001.0, True), *[(1.0, False)] * 50],
        "one exit time": [(5.0, True), (5.0, True), (9.0, False)],
    }
    rows = [
        (name, *observation)
        for name, observations in groups.items()
        for observation in observations
    ]
    observations_df = spark.createDataFrame(
        rows, "name string, time double, ended boolean"
    )
    fits = {
        row.name: (row.mu, row.sigma)
        for row in fit_lognormal(observations_df, ["name"], "time", "ended").collect()
    }
    assert fits.pop("one exit time") == (None, None) and fits[
        "all left"
    ] == pytest.approx((1, 1))
    for name, fit in fits.items():
        assert_maximizes_likelihood(*fit, groups[name])


def test_risk_model_meets_auc_and_calibration_thresholds_on_holdout_year(
    spark, sample_dir
):
    _, risks, labels = zip(*queries.attrition_risk_model(spark, sample_dir).collect())
    risks, exited = np.array(risks), np.array(labels)
    area_under_curve = (
        np.mean(np.sign(np.subtract.outer(risks[exited], risks[~exited])) + 1) / 2
    )
    assert area_under_curve >= 0.63 and abs(risks.mean() - exited.mean()) <= 0.08


@pytest.mark.parametrize("folder", ["messy_dir", "tidy_dir", "empty_dir"])
def test_dirty_rows_get_valid_probabilities_regardless_of_training_data(
    spark, messy_dir, request, folder
):
    model = ExitRiskModel.train(
        features_of(load_staging(spark, request.getfixturevalue(folder)), [DAY])
    )
    risks = [
        row.risk
        for row in model.score(
            features_of(load_staging(spark, messy_dir), [DAY])
        ).collect()
    ]
    assert risks and all(0 <= risk <= 1 for risk in risks)


@pytest.fixture
def model():
    coefficients = {
        "compa_ratio": -3.0,
        "engagement_score": -0.8,
        "manager_relationship_score": -0.17,
    }
    return ExitRiskModel(
        dict.fromkeys(MODEL_TERMS, 0.003) | {INTERCEPT: -0.3, **coefficients}
    )


def test_saved_model_round_trips_and_predictions_overwrite_by_date(
    spark, model, tidy_dir, tmp_path
):
    assert ExitRiskModel.load(model.save(Table(spark, tmp_path / "model"))) == model
    predictions = Table(spark, tmp_path / "predictions")
    for day in (DAY, date(2024, 1, 1), DAY):
        write_predictions(
            predictions,
            model.score(features_of(load_staging(spark, tidy_dir), [day])),
            day,
        )
    assert [
        n
        for _, n in collect_sorted(predictions.read().groupBy("snapshot_date").count())
    ] == [12, 12]


def test_retention_plans_match_exhaustive_search(spark, model, messy_dir):
    features_df = features_of(load_staging(spark, messy_dir), [DAY])
    candidates_df = features_df.withColumn("steps", lit(0))
    for feature in ACTIONABLE_FEATURES:
        current = col(feature.column)
        increased = when(
            current < feature.ceiling,
            least(current + col("n") * feature.step, lit(feature.ceiling)),
        )
        candidates_df = candidates_df.withColumn(
            "n", explode(lit(list(range(feature.most_steps + 1))))
        )
        candidates_df = candidates_df.withColumns(
            {feature.column: increased.otherwise(current), "steps": expr("steps + n")}
        )
    outcomes = (
        model.score(candidates_df).select("employee_id", "steps", "risk").collect()
    )

    expected = []
    for employee_id, risk in [
        (row.employee_id, row.risk) for row in outcomes if row.steps == 0
    ]:
        employee_plans = [
            (row.steps, row.risk) for row in outcomes if row.employee_id == employee_id
        ]
        successful_plans = [plan for plan in employee_plans if plan[1] < 0.3]
        steps, risk_after = (
            min(successful_plans)
            if successful_plans
            else min(employee_plans, key=lambda plan: plan[::-1])
        )
        if risk >= 0.3:
            expected.append(
                (employee_id, risk, risk_after, bool(successful_plans), steps)
            )
    plans_df = find_retention_plans(features_df, model, high_risk=0.3)
    assert_same_rows([row[:5] for row in plans_df.collect()], expected)
    assert {row[3] for row in expected} == {True, False}

    updates = {
        feature.column: col(feature.column) + col(f"{feature.column}_change")
        for feature in ACTIONABLE_FEATURES
    }
    rescored_df = model.score(
        plans_df.withColumns(updates).join(features_df.drop(*updates), "employee_id")
    )
    assert rescored_df.where("abs(risk - risk_after) > 1e-9").isEmpty()


def test_actionable_features_must_be_mutable(spark, model, tidy_dir):
    features_df = features_of(load_staging(spark, tidy_dir), [DAY])
    with pytest.raises(ValueError, match="not tagged as mutable: tenure_months"):
        find_retention_plans(
            features_df, model, levers=[ActionableFeature("tenure_months", 1, 2, 480)]
        )


def test_most_retention_plans_reach_target_risk(spark, sample_dir):
    plans = queries.retention_counterfactuals(spark, sample_dir).collect()
    assert all(plan.risk_after <= plan.risk for plan in plans)
    assert sum(plan.reaches_target for plan in plans) > len(plans) / 2


def test_forecast_uses_saved_model_and_counts_each_employee_once(spark, tmp_path):
    assignments = {
        "a": ("D1", "J1"),
        "b": ("D1", "J1"),
        "c": ("D1", "J2"),
        "d": (None, "gone"),
    }
    tables = {
        "departments": [{"dept_id": "D1", "dept_name": "Sales"}],
        "jobs": [
            {"job_id": "J1", "job_level": "M1", "is_critical_role": True},
            {"job_id": "J2", "job_level": "M1", "is_critical_role": False},
        ],
        "employees": [
            {
                "employee_id": employee_id,
                "dept_id": dept,
                "job_id": job,
                "hire_date": "2026-03-31",
            }
            for employee_id, (dept, job) in assignments.items()
        ],
        "succession_plan": [{"employee_id": "b", "successor_readiness_count": 2}],
    }
    # These weights give a risk of 0.2, or 0.5 for a critical role.
    weights = {INTERCEPT: -math.log(4), "is_critical_role": math.log(4)}
    ExitRiskModel(dict.fromkeys(MODEL_TERMS, 0.0) | weights).save(
        Table(spark, tmp_path / "model")
    )
    folder = write_input_tables(tmp_path / "data", tables)
    assert_same_rows(
        queries.attrition_forecast(spark, folder, str(tmp_path)).collect(),
        [("D1", "Sales", "M1", 3, 1.2, 2, 1, 1), (None, None, None, 1, 0.2, 0, 0, 0)],
    )
    assert list(Table(spark, tmp_path / "predictions").parts()) == ["2026-03-31"]


def test_fairness_audit_applies_four_fifths_rule_to_stored_predictions(
    spark, empty_dir, tmp_path
):
    prediction_counts = {
        ("F", 39, 0.3, True): 10,
        ("F", 39, 0.5, False): 5,
        ("F", 39, 0.1, False): 15,
        ("M", 40, 0.4, False): 10,
        ("M", 40, 0.2, False): 30,
        (None, 40, 0.9, True): 10,
    }
    rows = [
        prediction
        for prediction, count in prediction_counts.items()
        for _ in range(count)
    ]
    schema = "gender string, age_at_window_close long, risk double, voluntary_exit_label boolean"
    Table(spark, tmp_path / "predictions").add(
        spark.createDataFrame(rows, schema), str(DAY)
    )
    women = (30, 10, 15, 10, 7 / 30, 0.5, 1.0, 0.25)
    men = (40, 0, 10, 0, 0.25, 0.25, None, 0.25)
    unknown = (10, 10, 10, 10, 0.9, 1.0, 1.0, None, None, "SKIP")
    assert_same_rows(
        queries.fairness_audit(spark, empty_dir, str(tmp_path)).collect(),
        [
            ("gender", "F", None, *women, 1.0, "PASS"),
            ("gender", "M", None, *men, 0.5, "FAIL"),
            ("gender", None, None, *unknown),
            ("age", None, "under_40", *women, 1.0, "PASS"),
            ("age", None, "40_plus", 50, 10, 20, 10, 0.38, 0.4, 1.0, 0.25, 0.8, "PASS"),
            ("both", "F", "under_40", *women, 1.0, "PASS"),
            ("both", "M", "40_plus", *men, 0.5, "FAIL"),
            ("both", None, "40_plus", *unknown),
        ],
    )


def test_forecast_and_audit_train_model_if_missing(spark, sample_dir, tmp_path):
    forecast_df = queries.attrition_forecast(spark, sample_dir, str(tmp_path))
    predicted_exit_rate = forecast_df.selectExpr(
        "sum(expected_exits) / sum(employees)"
    ).first()[0]
    audit_df = queries.fairness_audit(spark, sample_dir, str(tmp_path))
    totals = audit_df.groupBy("slice").sum("leavers", "employees").collect()
    (observed_exit_rate,) = {leavers / employees for _, leavers, employees in totals}
    assert abs(predicted_exit_rate - observed_exit_rate) < 0.08
