"""Boundary tests for the reports, with manually calculated expected values."""

import re
from datetime import date

import pytest

from crewledger.plain_sql import load_plain_sql
from crewledger.reports import queries
from crewledger.reports.tenure import summarize_survival
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
    run_sql,
    measure_shuffled_rows,
    write_input_tables,
)


def make_pay_record(effective_date, salary, currency="USD"):
    return {
        "employee_id": "1",
        "effective_date": effective_date,
        "salary": salary,
        "currency": currency,
    }


def test_compensation_as_of_includes_effective_date_and_uses_latest_correction(
    spark, tmp_path
):
    dates_by_salary = {
        1.0: "2024-12-31",
        2.0: "2025-01-01",
        3.0: "2025-01-01",
        4.0: "2025-01-02",
        5.0: None,
    }
    records = [make_pay_record(day, salary) for salary, day in dates_by_salary.items()]
    compensation_df = queries.compensation_as_of(
        spark, write_input_tables(tmp_path, {"compensation": records})
    )
    assert collect_sorted(compensation_df, "salary") == [(3.0,)]


def test_payroll_does_not_fall_back_to_superseded_salary(spark, tmp_path):
    tables = {
        "employees": [
            {"employee_id": "1", "hire_date": "2024-01-01", "exit_date": "2024-04-01"}
        ],
        "compensation": [
            make_pay_record("2024-01-02", 1200.0),
            make_pay_record("2024-03-01", 900.0, "EUR"),
        ],
    }
    payroll_df = queries.monthly_payroll(spark, write_input_tables(tmp_path, tables))
    assert [row[2:] for row in collect_sorted(payroll_df)] == [
        (1, 0, 0.0),
        (1, 1, 100.0),
        (1, 0, 0.0),
    ]


def test_month_end_due_dates_do_not_drift_and_30_day_window_is_inclusive(
    spark, tmp_path
):
    response_dates = ("2024-05-30", "2024-03-31", "2024-08-31", "2024-10-31")
    tables = {
        "employees": [
            {"employee_id": "1", "hire_date": "2024-01-31", "exit_date": "2024-10-31"}
        ],
        "survey_responses": [
            {"employee_id": "1", "survey_date": day} for day in response_dates
        ],
    }
    input_dir = write_input_tables(tmp_path, tables)
    assert collect_sorted(
        queries.review_schedule(spark, input_dir), "kind", "due_date", "cycle"
    ) == [
        ("review", date(2024, 7, 31), "MID"),
        ("survey", date(2024, 4, 30), None),
        ("survey", date(2024, 7, 31), None),
    ]
    compliance_df = queries.review_compliance(spark, input_dir)
    assert collect_sorted(compliance_df, "kind", "due", "met") == [
        ("review", 1, 0),
        ("survey", 2, 1),
    ]


@pytest.mark.parametrize(("staff", "tasks"), [(1000, 11), (3000, 33)])
def test_compliance_partition_count_scales_with_input_size(
    spark, as_if_large, tmp_path, monkeypatch, staff, tasks
):
    monkeypatch.setattr("crewledger.reports.reviews.ROWS_PER_TASK", 1000, raising=False)
    employee_ids = list(map(str, range(staff)))
    tables = {
        "employees": [
            {"employee_id": employee_id, "hire_date": "2024-01-31"}
            for employee_id in employee_ids
        ],
        "survey_responses": [
            {"employee_id": employee_id, "survey_date": date(2025, 1 + index % 12, 15)}
            for index, employee_id in enumerate(employee_ids + ["0"] * 9 * staff)
        ],
    }
    input_dir = write_input_tables(tmp_path, tables)
    compliance_df = queries.review_compliance(spark, input_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(employee_id#\d+, (\d+)\)", get_physical_plan(compliance_df)
    )
    assert partition_counts == [str(tasks)] * 2
    assert not re.search(
        r"hashpartitioning\(employee_id.*due_date", get_physical_plan(compliance_df)
    )
    rows, shuffled_rows = measure_shuffled_rows(spark, compliance_df.collect)
    assert_same_rows(rows, run_sql(load_plain_sql("review_compliance"), input_dir)[1])
    # The shuffle carries the roster and one response per employee; the skewed key is deduplicated first.
    assert 2 * staff <= shuffled_rows < 3 * staff


def test_regrettable_risk_uses_latest_succession_plan_and_is_capped(spark, tmp_path):
    tiers = {"star": 5, "unplanned": 2, "off the scale": 9}
    tables = {
        "employees": [
            {
                "employee_id": employee_id,
                "perf_tier": tier,
                "exit_type": "term_voluntary",
            }
            for employee_id, tier in tiers.items()
        ],
        "succession_plan": [
            {
                "employee_id": "star",
                "successor_readiness_count": ready_count,
                "is_critical_role": True,
            }
            for ready_count in (3, 0)
        ],
    }
    scores = queries.regrettable_risk(
        spark, write_input_tables(tmp_path, tables)
    ).collect()
    assert_same_rows(
        scores, [("star", 0.9), ("unplanned", 0.05), ("off the scale", 0.95)]
    )


def test_historical_headcount_uses_extract_as_of_month_start(spark, tmp_path):
    dept_by_timestamp = {
        "2024-05-20": "A",
        "2024-06-01": "B",
        "2024-07-01 00:00:01": "C",
    }
    tables = {
        "employees": [
            {"employee_id": "1", "hire_date": "2020-01-01", "exit_date": "2024-08-02"}
        ],
        "roster_extracts": [
            {"employee_id": "1", "extracted_at": timestamp, "dept_id": dept}
            for timestamp, dept in dept_by_timestamp.items()
        ],
    }
    months = collect_sorted(
        queries.historical_headcount(spark, write_input_tables(tmp_path, tables))
    )
    assert [department for _, department, _ in months] == ["A", "B", "B", "C"]


def test_scorecard_suppresses_survey_results_for_small_teams(spark, tmp_path):
    team_members = [
        (f"{size}-{n}", f"leads {size}") for size in (4, 5) for n in range(size)
    ]
    response = {"survey_date": "2026-01-01", "response_category": "PROMOTER"}
    tables = {
        "employees": [
            {
                "employee_id": employee_id,
                "manager_id": manager_id,
                "hire_date": "2020-01-01",
            }
            for employee_id, manager_id in team_members
        ],
        "survey_responses": [
            {"employee_id": employee_id, **response}
            for employee_id, _ in team_members * 3
        ],
    }
    scorecard_df = queries.manager_scorecard(
        spark, write_input_tables(tmp_path, tables)
    )
    assert collect_sorted(scorecard_df, "respondents", "enps") == [
        (4, None),
        (5, 100.0),
    ]


@pytest.mark.parametrize(
    ("months", "exited", "verdict"),
    [(30, True, "PASS"), (12, True, "FAIL"), (30, False, "WARN")],
)
def test_median_tenure_is_graded(spark, months, exited, verdict):
    tenure_df = spark.range(1).selectExpr(
        f"{months}D AS tenure_months", f"{exited} AS exited"
    )
    assert summarize_survival(tenure_df).first().verdict == verdict
