"""Tests for staging, dimensions and marts, with manually calculated expected values."""

from datetime import date

from crewledger.warehouse import dimensions, queries
from crewledger.warehouse.staging import stage_events, stage_succession
from tests.helpers import frame, get_physical_plan, collect_sorted, write_input_tables

JOBS = [
    {"job_id": "A", "job_level": "IC1", "job_family": "Craft"},
    {"job_id": "B", "job_level": "IC1", "job_family": "Trade"},
    {"job_id": "N", "job_level": "IC1"},
]
COUNT_COLUMNS = ("headcount", "hire_count", "total_term_count")


def make_employee(employee_id, hire_date, exit_date=None, job="A", dept="D"):
    return {
        "employee_id": employee_id,
        "hire_date": hire_date,
        "exit_date": exit_date,
        "job_id": job,
        "dept_id": dept,
    }


def make_event(employee_id, event_date, event_type):
    return {
        "employee_id": employee_id,
        "event_date": event_date,
        "event_type": event_type,
    }


def run_overview(spark, tmp_path, employees, events):
    tables = {"employees": employees, "workforce_events": events, "jobs": JOBS}
    return queries.workforce_overview(spark, write_input_tables(tmp_path, tables))


def test_event_flags_are_false_for_unknown_types_and_null_for_null_type(spark):
    events_df = frame(
        spark,
        "workforce_events",
        *[{"event_type": t} for t in ("terminate", "HIRE", None)]
    )
    flags = (
        stage_events(events_df).select("event_type", "is_hire", "is_any_term").collect()
    )
    assert list(map(tuple, flags)) == [
        ("terminate", False, False),
        ("HIRE", False, False),
        (None,) * 3,
    ]


def test_succession_risk_uses_three_valued_logic(spark):
    plans = [(0, True), (-1, None), (None, False), (0, None), (None, True)]
    rows = [
        {"successor_readiness_count": n, "is_critical_role": is_critical}
        for n, is_critical in plans
    ]
    staged_rows = stage_succession(frame(spark, "succession_plan", *rows)).collect()
    assert [row.is_succession_risk for row in staged_rows] == [
        True,
        False,
        False,
        None,
        None,
    ]


def test_headcount_includes_hire_date_and_excludes_exit_date(spark, tmp_path):
    events = [
        make_event("1", "2024-01-01", "hire"),
        make_event("1", "2024-03-01", "term_voluntary"),
    ]
    result_df = run_overview(
        spark, tmp_path, [make_employee("1", "2024-01-01", "2024-03-01")], events
    )
    assert [
        row[1:] for row in collect_sorted(result_df, "month_start", *COUNT_COLUMNS)
    ] == [(1, 1, 0), (1, 0, 0), (0, 0, 1)]


def test_multiple_job_families_in_group_do_not_inflate_totals(spark, tmp_path):
    employees = [
        make_employee("1", "2024-01-01"),
        make_employee("2", "2024-01-01", job="B"),
    ]
    result_df = run_overview(
        spark,
        tmp_path,
        employees,
        [make_event(employee_id, "2024-01-01", "hire") for employee_id in "12"],
    )
    assert collect_sorted(result_df, "job_family", *COUNT_COLUMNS) == [
        ("Craft", 1, 1, 0),
        ("Trade", 1, 1, 0),
    ]


def test_headcount_and_events_match_on_null_job_family_but_not_null_department(
    spark, tmp_path
):
    employees = [
        make_employee("1", "2024-01-01", job="N"),
        make_employee("2", "2024-01-01", dept=None),
    ]
    result_df = run_overview(
        spark,
        tmp_path,
        employees,
        [make_event(employee_id, "2024-01-01", "hire") for employee_id in "12"],
    )
    assert collect_sorted(result_df, "dept_id", *COUNT_COLUMNS) == [
        ("D", 1, 1, 0),
        (None, 0, 1, 0),
        (None, 1, 0, 0),
    ]


def test_exit_before_first_hire_event_appears_in_attrition_but_not_overview(
    spark, tmp_path
):
    employees = [
        make_employee("1", "2020-01-01", "2022-05-05"),
        make_employee("2", "2026-11-10"),
    ]
    events = [
        make_event("1", "2022-05-05", "term_voluntary"),
        make_event("2", "2026-11-10", "hire"),
    ]
    assert collect_sorted(
        run_overview(spark, tmp_path, employees, events), "month_start"
    ) == [(date(2026, 11, 1),)]
    assert queries.attrition_analysis(spark, str(tmp_path)).count() == 1


def test_attrition_uses_latest_rating_strictly_before_each_exit(spark, tmp_path):
    ratings_by_date = {"2024-01-31": 3, "2024-02-01": 4, "2024-06-01": 5}
    tables = {
        "employees": [make_employee("1", "2024-01-31")],
        "workforce_events": [
            make_event("1", day, "term_voluntary")
            for day in ("2024-02-01", "2025-01-01")
        ],
        "performance_ratings": [
            {"employee_id": "1", "review_date": day, "rating": rating}
            for day, rating in ratings_by_date.items()
        ],
    }
    exits_df = queries.attrition_analysis(spark, write_input_tables(tmp_path, tables))
    assert collect_sorted(
        exits_df, "last_performance_rating", "tenure_months", "tenure_years"
    ) == [
        (3, 1, 0.08),
        (5, 12, 1.0),
    ]


def test_calendar_dimension_accepts_custom_date_range(spark):
    events_df = stage_events(
        frame(spark, "workforce_events", make_event("1", "1999-01-20", "hire"))
    )
    calendar_df = dimensions.calendar_dimension(
        events_df, date(1999, 1, 31), date(1999, 2, 1)
    )
    assert collect_sorted(
        calendar_df,
        "day_of_week",
        "day_name",
        "month_label",
        "is_in_observation_window",
    ) == [
        (1, "Sunday", "Jan 1999", True),
        (2, "Monday", "Feb 1999", False),
    ]


def test_republishing_overwrites_fact_table(spark, tidy_dir, empty_dir, tmp_path):
    assert queries.event_fact(spark, tidy_dir, str(tmp_path)).count() == 12
    assert queries.event_fact(spark, empty_dir, str(tmp_path)).count() == 0


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    hires_plan = get_physical_plan(queries.monthly_hires(spark, sample_dir))
    assert "EqualTo(event_type,hire)" in hires_plan
    assert "struct<event_date:date,event_type:string>" in hires_plan
    overview_plan = get_physical_plan(queries.workforce_overview(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(event_date" in overview_plan
        and "first_name" not in overview_plan
    )
