"""Query tests against a synthetic five-employee company, with hand-calculated expected results.

The event log runs from November 2023 to February 2024. Month-start headcount is 3, 4, 3 and 2:
ann, bob and cy are active at first, then dee joins, bob exits, and cy exits.
"""

from datetime import date
from math import log, sqrt
from statistics import stdev

import pytest

from crewledger.catalog import all_queries
from tests.helpers import assert_same_rows, write_input_tables

RESIGNED = "term_voluntary"
DISMISSED = "term_involuntary"
NOV = date(2023, 11, 1)
DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


ROSTER = records(
    "employee_id dept_id job_id manager_id perf_tier hire_date exit_date exit_type",
    ("ann", "D1", "J2", None, 5, "2020-01-01", None, None),
    ("bob", "D1", "J1", "ann", 4, "2023-01-31", "2024-01-01", RESIGNED),
    ("cy", None, "J9", "ann", 2, "2023-10-01", "2024-01-20", DISMISSED),
    ("dee", "D1", "J1", "dee", 4, "2023-11-15", None, None),
    ("eve", "D1", "J1", "ann", None, None, None, None),
)
COMPANY = {
    "departments": records("dept_id dept_name", ("D1", "Sales")),
    "locations": records("location_id location_name", ("L1", "Dock")),
    "jobs": records(
        "job_id job_level band_midpoint", ("J1", "IC1", 100), ("J2", "M1", 200)
    ),
    "employees": ROSTER,
    "mirror_employees": [
        ROSTER[0] | {"perf_tier": 4, "gender": "F"},
        ROSTER[1] | {"exit_date": None},
    ],
    "workforce_events": records(
        "event_id employee_id event_date event_type is_regrettable",
        ("1", "dee", "2023-06-30", RESIGNED, False),
        ("2", "dee", "2023-11-15", "hire", None),
        ("3", "bob", "2024-01-01", RESIGNED, True),
        ("3", "bob", "2024-01-01", RESIGNED, True),
        ("4", "cy", "2024-01-21", DISMISSED, True),
        ("5", "nobody", "2024-02-10", RESIGNED, None),
        ("6", "ann", None, RESIGNED, False),
        ("7", "ann", "2023-12-05", "terminate", True),
    ),
    "compensation": records(
        "comp_id employee_id effective_date salary currency compa_ratio",
        ("1", "ann", "2020-01-01", 200.0, "USD", 1.0),
        ("2", "ann", "2024-01-01", 250.0, "USD", 1.2),
        ("3", "bob", "2023-01-31", 80.0, "USD", 0.8),
        ("4", "cy", "2023-10-01", 50.0, "EUR", None),
    ),
    "performance_ratings": records(
        "rating_id employee_id review_date rating potential_flag",
        ("1", "ann", "2023-06-01", 5, "HIGH"),
        ("2", "bob", "2023-07-01", 3, "LOW"),
        ("3", "bob", "2023-07-01", 4, None),
        ("4", "bob", "2024-01-01", 9, "LOW"),
    ),
    "survey_responses": records(
        "survey_id employee_id survey_date enps_score response_category engagement_score",
        *[("1", "ann", "2023-11-02", 9, "PROMOTER", 5.0)] * 3,
        ("2", "dee", "2023-12-31", 6, "DETRACTOR", 1.0),
        ("3", "bob", "2023-10-01", 7, "PROMOTER", 4.0),
        ("4", "bob", "2023-10-02", None, "DETRACTOR", 2.0),
        ("5", "nobody", None, 11, None, None),
    ),
    "succession_plan": records(
        "succession_id employee_id successor_readiness_count is_critical_role",
        ("1", "ann", 0, True),
        ("2", "ann", 2, True),
        ("3", "bob", -1, True),
        ("4", "cy", None, True),
        ("5", "dee", 1, None),
    ),
}

# Maps a query name, followed by the columns to compare (all if omitted), to its expected rows.
EXPECTED = {
    "headcount_trend": [
        (NOV, 3, 1, 0, 1),
        (DEC, 4, 0, 0, 0),
        (JAN, 3, 0, 3, -3),
        (FEB, 2, 0, 1, -1),
    ],
    "workforce_kpis": [
        ("2023", 4, 3.5, 1, 0, 1, 0.0, 1 / 3.5),
        ("2024", 2, 2.5, 0, 4, -4, 1.6, 0.0),
        ("all", 2, 3.0, 1, 4, -3, 4 / 3, 1 / 3),
    ],
    "org_breakdown slice dept_name job_level headcount avg_headcount hires exits attrition_rate": [
        ("department", "Sales", None, 2, 2.25, 1, 2, 2 / 2.25),
        ("department", None, None, 0, 0.75, 0, 2, 2 / 0.75),
        ("level", None, "M1", 1, 1.0, 0, 0, 0.0),
        ("level", None, "IC1", 1, 1.25, 1, 2, 1.6),
        ("level", None, None, 0, 0.75, 0, 2, 2 / 0.75),
        ("both", "Sales", "M1", 1, 1.0, 0, 0, 0.0),
        ("both", "Sales", "IC1", 1, 1.25, 1, 2, 1.6),
        ("both", None, None, 0, 0.75, 0, 2, 2 / 0.75),
    ],
    "attrition_kpis": [(3, 1, (12 + 12 + 3) / 3, 1.0, 3.0, 1.0, 1 / 3)],
    "attrition_decomposition": [
        (date(2023, 6, 1), 0, 1, 0, 1),
        (JAN, 2, 0, 1, 3),
        (FEB, 0, 1, 0, 1),
        (None, 0, 1, 0, 1),
    ],
    "exit_tenure_histogram": [(-6, 1), (0, 1), (12, 2), (None, 2)],
    "attrition_by_performance": [(4, 2, 2, 12.0), (None, 4, 0, (-5 + 3) / 2)],
    "enps_turnover_trend": [
        (date(2023, 10, 1), 4, 50.0, 0, 3.5, 0.0),
        (JAN, 0, None, 4, 2.5, 1.6),
    ],
    "org_dimensions dimension member_id member_type": [
        ("department", "D1", None),
        ("department", "__NO_DEPT__", None),
        ("job", "J1", "IC1"),
        ("job", "J2", "M1"),
        ("location", "L1", None),
        ("location", "__NO_LOC__", "UNKNOWN"),
    ],
    "succession_coverage": [(3, 1, 1 / 3)],
    "span_of_control": [("ann", 3, 2.0), ("dee", 1, 2.0)],
    "enps_by_group": [
        *[(name, None, 7, 4, 1, 300 / 7) for name in ("overall", "location", "gender")],
        ("department", "D1", 6, 3, 1, 200 / 6),
        ("department", None, 1, 1, 0, 100.0),
    ],
    # The baseline weights ann and dee equally, regardless of ann's response count.
    "engagement_before_exit quarters_before_exit respondents responses enps engagement_score": [
        (None, 2, 4, 0.0, 3.0),
        (1, 1, 1, 100.0, 4.0),
        (0, 1, 1, -100.0, 2.0),
    ],
    "benchmark_check metric value verdict": [
        ("annual_attrition", 6 / 5 / 3, "FAIL"),
        ("regrettable_share", 0.5, "FAIL"),
        ("enps", 300 / 7, "FAIL"),
        ("compa_mean", 1.0, "PASS"),
        ("compa_std", stdev([1.2, 0.8]), "FAIL"),
        ("span_of_control", 2.0, "INFO"),
    ],
    "employee_analysis_frame": [("ann", 5, 1.2, True), ("bob", 3, 0.8, True)],
    "compensation_fact comp_id dept_id job_id job_level band_midpoint": [
        ("1", "D1", "J2", "M1", 200),
        ("2", "D1", "J2", "M1", 200),
        ("3", "D1", "J1", "IC1", 100),
        ("4", None, "J9", None, None),
    ],
    "rating_fact rating_id performance_rating job_id": [
        ("1", 5, "J2"),
        ("2", 3, "J1"),
        ("3", 4, "J1"),
        ("4", 9, "J1"),
    ],
    "survey_fact survey_id is_promoter dept_id": [
        *[("1", True, "D1")] * 3,
        ("2", False, "D1"),
        ("3", True, "D1"),
        ("4", False, "D1"),
        ("5", None, None),
    ],
    "market_adjusted_compa comp_id plain_ratio market_ratio": [
        ("1", 1.0, 1.0),
        ("2", 1.25, 1.1106),
        ("3", 0.8, 0.8),
        ("4", None, None),
    ],
    "raises_by_rating": [(2024, 5, 1, 25.0, 25.0)],
    "classify_scores source record_id category agrees": [
        *[("survey", "1", "PROMOTER", True)] * 3,
        ("survey", "2", "DETRACTOR", True),
        ("survey", "3", "PASSIVE", False),
        ("survey", "4", None, None),
        ("survey", "5", "PROMOTER", None),
        ("rating", "1", "HIGH", True),
        ("rating", "2", "MID", False),
        ("rating", "3", "HIGH", None),
        ("rating", "4", None, None),
    ],
    "rehires employee_id exit_type days_away": [("dee", RESIGNED, 138)],
    "events_from_roster employee_id event_type is_regrettable": [
        ("bob", RESIGNED, None),
        ("cy", "hire", False),
        ("cy", DISMISSED, False),
        ("dee", "hire", False),
    ],
    "event_timeline_check event_id problem": [
        ("1", "before_hire"),
        ("3", "same_day"),
        ("5", "unknown_employee"),
    ],
    "roster_event_reconciliation": [
        ("cy", "hire", date(2023, 10, 1), "roster"),
        ("cy", DISMISSED, date(2024, 1, 20), "roster"),
        ("cy", DISMISSED, date(2024, 1, 21), "log"),
        ("dee", RESIGNED, date(2023, 6, 30), "log"),
        ("nobody", RESIGNED, date(2024, 2, 10), "log"),
        ("ann", RESIGNED, None, "log"),
    ],
    "parity_row_diff": [
        ("ann", "changed", "gender,performance_tier"),
        ("bob", "only_b", None),
        ("dee", "only_a", None),
    ],
    # Tenure in months: ann 49.3 and dee 2.9 (right-censored); bob 11.0 and cy 3.7 (exited).
    "survival_by_segment segment segment_value employees exits median_months survival_12": [
        ("department", "D1", 3, 1, 11.0, 0.5),
        ("department", None, 1, 1, 3.7, 0.0),
        ("level", "M1", 1, 0, None, 1.0),
        ("level", "IC1", 2, 1, 11.0, 0.0),
        ("level", None, 1, 1, 3.7, 0.0),
        ("tier", "5", 1, 0, None, 1.0),
        ("tier", "4", 2, 1, 11.0, 0.0),
        ("tier", "2", 1, 1, 3.7, 0.0),
    ],
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    input_dir = write_input_tables(tmp_path_factory.mktemp("worked"), COMPANY)
    return lambda query_name: all_queries()[query_name](spark, input_dir)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_query_returns_expected_rows(result_of, case):
    query_name, *columns = case.split()
    assert_same_rows(
        result_of(query_name).select(columns or "*").collect(), EXPECTED[case]
    )


def test_rollforward_surfaces_duplicate_and_unknown_employee_exits(result_of):
    rollforward_df = result_of("headcount_rollforward").filter(
        f"month_start BETWEEN '{DEC}' AND '{FEB}'"
    )
    assert_same_rows(
        rollforward_df.collect(),
        [
            (DEC, "D1", 3, 0, 2, 2, 1),
            (DEC, None, 1, 0, 0, 1, 0),
            (JAN, "D1", 2, 0, 0, 2, 0),
            (JAN, None, 1, 0, 1, 0, 0),
            (FEB, "D1", 2, 0, 0, 2, 0),
            (FEB, None, 0, 0, 1, 0, 1),
        ],
    )


def test_distribution_check_fails_for_divergent_modal_ratings(result_of):
    """The two modal ratings are 3 and 5, whose expected proportions are 40% and 10%."""
    kl_observed = 0.5 * log(0.5 / 0.45) + 0.5 * log(0.5 / 0.3)
    kl_expected = 0.5 * log(2) + 0.4 * log(0.4 / 0.45) + 0.1 * log(0.1 / 0.3)
    row = result_of("distribution_check").filter("measure = 'modal_rating'").first()
    assert row[1:] == (2, pytest.approx(sqrt((kl_observed + kl_expected) / 2)), "FAIL")


def test_violation_samples_identify_invalid_rows(result_of):
    samples_df = result_of("violation_samples").filter("rule <> 'not_null'")
    assert_same_rows(
        samples_df.select("table_name", "rule", "row_key").collect(),
        [
            ("employees", "relationships", "cy"),
            ("workforce_events", "relationships", "5"),
            ("workforce_events", "unique", "3"),
            ("survey_responses", "relationships", "5"),
            ("survey_responses", "unique", "1"),
        ],
    )


def test_engagement_baseline_excludes_employee_with_exit_type_but_no_exit_date(
    spark, tmp_path
):
    tables = COMPANY | {"employees": [ROSTER[0] | {"exit_type": RESIGNED}]}
    assert all_queries()["engagement_before_exit"](
        spark, write_input_tables(tmp_path, tables)
    ).isEmpty()
