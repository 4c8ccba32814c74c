"""Tests that approximate reports stay within their documented error bounds."""

import math

import pytest

from crewledger.reports import engagement, queries
from tests.helpers import run_sql


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_have_rank_error_within_one_percent(spark, data_dir):
    _, groups = run_sql(
        """SELECT pay_band_id, year(effective_date), list(salary ORDER BY salary) FROM compensation
           WHERE currency = 'USD' AND salary > 0 AND effective_date IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.pay_percentiles_approx(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for band, year, salaries in groups:
        n, *estimates = actual[band, year]
        assert n == len(salaries) and estimates == sorted(estimates)
        for quantile, estimate in zip(
            (0.1, 0.25, 0.5, 0.75, 0.9), estimates, strict=True
        ):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n) + 1
            assert (
                salaries[max(min_rank, 1) - 1]
                <= estimate
                <= salaries[min(max_rank, n) - 1]
            )


def test_approx_respondent_counts_are_within_five_percent(spark, data_dir):
    _, groups = run_sql(
        """SELECT dept_id, period, count(*), count(DISTINCT employee_id)
           FROM (SELECT *, unnest([year(survey_date) || '-Q' || quarter(survey_date),
                                   year(survey_date)::VARCHAR, 'all']) AS period
                 FROM survey_responses WHERE survey_date IS NOT NULL)
           LEFT JOIN employees USING (employee_id) GROUP BY ALL""",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.survey_reach_approx(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for department, period, responses, respondents in groups:
        assert actual[department, period] == (
            responses,
            pytest.approx(respondents, rel=0.05, abs=2),
        )


def test_merged_sketches_deduplicate_respondents_at_high_cardinality(spark):
    responses = spark.range(800_000).selectExpr(
        "string(id % 200000) AS employee_id",
        "add_months(DATE '2024-01-01', 3 * (id DIV 200000)) AS survey_date",
        "'D' AS dept_id",
    )
    estimates = [
        row.respondents for row in engagement.estimate_survey_reach(responses).collect()
    ]
    assert estimates == pytest.approx([200_000] * 6, rel=0.02)
