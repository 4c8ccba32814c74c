"""Test that each query with a plain SQL equivalent returns the same schema and rows as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from crewledger.catalog import all_queries
from crewledger.plain_sql import has_plain_sql, load_plain_sql
from crewledger.sources.table import MissingTableError
from tests.helpers import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]

# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    expected_dtypes, expected_rows = run_sql(load_plain_sql(name), data_dir)
    assert result_df.dtypes == expected_dtypes
    assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))
    assert_same_rows(result_df.collect(), expected_rows)
    return len(expected_rows)


@pytest.fixture(scope="module")
def only_scalable_writes():
    """Check the plans of Parquet writes too, since a query that publishes returns only a scan."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, folder):
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(writer._df))
        original_write(writer, folder)

    with patch.object(DataFrameWriter, "parquet", check_plan_and_write):
        yield


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, messy_dir, empty_dir, only_scalable_writes):
    """Run the selected comparisons concurrently, since each uses only one core.

    The messy dataset uses a session with broadcast joins and partition coalescing disabled,
    in a different time zone.
    """
    stress_session = spark.newSession()
    stress_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    for key, value in NO_BROADCAST_OR_COALESCE_CONF.items():
        stress_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (stress_session, messy_dir),
        "empty": (spark, empty_dir),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in cases:
        session, data_dir = inputs[case["company"]]
        futures[case["name"], case["company"]] = pool.submit(
            check, session, case["name"], data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("company", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(checks, name, company):
    if (name, company) == ("raw_load_inferred", "empty"):
        assert isinstance(checks[name, company].exception(), MissingTableError)
    else:
        assert checks[name, company].result() > 0 or company == "empty"


def test_only_separately_tested_queries_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "attrition_backtest",
        "attrition_forecast",
        "attrition_risk_model",
        "fairness_audit",
        "pay_equity_regression",
        "pay_percentiles_approx",
        "retention_counterfactuals",
        "screened_warehouse_build",
        "staging_quarantine",
        "survey_reach_approx",
        "tenure_model_fit",
        "warehouse_catalog",
        "warehouse_refresh",
    }
