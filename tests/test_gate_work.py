"""Tests that a gated build avoids redundant scans when validating relations and counting rows."""

from datetime import date

import pytest

from crewledger.features.declaration import FEATURE_MART, check_coverage, check_features
from crewledger.operators.rules import (
    AcceptedRange,
    NotNull,
    Relationship,
    RowCount,
    Unique,
    run_rules,
)
from crewledger.plans.build import FrameCache, Warehouse
from crewledger.plans.gates import broken_rules, gated_build
from crewledger.plans.relations import HISTORY_TABLE, MARTS, RELATIONS, BuildSettings
from tests.helpers import measure_stage_metric, get_physical_plan, collect_sorted


@pytest.fixture(scope="module")
def built(spark, messy_dir, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("gated"), prefix=None)
    settings = BuildSettings(messy_dir, date(2025, 1, 1))
    return gated_build(warehouse, settings, source_rules=(), blocking_layers=())


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            ("a", 9),
            ("a", 9),
            (None, None),
            (None, 9),
            ("", 1),
            ("", 1),
            ("0,1", 1),
            ("0,1", 2),
        ],
    ],
)
def test_rules_and_row_count_share_one_scan(spark, rows):
    tables = {
        "t": spark.createDataFrame(rows, "id string, n long"),
        "parent": spark.range(2),
    }
    rules = [Unique("t", "id"), NotNull("t", "id"), NotNull("t", "n")]
    rules += [AcceptedRange("t", "n", 1, 5), Relationship("t", "n", "parent", "id")]
    results = run_rules([*rules, RowCount("t")], tables)
    assert get_physical_plan(results).count("Scan ExistingRDD[id") == 1
    count_result, *rule_results = collect_sorted(results)
    assert count_result[2:4] == (RowCount.name, len(rows))
    assert rule_results == collect_sorted(run_rules(rules, tables))


def test_summary_does_not_rescan_tables_with_validated_keys(spark, built):
    summary, records_read = measure_stage_metric(spark, built.summary, "inputRecords")
    assert dict(
        collect_sorted(summary, "relation", "row_count")
    ) == built.warehouse.row_counts(RELATIONS)
    uncounted = [
        HISTORY_TABLE,
        *(name for name in RELATIONS if RELATIONS[name].layer == MARTS),
    ]
    assert (
        records_read
        == measure_stage_metric(
            spark, lambda: built.warehouse.row_counts(uncounted), "inputRecords"
        )[1]
    )


def test_feature_mart_is_computed_once_for_all_checks(spark, built):
    frames = FrameCache(built.warehouse)
    mart = frames[FEATURE_MART]
    failures, records_read = measure_stage_metric(
        spark, lambda: broken_rules(frames, [FEATURE_MART]), "inputRecords"
    )
    rows, baseline_records_read = measure_stage_metric(
        spark, mart.collect, "inputRecords"
    )
    assert records_read <= baseline_records_read + 3 * len(rows)

    expected = collect_sorted(
        check_features(mart).filter("NOT passed"), "column_name", "rule", "failures"
    )
    if not (coverage := check_coverage(mart).first()).passed:
        expected.append(
            ("engagement_score", "coverage", coverage.total - coverage.non_null_count)
        )
    assert [failure[1:] for failure in failures] == sorted(expected)
