"""Tests for feature snapshots, the feature store and the parity check."""

import re
from datetime import date
from functools import partial
from math import log, sqrt

import pytest
from pyspark.sql.functions import explode, lit

from crewledger.features import queries
from crewledger.features.declaration import (
    SchemaDriftError,
    check_coverage,
    check_features,
)
from crewledger.features.drift import feature_drift
from crewledger.features.parity import compare_profiles
from crewledger.features.snapshots import features_of, resolve_snapshot_date
from crewledger.features.store import SQL_TABLE_NAME, FeatureStore
from crewledger.sources.names import QualifiedName
from crewledger.warehouse.staging import load_staging
from tests.helpers import (
    assert_same_rows,
    inject_write_failure,
    get_physical_plan,
    collect_sorted,
    write_input_tables,
)

DAY = date(2024, 1, 1)
DATES = [date(2020, 1, 1), DAY, date(2025, 1, 1)]


@pytest.fixture
def build(spark, tidy_dir):
    return partial(features_of, load_staging(spark, tidy_dir))


@pytest.mark.parametrize("given", [None, "", " "])
def test_snapshot_date_defaults_to_one_year_ago(given):
    assert resolve_snapshot_date(given, today=date(2024, 2, 29)) == date(2023, 2, 28)
    assert resolve_snapshot_date("2024-01-01") == resolve_snapshot_date(DAY) == DAY


def test_label_window_excludes_start_and_includes_end(spark, tmp_path):
    employees = [
        {
            "employee_id": exit_date,
            "hire_date": "2020-01-01",
            "exit_date": exit_date,
            "exit_type": "term_voluntary",
        }
        for exit_date in ("2024-01-01", "2025-01-01", "2025-01-02")
    ]
    features = features_of(
        load_staging(spark, write_input_tables(tmp_path, {"employees": employees})),
        [DAY],
    )
    assert collect_sorted(
        features, "employee_id", "voluntary_exit_label", "successor_count"
    ) == [
        ("2025-01-01", True, 0),
        ("2025-01-02", False, 0),
    ]


def test_enps_rounds_halves_away_from_zero(spark, tmp_path):
    responses = {
        "up": ["PROMOTER"] + ["PASSIVE"] * 7,
        "down": ["DETRACTOR"] + [None] * 7,
        "silent": [],
    }
    tables = {
        "employees": [
            {"employee_id": employee_id, "hire_date": "2020-01-01"}
            for employee_id in responses
        ],
        "survey_responses": [
            {
                "employee_id": employee_id,
                "survey_date": DAY,
                "response_category": category,
            }
            for employee_id, categories in responses.items()
            for category in categories
        ],
    }
    features = features_of(
        load_staging(spark, write_input_tables(tmp_path, tables)), [DAY]
    )
    assert dict(collect_sorted(features, "employee_id", "enps")) == {
        "up": 13,
        "down": -13,
        "silent": None,
    }


def test_point_in_time_features_do_not_leak_future_records(
    spark, messy, messy_dir, tmp_path
):
    cutoff = date(2024, 10, 1)
    date_columns = {
        "compensation": "effective_date",
        "performance_ratings": "review_date",
        "survey_responses": "survey_date",
        "roster_extracts": "extracted_at",
    }
    tables_as_of = {
        table: [
            row
            for row in messy[table]
            if row[column] and str(row[column])[:10] <= str(cutoff)
        ]
        for table, column in date_columns.items()
    }
    as_of_df = queries.point_in_time_features(
        spark, write_input_tables(tmp_path, messy | tables_as_of), [cutoff]
    )
    assert_same_rows(
        as_of_df.collect(),
        queries.point_in_time_features(spark, messy_dir, [cutoff]).collect(),
    )


def test_schema_drift_is_reported_and_blocks_publishing(spark, build, tmp_path):
    drifted = (
        build([DAY]).drop("gender").withColumns({"enps": lit(1.5), "extra": lit(1)})
    )
    assert collect_sorted(
        check_features(drifted).filter("NOT passed"), "column_name", "rule"
    ) == [
        ("enps", "data_type"),
        ("extra", "declared"),
        ("gender", "data_type"),
    ]
    store = FeatureStore(spark, tmp_path)
    with pytest.raises(SchemaDriftError, match="enps is double, not bigint"):
        store.write(drifted, [DAY])
    assert store.dates() == []


@pytest.mark.parametrize(
    ("scored", "total", "passed"), [(3, 5, True), (2, 5, False), (0, 0, True)]
)
def test_coverage_requires_sixty_percent_non_null(spark, scored, total, passed):
    features = spark.range(total).selectExpr(
        f"if(id < {scored}, 3.0D, NULL) AS engagement_score"
    )
    assert check_coverage(features).first().passed is passed


def test_interrupted_backfill_resumes_with_missing_dates(spark, build, tmp_path):
    store = FeatureStore(spark, tmp_path)
    with pytest.raises(Exception, match="stopped"):
        store.backfill(
            lambda dates: (
                inject_write_failure(build(dates))
                if DATES[2] in dates
                else build(dates)
            ),
            DATES,
            dates_per_pass=2,
        )
    assert store.dates() == DATES[:2]
    assert store.backfill(build, DATES) == DATES[2:]
    assert store.read(DATES[:1]).count() == 0
    assert_same_rows(store.read().collect(), build(DATES).collect())


def test_rebuilding_one_date_does_not_rewrite_other_partitions(spark, build, tmp_path):
    store = FeatureStore(spark, tmp_path)
    store.backfill(build, DATES)
    files = store.read(DATES[2:]).inputFiles()
    store.backfill(
        lambda dates: build(dates).filter("employee_id = 'E01'"), [DAY], rebuild=True
    )
    assert store.read([DAY]).count() == 1 and store.table.unused_folders() == []
    assert store.read(DATES[2:]).inputFiles() == files and all(
        "2025-01-01" in f for f in files
    )
    with pytest.raises(ValueError, match="other dates"):
        store.write(build(DATES), [DAY])


def test_registered_table_prunes_partitions_and_reflects_store_writes(
    spark, build, tmp_path
):
    def count_rows_by_date():
        return dict(
            spark.table(SQL_TABLE_NAME).groupBy("snapshot_date").count().collect()
        )

    store = FeatureStore(spark, tmp_path / "it's a store")
    store.backfill(build, DATES[:2])
    store.register()
    store.backfill(build, DATES)
    assert count_rows_by_date() == {DAY: 12, DATES[2]: 12}
    snapshot_df = spark.sql(
        f"SELECT * FROM {SQL_TABLE_NAME} WHERE snapshot_date = '2025-01-01'"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*snapshot_date#\d+ = 2025-01-01",
        get_physical_plan(snapshot_df),
    )
    assert collect_sorted(snapshot_df, *store.read().columns) == collect_sorted(
        store.read(DATES[2:])
    )
    assert len(snapshot_df.inputFiles()) == len(store.read(DATES[2:]).inputFiles())
    assert QualifiedName(spark, SQL_TABLE_NAME).tags()["enps"] == "mutable"

    store.write(build([DAY]).limit(1), DATES)
    assert count_rows_by_date() == {DAY: 1}
    FeatureStore(spark, tmp_path / "another").register()
    store.backfill(build, DATES, rebuild=True)
    assert count_rows_by_date() == {} and store.read().count() == 24


def test_feature_drift_handles_bin_edges_nulls_and_empty_snapshots(spark, build):
    def make_snapshot(snapshot_date, *ratios):
        ratio = explode(lit(list(ratios)).cast("array<double>"))
        template_df = (
            build([DAY]).limit(1).withColumn("snapshot_date", lit(snapshot_date))
        )
        return template_df.withColumn("compa_ratio", ratio)

    # 0.98 is exactly 14 bins of width 0.07, but floating-point division gives slightly less. The
    # proportions for that bin and for nulls go from (1, 0) to (1/2, 1/2), with mean (3/4, 1/4).
    features = make_snapshot(DAY, 0.98, 1.04).union(make_snapshot(DATES[2], 1.0, None))
    js_distance = sqrt((log(4 / 3) + log(2 / 3) / 2 + log(2) / 2) / 2)
    drift = feature_drift(features, DAY, DATES).filter(
        "feature IN ('compa_ratio', 'gender')"
    )
    expected = [
        (DATES[0], "compa_ratio", 0, 0, None, "SKIP"),
        (DATES[0], "gender", 0, 0, None, "SKIP"),
        (DATES[2], "compa_ratio", 2, 1, js_distance, "FAIL"),
        (DATES[2], "gender", 2, 0, 0.0, "PASS"),
    ]
    assert_same_rows(drift.collect(), expected, tolerance=1e-6)


def test_extract_selects_columns_by_stored_tags(spark, build, tmp_path):
    FeatureStore(spark, tmp_path).backfill(build, [DAY])
    extract = FeatureStore(spark, tmp_path).extract(DAY, ["slowly_mutable"])
    assert extract.columns == [
        "employee_id",
        "snapshot_date",
        "tenure_months",
        "is_critical_role",
    ]
    with pytest.raises(ValueError, match="unknown tags"):
        FeatureStore(spark, tmp_path).extract(DAY, ["changeable"])


def test_parity_compares_counts_exactly_and_doubles_with_relative_tolerance(spark):
    schema = "close double, far double, absent double, count long, no_count long"
    left_df = spark.createDataFrame([(1000.0, 1000.0, None, 100_000, None)], schema)
    right_df = spark.createDataFrame([(1000.5, 1001.0, 0.0, 100_001, 0)], schema)
    mismatched = compare_profiles(left_df, right_df).filter("verdict = 'MISMATCH'")
    assert collect_sorted(mismatched, "metric") == [("count",), ("far",), ("no_count",)]
