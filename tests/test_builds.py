"""Tests for warehouse builds, quality gates and rebuilds."""

from datetime import date

import pyarrow.parquet
import pytest

from crewledger.catalog import all_queries
from crewledger.operators.compare import count_changes
from crewledger.plain_sql import load_plain_sql
from crewledger.plans import queries, rebuild
from crewledger.plans.build import Warehouse
from crewledger.plans.gates import FAILED_RULES_REPORT, gated_build
from crewledger.plans.relations import BUILD_STEPS, RELATIONS, BuildSettings
from crewledger.schemas import RAW_SCHEMAS
from crewledger.sources.delivery import Delivery
from crewledger.sources.folder import DataFolder, SourceColumnError
from crewledger.sources.table import MissingTableError, Table
from tests.helpers import (
    assert_same_rows,
    collect_sorted,
    run_sql,
    simulate_new_run,
    write_text_files,
    write_input_tables,
)
from tests.made_up import format_csv_lines, make_clean_company

DAY = date(2025, 1, 1)


def test_build_steps_are_in_dependency_order():
    available = set(RAW_SCHEMAS)
    for step in BUILD_STEPS:
        assert all(available.issuperset(relation.reads) for relation in step)
        available.update(relation.name for relation in step)
    assert len(RELATIONS) == 19


def test_published_relations_match_reference_sql(spark, messy_dir, tmp_path):
    Warehouse(spark, tmp_path).build(BuildSettings(messy_dir, DAY))
    reference_queries = {
        "staging.stg_succession_plan": "succession_risk",
        "core.dim_date": "calendar_dimension",
        "core.fact_workforce_events": "event_fact",
        "core.fact_compensation_snapshot": "compensation_fact",
        "core.fact_performance_ratings": "rating_fact",
        "core.fact_survey_responses": "survey_fact",
        **{
            f"marts.{name}": name.removeprefix("v_")
            for name in RELATIONS
            if name.startswith("v_")
        },
    }
    for view, query_name in reference_queries.items():
        assert_same_rows(
            spark.table(view).collect(),
            run_sql(load_plain_sql(query_name), messy_dir)[1],
        )
    mart_input_files = Warehouse(spark, tmp_path)["v_attrition_analysis"].inputFiles()
    assert any("core/fact_workforce_events" in file for file in mart_input_files)


def test_rebuild_preserves_history_and_supports_selected_relations(
    spark, tidy_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    with pytest.raises(MissingTableError):
        warehouse.build(BuildSettings(tidy_dir, DAY), only=["v_attrition_features"])
    warehouse.build(BuildSettings(tidy_dir, DAY))
    counts = collect_sorted(warehouse.inventory())
    warehouse.build(BuildSettings(tidy_dir, DAY))
    assert collect_sorted(warehouse.inventory()) == counts

    updated_company = make_clean_company()
    updated_company["employees"][0]["dept_id"] = None
    updated_settings = BuildSettings(
        write_input_tables(tmp_path / "moved", updated_company), date(2024, 6, 1)
    )
    job_files = warehouse["dim_job"].inputFiles()
    warehouse.build(
        updated_settings,
        only=["stg_employees_current", "dim_employee_snapshot", "v_attrition_features"],
    )
    assert warehouse["dim_employee_snapshot"].count() == 13
    assert warehouse["v_attrition_features"].first().snapshot_date == date(2024, 6, 1)
    assert warehouse["v_workforce_overview"].count() == 1
    assert Warehouse(spark, warehouse.target)["dim_job"].inputFiles() == job_files


def test_gate_failure_skips_only_downstream_relations(spark, tidy_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    first_build = gated_build(warehouse, BuildSettings(tidy_dir, DAY))
    assert set(first_build.status.values()) == {"passed"} and not first_build.failures

    invalid_company = make_clean_company(size=20)
    invalid_company["performance_ratings"][0]["rating"] = 9
    invalid_company["survey_responses"] = invalid_company["survey_responses"][:11]
    invalid_company["locations"][0]["location_type"] = None
    source = write_input_tables(tmp_path / "damaged", invalid_company)
    second_build = gated_build(warehouse, BuildSettings(source, DAY))
    assert {
        name: status
        for name, status in second_build.status.items()
        if status != "passed"
    } == {
        "stg_performance_ratings": "failed",
        "fact_performance_ratings": "skipped",
        "v_attrition_analysis": "skipped",
        "dim_location": "failed",
        "v_attrition_features": "failed",
    }
    assert_same_rows(
        second_build.summary().collect(),
        run_sql(load_plain_sql("gated_warehouse_build"), source)[1],
    )
    assert Warehouse(spark, warehouse.target)["fact_performance_ratings"].count() == 12
    assert collect_sorted(
        warehouse.report(FAILED_RULES_REPORT).read(), "rule", "failures"
    ) == [
        ("accepted_values", 1),
        ("coverage", 9),
        ("not_null", 1),
    ]


def test_rebuild_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_delivery(size):
        files = {
            f"{table}.csv": format_csv_lines(table, rows)
            for table, rows in make_clean_company(size).items()
        }
        return Delivery.in_folder(
            spark, write_text_files(tmp_path / f"delivery{size}", files)
        )

    def rebuild_and_count_hires(delivery):
        warehouse = rebuild.rebuild_from_delivery(delivery, str(tmp_path / "out"), DAY)
        return warehouse["v_workforce_overview"].first().hire_count

    first_delivery = make_delivery(3)
    roster = Table(spark, tmp_path / "out" / "raw" / "employees")
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(Warehouse, "build", lambda *_: 1 / 0)
        rebuild_and_count_hires(first_delivery)
    loaded_parts = roster.parts()
    assert (
        rebuild_and_count_hires(first_delivery) == 3 and roster.parts() == loaded_parts
    )

    # A second delivery fails right after overwriting the raw tables, so the first must be reloaded.
    original_load = rebuild.load_with_quarantine
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(
            rebuild,
            "load_with_quarantine",
            lambda *a, **k: original_load(*a, **k) and 1 / 0,
        )
        rebuild_and_count_hires(make_delivery(5))
    assert roster.read().count() == 5
    assert rebuild_and_count_hires(first_delivery) == 3 and roster.read().count() == 3


def write_modified_roster(folder, transform):
    write_input_tables(folder, make_clean_company())
    file = folder / "employees.parquet"
    pyarrow.parquet.write_table(transform(pyarrow.parquet.read_table(file)), file)
    return str(folder)


def test_missing_source_column_fails_jobs_before_publishing(spark, tmp_path):
    source = write_modified_roster(
        tmp_path / "data", lambda table: table.drop(["exit_date", "manager_id"])
    )
    jobs, target = all_queries(), tmp_path / "out"
    with pytest.raises(SourceColumnError, match="employees.exit_date is missing"):
        jobs["workforce_kpis"](spark, source)
    for name in ("attrition_features", "warehouse_build", "screened_warehouse_build"):
        with pytest.raises(SourceColumnError, match="employees.exit_date is missing"):
            jobs[name](spark, source, str(target))
    assert not target.exists()
    skipped = jobs["orphan_keys"](spark, source).filter("verdict = 'SKIP'")
    assert collect_sorted(skipped, "column_name") == [("manager_id",)]


def test_source_schema_upcasts_narrower_types_and_rejects_incompatible_types(
    spark, tmp_path
):
    def read_with_tier_type(dtype):
        def cast_tier(table):
            return table.drop("perf_tier").append_column(
                "PERF_TIER", table["perf_tier"].cast(dtype)
            )

        return DataFolder(spark, write_modified_roster(tmp_path / dtype, cast_tier))[
            "employees"
        ]

    assert read_with_tier_type("int32").schema == RAW_SCHEMAS["employees"].toNullable()
    with pytest.raises(SourceColumnError, match="perf_tier is string, not bigint"):
        read_with_tier_type("string")


def test_selected_relation_is_rebuilt_only_if_upstream_checks_pass(spark, tmp_path):
    company = make_clean_company()
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    company["performance_ratings"][0]["rating"] = 9
    settings = BuildSettings(write_input_tables(tmp_path / "data", company), DAY)
    warehouse.build(settings)
    parts_before = {name: warehouse.table(name).parts() for name in RELATIONS}
    expected_status = {
        "fact_performance_ratings": "skipped",
        "fact_survey_responses": "passed",
    }
    assert gated_build(warehouse, settings, expected_status).status == expected_status
    rebuilt = [
        name
        for name in RELATIONS
        if warehouse.table(name).parts() != parts_before[name]
    ]
    assert rebuilt == ["fact_survey_responses"]


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_screened_build_publishes_all_relations_from_valid_rows(
    spark, tmp_path, request, folder
):
    report = queries.screened_warehouse_build(
        spark, request.getfixturevalue(folder), str(tmp_path)
    )
    rule_counts = dict(
        report.filter("row_count IS NOT NULL").groupBy("layer").sum("rules").collect()
    )
    assert rule_counts == {"staging": 51, "core": 54, "marts": 23}
    assert report.filter("relation RLIKE '^(stg|fact)' AND failed_rules > 0").isEmpty()

    responses = spark.table("core.fact_survey_responses")
    roster = spark.table("staging.stg_employees_current")
    quarantined_df = Table(
        spark, tmp_path / "screened" / "survey_responses"
    ).quarantine.read()
    assert quarantined_df.isEmpty() == responses.isEmpty() == (folder == "empty_dir")
    assert responses.join(quarantined_df, "survey_id").isEmpty()
    assert responses.join(roster, "employee_id", "anti").isEmpty()


def test_data_dictionary_describes_registered_relations(spark, messy, messy_dir):
    entries = {
        row[1:3]: row for row in queries.warehouse_catalog(spark, messy_dir).collect()
    }
    assert (
        len(entries) == 190
        and sum(row.tests for row in entries.values()) == 51 + 54 + 22
    )
    assert [key for key, row in entries.items() if not row.description] == []
    assert sum(row.mutability is not None for row in entries.values()) == 25
    assert entries["dim_employee_snapshot", "valid_to"].data_type == "timestamp_ntz"
    assert entries["v_attrition_features", "gender"][-3:-1] == ("immutable", 3)
    null_tier_count = sum(row["perf_tier"] is None for row in messy["employees"])
    assert (
        entries["stg_employees_current", "performance_tier"].null_rows
        == null_tier_count
        > 0
    )
    for layer, table_type in {
        "staging": "VIEW",
        "core": "EXTERNAL",
        "marts": "VIEW",
    }.items():
        assert {
            t.tableType for t in spark.catalog.listTables(layer) if t.namespace
        } == {table_type}


def test_refresh_preserves_history_and_counts_changes(spark, tmp_path):
    company = make_clean_company(size=4)
    transferred, rounded, stale, _ = company["employees"]
    company["mirror_employees"] = [
        transferred | {"dept_id": "D0"},
        rounded | {"compa_ratio": 1.0001},
        stale | {"compa_ratio": 1.1},
        stale | {"employee_id": "vanished"},
    ]
    source = write_input_tables(tmp_path / "data", company)
    target = str(tmp_path / "warehouse")
    changes = {
        row[0]: row[1:]
        for row in collect_sorted(queries.warehouse_refresh(spark, source, target))
    }
    assert changes["stg_employees_current"] == (4, 4, 3, 3)
    assert changes["dim_employee_snapshot"] == (4, 6, 1, 3)
    assert (
        changes["fact_survey_responses"]
        == changes["v_attrition_features"]
        == (4, 4, 2, 2)
    )
    assert changes["dim_date"] == (2191, 2191, 0, 0)
    assert Warehouse(spark, target).unused_folders() == []

    simulate_new_run()
    rerun_changes = queries.warehouse_refresh(spark, source, target)
    assert rerun_changes.filter("rows_removed + rows_added > 0").isEmpty()
    assert len(Warehouse(spark, target).unused_folders()) == 9


def test_republishing_points_catalog_entries_at_new_data(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's a warehouse")
    names = (
        "staging.stg_compensation",
        "marts.v_attrition_features",
        "core.dim_employee_snapshot",
    )
    for size, version_count in ((2, 2), (3, 4)):
        company = make_clean_company(size)
        company["employees"][0]["manager_id"] = str(size)
        warehouse.build(
            BuildSettings(write_input_tables(tmp_path / str(size), company), DAY)
        )
        assert [spark.table(name).count() for name in names] == [
            size,
            size,
            version_count,
        ]


def test_count_changes_matches_duplicates_one_to_one_within_tolerance(spark):
    before = [("a", 1.0)] * 3 + [("a", 5.0), (None, None), ("b", None), ("c", 2.0)]
    after = [("a", 1.0005)] * 2 + [("a", 1.0), ("a", 7.0), (None, None), ("b", 0.0)]
    dfs = [
        spark.createDataFrame(rows, "key string, value double")
        for rows in (before, after)
    ]
    assert count_changes(*dfs, tolerance=0.001) == (7, 6, 3, 2)
