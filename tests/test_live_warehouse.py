"""Tests that catalog entries and mart views stay current and that updates clean up old data."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from crewledger.cli import COULD_NOT_RUN, OK, main
from crewledger.plans import live
from crewledger.plans.build import FrameCache, Warehouse
from crewledger.plans.gates import gated_build
from crewledger.plans.namespaces import get_qualified_name
from crewledger.plans.rebuild import rebuild_from_delivery
from crewledger.plans.refresh import refresh
from crewledger.plans.relations import RELATIONS, ROSTER_VIEW, BuildSettings
from crewledger.plans.screening import screened_build
from crewledger.session import run_concurrently
from crewledger.sources.delivery import Delivery
from crewledger.sources.folder import SourceColumnError
from crewledger.sources.names import CatalogNameConflictError, QualifiedName
from crewledger.sources.table import Table
from tests.helpers import (
    inject_write_failure,
    frame,
    collect_sorted,
    write_text_files,
    write_input_tables,
)
from tests.made_up import format_csv_lines, make_clean_company

DAY = date(2025, 1, 1)
FAR_FUTURE = datetime(2999, 1, 1)


def make_company_with_termination(size):
    company = make_clean_company(size)
    termination = {
        "event_id": "X",
        "event_date": date(2023, 8, 9),
        "event_type": "term_voluntary",
    }
    company["workforce_events"].append(company["workforce_events"][0] | termination)
    return company


@pytest.fixture
def warehouse(spark, tmp_path):
    instance = Warehouse(spark, tmp_path / "warehouse")
    source = write_input_tables(tmp_path / "source", make_company_with_termination(3))
    instance.build(BuildSettings(source, DAY, calendar_start=date(2023, 1, 1)))
    return instance


def assert_relations_are_current(warehouse):
    frames = FrameCache(warehouse)

    def is_current(name):
        return collect_sorted(
            warehouse.spark.table(get_qualified_name(warehouse, name))
        ) == collect_sorted(frames[name])

    assert run_concurrently(warehouse.spark, is_current, RELATIONS) == dict.fromkeys(
        RELATIONS, True
    )


@pytest.mark.parametrize("path", ["gated", "screened", "refreshed", "rebuilt"])
def test_every_publish_path_updates_catalog_and_deletes_unused_folders(
    spark, warehouse, tmp_path, path
):
    company = make_company_with_termination(5)
    if path == "rebuilt":
        files = {
            f"{table}.csv": format_csv_lines(table, rows)
            for table, rows in company.items()
        }
        delivery = Delivery.in_folder(
            spark, write_text_files(tmp_path / "delivery", files)
        )
        rebuild_from_delivery(delivery, warehouse.target, DAY)
    else:
        publish = {
            "gated": gated_build,
            "screened": screened_build,
            "refreshed": refresh,
        }[path]
        settings = BuildSettings(write_input_tables(tmp_path / "later", company), DAY)
        publish(Warehouse(spark, warehouse.target), settings)
    assert spark.table("core.fact_survey_responses").count() == 5
    assert_relations_are_current(warehouse)
    assert warehouse.unused_folders() == []


def test_mart_views_reflect_updates_without_redefinition(spark, warehouse, monkeypatch):
    dashboard_session = spark.newSession()

    def get_attrition_row():
        return dashboard_session.table("marts.v_attrition_analysis")[
            "dept_id", "tenure_months"
        ].first()

    def get_data_folders():
        return set(Path(warehouse.target).glob("*/*/data-*"))

    defined_views = []
    define_view = QualifiedName.define_view
    monkeypatch.setattr(
        QualifiedName,
        "define_view",
        lambda *args: defined_views.append(args[0].name) or define_view(*args),
    )
    updates = {"dept_id": "D2", "hire_date": date(2023, 7, 1)}
    roster_df = frame(
        spark,
        "employees",
        *[row | updates for row in make_clean_company(3)["employees"]],
    )
    assert (
        get_attrition_row() == ("D1", 3)
        and len(initial_folders := get_data_folders()) == 9
    )

    live.replace_raw_table(warehouse, "employees", roster_df.limit(1))
    live.replace_raw_table(warehouse, "employees", roster_df)
    assert (
        get_attrition_row() == ("D1", 1)
        and initial_folders < get_data_folders()
        and len(get_data_folders()) == 10
    )
    live.rebuild_core_table(warehouse, "fact_workforce_events")
    assert get_attrition_row() == ("D2", 1) and defined_views == ["raw.employees"] * 2
    assert [folder.parent.name for folder in initial_folders - get_data_folders()] == [
        "fact_workforce_events"
    ]

    # A loader is unaware of the warehouse but still updates the catalog before deleting old data.
    loaded_table = Table(spark, warehouse.table("employees").folder).replace(
        roster_df.limit(2)
    )
    loaded_table.free_own_folders()
    assert (
        spark.table(f"staging.{ROSTER_VIEW}").count() == 2
        and len(get_data_folders()) == 10
    )


def test_failed_or_rejected_replacement_leaves_data_unchanged(
    spark, warehouse, tidy_dir
):
    def run_replace(*args):
        return main(["replace", warehouse.target, *args], spark)

    roster_df = warehouse["employees"]
    with pytest.raises(Exception, match="stopped"):
        live.replace_raw_table(warehouse, "employees", inject_write_failure(roster_df))
    with pytest.raises(SourceColumnError, match="employees.gender is missing"):
        live.replace_raw_table(warehouse, "employees", roster_df.drop("gender"))
    assert run_replace("employees") == run_replace("v_monthly_hires") == COULD_NOT_RUN
    assert spark.table("marts.v_attrition_features").count() == 3

    assert run_replace("employees", "--rows", f"{tidy_dir}/employees.parquet") == OK
    assert spark.table("marts.v_attrition_features").count() == 12
    assert (
        run_replace("dim_date") == OK
        and spark.table("core.dim_date").count() == 2191 - 365
    )


def test_roster_overwritten_in_place_is_not_reported_as_unchanged(
    spark, warehouse, tmp_path
):
    larger_roster_path = Path(
        write_input_tables(tmp_path / "larger", make_clean_company(5)),
        "employees.parquet",
    )
    (tmp_path / "source" / "employees.parquet").write_bytes(
        larger_roster_path.read_bytes()
    )
    assert spark.table(f"staging.{ROSTER_VIEW}").count() == 5
    report = refresh(
        warehouse, BuildSettings(str(tmp_path / "source"), DAY, FAR_FUTURE)
    )
    changes = {row[0]: row[1:] for row in collect_sorted(report)}
    assert (
        changes[ROSTER_VIEW] == changes["v_attrition_features"] == (None, 5, None, None)
    )
    assert changes["dim_employee_snapshot"] == (3, 5, 0, 2)
    assert changes["stg_compensation"] == (3, 3, 0, 0)


def test_warehouses_are_isolated_and_preserve_unowned_views(
    spark, warehouse, tidy_dir, tmp_path
):
    def publish_roster(prefix):
        Warehouse(spark, tmp_path / "other", prefix).build(
            BuildSettings(tidy_dir, DAY), [ROSTER_VIEW]
        )

    publish_roster("dev_")
    publish_roster(None)
    assert [spark.table(f"{p}staging.{ROSTER_VIEW}").count() for p in ("", "dev_")] == [
        3,
        12,
    ]
    publish_roster("")
    assert spark.table(f"staging.{ROSTER_VIEW}").count() == 12
    assert (
        not spark.catalog.tableExists("core.dim_job")
        and warehouse["dim_job"].count() == 1
    )

    spark.sql("CREATE VIEW dev_marts.v_monthly_hires AS SELECT 'mine'")
    with pytest.raises(
        CatalogNameConflictError, match=re.escape("dev_marts.v_monthly_hires")
    ):
        Warehouse(spark, tmp_path / "refused", "dev_").build(
            BuildSettings(tidy_dir, DAY)
        )
    assert not (tmp_path / "refused").exists()
    assert collect_sorted(spark.table("dev_marts.v_monthly_hires")) == [("mine",)]
