"""Entry points that run warehouse builds on a directory of input tables.

Each publishes under ``target``, which defaults to a new scratch directory.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.frames import union_all
from crewledger.periods import MIRROR_TIME, ROSTER_TIME, SNAPSHOT_DATE
from crewledger.plans import live
from crewledger.plans.build import Warehouse
from crewledger.plans.dictionary import build_data_dictionary
from crewledger.plans.gates import gated_build
from crewledger.plans.rebuild import rebuild_from_delivery
from crewledger.plans.refresh import refresh
from crewledger.plans.relations import RELATIONS, BuildSettings
from crewledger.plans.screening import screened_build
from crewledger.schemas import RAW_SCHEMAS
from crewledger.session import run_concurrently
from crewledger.sources.delivery import Delivery
from crewledger.sources.folder import DataFolder
from crewledger.sources.scratch import new_scratch_path


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish every layer, register it in the catalog, and return the published row counts."""
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    warehouse.build(BuildSettings(data_dir, snapshot_date))
    return warehouse.inventory()


def gated_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the relations whose upstream tests pass, and return each relation's status."""
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    return gated_build(warehouse, BuildSettings(data_dir, snapshot_date)).summary()


def delivery_rebuild(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build a warehouse from only the directory's CSV delivery, and return its overview mart."""
    delivery = Delivery.of_lines(DataFolder(spark, data_dir)["landing_lines"])
    target = target or new_scratch_path(spark, "warehouse")
    return rebuild_from_delivery(delivery, target, snapshot_date, accept_damaged=True)[
        "v_workforce_overview"
    ]


def screened_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Quarantine invalid rows, publish the warehouse from the valid ones, and test it."""
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    return screened_build(
        warehouse, BuildSettings(data_dir, snapshot_date), only
    ).test_summary()


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the warehouse to the catalog and return a data dictionary of all its columns."""
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    warehouse.build(BuildSettings(data_dir, snapshot_date))
    return build_data_dictionary(warehouse)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = ROSTER_TIME,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Refresh a warehouse from the current roster and return the change counts.

    A warehouse that is not fully published first gets an initial load from ``mirror_employees``.
    """
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    if not all(map(warehouse.is_published, RELATIONS)):
        warehouse.build(
            BuildSettings(
                data_dir, snapshot_date, MIRROR_TIME, roster="mirror_employees"
            )
        )
    return refresh(warehouse, BuildSettings(data_dir, snapshot_date, run_time))


def live_marts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Query the marts through the catalog after each of three stages.

    The stages are the initial build from ``mirror_employees``, replacing the roster, and rebuilding
    the events fact table.
    """
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    mirror_tables = DataFolder(spark, data_dir, roster="mirror_employees").require(
        RAW_SCHEMAS
    )
    roster_df = DataFolder(spark, data_dir)["employees"]

    def query_dashboard(stage: int) -> DataFrame:
        return live.query_department_months(warehouse).selectExpr(
            f"{stage}L AS stage", "*"
        )

    run_concurrently(
        spark,
        lambda name: warehouse.table(name).replace(mirror_tables[name]),
        RAW_SCHEMAS,
    )
    warehouse.build(BuildSettings(live.get_managed_raw_path(warehouse), snapshot_date))
    initial_df = query_dashboard(1)
    live.replace_raw_table(warehouse, "employees", roster_df)
    reloaded_df = query_dashboard(2)
    live.rebuild_core_table(warehouse, "fact_workforce_events")
    return union_all([initial_df, reloaded_df, query_dashboard(3)])
