"""Single-table updates to a published warehouse while dashboards query it through the catalog."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from crewledger.plans.build import Warehouse
from crewledger.plans.namespaces import reading_by_name
from crewledger.plans.relations import CORE, RAW, RELATIONS, BuildSettings
from crewledger.schemas import RAW_SCHEMAS
from crewledger.sources.files import join_path
from crewledger.sources.folder import conform_to_schema
from crewledger.sources.scratch import materialize

DEPARTMENT_MONTHS_SQL = """
WITH activity AS (
    SELECT month_start, dept_id, sum(headcount) AS headcount,
           sum(hire_count) AS hires, sum(total_term_count) AS exits
    FROM {v_workforce_overview} GROUP BY ALL
), leavers AS (
    SELECT exit_month, dept_id, avg(tenure_months) AS avg_tenure_months
    FROM {v_attrition_analysis} GROUP BY ALL
)
SELECT activity.*, avg_tenure_months
FROM activity LEFT JOIN leavers ON exit_month = month_start AND leavers.dept_id <=> activity.dept_id
"""


def get_managed_raw_path(warehouse: Warehouse) -> str:
    """Return the directory of the raw tables managed by the warehouse."""
    return join_path(warehouse.target, RAW)


def replace_raw_table(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Replace a raw table with ``df``, without cleaning it.

    Views reflect the new data immediately; core tables are not rebuilt. The data is stored inside
    the warehouse, so the original source directory is never modified. Nothing changes until the
    write completes, or if ``df`` is missing a declared column.
    """
    if name not in RAW_SCHEMAS:
        raise ValueError(f"{name} is not a raw table")
    warehouse.definition(name)
    with warehouse.publishing(
        BuildSettings(get_managed_raw_path(warehouse), None)
    ) as publisher:
        warehouse.table(name).replace(conform_to_schema(df, name, "the replacement"))
        publisher.adopt([name])


def rebuild_core_table(
    warehouse: Warehouse, name: str, run_time: datetime | None = None
) -> None:
    """Rebuild one core table from its current inputs, using the dates from its last build.

    The history table is merged as of ``run_time`` (default: now) rather than overwritten.
    """
    if name not in RELATIONS or RELATIONS[name].layer != CORE:
        raise ValueError(f"{name} is not a core table")
    settings = warehouse.settings_of(name)
    warehouse.build(
        replace(settings, run_time=run_time or settings.run_time), only=[name]
    )


def query_department_months(warehouse: Warehouse) -> DataFrame:
    """Run the dashboard query via the catalog, materialized so later updates do not affect it."""
    with reading_by_name(warehouse) as names:
        return materialize(
            warehouse.spark.sql(DEPARTMENT_MONTHS_SQL.format(**names)), "dashboard"
        )
