"""Warehouse build that first quarantines invalid source rows."""

from collections.abc import Collection
from dataclasses import replace

from crewledger.plans.build import Warehouse
from crewledger.plans.gates import GatedBuildResult, gated_build
from crewledger.plans.relations import STAGING, BuildSettings
from crewledger.quality.quarantine import quarantine_staging
from crewledger.sources.files import join_path

SCREENED = "screened"


def screened_build(
    warehouse: Warehouse, settings: BuildSettings, only: Collection[str] | None = None
) -> GatedBuildResult:
    """Write valid source rows to ``<target>/screened``, and publish all relations or ``only`` some.

    Every published relation is tested. Only a staging view that still fails blocks its downstream
    relations; other failures, such as nulls from an unmatched lookup, are just reported.
    """
    screened_path = join_path(warehouse.target, SCREENED)
    quarantine_staging(settings.tables(warehouse.spark), screened_path)
    screened_settings = replace(settings, source=screened_path, roster="employees")
    return gated_build(
        warehouse, screened_settings, only, source_rules=(), blocking_layers=(STAGING,)
    )
