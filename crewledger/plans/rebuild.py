"""Restartable job that rebuilds the warehouse, from a CSV delivery to published marts."""

import logging
from datetime import date
from functools import partial

from crewledger.ingest.lines import validate_delivery
from crewledger.ingest.loads import load_with_quarantine
from crewledger.operators.rules import run_rules
from crewledger.plans.build import Warehouse
from crewledger.plans.live import get_managed_raw_path
from crewledger.plans.namespaces import register
from crewledger.plans.relations import LAYERS, RELATIONS, BuildSettings
from crewledger.quality.suites import SOURCE_RULES
from crewledger.sources.delivery import Delivery
from crewledger.sources.files import Journal, join_path
from crewledger.sources.folder import DataFolder

log = logging.getLogger(__name__)

SOURCE_TESTS_REPORT = "source_tests"


def rebuild_from_delivery(
    delivery: Delivery,
    target: str,
    snapshot_date: date,
    accept_damaged: bool = False,
    prefix: str | None = "",
) -> Warehouse:
    """Load the delivery into ``<target>/raw``, test it, and build the warehouse from it.

    Invalid lines are quarantined and test results are stored in the ``source_tests`` report;
    neither bad lines nor failed tests stop the job. Each stage is checkpointed, so a rerun with the
    same delivery and date resumes after the last completed stage. A different delivery or date
    starts from the beginning.

    An invalid header or a missing table file fails the job before anything is overwritten, unless
    ``accept_damaged`` is set.
    """
    spark = delivery.spark
    warehouse = Warehouse(spark, target, prefix)
    settings = BuildSettings(get_managed_raw_path(warehouse), snapshot_date)

    def load_raw_tables() -> None:
        lines_df = (
            delivery.lines() if accept_damaged else validate_delivery(delivery.lines())
        )
        load_with_quarantine(lines_df, settings.source, last_per_key=True)

    def run_source_tests() -> None:
        results_df = run_rules(SOURCE_RULES, DataFolder(spark, settings.source))
        warehouse.report(SOURCE_TESTS_REPORT).replace(results_df)

    def build_layer(layer: str) -> None:
        warehouse.build(
            settings, [name for name in RELATIONS if RELATIONS[name].layer == layer]
        )

    stages = {
        "load": load_raw_tables,
        "test": run_source_tests,
        **{name: partial(build_layer, name) for name in LAYERS},
    }
    journal = Journal(spark, join_path(target, "_rebuild"))
    run_id = f"{delivery.fingerprint}@{snapshot_date}"
    checkpoint = journal.latest()
    finished = (
        checkpoint["finished"] if checkpoint and checkpoint["run"] == run_id else []
    )
    if not finished:
        # Checkpoint before any table changes, so the previous run no longer counts as complete.
        journal.append({"run": run_id, "finished": finished})
    for name, stage in stages.items():
        if name in finished:
            log.info("stage %s had already finished", name)
            continue
        stage()
        finished.append(name)
        journal.append({"run": run_id, "finished": finished})
    # If an earlier application finished every stage, this one has not registered anything yet.
    register(warehouse)
    return warehouse
