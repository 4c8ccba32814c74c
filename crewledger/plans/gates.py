"""Warehouse build with data tests as quality gates."""

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from crewledger.datatypes import BIGINT, STRING, build_schema
from crewledger.features.declaration import (
    FEATURE_MART,
    FEATURE_RULES,
    FEATURE_SCHEMA,
    TESTED_COLUMNS,
    check_coverage,
    check_features,
)
from crewledger.operators.frames import Tables, union_all
from crewledger.operators.rules import RowCount, Rule, Unique, run_rules
from crewledger.plans.build import Publisher, Warehouse
from crewledger.plans.relations import (
    BUILD_STEPS,
    LAYERS,
    RELATIONS,
    STAGING_VIEW_BY_TABLE,
    BuildSettings,
    Relation,
    select_relations,
    get_upstream_names,
)
from crewledger.quality.suites import CORE_RULES, SOURCE_RULES, STAGING_RULES
from crewledger.schemas import RAW_SCHEMAS
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize, working_files

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
FAILED_RULES_REPORT = "failed_rules"
RELATION_RULES = (
    *[replace(rule, table=STAGING_VIEW_BY_TABLE[rule.table]) for rule in STAGING_RULES],
    *CORE_RULES,
)


class RuleFailure(NamedTuple):
    """A failed rule and its number of violations."""

    table_name: str
    column_name: str
    rule: str
    failures: int

    def __str__(self) -> str:
        return f"{self.table_name}.{self.column_name} breaks {self.rule} {self.failures} times"


@dataclass(frozen=True)
class GatedBuildResult:
    """The status of each relation, the rule failures, and the row counts collected by the tests."""

    warehouse: Warehouse
    status: dict[str, str]
    failures: list[RuleFailure]
    row_counts: dict[str, int]

    def summary(self) -> DataFrame:
        """Return one row per relation with its status and row count (null if skipped)."""
        built = [name for name, status in self.status.items() if status != SKIPPED]
        uncounted = [name for name in built if name not in self.row_counts]
        counts = self.row_counts | self.warehouse.row_counts(uncounted)
        rows = [
            (name, status, counts.get(name)) for name, status in self.status.items()
        ]
        schema = build_schema(relation=STRING, status=STRING, row_count=BIGINT)
        return create_literal_df(self.warehouse.spark, rows, schema)

    def test_summary(self) -> DataFrame:
        """Return one row per relation with its layer and its row, test and failed test counts."""
        counts = {name: count for name, _, count in self.summary().collect()}
        tests = Counter(name for name, _ in list_declared_tests()) + Counter(
            [FEATURE_MART]
        )
        failed = Counter(failure.table_name for failure in self.failures)
        rows = [
            (RELATIONS[n].layer, n, counts[n], tests[n], failed[n]) for n in self.status
        ]
        schema = build_schema(
            layer=STRING,
            relation=STRING,
            row_count=BIGINT,
            rules=BIGINT,
            failed_rules=BIGINT,
        )
        return create_literal_df(self.warehouse.spark, rows, schema)


def list_declared_tests() -> list[tuple[str, str]]:
    """Return (relation, column) for every test except the feature mart's survey coverage test."""
    type_tests = [(FEATURE_MART, column) for column in FEATURE_SCHEMA.names]
    return type_tests + [
        (rule.table, rule.column) for rule in (*RELATION_RULES, *FEATURE_RULES)
    ]


def gated_build(
    warehouse: Warehouse,
    settings: BuildSettings,
    only: Collection[str] | None = None,
    source_rules: Sequence[Rule] = SOURCE_RULES,
    relation_rules: Sequence[Rule] = RELATION_RULES,
    blocking_layers: Collection[str] = LAYERS,
) -> GatedBuildResult:
    """Build the warehouse, testing each table before building its downstream relations.

    A relation is skipped, keeping its previous version, if an input was skipped or fails a rule
    as a source or in one of the ``blocking_layers``. A relation that fails its own rules is
    published but marked as failed. With ``only``, upstream dependencies are tested but not rebuilt.

    Failures are logged and stored in the warehouse's ``failed_rules`` report. Row-level rules on a
    core table are evaluated during the write, so only its key is read again. The scan that checks
    a published relation's key for uniqueness also provides its row count.
    """
    selected = select_relations(only)
    upstream = get_upstream_names(selected)
    with warehouse.publishing(settings, selected) as publisher:
        sources = upstream.intersection(RAW_SCHEMAS)
        raw_tables = (
            publisher.source.require(sources) if publisher.source else publisher.frames
        )
        failures = broken_rules(raw_tables, sources, source_rules)
        blocked, status, row_counts = (
            {failure.table_name for failure in failures},
            {},
            {},
        )
        for step in BUILD_STEPS:
            pending = [relation.name for relation in step if relation.name in upstream]
            ready = [
                name for name in pending if blocked.isdisjoint(RELATIONS[name].reads)
            ]
            step_failures, step_row_counts = _publish_and_test(
                publisher, ready, selected, relation_rules
            )
            status |= {name: PASSED if name in ready else SKIPPED for name in pending}
            status |= {failure.table_name: FAILED for failure in step_failures}
            blocked |= set(pending).difference(ready)
            blocked |= {
                name
                for name, *_ in step_failures
                if RELATIONS[name].layer in blocking_layers
            }
            failures += step_failures
            row_counts |= step_row_counts

        for failure in failures:
            log.info("%s", failure)
        schema = build_schema(
            table_name=STRING, column_name=STRING, rule=STRING, failures=BIGINT
        )
        report_df = create_literal_df(warehouse.spark, failures, schema)
        warehouse.report(FAILED_RULES_REPORT).replace(report_df.coalesce(1))
    return GatedBuildResult(
        warehouse, {r.name: status[r.name] for r in selected}, failures, row_counts
    )


def broken_rules(
    tables: Tables, names: Collection[str], rules: Sequence[Rule] = RELATION_RULES
) -> list[RuleFailure]:
    """Run all tests for the named tables in a single query and return the failures."""
    results = []
    if applicable_rules := [rule for rule in rules if rule.table in names]:
        results.append(run_rules(applicable_rules, tables))
    with working_files():
        if FEATURE_MART in names:
            results.append(_run_feature_tests(tables[FEATURE_MART]))
        if not results:
            return []
        failures_df = (
            union_all(results).filter("NOT passed").select(*RuleFailure._fields)
        )
        return sorted(map(RuleFailure._make, failures_df.collect()))


def _run_feature_tests(mart_df: DataFrame) -> DataFrame:
    """Test the feature mart, materializing it once since it is a view over all survey responses."""
    tested_columns = [name for name in mart_df.columns if name in TESTED_COLUMNS]
    materialized_df = materialize(mart_df.select(*tested_columns), "tested-features")
    coverage_df = check_coverage(materialized_df).selectExpr(
        "'engagement_score' AS column_name",
        "'coverage' AS rule",
        "total - non_null_count AS failures",
        "passed",
    )
    results_df = check_features(mart_df, materialized_df).unionByName(coverage_df)
    return results_df.selectExpr(f"'{FEATURE_MART}' AS table_name", "*")


def _publish_and_test(
    publisher: Publisher,
    ready: Sequence[str],
    selected: Sequence[Relation],
    rules: Sequence[Rule],
) -> tuple[list[RuleFailure], dict[str, int]]:
    """Publish the ready relations that are selected, and test all ready relations.

    Return the rule failures and the row count of each relation scanned for a uniqueness check.
    """
    violations = publisher.publish(
        [relation for relation in selected if relation.name in ready], rules
    )
    failures = [
        RuleFailure(rule.table, rule.column, rule.name, n)
        for rule, n in violations.items()
        if n
    ]
    remaining = [rule for rule in rules if rule not in violations]
    row_counts = {
        rule.table: 0
        for rule in remaining
        if isinstance(rule, Unique) and rule.table in ready
    }
    for result in broken_rules(
        publisher.frames, ready, [*remaining, *map(RowCount, row_counts)]
    ):
        if result.rule == RowCount.name:
            row_counts[result.table_name] = result.failures
        else:
            failures.append(result)
    return sorted(failures), row_counts
