"""Quarantine invalid staging rows to keep them out of the core layer without failing the build."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)

from crewledger.datatypes import BIGINT, STRING, build_schema
from crewledger.operators.frames import Tables
from crewledger.operators.rules import Relationship, RowRule, Rule
from crewledger.operators.skew import lookup
from crewledger.quality.suites import EMPLOYEE_CHILD_TABLES, SOURCE_RULES, STAGING_RULES
from crewledger.schemas import RAW_SCHEMAS
from crewledger.session import run_concurrently
from crewledger.sources.files import join_path
from crewledger.sources.literals import create_literal_df
from crewledger.sources.table import PendingWrite, Table
from crewledger.warehouse.staging import (
    RAW_COLUMN_NAMES,
    STAGE_BY_TABLE,
    build_staging_views,
)

QUARANTINED_EMPLOYEE = "employee_id.quarantined_employee"

_SUMMARY_SCHEMA = build_schema(
    table_name=STRING,
    input_rows=BIGINT,
    repeated_rows=BIGINT,
    quarantined_rows=BIGINT,
    clean_rows=BIGINT,
)


def quarantine_staging(
    raw_tables: Tables,
    target: str,
    rules: Sequence[Rule] = (*SOURCE_RULES, *STAGING_RULES),
) -> dict[str, Table]:
    """Deduplicate and validate the six staging tables, and write them under ``target``.

    Invalid rows go to each table's quarantine with their ``broken_rules``. Child records of a
    quarantined employee are also quarantined, so the clean tables contain no orphans. The clean
    tables use the raw columns and the lookup tables are written alongside them, so any job can use
    ``target`` as its source.
    """
    lookups = {
        name: raw_tables[name] for name in RAW_SCHEMAS if name not in STAGE_BY_TABLE
    }
    views = build_staging_views(raw_tables)
    spark = views["employees"].sparkSession
    tables = {name: Table(spark, join_path(target, name)) for name in views}

    def validate_and_write(
        name: str, employee_status: DataFrame | None = None
    ) -> PendingWrite:
        df, violations = views[name], {}
        if employee_status is not None:
            df = lookup(df, employee_status, "employee_id")
            violations[QUARANTINED_EMPLOYEE] = col("_held_back")
        for rule in (rule for rule in rules if rule.table == name):
            label = f"{rule.column}.{rule.name}"
            if isinstance(rule, RowRule):
                violations[label] = violations.get(label, lit(False)) | rule.is_broken()
            elif rule == Relationship(name, "employee_id", "employees", "employee_id"):
                violations[label] = isnull("_held_back") & isnotnull("employee_id")
            elif isinstance(rule, Relationship):
                df = rule.with_verdict(df, raw_tables, f"_orphan_{rule.column}")
                violations[label] = col(f"_orphan_{rule.column}")
        return _split_valid_invalid(
            tables[name], df, RAW_SCHEMAS[name].names, violations
        )

    roster = validate_and_write("employees").read()
    employee_status = roster.selectExpr(
        "employee_id", "size(broken_rules) > 0 AS _held_back"
    )
    run_concurrently(
        spark,
        lambda name: validate_and_write(name, employee_status),
        EMPLOYEE_CHILD_TABLES,
    )
    run_concurrently(
        spark,
        lambda name: Table(spark, join_path(target, name)).replace(lookups[name]),
        lookups,
    )
    return tables


def summarize_quarantine(raw_tables: Tables, tables: dict[str, Table]) -> DataFrame:
    """Return the input, duplicate, quarantined and clean row counts for each table."""
    spark = raw_tables["employees"].sparkSession

    def count_rows(name: str) -> tuple:
        dfs = (raw_tables[name], tables[name].quarantine.read(), tables[name].read())
        input_count, quarantined_count, clean_count = (df.count() for df in dfs)
        return (
            name,
            input_count,
            input_count - quarantined_count - clean_count,
            quarantined_count,
            clean_count,
        )

    return create_literal_df(
        spark, run_concurrently(spark, count_rows, tables).values(), _SUMMARY_SCHEMA
    )


def _split_valid_invalid(
    table: Table, df: DataFrame, columns: list[str], violations: dict[str, Column]
) -> PendingWrite:
    labels = concat_ws(
        ",", *[when(condition, label) for label, condition in violations.items()]
    )
    labeled_df = (
        df.withColumn("broken_rules", labels)
        .withColumnsRenamed(RAW_COLUMN_NAMES)
        .select(*columns, "broken_rules")
        .distinct()
        .withColumn("broken_rules", array_remove(split("broken_rules", ","), ""))
    )
    pending_write = PendingWrite(
        table, labeled_df, expr("if(size(broken_rules) = 0, 'clean', 'quarantined')")
    )
    table.quarantine.publish(pending_write, split="quarantined")
    table.publish(pending_write, split="clean", columns=columns)
    return pending_write
