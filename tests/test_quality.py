"""Tests for data quality rules, validation verdicts and the staging quarantine."""

from dataclasses import dataclass
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, udf

from crewledger.operators.rules import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Relationship,
    RowRule,
    Unique,
    run_rules,
)
from crewledger.quality import queries
from crewledger.quality.benchmarks import check_correlations, grade_metrics
from crewledger.quality.integrity import orphan_keys, find_underage_hires
from crewledger.quality.quarantine import QUARANTINED_EMPLOYEE
from crewledger.quality.suites import (
    CORE_RULES,
    EMPLOYEE_CHILD_TABLES,
    MANAGER_FOREIGN_KEY,
    SOURCE_RULES,
    STAGING_RULES,
)
from crewledger.quality.validation import validate
from crewledger.sources.folder import DataFolder
from crewledger.sources.table import MissingTableError, Table
from crewledger.warehouse.staging import stage_events, build_staging_views
from tests.helpers import (
    frame,
    sort_rows,
    get_physical_plan,
    collect_sorted,
    write_input_tables,
)


@dataclass(frozen=True)
class EvenValueRule(RowRule):
    name = "even"

    def is_broken(self):
        return col(self.column) % 2 == 1


def test_suites_have_no_duplicate_rules():
    sizes = [
        (len(suite), len(set(suite)))
        for suite in (SOURCE_RULES, STAGING_RULES, CORE_RULES)
    ]
    assert sizes == [(47, 47), (51, 51), (54, 54)]


@pytest.mark.parametrize(
    ("rule", "offenders", "failures"),
    [
        (NotNull("child", "n"), "e", 1),
        (Unique("child", "n"), "bc", 1),
        (AcceptedValues("child", "n", (1, 9)), "bc", 2),
        (AcceptedRange("child", "n", 1, 2), "d", 1),
        (AcceptedRange("child", "n", 2, 2, where="id <> 'd'"), "a", 1),
        (Relationship("child", "n", "parent", "id"), "bcd", 3),
        (EvenValueRule("child", "n"), "ad", 2),
    ],
)
def test_rule_counts_failures_and_returns_offending_rows(
    spark, rule, offenders, failures
):
    child_df = spark.createDataFrame(
        zip("abcde", [1, 2, 2, 9, None]), "id string, n int"
    )
    tables = {"child": child_df, "parent": spark.range(2).union(spark.range(2))}
    assert collect_sorted(rule.offending_rows(tables), "id") == [
        (key,) for key in offenders
    ]
    assert collect_sorted(run_rules([rule], tables)) == [
        ("child", "n", rule.name, failures, False)
    ]


def test_foreign_key_check_skips_missing_column(spark, tidy_dir):
    tables = DataFolder(spark, tidy_dir).raw_tables_as_stored()
    tables["employees"] = tables["employees"].drop("manager_id")
    assert collect_sorted(
        orphan_keys(tables).filter("verdict <> 'PASS'"), "column_name"
    ) == [("manager_id",)]
    assert collect_sorted(orphan_keys(tables, [MANAGER_FOREIGN_KEY])) == [
        ("employees", "manager_id", 0, 0, None, "SKIP")
    ]


def test_underage_hire_threshold_is_6574_days(spark):
    birth_date = date(2000, 1, 1)
    rows = [
        {"birth_date": birth_date, "hire_date": birth_date + timedelta(days)}
        for days in (6573, 6574)
    ]
    employees_df = frame(spark, "employees", *rows).drop("age_at_hire")
    assert collect_sorted(
        find_underage_hires(employees_df), "days_to_hire", "stated_under_age"
    ) == [(6573, False)]


def test_benchmarks_warn_above_80_percent_of_tolerance(spark):
    values = {"a": 38.0, "b": 39.0, "c": 39.5, "d": None, "e": 99.0}
    benchmarks = dict.fromkeys("abcd", (34.0, 5.0)) | {"e": (34.0, None)}
    graded_df = grade_metrics(
        spark.createDataFrame(values.items(), "metric string, value double"), benchmarks
    )
    assert [row[-1] for row in collect_sorted(graded_df)] == [
        "PASS",
        "WARN",
        "FAIL",
        "FAIL",
        "INFO",
    ]


def test_correlations_pass_fail_and_skip(spark):
    employees_df = spark.range(10).selectExpr(
        "string(id) AS employee_id",
        "id AS modal_rating",
        "double(id) AS latest_compa_ratio",
        "false AS is_terminated",
    )
    assert collect_sorted(
        check_correlations(employees_df, stage_events(frame(spark, "workforce_events")))
    ) == [
        ("rating_vs_compa", 10, 1.0, True, "PASS"),
        ("rating_vs_exit", 10, None, None, "FAIL"),
        ("rating_vs_regrettable", 0, None, None, "SKIP"),
    ]


def test_validation_fails_fast_on_missing_table(spark, tmp_path):
    Path(write_input_tables(tmp_path, {}), "jobs.parquet").unlink()
    with pytest.raises(MissingTableError, match="lacks jobs"):
        queries.dataset_validation(spark, str(tmp_path))


def reference_rule_violations(table_name, row, keys_by_table):
    """Return the labels of the rules a raw row violates, computed without Spark."""
    raw_column_names = {"performance_tier": "perf_tier", "performance_rating": "rating"}
    violations = set()
    for rule in (
        rule for rule in (*SOURCE_RULES, *STAGING_RULES) if rule.table == table_name
    ):
        match rule, row[raw_column_names.get(rule.column, rule.column)]:
            case _, None:
                is_violation = isinstance(rule, NotNull)
            case AcceptedValues(), value:
                is_violation = value not in rule.values
            case AcceptedRange(), value:
                is_violation = not rule.lowest <= value <= rule.highest
            case Relationship(), value:
                is_violation = value not in keys_by_table[rule.parent]
            case _:
                is_violation = False
        if is_violation:
            violations.add(f"{rule.column}.{rule.name}")
    return violations


def test_quarantine_matches_reference_implementation(
    spark, messy, messy_dir, as_if_large, tmp_path
):
    summary_df = queries.staging_quarantine(spark, messy_dir, str(tmp_path))
    rows_by_key = {
        table: {next(iter(row.values())): row for row in rows}
        for table, rows in messy.items()
    }
    quarantined_employee_ids, expected = set(), []
    for name in ("employees", *EMPLOYEE_CHILD_TABLES):
        violations = {
            key: reference_rule_violations(name, row, rows_by_key)
            for key, row in rows_by_key[name].items()
        }
        for key in (
            key
            for key, row in rows_by_key[name].items()
            if row["employee_id"] in quarantined_employee_ids
        ):
            violations[key].add(QUARANTINED_EMPLOYEE)
        invalid = {key: labels for key, labels in violations.items() if labels}
        quarantined_employee_ids = quarantined_employee_ids or set(invalid)
        input_count = len(messy[name])
        distinct_count = len(violations)
        expected.append(
            (
                name,
                input_count,
                input_count - distinct_count,
                len(invalid),
                distinct_count - len(invalid),
            )
        )

        table = Table(spark, tmp_path / name)
        assert {
            row[0]: set(row.broken_rules) for row in table.quarantine.read().collect()
        } == invalid
    assert collect_sorted(summary_df) == sort_rows(expected) and all(
        row[-1] for row in expected
    )
    clean_tables = DataFolder(spark, tmp_path).raw_tables_as_stored()
    results_df = run_rules(
        [*SOURCE_RULES, *STAGING_RULES],
        clean_tables | build_staging_views(clean_tables),
    )
    assert results_df.filter("NOT passed").isEmpty()


def test_core_tests_validate_persisted_tables(spark, tidy_dir, tmp_path):
    assert (
        queries.core_tests(spark, tidy_dir, str(tmp_path))
        .filter("NOT passed")
        .isEmpty()
    )
    fact_table = Table(spark, tmp_path / "core" / "fact_survey_responses")
    fact_table.replace(fact_table.read().replace(4.0, 6.0, "engagement_score"))
    results_df = queries.core_tests(spark, tidy_dir, str(tmp_path))
    assert all("/core/" in file for file in results_df.inputFiles())
    assert collect_sorted(results_df.filter("NOT passed")) == [
        ("fact_survey_responses", "engagement_score", "accepted_range", 12, False)
    ]


def test_suite_scans_each_table_at_most_twice(spark, as_if_large, messy_dir):
    plan = get_physical_plan(run_rules(SOURCE_RULES, DataFolder(spark, messy_dir)))
    assert 0 < plan.count("FileScan") <= 2 * len({rule.table for rule in SOURCE_RULES})


def test_validation_reads_each_survey_score_once(spark, tidy_dir):
    read_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_reads(score):
        read_count.add(1)
        return score

    raw_tables = DataFolder(spark, tidy_dir).raw_tables_as_stored()
    responses_df = raw_tables["survey_responses"]
    validate(
        {
            **raw_tables,
            "survey_responses": responses_df.withColumn(
                "enps_score", count_reads("enps_score")
            ),
        }
    )
    assert read_count.value == responses_df.count() > 0
