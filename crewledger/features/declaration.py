"""The feature mart's data contract and the checks that enforce it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from crewledger.datatypes import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, build_schema
from crewledger.operators.compare import diff_schemas
from crewledger.operators.frames import alias_columns
from crewledger.operators.rules import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Unique,
    run_rules,
)
from crewledger.operators.tags import IMMUTABLE, LABEL, MUTABLE, SLOWLY_MUTABLE
from crewledger.schemas import GENDERS
from crewledger.sources.literals import create_literal_df

FEATURE_MART = "v_attrition_features"

# The mart's columns, in order, with their types and mutability tags.
_COLUMNS = {
    "employee_id": (STRING, IMMUTABLE),
    "snapshot_date": (DATE, IMMUTABLE),
    "tenure_months": (BIGINT, SLOWLY_MUTABLE),
    "performance_tier": (STRING, MUTABLE),
    "compa_ratio": (DOUBLE, MUTABLE),
    "is_critical_role": (BOOLEAN, SLOWLY_MUTABLE),
    "successor_count": (BIGINT, MUTABLE),
    "age_at_window_close": (BIGINT, IMMUTABLE),
    "gender": (STRING, IMMUTABLE),
    "enps": (BIGINT, MUTABLE),
    "engagement_score": (DOUBLE, MUTABLE),
    "manager_relationship_score": (DOUBLE, MUTABLE),
    "voluntary_exit_label": (BOOLEAN, LABEL),
}
_REQUIRED_COLUMNS = ("employee_id", "snapshot_date", "age_at_window_close", "gender")

FEATURE_SCHEMA = build_schema(
    _REQUIRED_COLUMNS, **{name: data_type for name, (data_type, _) in _COLUMNS.items()}
)
FEATURE_TAGS = {name: tag for name, (_, tag) in _COLUMNS.items()}
FEATURE_RULES = (
    *[NotNull(FEATURE_MART, name) for name in _REQUIRED_COLUMNS],
    Unique(FEATURE_MART, "employee_id"),
    AcceptedValues(FEATURE_MART, "gender", GENDERS),
    AcceptedRange(FEATURE_MART, "age_at_window_close", 18, 100),
    AcceptedRange(FEATURE_MART, "engagement_score", 1, 5),
    AcceptedRange(FEATURE_MART, "manager_relationship_score", 1, 5),
)
MIN_COVERAGE_PCT = 60
# Columns read by the value rules and the coverage check.
TESTED_COLUMNS = frozenset(
    {"engagement_score", *(rule.column for rule in FEATURE_RULES)}
)


class SchemaDriftError(ValueError):
    """Raised when the mart's schema does not match the declared schema."""


def enforce_feature_schema(features_df: DataFrame) -> DataFrame:
    """Return the input unchanged, or raise ``SchemaDriftError`` on a column or type mismatch."""
    if mismatches := diff_schemas(features_df.schema, FEATURE_SCHEMA):
        raise SchemaDriftError(
            "; ".join(f"{name} {reason}" for name, reason in mismatches.items())
        )
    return features_df


def check_features(
    features_df: DataFrame, materialized_df: DataFrame | None = None
) -> DataFrame:
    """Validate one snapshot, returning ``failures`` and ``passed`` for each column and rule.

    An undeclared column fails the ``declared`` rule. A column that is missing or has the wrong type
    fails ``data_type``, and its value rules are skipped. If ``materialized_df`` is given, it must
    hold the snapshot's ``TESTED_COLUMNS``, and the value rules run against it instead.
    """
    mismatches = diff_schemas(features_df.schema, FEATURE_SCHEMA)
    schema_checks = [
        (name, "data_type", int(name in mismatches)) for name in FEATURE_SCHEMA.names
    ]
    schema_checks += [
        (name, "declared", 1) for name in mismatches if name not in FEATURE_SCHEMA.names
    ]
    report_df = create_literal_df(
        features_df.sparkSession,
        schema_checks,
        build_schema(column_name=STRING, rule=STRING, failures=BIGINT),
    ).withColumn("passed", col("failures") == 0)
    if rules := [rule for rule in FEATURE_RULES if rule.column not in mismatches]:
        values_df = features_df if materialized_df is None else materialized_df
        report_df = report_df.unionByName(
            run_rules(rules, {FEATURE_MART: values_df}).drop("table_name")
        )
    return report_df


def check_coverage(
    features_df: DataFrame, min_pct: float = MIN_COVERAGE_PCT
) -> DataFrame:
    """Check that at least ``min_pct`` percent of rows have an engagement score for training.

    Returns a single-row report. Empty input passes.
    """
    counts_df = features_df.agg(
        *alias_columns(non_null_count=count("engagement_score"), total=count("*"))
    )
    coverage = try_divide(100 * col("non_null_count"), "total")
    passed = coalesce(coverage >= min_pct, lit(True))
    return counts_df.select("*", *alias_columns(coverage_pct=coverage, passed=passed))
