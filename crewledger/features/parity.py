"""Feature mart parity checks between two warehouses, without transferring row-level data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when, zeroifnull
from pyspark.sql.types import DoubleType, NumericType

from crewledger.features.declaration import FEATURE_MART
from crewledger.functions.statistics import nearly_equal
from crewledger.operators.frames import union_all
from crewledger.schemas import GENDERS
from crewledger.session import run_concurrently
from crewledger.sources.literals import materialize_report

TOLERANCE = 0.001

_SUMMARY_STATS = {"min": "min", "max": "max", "avg": "avg", "std": "stddev_samp"}


def profile_features(features_df: DataFrame) -> DataFrame:
    """Return a single-row profile of the mart: row count, class balance and summary statistics."""

    def build_stat_exprs(
        column: str, suffix: str, statistics: tuple[str, ...] = tuple(_SUMMARY_STATS)
    ) -> list[str]:
        return [
            f"{_SUMMARY_STATS[statistic]}({column}) AS {statistic}_{suffix}"
            for statistic in statistics
        ]

    # Run the distinct count as a subquery to keep the other aggregates out of its shuffle by ID.
    employee_count = features_df.agg(count_distinct("employee_id")).scalar()
    return features_df.selectExpr(
        f"'{FEATURE_MART}' AS table_name",
        "count(*) AS row_count",
        "NULL AS employee_count",
        *build_stat_exprs("snapshot_date", "snapshot_date", ("min", "max")),
        "count_if(voluntary_exit_label) AS label_positive_count",
        "try_divide(count_if(voluntary_exit_label), count(*)) AS label_positive_rate",
        *build_stat_exprs("tenure_months", "tenure_months"),
        *build_stat_exprs("compa_ratio", "compa_ratio"),
        *build_stat_exprs("age_at_window_close", "age"),
        *[
            f"count_if(gender = '{code}') AS count_gender_{code.lower()}"
            for code in GENDERS
        ],
        "count_if(is_critical_role) AS count_critical_role",
        *build_stat_exprs("successor_count", "successor_count", ("min", "max", "avg")),
    ).withColumn("employee_count", employee_count)


def compare_profiles(
    profile_a: DataFrame, profile_b: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare two single-row profiles, returning both values and a verdict for each metric.

    Because engines round differently, doubles only need to match within ``tolerance`` relative to
    ``profile_a``, with nulls treated as 0. All other types must match exactly.
    """
    value_columns = ("a_value", "b_value", "a_text", "b_text")
    metrics_df = (
        union_all([_unpivot_metrics(profile_a, "a"), _unpivot_metrics(profile_b, "b")])
        .groupBy("metric")
        .agg(
            F.min("rule").alias("rule"),
            *[F.max(name).alias(name) for name in value_columns],
        )
    )
    is_equal = expr("a_value <=> b_value AND a_text <=> b_text")
    is_close = nearly_equal(zeroifnull("a_value"), zeroifnull("b_value"), tolerance)
    passed = is_equal | ((col("rule") == "relative") & is_close)
    return metrics_df.withColumn("verdict", when(passed, "PASS").otherwise("MISMATCH"))


def compare_marts(mart_a: DataFrame, mart_b: DataFrame) -> DataFrame:
    """Profile two marts concurrently and compare the profiles."""
    marts = {"a": mart_a, "b": mart_b}
    profiles = run_concurrently(
        mart_a.sparkSession,
        lambda side: materialize_report(profile_features(marts[side])),
        marts,
    )
    return compare_profiles(profiles["a"], profiles["b"])


def summarize_parity(comparison_df: DataFrame) -> DataFrame:
    """Return a single row with the counts of ``passed`` and ``mismatched`` metrics."""
    return comparison_df.selectExpr(
        "count_if(verdict = 'PASS') AS passed",
        "count_if(verdict <> 'PASS') AS mismatched",
    )


def _unpivot_metrics(profile_df: DataFrame, side: str) -> DataFrame:
    stack_args = []
    for field in profile_df.schema:
        rule = "relative" if isinstance(field.dataType, DoubleType) else "exact"
        is_numeric = isinstance(field.dataType, NumericType)
        value_expr, text_expr = (
            (field.name, "NULL") if is_numeric else ("NULL", field.name)
        )
        stack_args.append(
            f"'{field.name}', '{rule}', double({value_expr}), string({text_expr})"
        )
    return profile_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (metric, rule, {side}_value, {side}_text)"
    )
