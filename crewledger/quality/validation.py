"""Dataset-level validation before loading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from crewledger.datatypes import DOUBLE, STRING, build_schema
from crewledger.operators.frames import Tables, alias_columns
from crewledger.quality import benchmarks
from crewledger.quality.integrity import orphan_keys
from crewledger.reports.pay import get_latest_compa_ratios
from crewledger.reports.reviews import (
    build_analysis_frame,
    get_modal_ratings,
    count_enps_scores,
)
from crewledger.reports.tenure import summarize_survival, build_tenure_spells
from crewledger.session import run_concurrently
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize
from crewledger.warehouse.staging import Staging


def validate(raw_tables: Tables) -> DataFrame:
    """Run all five check families and return one row per check with its ``value`` and ``verdict``.

    The rating, compa-ratio and survey score aggregates shared by several families are materialized
    once. The families then run concurrently, and a failed check does not stop the others.
    """
    staging = Staging(raw_tables)
    employees = staging.employees
    events = staging.events
    spark = employees.sparkSession
    shared_dfs = {
        "ratings": get_modal_ratings(staging.ratings),
        "ratios": get_latest_compa_ratios(staging.compensation),
        "scores": count_enps_scores(staging.surveys),
    }
    materialized = run_concurrently(
        spark, lambda name: materialize(shared_dfs[name], name), shared_dfs
    )
    modal_ratings = materialized["ratings"]
    ratios = materialized["ratios"]
    scores = materialized["scores"]

    def scalars() -> DataFrame:
        metrics = benchmarks.compute_workforce_metrics(
            employees, events, ratios, scores
        )
        return benchmarks.grade_metrics(metrics).select("metric", "value", "verdict")

    def distributions() -> DataFrame:
        checks = benchmarks.check_distributions(modal_ratings, ratios, scores)
        return checks.select("measure", "distance", "verdict")

    def survival() -> DataFrame:
        summary = summarize_survival(build_tenure_spells(employees, events))
        return summary.selectExpr("'median_years'", "median_years", "verdict")

    def correlations() -> DataFrame:
        analysis_df = build_analysis_frame(employees, modal_ratings, ratios, events)
        return benchmarks.check_correlations(analysis_df, events).select(
            "pair", "rho", "verdict"
        )

    def keys() -> DataFrame:
        check_name_expr = "concat(table_name, '.', column_name)"
        return orphan_keys(raw_tables).selectExpr(
            check_name_expr, "double(orphan_values)", "verdict"
        )

    families = (scalars, distributions, survival, correlations, keys)
    results = run_concurrently(spark, lambda family: family().collect(), families)
    return create_literal_df(
        spark,
        [(family.__name__, *row) for family, rows in results.items() for row in rows],
        build_schema(family=STRING, check=STRING, value=DOUBLE, verdict=STRING),
    )


def summarize_check_families(checks: DataFrame) -> DataFrame:
    """Summarize checks per family and ``overall``. A group passes if it has no ``FAIL`` verdicts."""
    fail_count = count_if(col("verdict") == "FAIL")
    warn_count = count_if(col("verdict") == "WARN")
    return (
        checks.rollup("family")
        .agg(
            *alias_columns(
                checks=count("*"),
                failed=fail_count,
                warned=warn_count,
                passed=fail_count == 0,
            )
        )
        .fillna("overall", ["family"])
    )
