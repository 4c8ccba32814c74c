"""Tests for the scans and shuffles in build plans when inputs are too large to broadcast."""

import re
from datetime import date

from pyspark.sql.functions import col

from crewledger.operators.buckets import BucketedTable, bloom_semi_join
from crewledger.operators.rules import RowRule, Unique
from crewledger.plain_sql import load_plain_sql
from crewledger.plans import gates
from crewledger.plans.build import FrameCache, Warehouse
from crewledger.plans.relations import (
    FACT_TABLES,
    HISTORY_TABLE,
    RELATIONS,
    BuildSettings,
)
from crewledger.quality.suites import CORE_RULES
from crewledger.warehouse.queries import last_rating_before_exit
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
    run_sql,
    written_plans,
)

DAY = date(2025, 1, 1)


def is_scan_shuffled(plan, scan_pattern):
    """Check whether a matching scan feeds a hash exchange through only filters and projections."""
    return re.search(
        rf"Exchange hash.*\n(.*(Project|Filter).*\n)*.*FileScan .*{scan_pattern}", plan
    )


def test_fact_tables_share_one_roster_shuffle(spark, as_if_large, messy_dir, tmp_path):
    with written_plans() as plans:
        Warehouse(spark, tmp_path).build(BuildSettings(messy_dir, DAY))
    fact_plans = [plan for folder, plan in plans if "/fact_" in folder]
    assert len(fact_plans) == len(FACT_TABLES)
    for plan in fact_plans:
        assert "Bucketed: true" in plan and not is_scan_shuffled(plan, "buckets_")
    assert not spark.catalog.listTables("default", "buckets_*")
    reference_queries = {
        "core.fact_compensation_snapshot": "compensation_fact",
        **{
            f"marts.{name}": name.removeprefix("v_")
            for name in RELATIONS
            if name.startswith("v_")
        },
    }
    for name, query_name in reference_queries.items():
        assert not re.search(
            "Cartesian|NestedLoop", get_physical_plan(spark.table(name))
        )
        assert_same_rows(
            spark.table(name).collect(),
            run_sql(load_plain_sql(query_name), messy_dir)[1],
        )


def test_bucketed_lookup_broadcasts_hot_keys(spark, as_if_large):
    table = BucketedTable(
        spark.range(900).selectExpr("id AS key", "2 * id AS doubled"), "key"
    )
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 1000, 1)) AS key"
    )
    joined_df = table.lookup(skewed_df, "doubled")
    assert re.search(
        "(?s)Union.*SortMergeJoin.*BroadcastHashJoin", get_physical_plan(joined_df)
    )
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.selectExpr("key", "if(key < 900, 2 * key, NULL)")
    )


def test_core_row_rules_are_evaluated_during_write(
    spark, messy_dir, tmp_path, monkeypatch
):
    scanned_rules, run_rules = [], gates.run_rules
    monkeypatch.setattr(
        gates, "run_rules", lambda *a: scanned_rules.extend(a[0]) or run_rules(*a)
    )
    warehouse = Warehouse(spark, tmp_path)
    settings = BuildSettings(messy_dir, DAY)
    non_marts = [name for name in RELATIONS if not name.startswith("v_")]
    result = gates.gated_build(
        warehouse, settings, non_marts, (), CORE_RULES, blocking_layers=()
    )
    assert {rule.table for rule in scanned_rules if isinstance(rule, RowRule)} == {
        HISTORY_TABLE
    }
    assert sum(isinstance(rule, Unique) for rule in scanned_rules) == 8
    assert sorted(result.failures) == gates.broken_rules(
        FrameCache(warehouse), non_marts, CORE_RULES
    )
    assert len(result.failures) > 20


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    df = spark.range(50_000).select(col("id").cast("string"))
    keys_df = df.filter("int(id) < 1000")
    assert bloom_semi_join(keys_df, keys_df, "id").count() == 1000
    assert bloom_semi_join(df, keys_df, "id").count() < 1010
    monkeypatch.setattr("crewledger.operators.buckets.FILTER_WORDS", 2)
    assert bloom_semi_join(df, keys_df, "id").count() > 45_000


def test_active_employee_ratings_are_filtered_before_shuffle(
    spark, as_if_large, messy_dir
):
    plan = get_physical_plan(last_rating_before_exit(spark, messy_dir))
    semi_join_pattern = r"BroadcastHashJoin .*LeftSemi.*\n(.*(Project|Filter).*\n)*.*FileScan .*rating_id"
    assert re.search(semi_join_pattern, plan) and not is_scan_shuffled(
        plan, "rating_id"
    )
