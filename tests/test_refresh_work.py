"""Tests that a refresh shuffles only changed rows and matches a full rebuild's output and counts."""

from datetime import date
from math import inf, nan

import pyarrow.parquet
import pytest

from crewledger.operators.buckets import BucketedTable, IncrementalLookup
from crewledger.operators.compare import count_changes, count_patch_changes
from crewledger.plans import queries
from crewledger.plans.build import Warehouse
from crewledger.plans.refresh import refresh
from crewledger.plans.relations import FACT_TABLES, BuildSettings
from crewledger.sources.scratch import materialize
from tests.helpers import (
    make_arrow_table,
    measure_stage_metric,
    collect_sorted,
    measure_shuffled_rows,
    write_input_tables,
    written_plans,
)
from tests.made_up import make_clean_company


@pytest.mark.parametrize(
    ("score", "changed", "most_shuffled"),
    [
        ("score", 0, 500),
        ("double(float(score))", 0, 4000),
        ("if(id = 7, 0, score)", 1, 4000),
    ],
)
def test_count_changes_avoids_shuffling_unchanged_rows(
    spark, score, changed, most_shuffled
):
    df = spark.range(40_000, numPartitions=4)
    before_df = df.selectExpr("id", "id div 100 AS owner", "1 + id % 50 / 7D AS score")
    after_df = before_df.selectExpr("id", "owner", f"{score} AS score")
    counts, shuffled_rows = measure_shuffled_rows(
        spark, lambda: count_changes(before_df, after_df, 0.001, ["owner"])
    )
    assert counts == (40_000, 40_000, changed, changed)
    assert 0 < shuffled_rows < most_shuffled


@pytest.mark.parametrize(
    ("schema", "before", "after", "unpaired"),
    [
        ("a string, b string", [("x", None)], [(None, "x")], (1, 1)),
        ("a array<int>", [([1, None],)], [([None, 1],)], (1, 1)),
        ("a string", [("x",)] * 2, [("y",)] * 2, (2, 2)),
        ("a string", [("x",)] * 3, [("x",)], (2, 0)),
        ("a string", [], [(None,)], (0, 1)),
        ("a int, v double", [(1, 1.0)], [(1, -1.0)], (1, 1)),
        ("a int, v double", [(1, 0.9995)], [(1, 1.0005)], (1, 1)),
        ("a int, v double", [(1, 1.0), (1, 0.0)], [(1, 1.0009), (1, -0.0)], (0, 0)),
        ("a int, v double", [(1, nan), (2, inf)], [(1, nan), (2, nan)], (1, 1)),
        ("a int, v double", [(1, 0.0)], [(1, None)], (1, 1)),
        ("a int, v double", [(1, 1.0), (2, 2.0)], [(1, 2.0), (2, 1.0)], (2, 2)),
        ("a int, u double, v double", [(1, 1.0, 2.0)], [(1, 1.0001, 2.0)], (0, 0)),
    ],
)
def test_checksums_do_not_mask_differences(spark, schema, before, after, unpaired):
    dfs = [spark.createDataFrame(rows, schema) for rows in (before, after)]
    assert count_changes(*dfs, 0.001) == (len(before), len(after), *unpaired)


def test_incremental_lookup_shuffles_only_changed_keys(spark, as_if_large):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "id", "nullif(id div 100, 9) AS key"
    )
    old_lookup_df = spark.range(1, 290).selectExpr(
        "id AS key", "nullif(id, 4) AS place"
    )
    previous_df = materialize(df.join(old_lookup_df, "key", "left"), "earlier")
    # Key 0 is inserted, 1 deleted, 2 updated, 3 set to null, 4 set to non-null and 5 duplicated.
    place_expr = "CASE id WHEN 2 THEN -1 WHEN 3 THEN NULL ELSE id END AS place"
    new_lookup_df = (
        spark.range(290)
        .filter("id <> 1")
        .union(spark.range(5, 6))
        .selectExpr("id AS key", place_expr)
    )
    incremental = IncrementalLookup(BucketedTable(new_lookup_df, "key"), previous_df)
    actual, shuffled_rows = measure_shuffled_rows(
        spark, lambda: collect_sorted(incremental.lookup(df, "place"))
    )
    assert actual == collect_sorted(df.join(new_lookup_df, "key", "left"))
    assert 0 < shuffled_rows < 3000

    for modified_df in (df.replace(700, -1, "id"), df.selectExpr("*", "1 AS added")):
        assert collect_sorted(
            incremental.lookup(modified_df, "place")
        ) == collect_sorted(modified_df.join(new_lookup_df, "key", "left"))


def test_refreshed_facts_match_full_build(spark, as_if_large, messy_dir, tmp_path):
    fresh, refreshed = (
        Warehouse(spark, tmp_path / name) for name in ("fresh", "refreshed")
    )
    fresh.build(BuildSettings(messy_dir, date(2025, 1, 1)))
    with written_plans() as plans:
        queries.warehouse_refresh(spark, messy_dir, refreshed.target)
    assert sum(
        "LeftAnti" in plan for folder, plan in plans if "/fact_" in folder
    ) == len(FACT_TABLES)
    for name in FACT_TABLES:
        assert refreshed[name].schema == fresh[name].schema
        assert collect_sorted(refreshed[name]) == collect_sorted(fresh[name])


@pytest.mark.parametrize("size", [0, 600])
def test_patch_counts_match_full_table_comparison(spark, as_if_large, size):
    columns = (
        "id div 2 AS id",
        "nullif(id div 60, 9) AS key",
        "nullif(id div 4, 3) / 7D AS score",
    )
    df = spark.range(size).selectExpr(*columns)
    old_lookup_df = spark.range(1, 8).selectExpr("id AS key", "nullif(id, 4) AS place")
    previous_df = materialize(df.join(old_lookup_df, "key", "left"), "earlier")
    patches = []
    # Every row appears twice. Key 0 is inserted, 1 deleted, 4 set to non-null and 5 duplicated.
    keys_df = spark.range(8).filter("id <> 1").union(spark.range(5, 6))
    new_lookup = BucketedTable(keys_df.selectExpr("id AS key", "id AS place"), "key")
    updated_df = IncrementalLookup(new_lookup, previous_df, patches.append).lookup(
        df, "place"
    )
    expected = (600, 660, 180, 240) if size else (0, 0, 0, 0)
    assert (
        count_patch_changes(*patches, 0.001)
        == count_changes(previous_df, updated_df, 0.001)
        == expected
    )


def test_refresh_skips_comparing_reused_rows(spark, as_if_large, tmp_path):
    company = make_clean_company(size=4)
    num_responses = 40_000
    response, *other_responses = company["survey_responses"]
    company["survey_responses"] = other_responses + [
        response | {"survey_id": f"{n}"} for n in range(num_responses)
    ]
    source_dir = write_input_tables(tmp_path / "data", company)
    warehouse = Warehouse(spark, tmp_path / "out")
    warehouse.build(BuildSettings(source_dir, date(2025, 1, 1)))

    company["employees"][1]["dept_id"] = None
    company["jobs"] = [job | {"job_family": "renamed"} for job in company["jobs"]]
    for file_stem, table_name in (("mirror_employees", "employees"), ("jobs", "jobs")):
        pyarrow.parquet.write_table(
            make_arrow_table(table_name, company[table_name]),
            f"{source_dir}/{file_stem}.parquet",
        )
    refresh_settings = BuildSettings(
        source_dir, date(2025, 1, 1), roster="mirror_employees"
    )
    report_df, records_read = measure_stage_metric(
        spark, lambda: refresh(warehouse, refresh_settings), "inputRecords"
    )
    changes = {row[0]: row[1:] for row in collect_sorted(report_df)}
    assert changes["stg_survey_responses"] == (
        num_responses + 3,
        num_responses + 3,
        0,
        0,
    )
    assert changes["fact_survey_responses"] == (
        num_responses + 3,
        num_responses + 3,
        1,
        1,
    )
    assert changes["stg_employees_current"] == (4, 4, 1, 1)
    assert changes["fact_compensation_snapshot"] == (4, 4, 4, 4)
    # Five scans refresh the fact table, one counts the staging view, and each feature mart adds one.
    assert records_read // num_responses == 8
