"""Tests for merging roster extracts into the SCD Type 2 employee history."""

import random
from datetime import datetime, timedelta, timezone
from unittest.mock import patch

import pytest

from crewledger.catalog import all_queries
from crewledger.operators import timelines
from crewledger.plain_sql import load_plain_sql
from crewledger.sources.table import Table
from crewledger.warehouse.history import (
    ExtractRejectedError,
    as_extract,
    to_consumer_view,
    merge_extracts,
)
from tests.helpers import (
    assert_same_rows,
    frame,
    collect_sorted,
    run_sql,
    write_input_tables,
    written_plans,
)
from tests.made_up import RUN_TIMES


@pytest.fixture
def history(spark, tmp_path):
    return Table(spark, tmp_path)


def merge(history, day, *employees):
    roster = frame(
        history.spark, "employees", *[{"employee_id": "1", **row} for row in employees]
    )
    return (
        merge_extracts(history, as_extract(roster, datetime(2024, 1, day)))
        .read()
        .count()
    )


def test_only_tracked_column_changes_create_new_versions(history):
    assert merge(history, 1, {"email": "old"}) == 1
    assert merge(history, 2, {"email": "old"}) == 1
    assert merge(history, 3, {"email": "old", "manager_id": "M"}) == 2
    assert merge(history, 4, {"email": "new", "manager_id": "M"}) == 2
    assert merge(history, 5) == 2
    assert merge(history, 6, {"email": "new"}) == 3
    assert collect_sorted(
        to_consumer_view(history.read()), "valid_to", "manager_id_safe", "email"
    ) == [
        ("2024-01-03 00:00:00", "__NO_MGR__", "old"),
        ("2024-01-06 00:00:00", "M", "old"),
        ("9999-12-31 00:00:00", "__NO_MGR__", "new"),
    ]


def test_incremental_and_replayed_merges_match_full_load(
    spark, history, messy, messy_dir
):
    for run_times in (RUN_TIMES[:1], RUN_TIMES[1:4], RUN_TIMES[3:], RUN_TIMES[:2]):
        rows = [
            row for row in messy["roster_extracts"] if row["extracted_at"] in run_times
        ]
        merge_extracts(history, frame(spark, "roster_extracts", *rows))
    _, expected = run_sql(load_plain_sql("employee_history"), messy_dir)
    assert_same_rows(to_consumer_view(history.read()).collect(), expected)


@pytest.mark.parametrize("merged_before", [False, True])
def test_rejects_conflicting_rows_for_same_employee(history, merged_before):
    if merged_before:
        merge(history, 1, {})
    parts = history.parts()
    with pytest.raises(ExtractRejectedError, match="two different rows"):
        merge(history, 2, {"first_name": "x"}, {"last_name": "x"})
    assert history.parts() == parts


def test_rejects_late_arriving_extract_that_conflicts_with_history(history):
    merge(history, 1, {"job_id": "A"})
    merge(history, 3, {"job_id": "A"})
    assert merge(history, 2, {"job_id": "A"}) == 1
    with pytest.raises(ExtractRejectedError, match="rewrite the past"):
        merge(history, 2, {"job_id": "B"})


def test_closed_versions_are_immutable_and_scanned_only_for_older_extracts(history):
    for day, job_id in enumerate("ABC", start=1):
        merge(history, day, {"job_id": job_id})
    closed_parts = {
        label: folder for label, folder in history.parts().items() if label != "open"
    }
    assert len(closed_parts) == 2

    def count_merge_scans(day, job_id):
        with written_plans() as plans:
            assert merge(history, day, {"job_id": job_id}) == 4
        assert closed_parts.items() <= history.parts().items()
        return plans[0][1].count("FileScan")

    assert (
        count_merge_scans(4, "D"),
        count_merge_scans(4, "D"),
        count_merge_scans(2, "B"),
    ) == (1, 1, 2)
    with pytest.raises(ExtractRejectedError, match="rewrite the past"):
        merge(history, 2, {"job_id": "D"})


def test_merge_can_be_retried_after_publish_failure(history, monkeypatch):
    merge(history, 1, {"job_id": "A"})
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(Table, "publish", lambda *args, **kwargs: 1 / 0)
        merge(history, 2, {"job_id": "B"})
    assert collect_sorted(history.read(), "job_id") == [("A",)]
    assert merge(history, 2, {"job_id": "B"}) == 2


@pytest.fixture(scope="module")
def restless_dir(messy, tmp_path_factory):
    """Write a skewed synthetic dataset where one employee has thousands of extract timestamps."""
    rng, (template_row, *_) = random.Random(5), messy["roster_extracts"]
    hot_key_rows = [
        dict(
            template_row,
            employee_id="E001",
            extracted_at=timestamp,
            dept_id=rng.choice(["D1", "D2", None]),
        )
        for timestamp in (
            datetime(2024, 1, 1) + timedelta(hours=6 * n) for n in range(3000)
        )
    ]
    extracts = [*messy["roster_extracts"], *hot_key_rows, *hot_key_rows[::7]]
    return write_input_tables(
        tmp_path_factory.mktemp("restless"), messy | {"roster_extracts": extracts}
    )


@pytest.mark.parametrize(
    "name",
    [
        "employee_history",
        "stream_employee_history",
        "event_fact_as_of",
        "historical_headcount",
        "workforce_movement",
    ],
)
def test_hot_employee_key_is_processed_in_blocks(
    spark, restless_dir, as_if_large, name
):
    with patch.object(
        timelines, "running_max", wraps=timelines.running_max
    ) as running_max_spy:
        rows = all_queries()[name](spark, restless_dir).collect()
    assert running_max_spy.called
    assert_same_rows(rows, run_sql(load_plain_sql(name), restless_dir)[1])


def test_run_times_are_stored_in_utc(spark):
    run_time = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert as_extract(spark.range(1), run_time).first().extracted_at == datetime(
        2024, 1, 1
    )
