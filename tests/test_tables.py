"""Tests for published tables, journals and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from crewledger.session import run_concurrently
from crewledger.sources.files import Journal
from crewledger.sources.scratch import (
    materialize,
    materialize_steps,
    materialize_with_cleanup,
    new_scratch_path,
)
from crewledger.sources.table import PendingWrite, MissingTableError, Table
from tests.helpers import inject_write_failure, collect_sorted, simulate_new_run


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    table = Table(spark, tmp_path).replace(spark.range(2))
    previous_df = table.read()
    table.replace(previous_df.selectExpr("id + 10 AS id"))
    assert collect_sorted(Table(spark, tmp_path).read()) == [(10,), (11,)]
    assert collect_sorted(previous_df) == [(0,), (1,)]
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, tmp_path).replace(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_write_failure(spark.range(5)))
    assert collect_sorted(table.read()) == [(0,)]


def test_parts_are_replaced_and_read_independently(spark, tmp_path):
    table = Table(spark, tmp_path)
    for label, start in (("a", 0), ("b", 1), ("a", 2)):
        table.add(spark.range(start, start + 1), label)
    assert collect_sorted(table.read()) == [(1,), (2,)]
    assert collect_sorted(table.read(["b"])) == [(1,)]
    with pytest.raises(MissingTableError, match="no part c"):
        table.read(["c"])


def test_journal_record_size_is_independent_of_part_count(spark, tmp_path):
    table = Table(spark, tmp_path)
    for label in "abcd":
        table.add(spark.range(1), label)
    assert (
        len(
            {
                record_path.stat().st_size
                for record_path in tmp_path.glob("_rows/0*.json")
            }
        )
        == 1
    )
    assert (
        table.read().count() == 4 and table.replace(spark.range(2)).read().count() == 2
    )


def test_cleanup_deletes_only_folders_written_and_superseded_by_current_run(
    spark, tmp_path
):
    (tmp_path / "data-mine").mkdir()
    previous_run_path = Table(spark, tmp_path).replace(spark.range(1)).path()
    simulate_new_run()
    for size in (2, 2, 3):
        table = Table(spark, tmp_path).replace(spark.range(size))
    pending_write = PendingWrite(table, spark.range(4))
    table.free_own_folders()
    assert pending_write.read().count() == 4
    pending_write.discard()
    assert table.unused_folders() == [previous_run_path] and table.read().count() == 3
    assert (tmp_path / "data-mine").exists()


def test_cleanup_deletes_superseded_split_and_keeps_active_split(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.publish_splits(
        PendingWrite(table, spark.range(4), split_by=col("id") % 2), ["0", "1"]
    )
    table.add(spark.range(7, 8), "1")
    table.free_own_folders()
    assert table.unused_folders() == [] and collect_sorted(table.read()) == [
        (0,),
        (2,),
        (7,),
    ]


def test_pending_write_is_not_visible_and_discard_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    table = Table(spark, tmp_path)
    pending_write = PendingWrite(table, spark.range(4), split_by=col("id") % 2)
    assert pending_write.splits == {"0", "1"} and pending_write.read().columns == ["id"]
    with pytest.raises(MissingTableError):
        table.read()
    pending_write.discard()
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_journal_returns_latest_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for number in range(20):
        journal.append({"number": number, "text": "é"})
        assert journal.latest() == {"number": number, "text": "é"}


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3), "trial").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_intermediates_are_deleted_after_result_is_materialized(spark):
    external_df = materialize(spark.range(3), "outside")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(external_df.filter("id > 0"), "step"))
        return intermediate_dfs[0].filter("id > 1")

    def input_files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    assert collect_sorted(materialize_with_cleanup(compute, "result")) == [(2,)]
    assert input_files_exist(external_df) and not input_files_exist(intermediate_dfs[0])


def test_materialize_steps_retains_only_final_result(spark):
    steps = [
        (f"link{index}", lambda df: df.selectExpr("id + 1 AS id")) for index in range(3)
    ]
    assert collect_sorted(materialize_steps(spark.range(1), steps)) == [(3,)]
    (retained_dir,) = Path(spark.conf.get("spark.checkpoint.dir")).glob("link[0-9]-*")
    assert retained_dir.name.startswith("link2")


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(
        new_scratch_path(make_stub_session("local[2]"), "x").removeprefix("file://")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn"), "x")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(1 / n), [0, 1, 2])
    assert sorted(results) == [0.5, 1.0]
