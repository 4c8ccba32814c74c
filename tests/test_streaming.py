"""Tests for streaming jobs with late data, duplicates, failures and restarts."""

import re

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from crewledger.plain_sql import load_plain_sql
from crewledger.sources.folder import DataFolder
from crewledger.sources.table import Table
from crewledger.streaming import jobs
from crewledger.streaming.feeds import (
    deduplicate_stream,
    read_csv_feed,
    read_feed,
    replay_as_stream,
)
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_sorted,
    run_sql,
    settings,
    write_text_files,
    written_plans,
)

JOBS = {
    "stream_monthly_flows": (jobs.MonthlyFlows, "workforce_events"),
    "stream_quarterly_enps": (jobs.QuarterlyEnps, "survey_responses"),
    "stream_survey_signals": (jobs.SurveySignals, "survey_responses"),
    "stream_current_pay": (jobs.CurrentPay, "compensation"),
    "stream_employee_history": (jobs.EmployeeHistory, "roster_extracts"),
    "stream_file_ingest": (jobs.FileIngest, "landing_lines"),
}


def write_landing_file(folder, table_name, rows):
    folder.mkdir(exist_ok=True)
    pyarrow.parquet.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def inject_failure_at_batch(monkeypatch, job, batch_label, fail_after_publish):
    """Make the job fail immediately before or after it publishes the given batch."""
    original_publish = Table.publish

    def failing_publish(table, draft, part, *args, **kwargs):
        is_target_batch = table.folder == job.table.folder and part == batch_label
        if fail_after_publish or not is_target_batch:
            original_publish(table, draft, part, *args, **kwargs)
        if is_target_batch:
            raise OSError("stopped")

    monkeypatch.setattr(Table, "publish", failing_publish)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_across_restarts(
    spark, messy, messy_dir, tmp_path, monkeypatch, name
):
    job_class, table_name = JOBS[name]
    extra_args = [DataFolder(spark, messy_dir)["employees"]] * issubclass(
        job_class, jobs.DepartmentTotals
    )
    job = job_class(spark, str(tmp_path / "out"), *extra_args)
    job.most_parts = 2
    for offset in range(3):
        write_landing_file(tmp_path / "feed", table_name, messy[table_name][offset::3])
    stream_df = read_feed(spark, str(tmp_path / "feed"), table_name, files_per_batch=1)

    for fail_after_publish in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            inject_failure_at_batch(patch, job, "batch-1", fail_after_publish)
            job.catch_up(stream_df)
    assert_same_rows(
        job.catch_up(stream_df).collect(), run_sql(load_plain_sql(name), messy_dir)[1]
    )

    if job_class is jobs.FileIngest:
        employees_table = Table(spark, tmp_path / "out" / "employees")
        _, valid_rows = run_sql(load_plain_sql("employee_file_ingest"), messy_dir)
        assert_same_rows(
            employees_table.read().drop("file_name", "line_no").collect(),
            [row[1:] for row in valid_rows],
        )


def test_late_rows_split_and_backdate_history_versions(spark, tmp_path):
    job = jobs.EmployeeHistory(spark, str(tmp_path / "out"))

    def ingest_extracts(*extracts):
        rows = [
            {"employee_id": "1", "extracted_at": f"2024-01-0{day}", "job_id": job_id}
            for day, job_id in extracts
        ]
        write_landing_file(tmp_path / "feed", "roster_extracts", rows)
        versions = job.catch_up(
            read_feed(spark, str(tmp_path / "feed"), "roster_extracts")
        ).collect()
        return sorted(
            (row.valid_from.day, row.job_id, row.valid_to[:10]) for row in versions
        )

    assert ingest_extracts((2, "A"), (4, "A")) == [(2, "A", "9999-12-31")]
    assert ingest_extracts((3, "B"), (1, "A")) == [
        (1, "A", "2024-01-03"),
        (3, "B", "2024-01-04"),
        (4, "A", "9999-12-31"),
    ]


def test_upsert_writes_only_changes_and_ignores_replayed_batches(spark, tmp_path):
    job = jobs.CurrentPay(spark, str(tmp_path))
    first_batch_df = frame(
        spark,
        "compensation",
        *[{"employee_id": employee_id, "salary": 1.0} for employee_id in "ab"],
    )
    job.process(first_batch_df, 0)
    job.process(frame(spark, "compensation", {"employee_id": "a", "salary": 2.0}), 1)
    job.process(first_batch_df, 0)
    assert collect_sorted(job.result(), "employee_id", "salary") == [
        ("a", 2.0),
        ("b", 1.0),
    ]
    assert job.table.read(["batch-1"]).count() == 1


def test_deduplicates_within_partitions_before_shuffle(spark, monkeypatch):
    df = spark.range(30_000, numPartitions=3).selectExpr("string(id % 2) AS key")
    assert deduplicate_stream(df, "key").count() == 2
    monkeypatch.setattr(type(df), "dropDuplicates", lambda self, _: self)
    assert deduplicate_stream(df, "key").count() == 2 * 3


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    job = jobs.FileIngest(spark, str(tmp_path / "raw"))
    for name, lines in (("0", ["D1,a", "", "too,many,fields"]), ("1", ["D2,b"])):
        landing_dir = write_text_files(
            tmp_path / "drop",
            {f"departments/{name}.csv": ["dept_id,dept_name", *lines]},
        )
        audit_df = job.catch_up(read_csv_feed(spark, landing_dir))
    assert [row[1:] for row in collect_sorted(audit_df)] == [
        ("departments/0.csv", 1, 1, 2),
        ("departments/1.csv", 1, 0, 1),
    ]
    assert collect_sorted(DataFolder(spark, job.target)["departments"]) == [
        ("D1", "a"),
        ("D2", "b"),
    ]
    assert (
        Table(spark, tmp_path / "raw" / "departments").quarantine.read().first().line_no
        == 4
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_all_rows_in_three_batches(spark, tidy_dir, tmp_path, files):
    compensation_df = DataFolder(spark, tidy_dir)["compensation"]
    compensation_df.repartition(files).write.parquet(
        str(tmp_path / "my data" / "compensation.parquet")
    )
    job = jobs.CurrentPay(spark, str(tmp_path / "out"))
    assert (
        job.catch_up(
            replay_as_stream(DataFolder(spark, tmp_path / "my data"), "compensation")
        ).count()
        == 12
    )
    assert list(job.table.parts()) == ["batch-0", "batch-1", "batch-2"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("layout", ["partitioned", "in parts"])
def test_multi_directory_feed_is_streamed_without_copying(
    spark, tidy_dir, tmp_path, layout
):
    compensation_df = DataFolder(spark, tidy_dir)["compensation"]
    if layout == "partitioned":
        compensation_df.write.partitionBy("employee_id").parquet(
            str(tmp_path / "compensation.parquet")
        )
    else:
        for part in range(3):
            part_df = compensation_df.filter(f"int(right(employee_id, 2)) % 3 = {part}")
            Table(spark, tmp_path / "compensation").add(part_df, str(part))
    with written_plans() as write_plans:
        stream_df = replay_as_stream(DataFolder(spark, tmp_path), "compensation")
    current_pay_df = jobs.CurrentPay(spark, str(tmp_path / "out")).catch_up(stream_df)
    assert not write_plans and collect_sorted(
        current_pay_df, *compensation_df.columns
    ) == collect_sorted(compensation_df)


def test_history_batch_does_not_read_target_table(spark, tmp_path, monkeypatch):
    for day in ("2024-01-01", "2024-02-01", "2024-01-15"):
        extract = {"employee_id": "1", "extracted_at": day, "job_id": day[-2:]}
        write_landing_file(tmp_path / "feed", "roster_extracts", [extract])
    job = jobs.EmployeeHistory(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch:
        patch.delattr(Table, "read")
        job.start(
            read_feed(spark, str(tmp_path / "feed"), "roster_extracts", 1)
        ).awaitTermination()
    assert [job.table.read([label]).count() for label in job.table.parts()] == [1, 0, 4]
    assert collect_sorted(job.result(), "job_id") == [("01",), ("01",), ("15",)]


def test_batch_writes_and_retracts_only_changed_versions(spark, tmp_path):
    job = jobs.EmployeeHistory(spark, str(tmp_path / "out"))
    job.most_parts = 3

    def ingest_extracts(*extracts):
        columns = ("employee_id", "extracted_at", "job_id")
        rows = [
            dict(zip(columns, (employee_id, f"2024-01-0{day}", job_id)))
            for employee_id, day, job_id in extracts
        ]
        write_landing_file(tmp_path / "feed", "roster_extracts", rows)
        job.catch_up(read_feed(spark, str(tmp_path / "feed"), "roster_extracts"))
        latest_part_df = job.table.read(job.table.newest_labels()[-1:])
        versions_df = latest_part_df.selectExpr(
            "employee_id", "day(valid_from)", "day(valid_to)", "_retracted"
        )
        return collect_sorted(versions_df)

    assert len(ingest_extracts("a1X", "a3Y", "a6Z", "b1X", "c1X")) == 5
    # The late row backdates a version's start; the duplicate and the unchanged extract are no-ops.
    assert ingest_extracts("a5Z", "b1X", "c2X") == [
        ("a", 3, 5, False),
        ("a", 3, 6, True),
        ("a", 5, 31, False),
        ("a", 6, 31, True),
    ]
    assert not re.search(
        "Exchange hash|Sort|Window|Aggregate", get_physical_plan(job.result())
    )
    compacted_rows = ingest_extracts("b2Y")
    assert len(compacted_rows) == job.result().count() == 6 and not any(
        row[-1] for row in compacted_rows
    )

    ingest_extracts("c3Y")
    job.compact()
    assert job.table.read().count() == job.result().count() == 7
    assert ingest_extracts("c4Y") == [] and job.result().count() == 7


def test_running_stream_retains_only_one_superseded_version(spark, tmp_path):
    job = jobs.MonthlyFlows(spark, str(tmp_path), frame(spark, "employees"))
    hire_event = {"employee_id": "7", "event_date": "2024-01-05", "event_type": "hire"}
    for batch_id in range(4):
        job.process(job.prepare(frame(spark, "workforce_events", hire_event)), batch_id)
    assert (
        job.result().first().hire_count == 4 and len(list(tmp_path.glob("data-*"))) == 2
    )


def test_compacts_only_newest_parts(spark, tmp_path):
    job = jobs.CurrentPay(spark, str(tmp_path))
    job.most_parts = 2
    for batch_id in range(7):
        record = {"employee_id": str(batch_id % 5), "salary": float(batch_id)}
        job.process(frame(spark, "compensation", record), batch_id)
    assert list(job.table.parts()) == ["batch-3", "batch-5", "batch-6"]
    assert collect_sorted(job.result(), "salary") == [
        (2.0,),
        (3.0,),
        (4.0,),
        (5.0,),
        (6.0,),
    ]


def test_small_batch_filters_large_roster_before_shuffle(spark, tmp_path):
    employees_df = spark.range(200_000).selectExpr(
        "string(id) AS employee_id", "'D1' AS dept_id"
    )
    job = jobs.MonthlyFlows(spark, str(tmp_path), employees_df)
    hire_event = {"employee_id": "7", "event_date": "2024-01-05", "event_type": "hire"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), written_plans() as plans:
        job.process(job.prepare(frame(spark, "workforce_events", hire_event)), 0)
    semi_join_on_scan_pattern = (
        r"BroadcastHashJoin .*LeftSemi.*\n(.*(Project|Filter).*\n)*.*Range"
    )
    assert re.search(semi_join_on_scan_pattern, plans[0][1])
    assert collect_sorted(job.result(), "dept_id", "hire_count") == [("D1", 1)]
