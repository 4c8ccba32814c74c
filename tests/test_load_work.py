"""Tests for task memory usage during a load. Malformed files are synthetic test data."""

from crewledger.ingest.loads import load_with_quarantine
from crewledger.sources.delivery import read_delivery
from crewledger.sources.scratch import materialize
from tests.helpers import measure_stage_metric, collect_sorted, write_text_files

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_lines_of_every_status_are_written_without_buffering(spark, tmp_path):
    records = [
        "D1,Sales",
        ",No key",
        "",
        'D2,"Two',
        'lines"',
        "D1,Sales",
        "D3,too,many",
        "D4,",
    ]
    delivery = write_text_files(
        tmp_path / "delivery", {"departments.csv": ["wrong,header", *records]}
    )
    lines_df = materialize(read_delivery(spark, delivery).coalesce(1), "lines")

    def load(target):
        tables, peak_memory = measure_stage_metric(
            spark,
            lambda: load_with_quarantine(lines_df, tmp_path / target),
            "peakExecutionMemory",
        )
        assert tables["jobs"].read().isEmpty()
        table = tables["departments"]
        loaded = collect_sorted(
            table.read(), "dept_id", "dept_name", "first_line", "line_count"
        )
        return (
            loaded,
            collect_sorted(table.quarantine.read(), "line_no", "reason"),
            peak_memory,
        )

    loaded, quarantined, peak_memory = load("streamed")
    assert peak_memory == 0
    assert loaded == [
        ("D1", "Sales", 2, 1),
        ("D1", "Sales", 7, 1),
        ("D2", "Two\nlines", 5, 2),
        ("D4", None, 9, 1),
    ]
    assert quarantined == [(3, "missing_required"), (8, "malformed")]
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None

    spark.conf.set(MAX_FILE_WRITERS_KEY, "0")
    try:
        *rows, peak_memory = load("sorted")
        assert rows == [loaded, quarantined] and peak_memory > 0
        assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) == "0"
    finally:
        spark.conf.unset(MAX_FILE_WRITERS_KEY)
