"""Tests for CSV reading, loading and export. Malformed lines are synthetic test data."""

import gzip
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings as hypothesis_settings, strategies
from pyspark.sql.functions import col, explode, lit

from crewledger.functions.csv_fields import parse_value, split_fields
from crewledger.ingest.export import compare_round_trip, export_tables
from crewledger.ingest.inferred import infer_tables, load_inferred
from crewledger.ingest.lines import parse_lines
from crewledger.ingest.loads import (
    load_all_or_nothing,
    load_export,
    load_with_quarantine,
)
from crewledger.schemas import RAW_SCHEMAS
from crewledger.sources.csv_files import read_csv, write_csv
from crewledger.sources.delivery import read_delivery
from crewledger.sources.folder import DataFolder
from crewledger.sources.table import MissingTableError
from tests.helpers import (
    assert_same_rows,
    inject_write_failure,
    frame,
    get_physical_plan,
    collect_sorted,
    settings,
    simulate_new_run,
    write_text_files,
    write_input_tables,
    written_plans,
)
from tests.made_up import (
    EDGE_CASE_NAMES,
    format_csv_line,
    format_csv_lines,
    make_landing_rows,
    make_clean_company,
)

CLEAN_FILES = {
    f"{table}.csv": format_csv_lines(table, rows)
    for table, rows in make_clean_company().items()
}


def make_landing_df(spark, files):
    return frame(spark, "landing_lines", *make_landing_rows(files))


def evaluate(spark, expression, texts):
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return [value for (value,) in df.select(expression(col("text"))).collect()]


@hypothesis_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.text('",\\ aé😀'), min_size=1), min_size=10
    ),
    strategies.booleans(),
)
def test_split_fields_round_trips_quoted_fields(spark, records, quote_all):
    assert (
        evaluate(
            spark,
            split_fields,
            [format_csv_line(fields, quote_all) for fields in records],
        )
        == records
    )


def test_split_fields_returns_null_for_invalid_quoting_and_handles_long_fields(spark):
    assert (
        evaluate(spark, split_fields, ['"a', 'a"b', '"a"b', ' "a"', '"a""'])
        == [None] * 5
    )
    long_field = 'x"' * 100_000
    assert evaluate(spark, split_fields, [format_csv_line([long_field, ""])]) == [
        [long_field, ""]
    ]


@pytest.mark.parametrize(
    ("kind", "fitting", "misfits"),
    [
        ("bigint", {"+5": 5, "-007": -7}, [" 5", "5.0", "1e3", "9" * 19, "٣", "5\n"]),
        (
            "double",
            {"5.": 5.0, "-.5": -0.5, "1E-2": 0.01},
            ["NaN", "Infinity", "1d", "1,000", "."],
        ),
        ("boolean", {"TRUE": True, "fAlse": False}, ["yes", "1", "t", "true "]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-3", "2024", "0000-01-01"],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, kind, fitting, misfits):
    parsed = evaluate(
        spark, lambda text: parse_value(text, kind), [*fitting, *misfits, ""]
    )
    assert parsed == [*fitting.values(), *[None] * (len(misfits) + 1)]


def test_invalid_line_reports_first_error_and_leftmost_column(spark):
    expected_errors = {
        "1,E,2024-01-01,hire": ("malformed", None),
        ',"",never,hire,maybe': ("missing_required", "event_id"),
        "1,E,never,hire,maybe": ("bad_value", "event_date"),
    }
    lines_df = make_landing_df(
        spark, {"workforce_events.csv": ["header", *expected_errors, "", "1,E,,,"]}
    )
    invalid_rows = (
        parse_lines(lines_df, "workforce_events").filter("status = 'bad'").collect()
    )
    assert {
        row.line_text: (row.reason, row.column_name) for row in invalid_rows
    } == expected_errors


def test_line_numbers_are_continuous_across_file_splits(spark, as_if_large, tmp_path):
    files = {
        "employees/a b+c%.csv": [f"line {number}" for number in range(900)],
        "employees/d.csv": ["header", "", "x"],
        "jobs.csv": [f"job {number}" for number in range(400)],
    }
    folder = write_text_files(
        tmp_path / "new delivery", files | {"readme.txt": ["not data"]}
    )
    Path(folder, "locations.csv.gz").write_bytes(gzip.compress(b"packed\r\nrow\r\n"))
    expected = make_landing_rows(files | {"locations.csv.gz": ["packed", "row"]})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records = read_delivery(spark, folder).collect()
    assert_same_rows(records, [(*row.values(), 1, False) for row in expected])


def test_rejected_table_keeps_existing_data(spark, tmp_path):
    assert (
        load_all_or_nothing(make_landing_df(spark, CLEAN_FILES), tmp_path)
        .filter("loaded")
        .count()
        == 9
    )
    second_delivery = {
        "departments.csv": ["\ufeffDEPT_ID,Dept_Name", "D7,New"],
        "jobs.csv": [*CLEAN_FILES["jobs.csv"], "J2,,,,,,lots"],
        "locations.csv": ["location_id,region,location_type,location_name", "L2,a,b,c"],
        "compensation.csv": CLEAN_FILES["compensation.csv"][:1],
    }
    report = load_all_or_nothing(make_landing_df(spark, second_delivery), tmp_path)
    assert collect_sorted(report.filter("loaded"), "table_name") == [
        ("compensation",),
        ("departments",),
    ]
    raw = DataFolder(spark, tmp_path)
    assert (
        collect_sorted(raw["departments"]) == [("D7", "New")]
        and raw["compensation"].isEmpty()
    )
    assert collect_sorted(raw["jobs"], "job_id") + collect_sorted(
        raw["locations"], "location_id"
    ) == [("J1",), ("L1",)]
    assert raw["employees"].count() == 12


def test_reloading_with_quarantine_does_not_duplicate_rows(spark, tmp_path):
    lines_df = make_landing_df(
        spark,
        {
            "departments.csv": [
                "dept_id,dept_name",
                "D,old",
                "D,new",
                "D,x,y",
                ",z",
                ",z",
            ]
        },
    )
    for last_per_key, expected_names in (
        (False, [("new",), ("old",)]),
        (True, [("new",)]),
    ):
        table = load_with_quarantine(lines_df, tmp_path, last_per_key)["departments"]
        assert collect_sorted(table.read(), "dept_name") == expected_names
        assert collect_sorted(table.quarantine.read(), "line_no") == [(4,), (5,), (6,)]


def test_load_inferred_scans_all_files_and_prevents_path_traversal(spark, tmp_path):
    rows = make_landing_rows(
        CLEAN_FILES
        | {
            "extra/0.csv": ["Whole,a.b,flag,mixed,blank,due_date", "1,1,true,1,,soon"],
            "extra/1.csv": ["ignored", "2,1.5,FALSE,true,,2024-01-01", "too,short"],
        }
    )
    rows = [
        row | {"table_name": "../extra"} if row["table_name"] == "extra" else row
        for row in rows
    ]
    extra_df = load_inferred(frame(spark, "landing_lines", *rows), tmp_path / "raw")[
        "../extra"
    ]
    assert [dtype for _, dtype in extra_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "date",
    ]
    assert collect_sorted(extra_df, "whole", "due_date") == [
        (1, None),
        (2, date(2024, 1, 1)),
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_schema_inference_requires_all_tables_and_valid_headers(spark):
    with pytest.raises(MissingTableError, match="no file for jobs$"):
        infer_tables(make_landing_df(spark, CLEAN_FILES | {"jobs.csv": []}))
    with pytest.raises(ValueError, match="header of jobs"):
        infer_tables(make_landing_df(spark, CLEAN_FILES | {"jobs.csv": ["id,ID"]}))


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        *filter(None, EDGE_CASE_NAMES),
        "a\r\nb",
        "\r",
        '\\"',
        '""',
        "#x",
        "NULL",
        "\\N",
        " ",
        "\x00",
    ]
    numbers = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 1e7]
    rows = [
        {"comp_id": text, "currency": text, "effective_date": date(1, 1, 1)}
        for text in texts
    ]
    source_df = frame(
        spark, "compensation", *rows, *[{"salary": number} for number in numbers]
    )
    schema = RAW_SCHEMAS["compensation"]
    folder = str(tmp_path / "out")
    write_csv(source_df.withColumn("working", lit(1)), schema, folder)
    assert repr(collect_sorted(read_csv(spark, schema, folder))) == repr(
        collect_sorted(source_df)
    )


def test_compare_round_trip_detects_changed_shifted_and_missing_values(spark):
    schema = RAW_SCHEMAS["departments"]
    source_rows = [("A", "x"), ("A", "x"), ("B", ""), ("C", None), ("D", "y")]
    reloaded_rows = [("A", "x"), ("B", None), (None, "C"), ("D", "y ")]
    dfs = [
        spark.createDataFrame(rows, schema.toNullable())
        for rows in (source_rows, reloaded_rows)
    ]
    assert compare_round_trip(*dfs, schema) == (4, 2, 3)


def test_export_replaces_previous_export(spark, tidy_dir, empty_dir, tmp_path):
    def read_exported_lines(table):
        return [
            file.read_text().splitlines() for file in (tmp_path / table).rglob("*.csv")
        ]

    export_tables(DataFolder(spark, tidy_dir), tmp_path)
    (tmp_path / "jobs" / "notes.txt").write_text("keep")
    failing_tables = {
        name: inject_write_failure(DataFolder(spark, tidy_dir)[name])
        for name in RAW_SCHEMAS
    }
    with pytest.raises(Exception, match="stopped"):
        export_tables(failing_tables, tmp_path)
    assert all(
        read_exported_lines(table) == [CLEAN_FILES[f"{table}.csv"]]
        for table in ("jobs", "locations")
    )

    export_tables(DataFolder(spark, empty_dir), tmp_path)
    assert all(
        read_exported_lines(table) == [CLEAN_FILES[f"{table}.csv"][:1]]
        for table in RAW_SCHEMAS
    )
    assert (tmp_path / "jobs" / "notes.txt").read_text() == "keep"
    assert not list(tmp_path.glob("_exports/*/superseded-*"))

    simulate_new_run()
    export_tables(DataFolder(spark, empty_dir), tmp_path)
    assert len(list(tmp_path.glob("_exports/*/superseded-*/*.csv"))) == len(RAW_SCHEMAS)


def test_schema_inference_ignores_bom_and_skips_invalid_extra_file(spark, caplog):
    edge_case_files = {
        "departments.csv": ['\ufeff"Dept_Id",size', "D1,1"],
        "stray.csv": ["a,,b", "1,2,3"],
    }
    with written_plans() as plans:
        tables = infer_tables(make_landing_df(spark, CLEAN_FILES | edge_case_files))
    assert set(tables) == set(RAW_SCHEMAS) and "header of stray" in caplog.text
    assert tables["departments"].dtypes == [("dept_id", "string"), ("size", "bigint")]
    assert len(plans) == 1 and "line_text" not in get_physical_plan(
        tables["departments"]
    )


def test_export_reloads_unless_required_field_is_empty(spark, tmp_path):
    company = make_clean_company()
    company["employees"][0]["last_name"] = 'two\r\n"lines"'
    company["compensation"][0]["employee_id"] = ""
    source = DataFolder(spark, write_input_tables(tmp_path / "source", company))
    export_tables(source, tmp_path / "export")
    report = load_export(spark, tmp_path / "export", tmp_path / "raw")
    assert collect_sorted(report.filter("NOT loaded")) == [
        ("compensation", 12, 1, False, 0)
    ]
    assert collect_sorted(
        DataFolder(spark, tmp_path / "raw")["employees"]
    ) == collect_sorted(source["employees"])
