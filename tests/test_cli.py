"""End-to-end tests for CLI commands and their exit codes."""

import pytest

from crewledger.cli import CHECK_FAILED, COULD_NOT_RUN, OK, main
from crewledger.sources.table import Table
from tests.helpers import simulate_new_run, write_text_files
from tests.made_up import format_csv_lines, make_clean_company

FILES = {
    f"{table}.csv": format_csv_lines(table, rows)
    for table, rows in make_clean_company().items()
}


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_load_build_sql_and_parity_end_to_end(run, spark, tmp_path):
    raw = tmp_path / "raw"
    warehouse = tmp_path / "warehouse"
    mart = tmp_path / "mart"
    assert run("load", write_text_files(tmp_path / "delivery", FILES), raw) == OK
    assert (
        run("build", raw, warehouse, "--snapshot-date", "2025-01-01", "--gated") == OK
    )
    assert (
        run(
            "sql",
            warehouse,
            "FROM marts.v_monthly_hires",
            "--output",
            tmp_path / "hires",
        )
        == OK
    )
    assert spark.read.parquet(str(tmp_path / "hires")).first().hire_count == 12

    assert run("features", raw, mart, "--snapshot-date", "2024-01-01") == OK
    assert run("parity", warehouse, mart) == CHECK_FAILED
    only_args = ["--only", "v_attrition_features"]
    assert (
        run("build", raw, warehouse, "--snapshot-date", "2024-01-01", *only_args) == OK
    )
    assert run("parity", warehouse, mart) == OK
    # There are no survey responses as of this snapshot date, so the mart fails its coverage check.
    gated_args = ["--snapshot-date", "2024-01-01", "--gated", *only_args]
    assert run("build", raw, warehouse, *gated_args) == CHECK_FAILED


def test_screened_build_refresh_and_catalog_commands(run, tidy_dir, tmp_path, capsys):
    assert run("refresh", tidy_dir, tmp_path, "2999-01-01") == COULD_NOT_RUN
    assert run("build", tidy_dir, tmp_path, "--screened") == OK
    simulate_new_run()
    assert run("refresh", tidy_dir, tmp_path, "2999-01-01") == OK
    assert run("catalog", tmp_path) == OK
    assert "Day of birth." in capsys.readouterr().out
    assert run("superseded", tmp_path) == OK
    assert capsys.readouterr().out.count("/core/") == 9


@pytest.mark.parametrize(
    "damage",
    [{"departments.csv": ["dept_name,dept_id", "Sales,D1"]}, {"employees.csv": []}],
)
def test_invalid_header_or_missing_table_blocks_publishing(
    run, spark, tmp_path, damage
):
    delivery = write_text_files(tmp_path / "delivery", FILES | damage)
    raw = tmp_path / "raw"
    assert run("load", delivery, raw, "--mode", "quarantine") == CHECK_FAILED
    assert run("rebuild", delivery, tmp_path) == CHECK_FAILED
    if "departments.csv" in damage:
        assert run("stream", "file-ingest", delivery, raw) != OK
    assert not Table(spark, raw / "jobs").exists()
    assert run("load", delivery, raw, "--mode", "quarantine", "--accept-damaged") == OK


def test_malformed_row_fails_only_strict_load(run, tmp_path, capsys):
    delivery = write_text_files(
        tmp_path / "delivery", FILES | {"jobs/late.csv": [FILES["jobs.csv"][0], "J9"]}
    )
    assert run("load", delivery, tmp_path / "raw") == CHECK_FAILED
    assert run("load", delivery, tmp_path / "raw", "--mode", "quarantine") == OK
    assert "malformed" in capsys.readouterr().out
    assert run("load", delivery, tmp_path / "raw", "--mode", "inferred") == OK
    assert run("rebuild", delivery, tmp_path / "warehouse") == OK


def test_failed_checks_set_exit_code(run, messy_dir, tmp_path, capsys):
    assert run("build", messy_dir, tmp_path / "warehouse", "--gated") == CHECK_FAILED
    assert run("test", tmp_path / "warehouse") == CHECK_FAILED
    assert "dim_department.dept_name breaks not_null" in capsys.readouterr().out
    assert (
        run("validate", write_text_files(tmp_path / "delivery", FILES), "--csv")
        == CHECK_FAILED
    )
    assert "annual_attrition" in capsys.readouterr().out
    assert run("validate", tmp_path / "nowhere") == COULD_NOT_RUN
    assert run("rebuild", messy_dir, tmp_path / "warehouse") == COULD_NOT_RUN


def test_backfill_train_and_score_end_to_end(run, spark, messy_dir, tmp_path):
    store = tmp_path / "store"
    model = tmp_path / "model"
    predictions = tmp_path / "predictions"
    assert run("backfill", messy_dir, store, "2024-01-01", "2025-01-01") == OK
    assert run("extract", store, "2024-01-01", "--tags", "label") == OK
    assert run("extract", store, "2023-01-01") == COULD_NOT_RUN
    assert run("train", store, "2024-01-01", model) == OK
    assert run("score", store, "2025-01-01", model, predictions) == OK
    assert list(Table(spark, predictions).parts()) == ["2025-01-01"]
    assert run("audit", predictions, "2025-01-01") in (OK, CHECK_FAILED)
    assert run("drift", store, "2024-01-01") == CHECK_FAILED
    assert run("forecast", messy_dir, "2026-01-01", tmp_path) == OK
    assert list(Table(spark, predictions).parts()) == ["2025-01-01", "2026-01-01"]


def test_history_export_stream_and_query(run, spark, tidy_dir, tmp_path):
    roster = f"{tidy_dir}/employees.parquet"
    feed = tmp_path / "feed"
    assert run("history", roster, "2025-01-01T06:00", tmp_path / "history") == OK
    assert Table(spark, tmp_path / "history").read().count() == 12
    assert run("export", tidy_dir, tmp_path / "export") == OK
    assert run("import", tmp_path / "export", tmp_path / "raw") == OK
    assert run("query", "stage_events", tidy_dir, "--output", feed) == OK
    assert run("stream", "monthly-flows", feed, tmp_path / "flows") == COULD_NOT_RUN
    assert (
        run("stream", "monthly-flows", feed, tmp_path / "flows", "--roster", roster)
        == OK
    )
    assert Table(spark, tmp_path / "flows").read().first().hire_count == 12
