"""Tests for CSV records with multiline quoted fields. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from crewledger.ingest.lines import DamagedDeliveryError
from crewledger.ingest.loads import load_delivery
from crewledger.sources.delivery import read_delivery
from tests.helpers import get_physical_plan, collect_sorted, settings

HEADER = "dept_id,dept_name"


def write_delivery(folder, **files):
    folder.mkdir()
    for table_name, content in files.items():
        (folder / f"{table_name}.csv").write_bytes(content.encode())
    return str(folder)


def reference_csv_records(content):
    """Return each record's starting line number, text and line count using Python's csv reader."""
    lines = content.split("\n")
    reader = csv.reader(io.StringIO(content))
    records = []
    lines_read = 0
    for _ in reader:
        records.append(
            (
                lines_read + 1,
                "\n".join(lines[lines_read : reader.line_num]),
                reader.line_num - lines_read,
            )
        )
        lines_read = reader.line_num
    return records


@pytest.mark.parametrize(
    ("block_bytes", "batch_rows"), [(61, 10_000), (700, 7), (10**6, 50)]
)
def test_records_are_independent_of_partition_and_batch_size(
    spark, as_if_large, tmp_path, block_bytes, batch_rows
):
    rng = random.Random(block_bytes)
    tokens = [
        "a",
        "é",
        ",",
        "\n",
        "\n",
        '"',
        '""',
        ',"',
        '",',
        '"\n',
        "no quotes here\n" * 9,
    ]
    weights = [9, 3, 9, 9, 9, 3, 3, 6, 6, 3, 1]
    files = {
        name: "".join(rng.choices(tokens, weights, k=600)) + "end"
        for name in ("a", "b")
    }
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    with settings(spark, split_conf):
        records_df = read_delivery(
            spark, write_delivery(tmp_path / "delivery", **files)
        )
    actual_df = records_df.orderBy("line_id").select(
        "table_name", "line_no", "line_text", "line_count"
    )
    expected = [
        (name, *record)
        for name, text in files.items()
        for record in reference_csv_records(text)
    ]
    assert (
        list(map(tuple, actual_df.collect())) == expected
        and max(r[-1] for r in expected) > 9
    )


def test_preserves_quoted_newlines_and_quarantines_whole_records(spark, tmp_path):
    csv_like_value = f'a\r\n\n{HEADER}\nD9,""x""\r'
    content = (
        f'﻿{HEADER}\r\nD1,"{csv_like_value}"\r\n\r\nD2,5" nails\n"D3", b\\ \n'
        'D4,"one\nfield",too many\r\n"","no\nkey"\nD5,last'
    )
    delivery_dir = write_delivery(tmp_path / "delivery", departments=content)
    with pytest.raises(DamagedDeliveryError, match="no file for jobs"):
        load_delivery(spark, delivery_dir, tmp_path / "raw")
    for _ in range(2):
        tables, counts_df = load_delivery(
            spark, delivery_dir, tmp_path / "raw", accept_damaged=True
        )
    table = tables["departments"]
    assert collect_sorted(table.read().drop("file_name")) == [
        ("D1", csv_like_value.replace('""', '"'), 2, 4),
        ("D3", " b\\ ", 8, 1),
        ("D5", "last", 13, 1),
    ]
    assert sorted(
        collect_sorted(table.quarantine.read(), "line_no", "line_text", "reason")
    ) == [
        (7, 'D2,5" nails', "malformed"),
        (9, 'D4,"one\nfield",too many', "malformed"),
        (11, '"","no\nkey"', "missing_required"),
    ]
    assert collect_sorted(counts_df.filter("loaded_rows > 0")) == [
        ("departments", 3, 3)
    ]
    assert len(list(tmp_path.glob("raw/departments/data-*"))) == 1


def test_record_with_unclosed_quote_is_split_at_line_limit(spark, tmp_path):
    content = f'{HEADER}\nD0,fine\nD1,"open\n' + "D2,swallowed\n" * 6
    records_df = read_delivery(
        spark, write_delivery(tmp_path / "delivery", departments=content), 3
    )
    assert collect_sorted(
        records_df.filter("line_no > 1"), "line_no", "line_count", "is_cut"
    ) == [
        (2, 1, False),
        (3, 3, False),
        (6, 3, True),
        (9, 1, True),
    ]
    assert get_physical_plan(records_df).count("Exchange hashpartitioning") == 1
