"""Assemble multiline CSV records from files that are split across tasks.

Whether a line break ends a record depends on all the quotes before it. However, a line applies one
of only four transitions to the in-quotes state: preserve, toggle, set or clear. Transitions
compose, so a prefix scan yields the state of every line. Each task scans its own file block for
both possible initial states, the same scan across blocks resolves the actual initial state, and
only the lines of multiline records are shuffled.

A quote opens a quoted field only at the field's start, so a stray one affects only its own record.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    last,
    left,
    length,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from crewledger.operators.frames import alias_columns
from crewledger.operators.ranks import running_sum
from crewledger.sources.scratch import materialize

MAX_RECORD_LINES = 100_000

_BLOCK_KEY = ["file_name", "block_start"]
_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}'
)
# Match a line that ends inside quotes, given that it starts outside (0) or inside (1) them.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_UNCLOSED_QUOTE_PATTERN}\z",
    rf'\A{_QUOTED_TEXT_PATTERN}(?:"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})?\z',
)


def assemble_records(lines: DataFrame, max_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Combine lines from ``with_source_metadata`` into one ``landing_lines`` row per CSV record.

    ``line_no`` is the record's first line and ``line_count`` is the number of lines it spans. The
    carriage return of a trailing CRLF is stripped. An unclosed quote would turn the rest of the
    file into one record, so records are split into chunks of at most ``max_lines`` lines, and
    ``is_cut`` flags every chunk after the first.
    """
    scanned_df = materialize(_scan_quote_state_by_block(lines), "lines")
    numbered_df = scanned_df.join(
        materialize(_blocks(scanned_df), "blocks"), _BLOCK_KEY
    )
    record_start = expr("if(begins_inside, first_1, first_0)")
    numbered_df = numbered_df.withColumns(
        {
            "line_id": expr("in_delivery + number"),
            "line_no": expr("in_file + number"),
            "first": when(record_start > 0, col("in_file") + record_start).otherwise(
                col("open_since")
            ),
        }
    )
    is_single_line = expr(
        "first = line_no AND NOT if(begins_inside, inside_1, inside_0)"
    )
    metadata_columns = ["line_id", "table_name", "file_name", "line_no"]
    single_line_df = numbered_df.filter(is_single_line).selectExpr(
        *metadata_columns, "line_text", "1L AS line_count", "false AS is_cut"
    )

    chunk_index = expr(f"(line_no - first) div {max_lines}").alias("piece")
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    aggregations = alias_columns(
        line_id=F.min("line_id"),
        line_no=F.min("line_no"),
        line_text=array_join(sorted_lines, "\n"),
        line_count=count("*"),
    )
    multiline_df = (
        numbered_df.filter(~is_single_line)
        .groupBy("table_name", "file_name", "first", chunk_index)
        .agg(*aggregations)
    )
    records_df = single_line_df.union(
        multiline_df.selectExpr(
            *metadata_columns, "line_text", "line_count", "piece > 0"
        )
    )
    text = col("line_text")
    trimmed = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records_df.withColumn("line_text", trimmed)


def _scan_quote_state_by_block(lines: DataFrame) -> DataFrame:
    """Add each line's ``number`` within its block, plus two columns per initial quote state.

    ``inside_<state>`` is true if the line ends inside quotes. ``first_<state>`` is the number of
    the record's first line, or 0 if the record starts in an earlier block. State 0 assumes that the
    block starts outside quotes and state 1 that it starts inside.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block_key = None
        for batch in filter(len, batches):
            key_changes = [
                pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEY
            ]
            for start, end in pairwise(
                [0, *1 + np.flatnonzero(pc.or_(*key_changes)), len(batch)]
            ):
                rows, indices = batch[start:end], np.arange(end - start)
                if (
                    block_key := [rows[name][0] for name in _BLOCK_KEY]
                ) != current_block_key:
                    current_block_key, line_numbers = block_key, [0]
                    in_quotes = np.array([[False], [True]])
                    record_starts = np.zeros((2, 1), np.int64)
                if_outside, if_inside = np.array([rows["inside_0"], rows["inside_1"]])
                # XOR the last set/cleared state (or the initial state) with the toggles since then.
                toggle_parity = np.logical_xor.accumulate(if_outside & ~if_inside)
                last_reset = np.maximum.accumulate(
                    np.where(if_outside == if_inside, indices, -1)
                )
                initial_state = in_quotes[:, -1:]
                line_numbers = line_numbers[-1] + 1 + indices
                in_quotes = toggle_parity ^ np.where(
                    last_reset < 0,
                    initial_state,
                    (if_outside ^ toggle_parity)[last_reset],
                )
                is_continuation = np.hstack([initial_state, in_quotes[:, :-1]])
                record_starts = np.maximum.accumulate(
                    np.where(is_continuation, record_starts[:, -1:], line_numbers),
                    axis=1,
                )
                column_names = [*rows.column_names, "first_0", "first_1", "number"]
                yield pa.record_batch(
                    [*rows.columns[:-2], *in_quotes, *record_starts, line_numbers],
                    column_names,
                )

    text = col("line_text")
    transitions = {
        f"inside_{state}": when(text.contains('"'), text.rlike(pattern)).otherwise(
            bool(state)
        )
        for state, pattern in enumerate(_ENDS_IN_QUOTES_PATTERNS)
    }
    lines = lines.withColumns(transitions)
    columns = [f"{name} {dtype}" for name, dtype in lines.dtypes]
    return lines.mapInArrow(
        scan_partition, ", ".join([*columns, "first_0 long, first_1 long, number long"])
    )


def _blocks(scanned_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state, open record's start line and line offsets."""
    end_state_columns = ("number", "inside_0", "inside_1", "first_0", "first_1")
    blocks_df = scanned_df.groupBy(*_BLOCK_KEY).agg(
        *[max_by(name, "number").alias(name) for name in end_state_columns]
    )
    file_window = Window.partitionBy("file_name").orderBy("block_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = zeroifnull(
        count_if(expr("inside_0 AND NOT inside_1")).over(preceding_window)
    )
    last_reset_state = last(
        expr("if(inside_0 = inside_1, int(inside_0) + flips, NULL)"), True
    )
    last_record_start = expr("in_file + nullif(if(begins_inside, first_1, first_0), 0)")
    starts_in_quotes = (
        zeroifnull(last_reset_state.over(preceding_window)) + col("flips")
    ) % 2 == 1
    return (
        running_sum(materialize(blocks_df, "block-ends"), [], _BLOCK_KEY, "number")
        .withColumns(
            {
                "flips": toggle_count,
                "in_file": zeroifnull(F.sum("number").over(preceding_window)),
            }
        )
        .withColumn("begins_inside", starts_in_quotes)
        .withColumn("open_since", F.max(last_record_start).over(preceding_window))
        .selectExpr(
            *_BLOCK_KEY,
            "begins_inside",
            "open_since",
            "in_file",
            "before AS in_delivery",
        )
    )
