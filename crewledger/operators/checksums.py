"""Order-independent checksums for comparing two DataFrames without joining them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    shiftleft,
    shiftright,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructField

from crewledger.operators.frames import any_of, total

SIDE_COLUMN = "_side"


def union_sides(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union both inputs on the columns of ``before``, with ``SIDE_COLUMN`` set to 1 and -1."""
    return before.withColumn(SIDE_COLUMN, lit(1)).union(
        after.select(*before.columns, lit(-1))
    )


def hash_columns(fields: Iterable[StructField], *extra_columns: Column) -> Column:
    """Return a 64-bit hash of ``fields`` and ``extra_columns``."""
    hash_inputs = []
    for field in fields:
        value = col(field.name)
        is_atomic = isinstance(field.dataType, AtomicType)
        # xxhash64 skips nulls, so also hash their positions, including inside nested values.
        hash_inputs += [value.isNull() if is_atomic else to_json(struct(value)), value]
    return xxhash64(*hash_inputs, *extra_columns)


def checksums_differ(digest_column: str) -> Column:
    """Return an aggregate that is true if the two sides' digest sums differ. Duplicates count."""
    # Sum the high and low 32 bits separately to avoid overflow.
    halves = shiftright(digest_column, 32), shiftright(shiftleft(digest_column, 32), 32)
    return any_of(total(half * col(SIDE_COLUMN)) != 0 for half in halves)


def compare_checksums(
    combined_df: DataFrame, digest_column: str
) -> tuple[int, int, bool]:
    """Return each side's row count and whether their digests match, in a single scan."""
    counts = [count_if(col(SIDE_COLUMN) == side) for side in (1, -1)]
    before_count, after_count, has_mismatch = combined_df.agg(
        *counts, checksums_differ(digest_column)
    ).first()
    return before_count, after_count, before_count == after_count and not has_mismatch
