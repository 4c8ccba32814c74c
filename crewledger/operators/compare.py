"""Compare two tables that should contain the same rows, or a table against its declared schema."""

from collections.abc import Collection, Sequence
from math import log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    forall,
    isnull,
    least,
    log,
    rint,
    signum,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from crewledger.functions.statistics import nearly_equal
from crewledger.operators.buckets import TablePatch, bloom_semi_join
from crewledger.operators.checksums import (
    SIDE_COLUMN,
    union_sides,
    compare_checksums,
    hash_columns,
    checksums_differ,
)
from crewledger.operators.frames import alias_columns, total
from crewledger.sources.scratch import materialize

# Below this tolerance, rounding error in the logarithm could put mismatched values in the same bin.
_MIN_TOLERANCE = 1e-9


def diff_schemas(actual: StructType, declared: StructType) -> dict[str, str]:
    """Return an error message for each missing, undeclared, duplicated or mistyped column."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = {
        name: "is not declared" for name in actual_types if name not in declared.names
    }
    for field in declared:
        if field.name not in actual_types:
            errors[field.name] = "is missing"
        elif actual.names.count(field.name) > 1:
            errors[field.name] = "occurs more than once"
        elif actual_types[field.name] != field.dataType:
            errors[field.name] = (
                f"is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    return errors


def diff_rows(a: DataFrame, b: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Return the keys whose rows differ between two tables, each with one row per key.

    ``status`` is ``only_a``, ``only_b`` or ``changed``. For changed rows, ``changed_columns`` lists
    the columns alphabetically. Comparison is null-safe, and doubles use a relative ``tolerance``.
    """
    fields = sorted(
        (field for field in a.schema if field.name != key), key=lambda f: f.name
    )
    row = struct(*[field.name for field in fields])

    def name_if_changed(field: StructField) -> Column:
        left = col(f"a.{field.name}")
        right = col(f"b.{field.name}")
        is_match = left.eqNullSafe(right)
        if isinstance(field.dataType, DoubleType):
            is_match = is_match | nearly_equal(left, right, tolerance)
        return when(is_match, None).otherwise(field.name)

    joined_df = a.select(key, row.alias("a")).join(
        b.select(key, row.alias("b")), key, "full"
    )
    status = (
        when(isnull("b"), "only_a").when(isnull("a"), "only_b").otherwise("changed")
    )
    changed = when(status == "changed", concat_ws(",", *map(name_if_changed, fields)))
    diff_df = joined_df.select(
        key, *alias_columns(status=status, changed_columns=changed)
    )
    return diff_df.filter("NOT changed_columns <=> ''")


def count_changes(
    before: DataFrame,
    after: DataFrame,
    tolerance: float,
    grouped_by: Collection[str] = (),
) -> tuple[int, ...]:
    """Return the row counts before and after, then the number of unmatched rows on each side.

    Duplicates are matched one to one. Identical rows are matched first. The rest are paired in
    order of their double columns, and match if those are within a relative ``tolerance`` and all
    other columns are equal.

    The sides are compared by sums of 64-bit row hashes, first overall and then per group, and
    only rows in mismatched groups are shuffled. Each side is therefore read up to three times.
    ``grouped_by`` names columns whose rows tend to be colocated and to change together. It only
    affects performance; double columns and columns missing from the tables are ignored.
    """
    combined_df = _prepare_comparison(before, after, tolerance, grouped_by)
    before_count, after_count, checksums_match = compare_checksums(
        combined_df, "digest"
    )
    if checksums_match:
        return before_count, after_count, 0, 0
    changed_groups_df = (
        combined_df.groupBy("group")
        .agg(checksums_differ("digest").alias("differ"))
        .filter("differ")
    )
    candidates_df = bloom_semi_join(combined_df, changed_groups_df, "group")
    return (
        before_count,
        after_count,
        *_count_unmatched(candidates_df, bool(_get_double_columns(before)), tolerance),
    )


def count_patch_changes(patch: TablePatch, tolerance: float) -> tuple[int, ...]:
    """Return the ``count_changes`` result for a patch, without reading unaffected rows."""
    combined_df = _prepare_comparison(patch.outdated, patch.renewed, tolerance)
    removed, added = _count_unmatched(
        combined_df, bool(_get_double_columns(patch.outdated)), tolerance
    )
    return patch.earlier_rows, patch.earlier_rows - removed + added, removed, added


def _get_double_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, DoubleType)]


def _prepare_comparison(
    before: DataFrame,
    after: DataFrame,
    tolerance: float,
    grouped_by: Collection[str] = (),
) -> DataFrame:
    """Union both sides as ``exact`` and ``doubles`` values with ``group`` and ``digest`` hashes."""
    double_cols = _get_double_columns(before)
    exact_cols = [name for name in before.columns if name not in double_cols]
    return union_sides(before, after).select(
        SIDE_COLUMN,
        *alias_columns(
            exact=struct(*exact_cols),
            doubles=array(*double_cols).cast("array<double>"),
            group=F.hash(
                struct(
                    *([name for name in exact_cols if name in grouped_by] or exact_cols)
                )
            ),
            digest=_row_digest(before.schema, double_cols, tolerance),
        ),
    )


def _row_digest(
    schema: StructType, double_cols: Sequence[str], tolerance: float
) -> Column:
    """Build a hash that only matching rows share and that rounding in the last double rarely changes.

    The last double column is quantized into log-scale bins half the tolerance wide. The other
    doubles are hashed exactly because they determine the order in which rows are paired.
    """
    if not double_cols or tolerance < _MIN_TOLERANCE:
        return hash_columns(schema)
    last_col = double_cols[-1]
    log_bin = rint(log(F.abs(last_col)) / log1p(tolerance / 2))
    return hash_columns(
        (field for field in schema if field.name != last_col), signum(last_col), log_bin
    )


def _count_unmatched(
    combined_df: DataFrame, has_doubles: bool, tolerance: float
) -> tuple[int, int]:
    """Count the unmatched rows on the before and after sides, comparing by value."""
    counts_df = combined_df.groupBy("exact", "doubles").agg(
        F.sum(SIDE_COLUMN).alias("surplus")
    )
    unmatched_df = counts_df.filter("surplus <> 0")
    if has_doubles:
        unmatched_df = materialize(unmatched_df, "changed-rows")
    net_diff, abs_diff = unmatched_df.agg(
        total("surplus"), total(F.abs("surplus"))
    ).first()
    approx_matches = (
        _count_approx_matches(unmatched_df, tolerance)
        if has_doubles and abs_diff
        else 0
    )
    return (abs_diff + net_diff) // 2 - approx_matches, (
        abs_diff - net_diff
    ) // 2 - approx_matches


def _count_approx_matches(unmatched_df: DataFrame, tolerance: float) -> int:
    """Count the row pairs that match within ``tolerance``.

    Each row spans an interval of its side's sort order, one position per duplicate, and overlaps
    between the sides form pairs. One sweep over the interval starts finds them without a cross join.
    """
    side_window = Window.partitionBy("exact", col("surplus") > 0).orderBy("doubles")
    end = F.sum(F.abs("surplus")).over(side_window)
    # Repartition once so that both windows and the aggregation between them share one shuffle.
    partitioned_df = unmatched_df.repartition("exact")
    intervals_df = partitioned_df.withColumns(
        {"start": end - F.abs("surplus"), "end": end}
    )
    sweep_window = Window.partitionBy("exact").orderBy("start")
    active_intervals = {
        side: F.max(F.max(when(expr(predicate), struct("end", "doubles")))).over(
            sweep_window
        )
        for side, predicate in (("a", "surplus > 0"), ("b", "surplus < 0"))
    }
    pairs_df = intervals_df.groupBy("exact", "start").agg(
        *alias_columns(**active_intervals)
    )
    matches = zip_with(
        "a.doubles",
        "b.doubles",
        lambda a, b: a.eqNullSafe(b) | nearly_equal(a, b, tolerance),
    )
    overlap = least("a.end", "b.end") - col("start")
    return (
        pairs_df.filter(forall(matches, lambda x: x) & (overlap > 0))
        .agg(total(overlap))
        .first()[0]
    )
