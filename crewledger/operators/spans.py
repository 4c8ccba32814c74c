"""Monthly aggregates over rows valid for a span of months, without a range join to a calendar.

A span is the half-open interval of month indexes [``from_month``, ``to_month``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lead, least, lit, sequence

from crewledger.functions.dates import month_start_date
from crewledger.operators.frames import alias_columns, total


def with_span(
    df: DataFrame, starts: Sequence[Column], ends: Sequence[Column]
) -> DataFrame:
    """Add a span running from the latest of ``starts`` to the earliest of ``ends``.

    Null bounds are treated as unbounded. Rows with an empty span are dropped.
    """
    bounds = {"from_month": greatest(*starts), "to_month": least(*ends)}
    return df.withColumns(bounds).filter("from_month < to_month")


def count_by_month(
    spans_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Count the spans covering each ``month_start`` per group, omitting months with none.

    Spans become +1 and -1 deltas that are pre-aggregated before the shuffle, so the running total
    processes one row per group and month regardless of the number of spans. Without grouping
    columns there are so few distinct spans that no running total is needed.
    """
    if not group_cols:
        return sum_by_month(
            spans_df.withColumn(output_col, lit(1)), group_cols, [output_col]
        )
    deltas = spans_df.selectExpr(
        *group_cols, "stack(2, from_month, 1, to_month, -1) AS (month, step)"
    )
    net_deltas = deltas.groupBy(*group_cols, "month").agg(F.sum("step").alias("step"))
    window = Window.partitionBy(*group_cols).orderBy("month")
    running_totals = net_deltas.select(
        *group_cols,
        F.sum("step").over(window).alias(output_col),
        *alias_columns(from_month=col("month"), to_month=lead("month").over(window)),
    )
    return _explode_months(running_totals.filter(col(output_col) > 0)).select(
        "month_start", *group_cols, output_col
    )


def sum_by_month(
    spans_df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure over the spans covering each ``month_start``, per group.

    A running total would subtract amounts as spans end, carrying rounding errors into later months.
    Instead, identical spans are aggregated first and only the subtotals are exploded into months.
    """
    sums = [total(measure).alias(measure) for measure in measures]
    subtotals = spans_df.groupBy(*group_cols, "from_month", "to_month").agg(*sums)
    return _explode_months(subtotals).groupBy("month_start", *group_cols).agg(*sums)


def _explode_months(spans_df: DataFrame) -> DataFrame:
    months_df = spans_df.withColumn(
        "month", explode(sequence("from_month", col("to_month") - 1))
    )
    return months_df.withColumn("month_start", month_start_date("month"))
