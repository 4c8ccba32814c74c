"""Kaplan-Meier survival estimates for right-censored durations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    product,
    when,
)

from crewledger.operators.frames import alias_columns, total

# Floating-point error can push a product that should be exactly 0.5 slightly above it.
_MEDIAN_DECIMALS = 12


def kaplan_meier(
    df: DataFrame, group_cols: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Compute ``subjects``, ``exits``, ``at_risk`` and ``survival`` per group and distinct duration.

    A subject censored at a given duration is still at risk at that duration. Rows are aggregated
    by duration first, so window size scales with the time axis rather than the population.
    """
    by_duration = df.groupBy(*group_cols, duration_col)
    counts = by_duration.agg(
        *alias_columns(subjects=count("*"), exits=count_if(event_col))
    )
    window = Window.partitionBy(*group_cols)
    at_risk = F.sum("subjects").over(window.orderBy(desc(duration_col)))
    survival = product(1 - col("exits") / col("at_risk")).over(
        window.orderBy(duration_col)
    )
    return counts.withColumn("at_risk", at_risk).withColumn("survival", survival)


def summarize_survival_curve(
    curve_df: DataFrame,
    group_cols: Sequence[str],
    duration_col: str,
    horizons: Sequence[int],
) -> DataFrame:
    """Return ``subjects``, ``exits``, the ``median`` duration and ``survival_<horizon>`` per group.

    The median is null if survival never drops to 0.5.
    """
    duration = col(duration_col)
    survival = col("survival")
    horizon_aggs = {
        f"survival_{horizon}": coalesce(
            F.min(when(duration <= horizon, survival)), lit(1.0)
        )
        for horizon in horizons
    }
    median = F.min(when(F.round(survival, _MEDIAN_DECIMALS) <= 0.5, duration))
    return curve_df.groupBy(*group_cols).agg(
        *alias_columns(
            subjects=total("subjects"),
            exits=total("exits"),
            median=median,
            **horizon_aggs,
        )
    )
