"""Compute frequency distributions over a fixed scale and compare them with expected ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, try_divide

# Added to every bin to avoid log(0) for empty bins.
_SMOOTHING = 1e-10


def count_frequencies(
    df: DataFrame, value_col: str, scale: Sequence[int], times: str | None = None
) -> DataFrame:
    """Return one row per ``score`` in the scale, with its ``observations`` count and ``share``.

    Nulls and values outside the scale get no output row but still count in the denominator. For
    pre-aggregated input, ``times`` names the column holding each row's observation count.
    """
    weight = f"`{times}`" if times else "1L"
    map_entries = ", ".join(
        f"{score}L, coalesce(sum(if(`{value_col}` = {score}, {weight}, 0L)), 0L)"
        for score in scale
    )
    counts_df = df.selectExpr(
        f"map({map_entries}) AS per_score", f"sum({weight}) AS all_rows"
    )
    return counts_df.selectExpr(
        "explode(per_score) AS (score, observations)", "all_rows"
    ).select(
        "score", "observations", try_divide("observations", "all_rows").alias("share")
    )


def with_jensen_shannon(
    bins_df: DataFrame, keys: Sequence[str], observed_col: str, expected_col: str
) -> DataFrame:
    """Add each group's Jensen-Shannon ``distance`` between two weight columns to its bins.

    Both are normalized to sum to 1. Natural logs are used, so the distance is at most sqrt(ln 2).
    """
    window = Window.partitionBy(*keys)
    p, q = (col(weight_col) + _SMOOTHING for weight_col in (observed_col, expected_col))
    normalized_df = bins_df.withColumns(
        {"_p": p / F.sum(p).over(window), "_q": q / F.sum(q).over(window)}
    )
    term = expr("(_p * ln(2 * _p / (_p + _q)) + _q * ln(2 * _q / (_p + _q))) / 2")
    return normalized_df.withColumn(
        "distance", sqrt(F.abs(F.sum(term).over(window)))
    ).drop("_p", "_q")
