"""Feature drift between a model's training snapshot and earlier or later snapshots."""

from collections.abc import Collection
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, rint, when

from crewledger.datatypes import DATE, STRING, build_schema
from crewledger.features.declaration import FEATURE_SCHEMA
from crewledger.features.store import ROW_KEY
from crewledger.operators.distributions import with_jensen_shannon
from crewledger.operators.frames import alias_columns, total
from crewledger.sources.literals import create_literal_df

DRIFT_THRESHOLD = 0.12
# Bin widths for continuous features. All other features get one bin per distinct value.
BIN_WIDTHS = {
    "tenure_months": 6,
    "age_at_window_close": 5,
    "compa_ratio": 0.07,
    "enps": 20,
    "engagement_score": 0.5,
    "manager_relationship_score": 0.5,
}


def feature_drift(
    features_df: DataFrame, baseline_date: date, dates: Collection[date]
) -> DataFrame:
    """Compute each feature's Jensen-Shannon distance between ``baseline_date`` and each other date.

    Nulls form their own bin. If either snapshot is empty, the distance is null and the verdict is
    ``SKIP``. Bin counts for all dates and features are computed in a single scan.
    """
    feature_names = [name for name in FEATURE_SCHEMA.names if name not in ROW_KEY]
    comparison_dates = sorted(set(dates) - {baseline_date})
    group_keys = ["snapshot_date", "feature"]
    binned_df = features_df.select(
        "snapshot_date", *[_bin_feature(name).alias(name) for name in feature_names]
    )
    counts_df = (
        binned_df.unpivot("snapshot_date", feature_names, "feature", "bin")
        .groupBy(*group_keys, "bin")
        .count()
    )

    is_baseline = col("snapshot_date") == baseline_date
    count = col("count")
    target_dates = when(is_baseline, lit(comparison_dates)).otherwise(
        array("snapshot_date")
    )
    histograms_df = (
        counts_df.withColumns(
            {"then": when(is_baseline, count), "now": when(~is_baseline, count)}
        )
        .withColumn("snapshot_date", explode(target_dates))
        .groupBy(*group_keys, "bin")
        .agg(*alias_columns(then=total("then"), now=total("now")))
    )
    agg_exprs = alias_columns(
        row_count=F.sum("now"),
        null_rows=F.sum(when(isnull("bin"), col("now"))),
        distance=when((F.sum("now") > 0) & (F.sum("then") > 0), F.max("distance")),
    )
    metrics_df = (
        with_jensen_shannon(histograms_df, group_keys, "now", "then")
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )
    schema = build_schema(snapshot_date=DATE, feature=STRING)
    distance = col("distance")
    verdict = when(distance.isNull(), "SKIP").when(distance < DRIFT_THRESHOLD, "PASS")
    return (
        create_literal_df(
            features_df.sparkSession, product(comparison_dates, feature_names), schema
        )
        .join(metrics_df, group_keys, "left")
        .fillna(0, ["row_count", "null_rows"])
        .withColumn("verdict", verdict.otherwise("FAIL"))
    )


def _bin_feature(name: str) -> Column:
    if name not in BIN_WIDTHS:
        return col(name).cast("string")
    # Round first so that floating-point error cannot push a boundary value into the previous bin.
    # The floor is computed as a double to avoid overflow, and adding zero normalizes -0.0 to 0.0.
    scaled = F.round(col(name) / BIN_WIDTHS[name], 6)
    return (rint(scaled) - (rint(scaled) > scaled).cast("double") + 0.0).cast("string")
