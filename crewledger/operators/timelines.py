"""Time-ordered lag, lead and max operations per key, with a skew-safe variant for hot keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lag, lead, struct

from crewledger.operators.ranks import running_max, running_min


@dataclass(frozen=True)
class WindowedTimelines:
    """Uses window functions, which share one shuffle and sort but process each key in one task."""

    key: str
    time: str

    def with_previous(
        self, rows: DataFrame, name: str, value: Column, *tiebreakers: str
    ) -> DataFrame:
        """Add the previous row's ``value``. ``tiebreakers`` order rows with the same timestamp."""
        window = Window.partitionBy(self.key).orderBy(self.time, *tiebreakers)
        return rows.withColumn(name, lag(value).over(window))

    def with_next_time(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the next row's timestamp."""
        window = Window.partitionBy(self.key).orderBy(self.time)
        return rows.withColumn(name, lead(self.time).over(window))

    def with_maxima(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Add per-key maximums. ``columns`` maps each output name to its source column."""
        window = Window.partitionBy(self.key)
        return rows.withColumns(
            {name: F.max(column).over(window) for name, column in columns.items()}
        )


class SkewedTimelines(WindowedTimelines):
    """Computes the same results for a few hot keys, keeping their rows distributed across tasks."""

    def with_previous(
        self, rows: DataFrame, name: str, value: Column, *tiebreakers: str
    ) -> DataFrame:
        order_cols = [self.time, *tiebreakers]
        packed_df = rows.withColumn("_mark", struct(*order_cols, value.alias("value")))
        lag_df = running_max(packed_df, [self.key], order_cols, "_mark")
        return lag_df.select(*rows.columns, col("before.value").alias(name))

    def with_next_time(self, rows: DataFrame, name: str) -> DataFrame:
        lead_df = running_min(rows, [self.key], [desc(self.time)], self.time)
        return lead_df.select(*rows.columns, col("before").alias(name))

    def with_maxima(self, rows: DataFrame, **columns: str) -> DataFrame:
        max_aggs = [F.max(column).alias(name) for name, column in columns.items()]
        # Safe to broadcast: one row per hot key, and at most two hot keys per shuffle partition.
        return rows.join(broadcast(rows.groupBy(self.key).agg(*max_aggs)), self.key)
