"""SCD Type 2 history: one row per key and period during which the tracked columns are unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from crewledger.functions.dates import utc_literal
from crewledger.operators.frames import union_all
from crewledger.operators.skew import HotKeys
from crewledger.operators.timelines import SkewedTimelines, WindowedTimelines

OPEN_END_TIMESTAMP = datetime(9999, 12, 31)
CONFLICT_MESSAGE = "has two different rows for"
LATE_ARRIVAL_MESSAGE = "would rewrite the past of"


@dataclass(frozen=True)
class Scd2Versioning:
    """Builds SCD2 versions from observations with a non-null ``key`` and a ``valid_from`` timestamp.

    A new version starts at a key's first observation and whenever a ``tracked`` column differs from
    the previous observation, using null-safe comparison. Untracked columns come from the row that
    started the version. Exact duplicates never start a new version.
    """

    key: str
    tracked: Sequence[str]

    def versions(
        self, observations_df: DataFrame, history_df: DataFrame | None = None
    ) -> DataFrame:
        """Build versions from the observations, optionally merging them into ``history_df``.

        Adds ``valid_to``; ``seen_through``, the timestamp of the key's latest observation;
        ``previous``, the tracked columns of the previous version; and ``problem``. The result is
        valid only if ``problem`` is null in every row. It holds ``CONFLICT_MESSAGE`` for conflicting
        rows with the same timestamp, and ``LATE_ARRIVAL_MESSAGE`` for late-arriving observations
        that differ from the existing history.
        """
        columns = observations_df.columns
        # xxhash64 ignores nulls, so include a null indicator for each column.
        row_hash = xxhash64(*columns, *[isnull(name) for name in columns])
        df = observations_df.withColumns(
            {"_digest": row_hash, "seen_through": lit(None).cast("timestamp_ntz")}
        )
        if history_df is not None:
            df = union_all([df, history_df.select(*columns, "seen_through")])

        regular_df, skewed_df = HotKeys.find(df, self.key).split(df)
        version_dfs = [
            self._open_and_close(regular_df, WindowedTimelines(self.key, "valid_from"))
        ]
        if skewed_df is not None:
            skewed_timelines = SkewedTimelines(self.key, "valid_from")
            version_dfs.append(
                self._open_and_close(skewed_df.distinct(), skewed_timelines)
            )
        return union_all(version_dfs).select(
            *columns, "valid_to", "seen_through", "previous", "problem"
        )

    def _open_and_close(self, df: DataFrame, timelines: WindowedTimelines) -> DataFrame:
        # Stored versions have a null digest, so they sort before observations with the same timestamp.
        row_struct = struct("valid_from", "_digest", self._state().alias("state"))
        df = timelines.with_previous(df, "_last", row_struct, "_digest")
        df = timelines.with_maxima(df, _merged="seen_through", _latest="valid_from")
        is_conflict = expr("_last.valid_from = valid_from AND _last._digest <> _digest")
        is_late = expr("_digest IS NOT NULL AND valid_from <= _merged")
        changes_df = df.withColumns(
            {
                "previous": col("_last.state"),
                "problem": when(is_conflict, CONFLICT_MESSAGE).when(
                    is_late, LATE_ARRIVAL_MESSAGE
                ),
                "seen_through": greatest("_merged", "_latest"),
            }
        ).filter(self._opens() | is_conflict)
        valid_to = coalesce("_next_start", utc_literal(OPEN_END_TIMESTAMP))
        return timelines.with_next_time(changes_df, "_next_start").withColumn(
            "valid_to", valid_to
        )

    def _state(self) -> Column:
        return struct(*self.tracked)

    def _opens(self) -> Column:
        return ~self._state().eqNullSafe(col("previous"))
