"""Point-in-time (as-of) joins and aggregations."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from crewledger.operators.frames import alias_columns, union_all
from crewledger.operators.latest import get_latest_records
from crewledger.operators.skew import SALT_COLUMN, HotKeys


def join_as_of(
    probes: DataFrame,
    records: DataFrame,
    key: str,
    probe_time: Column,
    record_order: Sequence[str],
    inclusive: bool,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join each probe row to the latest record for its key before ``probe_time``.

    ``record_order`` lists the record's time column followed by tie-breakers. With ``inclusive``, a
    record at exactly the probe's time also matches. Probes and records with a null time never match.

    Probes and records are unioned into one sorted timeline per key and the latest record is
    forward-filled, which avoids a range join. For hot keys, probes are salted across several window
    partitions, and records are deduplicated to one per timestamp and replicated to each of them.
    """
    record_time = record_order[0]
    payload_columns = [
        *record_order,
        *(c for c in records.columns if c not in (key, *record_order)),
    ]
    records = records.filter(col(record_time).isNotNull() & col(key).isNotNull())
    probe_columns = probes.columns
    partition_keys = [key]
    if hot is None:
        hot = HotKeys.find_across([probes, records], key)
    if hot:
        regular_records, hot_records = hot.split(records)
        deduplicated = get_latest_records(
            hot_records, [key, record_time], payload_columns[1:]
        )
        records = hot.replicate(union_all([regular_records, deduplicated]))
        probes = hot.scatter(probes)
        partition_keys = [key, SALT_COLUMN]

    record_columns = alias_columns(
        _time=col(record_time),
        _turn=lit(-1 if inclusive else 1),
        _record=struct(*payload_columns),
    )
    timeline = union_all(
        [
            probes.select("*", *alias_columns(_time=probe_time, _turn=lit(0))),
            records.select(*partition_keys, *record_columns),
        ]
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_time", "_turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = timeline.withColumn(
        "_record", F.max("_record").over(running_window)
    )
    return forward_filled.filter(col("_turn") == 0).select(*probe_columns, "_record.*")


def summarize_as_of(
    records: DataFrame,
    key: str,
    record_date: Column,
    dates: Sequence[date],
    agg_fn: Callable[[Column], Column],
    output_column: str,
) -> DataFrame:
    """Return one row per key, with an array ``output_column`` of aggregates as of each date.

    ``agg_fn`` builds an aggregate from the condition ``record_date <= date``. All dates share one
    scan and one shuffle, but each one widens the aggregation, so pass about a dozen at a time.
    """
    filtered_df = records.filter(record_date <= max(dates))
    return filtered_df.groupBy(key).agg(
        array(*[agg_fn(record_date <= d) for d in dates]).alias(output_column)
    )
