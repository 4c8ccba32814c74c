"""Structured Streaming job definitions.

HR records can be entered or resent many months late, so none of these jobs uses a watermark. Their
results are independent of arrival order and micro-batch boundaries.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from crewledger.features.snapshots import survey_summary
from crewledger.functions.workforce import net_promoter_score
from crewledger.ingest.lines import BAD, GOOD, parse_lines, validate_delivery
from crewledger.ingest.loads import write_parsed_lines
from crewledger.operators.frames import is_broadcastable, alias_columns, union_all
from crewledger.operators.latest import get_latest_records
from crewledger.reports.pay import RECORD_ORDER
from crewledger.schemas import EXIT_TYPES, HIRE, RAW_SCHEMAS
from crewledger.session import run_concurrently
from crewledger.sources.files import join_path
from crewledger.sources.records import assemble_records
from crewledger.sources.scratch import materialize, working_files
from crewledger.sources.table import Table
from crewledger.streaming.feeds import deduplicate_stream
from crewledger.streaming.sinks import (
    RetractionJob,
    StreamJob,
    TotalsJob,
    UpsertJob,
    format_batch_label,
)
from crewledger.warehouse import history
from crewledger.warehouse.staging import stage_events, stage_surveys


class DepartmentTotals(TotalsJob):
    """Base class for jobs that aggregate by the employee's current department.

    Each batch is pre-aggregated per employee before the roster join, so a hot key cannot skew it.
    If the batch's IDs can be broadcast, a semi join filters the roster to avoid a full shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, employees: DataFrame):
        super().__init__(spark, folder)
        self._departments = employees.select("employee_id", "dept_id")

    @abstractmethod
    def subtotals(self, batch: DataFrame) -> DataFrame:
        """Aggregate a micro-batch by employee and period."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        subtotals_df = self.subtotals(batch).persist()
        roster_df = self._departments
        try:
            # Materialize the cache so that its size is known for the broadcast check.
            subtotals_df.count()
            if is_broadcastable(ids_df := subtotals_df.select("employee_id")):
                roster_df = roster_df.join(
                    broadcast(ids_df), "employee_id", "left_semi"
                )
            super().store(
                subtotals_df.join(roster_df, "employee_id", "left").drop("employee_id"),
                batch_id,
            )
        finally:
            subtotals_df.unpersist()


class MonthlyFlows(DepartmentTotals):
    """Count hires and exits per month and department from ``workforce_events``."""

    keys = ("month_start", "dept_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_dated_hire_or_exit = isnotnull("event_date") & col("event_type").isin(
            HIRE, *EXIT_TYPES
        )
        return stage_events(
            deduplicate_stream(stream.filter(is_dated_hire_or_exit), "event_id")
        )

    def subtotals(self, batch: DataFrame) -> DataFrame:
        month = trunc("event_date", "month").alias("month_start")
        aggregations = alias_columns(
            hire_count=count_if("is_hire"),
            voluntary_term_count=count_if("is_voluntary_term"),
            involuntary_term_count=count_if("is_involuntary_term"),
        )
        return batch.groupBy("employee_id", month).agg(*aggregations)

    def result(self) -> DataFrame:
        net_change = expr("hire_count - voluntary_term_count - involuntary_term_count")
        return self.table.read().withColumn("net_change", net_change)


class QuarterlyEnps(DepartmentTotals):
    """Compute eNPS and mean engagement per quarter and department from ``survey_responses``."""

    keys = ("quarter_start", "dept_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _stage_distinct_responses(stream)

    def subtotals(self, batch: DataFrame) -> DataFrame:
        quarter = trunc("survey_date", "quarter").alias("quarter_start")
        aggregations = alias_columns(
            responses=count("*"),
            promoters=count_if("is_promoter"),
            detractors=count_if("is_detractor"),
            engagement_sum=F.sum("engagement_score"),
            engagement_count=count("engagement_score"),
        )
        return batch.groupBy("employee_id", quarter).agg(*aggregations)

    def result(self) -> DataFrame:
        count_columns = [col(name) for name in ("responses", "promoters", "detractors")]
        responses, promoters, detractors = count_columns
        return self.table.read().select(
            *self.keys,
            *count_columns,
            *alias_columns(
                enps=net_promoter_score(promoters, detractors, responses),
                avg_engagement=try_divide("engagement_sum", "engagement_count"),
            ),
        )


class SurveySignals(UpsertJob):
    """Upsert each employee's features from ``survey_responses`` for scoring between rebuilds."""

    keys = ("employee_id",)
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        aggregations = alias_columns(
            responses=count("*"),
            last_survey_date=F.max("survey_date"),
            signals=survey_summary(lit(True)),
        )
        per_employee_df = (
            _stage_distinct_responses(stream).groupBy(*self.keys).agg(*aggregations)
        )
        return per_employee_df.select("*", "signals.*").drop("signals")


class CurrentPay(UpsertJob):
    """Upsert each employee's latest ``compensation`` record, ignoring undated records."""

    keys = ("employee_id",)
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_records(
            stream.filter("effective_date IS NOT NULL"), self.keys, RECORD_ORDER
        )


class EmployeeHistory(RetractionJob):
    """Maintain SCD Type 2 history from ``roster_extracts``, correcting it for late-arriving rows.

    A late row can turn an unchanged snapshot into the start of a version, or the reverse. The
    streaming state therefore keeps each employee's snapshots, salted across ``pieces`` buckets to
    handle hot keys. Each batch computes its employees' versions with and without the new rows,
    writes the new versions and retracts the obsolete ones. It does not read the target table, and
    writes nothing for employees whose versions are unchanged.
    """

    keys = ("employee_id", "valid_from")
    output_mode = "update"
    # Number of salt buckets. May be increased between runs, but not decreased.
    pieces = 16

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return all snapshots of the employees in each batch.

        Each row is exploded to every salt bucket so that all of the employee's buckets are emitted.
        """
        # In a stream this is the batch timestamp, which is the same when replayed after a restart.
        batch_timestamp = current_timestamp()
        incoming_df = history.select_tracked_columns(stream).withColumn(
            "batch", batch_timestamp
        )
        is_assigned_bucket = col("piece") == pmod(xxhash64("valid_from"), self.pieces)
        snapshot = when(
            is_assigned_bucket, struct(*incoming_df.drop("employee_id").columns)
        )
        salted_df = incoming_df.withColumn(
            "piece", explode(lit(list(range(self.pieces))))
        )
        state_df = salted_df.groupBy("employee_id", "piece").agg(
            collect_set(snapshot).alias("seen")
        )
        snapshots_df = state_df.select("employee_id", inline("seen"))
        return snapshots_df.withColumn("is_new", col("batch") == batch_timestamp).drop(
            "batch"
        )

    @working_files()
    def store(self, batch: DataFrame, batch_id: int) -> None:
        snapshots_df = materialize(batch, "sightings")
        columns = [*snapshots_df.drop("is_new").columns, "valid_to"]

        def build_signed_versions(df: DataFrame, sign: int) -> DataFrame:
            versions_df = history.EMPLOYEE_VERSIONING.versions(df.drop("is_new"))
            return versions_df.select(*columns, lit(sign).alias("sign"))

        signed_df = build_signed_versions(snapshots_df, 1).union(
            build_signed_versions(snapshots_df.filter("NOT is_new"), -1)
        )
        changes_df = (
            signed_df.groupBy(*columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        super().store(
            changes_df.selectExpr(*columns, "sign < 0 AS _retracted"), batch_id
        )

    def result(self) -> DataFrame:
        return history.to_consumer_view(super().result())


class FileIngest(StreamJob):
    """Append delivered lines to the typed tables under ``target``, quarantining invalid rows.

    The input is a stream of ``landing_lines`` rows or the output of ``read_csv_feed``. The job's
    own table is the per-file audit. It is written last, so an interrupted batch is retried and its
    parts in the other tables are overwritten rather than duplicated. A file with an invalid header
    fails the job before its batch is written, unless ``accept_damaged`` is set.
    """

    def __init__(self, spark: SparkSession, target: str, accept_damaged: bool = False):
        super().__init__(spark, join_path(target, "file_audit"))
        self.target = target
        self.accept_damaged = accept_damaged

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("table_name").isin(*RAW_SCHEMAS))

    @working_files()
    def store(self, batch: DataFrame, batch_id: int) -> None:
        lines = (
            batch if "line_no" in batch.columns else assemble_records(batch)
        ).persist()
        file_key = ("table_name", "file_name")
        label = format_batch_label(batch_id)

        def append_to_table(table_name: str) -> DataFrame:
            table = Table(self.spark, join_path(self.target, table_name))
            columns = [*RAW_SCHEMAS[table_name].names, "file_name", "line_no"]
            write_result = write_parsed_lines(
                table, parse_lines(lines, table_name), columns, label
            )
            return write_result.read().select(*file_key, "status")

        try:
            if not self.accept_damaged:
                validate_delivery(lines, expected=())
            table_names = [
                name for (name,) in lines.select("table_name").distinct().collect()
            ]
            status_dfs = run_concurrently(
                lines.sparkSession, append_to_table, table_names
            ).values()
        finally:
            lines.unpersist()
        empty_df = lines.limit(0).selectExpr(*file_key, "'' AS status")
        status = col("status")
        aggregations = alias_columns(
            loaded_rows=count_if(status == GOOD),
            quarantined_rows=count_if(status == BAD),
            skipped_lines=count_if(~status.isin(GOOD, BAD)),
        )
        self.table.add(
            union_all([empty_df, *status_dfs]).groupBy(*file_key).agg(*aggregations),
            label,
        )

    def result(self) -> DataFrame:
        count_columns = ("loaded_rows", "quarantined_rows", "skipped_lines")
        grouped_by_file = self.table.read().groupBy("table_name", "file_name")
        return grouped_by_file.agg(*[F.sum(name).alias(name) for name in count_columns])


def _stage_distinct_responses(stream: DataFrame) -> DataFrame:
    dated_df = stream.filter("survey_date IS NOT NULL").drop("enps_score")
    return stage_surveys(deduplicate_stream(dated_df, "survey_id"))
