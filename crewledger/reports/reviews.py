"""Schedules, compliance and score distributions for performance reviews and surveys."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    create_map,
    datediff,
    day,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
    year,
)

from crewledger.functions.dates import month_boundaries_between
from crewledger.functions.workforce import category_from_score, potential_from_rating
from crewledger.operators.distributions import count_frequencies
from crewledger.operators.frames import alias_columns, union_all, with_columns_no_inline
from crewledger.operators.latest import get_mode_by_key
from crewledger.operators.skew import HotKeys
from crewledger.schemas import ENPS_SCALE, RATING_SCALE, REVIEW_CYCLES
from crewledger.warehouse.facts import with_employee_columns

CADENCE_MONTHS = {"review": 6, "survey": 3}
GRACE_DAYS = 30
ROWS_PER_TASK = 400_000


def get_modal_ratings(ratings: DataFrame) -> DataFrame:
    """Return each employee's most frequent rating as ``modal_rating``, taking the lowest on ties."""
    modes = get_mode_by_key(ratings, "employee_id", "performance_rating")
    return modes.withColumnRenamed("performance_rating", "modal_rating")


def build_analysis_frame(
    employees: DataFrame,
    modal_ratings: DataFrame,
    compa_ratios: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return employees with a modal rating and a compa-ratio, flagging those with an exit event."""
    terminated_ids = events.filter("is_any_term").select("employee_id").distinct()
    return (
        modal_ratings.join(compa_ratios, "employee_id")
        .join(employees, "employee_id", "left_semi")
        .join(
            terminated_ids.withColumn("is_terminated", lit(True)), "employee_id", "left"
        )
        .fillna(False, ["is_terminated"])
    )


def count_enps_scores(responses: DataFrame) -> DataFrame:
    """Count ``responses`` per ``enps_score``, including null and out-of-range scores."""
    return responses.groupBy("enps_score").agg(count("*").alias("responses"))


def compute_score_shares(modal_ratings: DataFrame, enps_counts: DataFrame) -> DataFrame:
    """Compute the distributions of modal ratings and eNPS scores (from ``count_enps_scores``)."""
    distributions = {
        "modal_rating": count_frequencies(modal_ratings, "modal_rating", RATING_SCALE),
        "enps_score": count_frequencies(
            enps_counts, "enps_score", ENPS_SCALE, times="responses"
        ),
    }
    return union_all(
        df.select(lit(measure).alias("measure"), "*")
        for measure, df in distributions.items()
    )


def classify_scores(responses: DataFrame, ratings: DataFrame) -> DataFrame:
    """Derive a category from each survey score and rating, and compare it with the stored one."""
    columns = ("source", "record_id", "score", "stored_category", "category")
    survey_categories = responses.select(
        lit("survey"),
        "survey_id",
        "enps_score",
        "response_category",
        category_from_score(),
    )
    rating_categories = ratings.select(
        lit("rating"),
        "rating_id",
        "performance_rating",
        "potential_flag",
        potential_from_rating(),
    )
    classified = union_all(
        [survey_categories.toDF(*columns), rating_categories.toDF(*columns)]
    )
    return classified.withColumn("agrees", col("category") == col("stored_category"))


def build_review_schedule(
    employees: DataFrame, until: date, *extra_columns: str
) -> DataFrame:
    """Return one row per review or survey due during employment and before ``until``.

    Each due date is offset directly from the hire date, so month-end dates do not drift to the
    28th. ``extra_columns`` are passed through from ``employees``.
    """
    with_cadence = employees.select(
        "*", explode(_cadence_map()).alias("kind", "cadence")
    )
    last_step = floor(
        month_boundaries_between("hire_date", _schedule_end(until)) / col("cadence")
    )
    step = explode(sequence(lit(1), last_step))
    steps = with_cadence.filter(last_step >= 1).withColumn("step", step)
    mid_year, year_end = REVIEW_CYCLES
    cycle = when(col("step") % 2 == 1, mid_year).otherwise(year_end)
    return _filter_by_due_date(steps, until).select(
        "employee_id",
        "kind",
        "step",
        "due_date",
        when(col("kind") == "review", cycle).alias("cycle"),
        *extra_columns,
    )


def review_compliance(
    employees: DataFrame, ratings: DataFrame, responses: DataFrame, until: date
) -> DataFrame:
    """Compute the share of due reviews and surveys held on time, by year and department.

    A record is on time if it is within ``GRACE_DAYS`` of a due date. Due dates are more than two
    grace periods apart, so a record can only match the nearest one. Computing that date from the
    record avoids a range join between records and due dates.

    A single shuffle on ``employee_id`` serves both the join and the deduplication. It uses one
    partition per ``ROWS_PER_TASK`` rows, so larger inputs increase task count, not task size.
    """
    records = union_all(
        [
            ratings.selectExpr(
                "employee_id", "'review' AS kind", "review_date AS held_on"
            ),
            responses.selectExpr(
                "employee_id", "'survey' AS kind", "survey_date AS held_on"
            ),
        ]
    )
    row_count = union_all([records.select(), employees.select()]).count()
    min_partitions = int(
        employees.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(ceil(row_count / ROWS_PER_TASK), min_partitions)
    partitioned = _partition_by_employee(
        records.filter("held_on IS NOT NULL"), num_partitions
    )
    no_hot_keys = HotKeys("employee_id", partitioned.schema["employee_id"].dataType, {})
    month_fraction = (day("held_on") - day("hire_date")) / 31
    months_since_hire = (
        month_boundaries_between("hire_date", "held_on") + month_fraction
    )
    cadence = _cadence_map()[col("kind")]
    with_nearest_step = with_columns_no_inline(
        with_employee_columns(
            partitioned, employees, "hire_date", "exit_date", "dept_id", hot=no_hot_keys
        ),
        cadence=cadence,
        step=floor(months_since_hire / cadence + 0.5),
    ).filter("step >= 1")
    completed = (
        _filter_by_due_date(with_nearest_step, until)
        .filter(F.abs(datediff("held_on", "due_date")) <= GRACE_DAYS)
        .select("employee_id", "kind", "due_date", "dept_id")
        .distinct()
    )
    schedule = build_review_schedule(employees, until, "dept_id")
    return (
        union_all(
            [
                schedule.withColumn("is_due", lit(True)),
                completed.withColumn("is_met", lit(True)),
            ]
        )
        .groupBy("kind", year("due_date").cast("long").alias("due_year"), "dept_id")
        .agg(*alias_columns(due=count("is_due"), met=count("is_met")))
        .withColumn("met_rate", col("met") / col("due"))
    )


def _partition_by_employee(records: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by employee, first deduplicating hot keys to one row per kind and date."""
    non_skewed, skewed = HotKeys.find(records, "employee_id", num_partitions).split(
        records
    )
    combined = non_skewed if skewed is None else non_skewed.union(skewed.distinct())
    return combined.repartition(num_partitions, "employee_id")


def _cadence_map() -> Column:
    return create_map(*[lit(item) for pair in CADENCE_MONTHS.items() for item in pair])


def _schedule_end(until: date) -> Column:
    return least("exit_date", lit(until))


def _filter_by_due_date(steps: DataFrame, until: date) -> DataFrame:
    due_date = add_months("hire_date", col("step") * col("cadence"))
    return steps.withColumn("due_date", due_date).filter(
        col("due_date") < _schedule_end(until)
    )
