"""Engagement survey reports: scores, eNPS and participation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    trunc,
    try_divide,
    xxhash64,
    year,
)

from crewledger.datatypes import STRING, build_schema
from crewledger.functions.dates import MonthRange, months_completed, quarter_label
from crewledger.functions.workforce import (
    enps_from_categories,
    net_promoter_score,
    is_detractor_score,
    is_promoter_score,
)
from crewledger.operators.frames import alias_columns, total, union_all
from crewledger.reports.workforce import headcount_trend
from crewledger.schemas import VOLUNTARY_EXIT
from crewledger.sources.literals import create_literal_df
from crewledger.warehouse.facts import with_employee_columns

# 2^14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def enps_by_group(responses: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute eNPS from scores, overall and by respondent department, location and gender."""
    count_columns = ("responses", "promoters", "detractors")
    employee_counts = responses.groupBy("employee_id").agg(
        *alias_columns(
            responses=count("*"),
            promoters=count_if(is_promoter_score()),
            detractors=count_if(is_detractor_score()),
        )
    )
    unpivoted = employee_counts.join(employees, "employee_id", "left").selectExpr(
        """stack(4,
            'overall', NULL, 'department', dept_id, 'location', location_id, 'gender', gender
        ) AS (slice, group_value)""",
        *count_columns,
    )
    overall_placeholder = create_literal_df(
        responses.sparkSession, [["overall"]], build_schema(slice=STRING)
    )
    enps = net_promoter_score(col("promoters"), col("detractors"), col("responses"))
    return (
        union_all([unpivoted, overall_placeholder])
        .groupBy("slice", "group_value")
        .agg(*[total(column).alias(column) for column in count_columns])
        .withColumn("enps", enps)
    )


def enps_turnover_trend(
    responses: DataFrame, activity: DataFrame, months: MonthRange
) -> DataFrame:
    """Compute quarterly eNPS from the stored response categories, with exits and attrition rate."""
    monthly_responses = (
        responses.filter(months.contains("survey_date"))
        .groupBy(trunc("survey_date", "month").alias("month_start"))
        .agg(
            *alias_columns(
                answers=count("*"),
                promoters=count_if("is_promoter"),
                detractors=count_if("is_detractor"),
            )
        )
    )
    return (
        union_all([headcount_trend(activity, months), monthly_responses])
        .groupBy(trunc("month_start", "quarter").alias("quarter_start"))
        .agg(
            *alias_columns(
                responses=total("answers"),
                enps=net_promoter_score(
                    F.sum("promoters"), F.sum("detractors"), F.sum("answers")
                ),
                exits=F.sum("exits"),
                avg_headcount=avg("headcount"),
            )
        )
        .withColumn("attrition_rate", try_divide("exits", "avg_headcount"))
    )


def engagement_before_exit(responses: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate survey results by the number of full quarters remaining before resignation.

    The row with a null ``quarters_before_exit`` is the baseline: employees with neither an exit
    date nor an exit type. Within a row, respondents are weighted equally regardless of how many
    responses they submitted.
    """
    is_retained = isnull("exit_date") & isnull("exit_type")
    has_resigned = isnotnull("exit_date") & (col("exit_type") == VOLUNTARY_EXIT)
    cohort = employees.filter(is_retained | has_resigned).withColumn(
        "is_compared", lit(True)
    )
    enriched_responses = with_employee_columns(
        responses.dropna(subset="survey_date"), cohort, "exit_date", "is_compared"
    )
    quarters_before_exit = floor(months_completed("survey_date", "exit_date") / 3)
    score_columns = ("engagement_score", "manager_relationship_score")
    mean_exprs = [avg(column).alias(column) for column in score_columns]
    count_exprs = alias_columns(respondents=count("*"), responses=F.sum("responses"))
    return (
        enriched_responses.filter(
            "is_compared AND (exit_date IS NULL OR survey_date < exit_date)"
        )
        .groupBy("employee_id", quarters_before_exit.alias("quarters_before_exit"))
        .agg(
            *alias_columns(responses=count("*"), enps=enps_from_categories()),
            *mean_exprs,
        )
        .groupBy("quarters_before_exit")
        .agg(*count_exprs, avg("enps").alias("enps"), *mean_exprs)
    )


def estimate_survey_reach(survey_fact: DataFrame) -> DataFrame:
    """Count responses and approximate distinct respondents per department and period.

    Periods are quarters, years and all time. A HyperLogLog sketch is built once per department and
    quarter, and the sketches are merged for the longer periods.
    """
    sketch = hll_sketch_agg(xxhash64("employee_id"), _HLL_LG_CONFIG_K)
    quarterly_sketches = (
        survey_fact.filter("survey_date IS NOT NULL")
        .groupBy("dept_id", trunc("survey_date", "quarter").alias("quarter"))
        .agg(*alias_columns(rows=count("*"), people=sketch))
    )
    periods = array(
        quarter_label("quarter"), year("quarter").cast("string"), lit("all")
    )
    respondents = hll_sketch_estimate(hll_union_agg("people"))
    return (
        quarterly_sketches.withColumn("period", explode(periods))
        .groupBy("dept_id", "period")
        .agg(*alias_columns(responses=F.sum("rows"), respondents=respondents))
    )
