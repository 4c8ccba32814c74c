"""One-year attrition forecast and fairness audit, computed from stored exit predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    element_at,
    grouping_id,
    lit,
    try_divide,
    when,
)

from crewledger.modeling.counterfactuals import HIGH_RISK_THRESHOLD
from crewledger.operators.frames import alias_columns
from crewledger.warehouse.facts import with_job_columns

OLDER_BAND_MIN_AGE = 40
MIN_AUDIT_GROUP_SIZE = 30
# The four-fifths rule for disparate impact.
MIN_IMPACT_RATIO = 0.8


def expected_exits(
    predictions: DataFrame,
    employees: DataFrame,
    jobs: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Aggregate expected resignations and at-risk role counts by current department and job level."""
    assignments = with_job_columns(employees, jobs, "job_level").select(
        "employee_id", "dept_id", "job_level"
    )
    is_high_risk = col("risk") >= HIGH_RISK_THRESHOLD
    is_uncovered = col("is_critical_role") & (col("successor_count") == 0)
    metrics = {
        "employees": count("*"),
        "expected_exits": F.sum("risk"),
        "high_risk": count_if(is_high_risk),
        "uncovered_critical": count_if(is_uncovered),
        "high_risk_uncovered": count_if(is_high_risk & is_uncovered),
    }
    joined_df = predictions.join(assignments, "employee_id", "left")
    group_stats = joined_df.groupBy("dept_id", "job_level").agg(
        *alias_columns(**metrics)
    )
    return group_stats.join(departments, "dept_id", "left").select(
        "dept_id", "dept_name", "job_level", *metrics
    )


def audit_fairness(predictions: DataFrame) -> DataFrame:
    """Compute flag rates, error rates and impact ratios by gender, by age band and by both.

    A group's impact ratio is its flag rate divided by the highest flag rate in its slice. Groups
    smaller than ``MIN_AUDIT_GROUP_SIZE`` get a null ratio and are excluded from that maximum.
    """
    age_band = when(
        col("age_at_window_close") < OLDER_BAND_MIN_AGE, f"under_{OLDER_BAND_MIN_AGE}"
    )
    is_flagged = col("risk") >= HIGH_RISK_THRESHOLD
    is_leaver = col("voluntary_exit_label")
    slice_name = element_at(
        lit(["both", "gender", "age"]), grouping_id().cast("int") + 1
    )
    metrics = {
        "employees": count("*"),
        "leavers": count_if(is_leaver),
        "flagged": count_if(is_flagged),
        "flagged_leavers": count_if(is_flagged & is_leaver),
        "mean_risk": avg("risk"),
        "flag_rate": count_if(is_flagged) / count("*"),
        "true_positive_rate": try_divide(
            count_if(is_flagged & is_leaver), count_if(is_leaver)
        ),
        "false_positive_rate": try_divide(
            count_if(is_flagged & ~is_leaver), count_if(~is_leaver)
        ),
    }
    group_stats = (
        predictions.withColumn(
            "age_band", age_band.otherwise(f"{OLDER_BAND_MIN_AGE}_plus")
        )
        .groupingSets(
            [["gender"], ["age_band"], ["gender", "age_band"]], "gender", "age_band"
        )
        .agg(*alias_columns(slice=slice_name, **metrics))
    )
    audited_rate = when(col("employees") >= MIN_AUDIT_GROUP_SIZE, col("flag_rate"))
    max_rate = F.max(audited_rate).over(Window.partitionBy("slice"))
    ratio = col("impact_ratio")
    verdict = when(ratio.isNull(), "SKIP").when(ratio >= MIN_IMPACT_RATIO, "PASS")
    return (
        group_stats.select("slice", "gender", "age_band", *metrics)
        .withColumn("impact_ratio", try_divide(audited_rate, max_rate))
        .withColumn("verdict", verdict.otherwise("FAIL"))
    )
