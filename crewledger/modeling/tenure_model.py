"""Log-normal survival model of tenure, which estimates a median even before half a group has left."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewledger.functions.workforce import DAYS_PER_MONTH
from crewledger.operators.lognormal import fit_lognormal
from crewledger.reports.tenure import build_tenure_spells
from crewledger.schemas import RATING_SCALE


def fit_tenure_by_tier(employees: DataFrame, events: DataFrame) -> DataFrame:
    """Fit the distribution of tenure in months for each performance tier from 1 to 5."""
    rated_employees = employees.filter(col("performance_tier").isin(*RATING_SCALE))
    spells = build_tenure_spells(rated_employees, events, "performance_tier").filter(
        "days > 0"
    )
    spells_with_months = spells.withColumn("months", col("days") / DAYS_PER_MONTH)
    return fit_lognormal(
        spells_with_months, ["performance_tier"], "months", "exited"
    ).selectExpr(
        "performance_tier AS perf_tier",
        "subjects AS employees",
        "exits",
        "mu",
        "sigma",
        "exp(mu) AS median_months",
    )
