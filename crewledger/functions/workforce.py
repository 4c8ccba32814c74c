"""Workforce business rules and metrics, defined once and shared by all models."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
    when,
)

from crewledger.functions.statistics import round_half_away_from_zero
from crewledger.schemas import (
    DETRACTOR,
    PASSIVE,
    PAY_CURRENCY,
    PROMOTER,
    VOLUNTARY_EXIT,
)

DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 30.44
LABEL_HORIZON_MONTHS = 12

# Thresholds for the net promoter categories on the 0-10 "would you recommend us" scale.
MIN_PROMOTER_SCORE = 9
MAX_DETRACTOR_SCORE = 6


def employed_between(start_date: Column | date, end_date: Column | date) -> Column:
    """Check whether an employee was hired by ``end_date`` and had not left by ``start_date``."""
    exit_date = col("exit_date")
    return (col("hire_date") <= end_date) & (
        exit_date.isNull() | (exit_date > start_date)
    )


def employed_on(as_of_date: Column | date) -> Column:
    """Check whether an employee is active on a date (hire date inclusive, exit date exclusive)."""
    return employed_between(as_of_date, as_of_date)


def age_on(as_of_date: Column | str) -> Column:
    """Return an employee's age on ``as_of_date``, rounded to the nearest year."""
    return round_half_away_from_zero(datediff(as_of_date, "birth_date") / DAYS_PER_YEAR)


def leaves_voluntarily_after(
    as_of_date: Column, months: int = LABEL_HORIZON_MONTHS
) -> Column:
    """Check whether an employee resigns within ``months`` after ``as_of_date``; never null."""
    exit_date = col("exit_date")
    in_horizon = (exit_date > as_of_date) & (
        exit_date <= add_months(as_of_date, months)
    )
    return coalesce((col("exit_type") == VOLUNTARY_EXIT) & in_horizon, lit(False))


def in_year_ending(date_col: str, end_date: date) -> Column:
    """Check whether a date column falls in the trailing twelve months through ``end_date``."""
    return (col(date_col) > add_months(lit(end_date), -12)) & (
        col(date_col) <= end_date
    )


def resigned_in_year_ending(end_date: date) -> Column:
    """Check whether an employee resigned in the trailing twelve months through ``end_date``."""
    return (col("exit_type") == VOLUNTARY_EXIT) & in_year_ending("exit_date", end_date)


def is_regrettable_exit() -> Column:
    """Check whether a staged event is a regrettable resignation. The flag is noise on other events."""
    return col("is_voluntary_term") & col("is_regrettable").eqNullSafe(True)


def regrettable_share() -> Column:
    """Aggregate resignations to the share flagged as regrettable, ignoring null flags."""
    return avg(when(col("is_voluntary_term"), col("is_regrettable").cast("double")))


def has_usable_salary() -> Column:
    """Check whether a pay record has a positive salary in the reporting currency."""
    return (col("currency") == PAY_CURRENCY) & (col("salary") > 0)


def is_promoter_score() -> Column:
    """Check whether the score is in the promoter range, regardless of the stored category."""
    return col("enps_score") >= MIN_PROMOTER_SCORE


def is_detractor_score() -> Column:
    """Check whether the score is in the detractor range, regardless of the stored category."""
    return col("enps_score") <= MAX_DETRACTOR_SCORE


def category_from_score() -> Column:
    """Derive the response category from ``enps_score``; null if the score is null."""
    return (
        when(is_promoter_score(), PROMOTER)
        .when(is_detractor_score(), DETRACTOR)
        .when(col("enps_score").isNotNull(), PASSIVE)
    )


def potential_from_rating() -> Column:
    """Derive the potential flag from ``performance_rating``; null outside the 1-5 scale."""
    rating = col("performance_rating")
    return (
        when(rating.isin(4, 5), "HIGH")
        .when(rating == 3, "MID")
        .when(rating.isin(1, 2), "LOW")
    )


def net_promoter_score(
    promoters: Column, detractors: Column, responses: Column
) -> Column:
    """Compute eNPS on a scale of -100 to 100; null if there are no responses."""
    return try_divide(promoters - detractors, responses) * 100


def enps_from_categories() -> Column:
    """Aggregate staged responses to eNPS using their stored categories."""
    return net_promoter_score(
        count_if("is_promoter"), count_if("is_detractor"), count("*")
    )
