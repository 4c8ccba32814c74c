"""Data test suites for each layer. To extend a suite, pass ``(*SUITE, your_rule)``."""

from crewledger import schemas
from crewledger.operators.rules import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from crewledger.schemas import RAW_SCHEMAS
from crewledger.warehouse.history import TRACKED_COLUMNS

EMPLOYEE_CHILD_TABLES = (
    "workforce_events",
    "compensation",
    "performance_ratings",
    "survey_responses",
    "succession_plan",
)
HIRING_AGE_RANGE = (18, 70)


def _not_null_rules(table: str, *columns: str) -> list[Rule]:
    return [NotNull(table, column) for column in columns]


def _primary_key_rules(table: str, key: str, *required_columns: str) -> list[Rule]:
    """Return a uniqueness rule for ``key`` and not-null rules for it and ``required_columns``."""
    return [Unique(table, key), *_not_null_rules(table, key, *required_columns)]


def _survey_rules(table: str) -> list[Rule]:
    return [
        *_primary_key_rules(table, *RAW_SCHEMAS["survey_responses"].names),
        AcceptedRange(table, "engagement_score", 1, 5),
        AcceptedRange(table, "manager_relationship_score", 1, 5),
    ]


FOREIGN_KEYS = (
    *[
        Relationship(table, "employee_id", "employees", "employee_id")
        for table in EMPLOYEE_CHILD_TABLES
    ],
    Relationship("employees", "dept_id", "departments", "dept_id"),
    Relationship("employees", "job_id", "jobs", "job_id"),
    Relationship("employees", "location_id", "locations", "location_id"),
)
MANAGER_FOREIGN_KEY = Relationship(
    "employees", "manager_id", "employees", "employee_id"
)

_ACCEPTED_VALUES_RULES = (
    AcceptedValues("employees", "gender", schemas.GENDERS),
    AcceptedValues("workforce_events", "event_type", schemas.EVENT_TYPES),
    AcceptedValues("performance_ratings", "review_cycle", schemas.REVIEW_CYCLES),
    AcceptedValues("performance_ratings", "potential_flag", schemas.POTENTIAL_FLAGS),
    AcceptedValues(
        "survey_responses", "response_category", schemas.RESPONSE_CATEGORIES
    ),
)

SOURCE_RULES = (
    *_primary_key_rules("departments", "dept_id"),
    *_primary_key_rules("jobs", "job_id"),
    *_primary_key_rules("locations", "location_id"),
    *_primary_key_rules("employees", "employee_id", "hire_date", "job_id", "gender"),
    *_not_null_rules("employees", "birth_date", "age_at_hire"),
    *_primary_key_rules(
        "workforce_events", "event_id", "employee_id", "event_date", "event_type"
    ),
    *_primary_key_rules("compensation", "comp_id", "employee_id", "effective_date"),
    *_primary_key_rules(
        "performance_ratings", "rating_id", "employee_id", "review_date"
    ),
    *_primary_key_rules("survey_responses", "survey_id", "employee_id", "survey_date"),
    *_primary_key_rules("succession_plan", "succession_id", "employee_id"),
    AcceptedRange("employees", "age_at_hire", *HIRING_AGE_RANGE),
    *_ACCEPTED_VALUES_RULES,
    *FOREIGN_KEYS,
)

# Staging rules reference each view by its raw table name.
STAGING_RULES = (
    *_primary_key_rules("employees", "employee_id", "hire_date", "gender", "job_id"),
    *_not_null_rules("employees", "performance_tier", "compa_ratio"),
    AcceptedValues("employees", "performance_tier", schemas.RATING_SCALE),
    AcceptedValues("employees", "exit_type", schemas.EXIT_TYPES),
    *_primary_key_rules("workforce_events", *RAW_SCHEMAS["workforce_events"].names),
    *_primary_key_rules("compensation", "comp_id", "employee_id", "effective_date"),
    *_not_null_rules("compensation", "salary", "currency", "compa_ratio"),
    AcceptedValues("compensation", "currency", (schemas.PAY_CURRENCY,)),
    *_primary_key_rules(
        "performance_ratings", "rating_id", "employee_id", "review_date"
    ),
    *_not_null_rules(
        "performance_ratings", "review_cycle", "performance_rating", "potential_flag"
    ),
    AcceptedValues("performance_ratings", "performance_rating", schemas.RATING_SCALE),
    *_survey_rules("survey_responses"),
    *_primary_key_rules("succession_plan", *RAW_SCHEMAS["succession_plan"].names),
    *_ACCEPTED_VALUES_RULES,
)

CORE_RULES = (
    *_primary_key_rules("dim_date", "date_day", "month_start", "year"),
    *_primary_key_rules("dim_department", "dept_id", "dept_name"),
    *_primary_key_rules(
        "dim_job", "job_id", "job_level", "is_critical_role", "band_midpoint"
    ),
    *_primary_key_rules(
        "dim_location", "location_id", "location_name", "location_type"
    ),
    *_primary_key_rules(
        "fact_workforce_events", *RAW_SCHEMAS["workforce_events"].names
    ),
    *_primary_key_rules(
        "fact_compensation_snapshot", "comp_id", "employee_id", "effective_date"
    ),
    *_not_null_rules("fact_compensation_snapshot", "salary", "compa_ratio"),
    *_primary_key_rules(
        "fact_performance_ratings", "rating_id", "employee_id", "review_date"
    ),
    *_not_null_rules("fact_performance_ratings", "performance_rating"),
    *_survey_rules("fact_survey_responses"),
    *_not_null_rules(
        "dim_employee_snapshot", "employee_id", "hire_date", "gender", "birth_date"
    ),
    *_not_null_rules("dim_employee_snapshot", "age_at_hire", *TRACKED_COLUMNS),
    AcceptedValues("dim_employee_snapshot", "gender", schemas.GENDERS),
    AcceptedRange("dim_employee_snapshot", "age_at_hire", *HIRING_AGE_RANGE),
)
