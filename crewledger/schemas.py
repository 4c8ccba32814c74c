"""Input table schemas and the accepted values of their coded columns."""

from crewledger.datatypes import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)

# Codes used by the HR source systems. Comparisons are case- and whitespace-sensitive.
HIRE = "hire"
VOLUNTARY_EXIT = "term_voluntary"
INVOLUNTARY_EXIT = "term_involuntary"
EXIT_TYPES = (VOLUNTARY_EXIT, INVOLUNTARY_EXIT)
OTHER_EVENT_TYPES = ("terminate", "promote", "dept_change", "mgr_change", "comp_change")
EVENT_TYPES = (HIRE, *OTHER_EVENT_TYPES, *EXIT_TYPES)
PROMOTER, PASSIVE, DETRACTOR = RESPONSE_CATEGORIES = (
    "PROMOTER",
    "PASSIVE",
    "DETRACTOR",
)
REVIEW_CYCLES = ("MID", "YEAR_END")
POTENTIAL_FLAGS = ("LOW", "MID", "HIGH")
GENDERS = ("M", "F", "NB")
JOB_LEVELS = ("IC1", "IC2", "M1", "M2", "Director", "VP+")
RATING_SCALE = (1, 2, 3, 4, 5)
ENPS_SCALE = tuple(range(11))
PAY_CURRENCY = "USD"

# Sentinel dimension keys for a missing department, manager or location.
NO_DEPT = "__NO_DEPT__"
NO_MANAGER = "__NO_MGR__"
NO_LOCATION = "__NO_LOC__"

# The nine raw tables. The first column of each is its primary key.
RAW_SCHEMAS = {
    "departments": build_schema(["dept_id"], dept_id=STRING, dept_name=STRING),
    "jobs": build_schema(
        ["job_id"],
        job_id=STRING,
        job_title=STRING,
        job_level=STRING,
        job_family=STRING,
        is_critical_role=BOOLEAN,
        skill_scarcity_tier=STRING,
        band_midpoint=BIGINT,
    ),
    "locations": build_schema(
        ["location_id"],
        location_id=STRING,
        location_name=STRING,
        location_type=STRING,
        region=STRING,
    ),
    "employees": build_schema(
        ["employee_id", "birth_date", "age_at_hire"],
        employee_id=STRING,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        birth_date=DATE,
        age_at_hire=BIGINT,
        hire_date=DATE,
        job_id=STRING,
        gender=STRING,
        dept_id=STRING,
        location_id=STRING,
        manager_id=STRING,
        perf_tier=BIGINT,
        compa_ratio=DOUBLE,
        exit_date=DATE,
        exit_type=STRING,
    ),
    "workforce_events": build_schema(
        ["event_id", "employee_id"],
        event_id=STRING,
        employee_id=STRING,
        event_date=DATE,
        event_type=STRING,
        is_regrettable=BOOLEAN,
    ),
    "compensation": build_schema(
        ["comp_id", "employee_id"],
        comp_id=STRING,
        employee_id=STRING,
        effective_date=DATE,
        salary=DOUBLE,
        currency=STRING,
        pay_band_id=STRING,
        compa_ratio=DOUBLE,
    ),
    "performance_ratings": build_schema(
        ["rating_id", "employee_id"],
        rating_id=STRING,
        employee_id=STRING,
        review_date=DATE,
        review_cycle=STRING,
        rating=BIGINT,
        potential_flag=STRING,
    ),
    "survey_responses": build_schema(
        ["survey_id", "employee_id"],
        survey_id=STRING,
        employee_id=STRING,
        survey_date=DATE,
        enps_score=BIGINT,
        response_category=STRING,
        engagement_score=DOUBLE,
        manager_relationship_score=DOUBLE,
    ),
    "succession_plan": build_schema(
        ["succession_id", "employee_id"],
        succession_id=STRING,
        employee_id=STRING,
        successor_readiness_count=BIGINT,
        is_critical_role=BOOLEAN,
    ),
}

INPUT_SCHEMAS = {
    **RAW_SCHEMAS,
    # Roster snapshots, one per run of the history job.
    "roster_extracts": build_schema(
        ["employee_id", "extracted_at", "birth_date", "age_at_hire"],
        employee_id=STRING,
        extracted_at=TIMESTAMP,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        hire_date=DATE,
        gender=STRING,
        birth_date=DATE,
        age_at_hire=BIGINT,
        job_id=STRING,
        dept_id=STRING,
        manager_id=STRING,
        location_id=STRING,
    ),
    # A replica of the roster from a second warehouse.
    "mirror_employees": build_schema(
        ["employee_id"],
        **{field.name: field.dataType for field in RAW_SCHEMAS["employees"]}
    ),
    # Landing table for a CSV delivery, with one row per line of each file.
    "landing_lines": build_schema(
        ["line_id", "table_name", "file_name", "line_no", "line_text"],
        line_id=BIGINT,
        table_name=STRING,
        file_name=STRING,
        line_no=BIGINT,
        line_text=STRING,
    ),
}
