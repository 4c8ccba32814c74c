"""Data dictionary for the warehouse. A column name has the same meaning in every relation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Spark displays this metadata key as the column comment.
DESCRIPTION_KEY = "comment"

DESCRIPTIONS = {
    # People
    "employee_id": "Identifies a person across all their spells of employment.",
    "first_name": "Given name, as delivered.",
    "last_name": "Family name, as delivered.",
    "email": "Work address; several people can share one.",
    "birth_date": "Day of birth.",
    "gender": "M, F or NB where the source is clean. A protected attribute.",
    "hire_date": "First day of the latest spell of employment.",
    "age_at_hire": "Age in years on the hire date, as the source states it.",
    "exit_date": "First day on which the person is no longer employed.",
    "exit_type": "Whether the person resigned or was dismissed.",
    "manager_id": "The employee to whom the person reports today.",
    "performance_tier": "Standing on today's roster, from 1 (weakest) to 5 (strongest).",
    # Organisation
    "dept_id": "Identifies a department. On a fact, the one that the employee is in today.",
    "dept_name": "The department's name, which need not be unique.",
    "job_id": "Identifies a job. On a fact, the one that the employee holds today.",
    "job_title": "The job's name.",
    "job_level": "Seniority of the job, rising from IC1 to VP+.",
    "job_family": "The group of similar jobs that this one belongs to.",
    "is_critical_role": "Whether a vacancy in the role would endanger the business.",
    "skill_scarcity_tier": "How hard the job is to fill.",
    "band_midpoint": "Middle of the job's yearly pay range, in US dollars.",
    "location_id": "Identifies a site. On a fact, the one where the employee works today.",
    "location_name": "The site's name.",
    "location_type": "Whether people there work in an office, remotely or both.",
    "region": "The part of the world that the site lies in.",
    # History
    "dept_id_safe": "Department during this version, or a sentinel if there was none.",
    "manager_id_safe": "Manager during this version, or a sentinel if there was none.",
    "location_id_safe": "Site during this version, or a sentinel if there was none.",
    "valid_from": "Time, in UTC, of the run that first saw this version.",
    "valid_to": "When the next version took over; the last day of year 9999 while none has.",
    # Events
    "event_id": "Identifies a lifecycle event; a re-sent event repeats it.",
    "event_date": "Day on which the event took effect.",
    "event_type": "What happened: a hire, an exit, a promotion or another change.",
    "is_regrettable": "Whether the company wanted to keep the leaver. Meant for resignations.",
    "is_hire": "Whether the event is a hire.",
    "is_voluntary_term": "Whether the event is a resignation.",
    "is_involuntary_term": "Whether the event is a dismissal.",
    "is_any_term": "Whether the event is a resignation or a dismissal.",
    # Pay
    "comp_id": "Identifies a pay record. A same-day correction has the greater id.",
    "effective_date": "First day on which the pay record applies.",
    "salary": "Yearly base pay in the record's currency.",
    "currency": "Currency code of the salary.",
    "pay_band_id": "The pay range that the record was set in.",
    "compa_ratio": "Salary divided by the middle of the pay range; 1 is paid to the band.",
    # Reviews
    "rating_id": "Identifies a review.",
    "review_date": "Day of the review.",
    "review_cycle": "Whether it was the mid-year or the year-end review.",
    "performance_rating": "The review's mark, from 1 (weakest) to 5 (strongest).",
    "potential_flag": "The manager's view of how far the person can grow.",
    # Surveys
    "survey_id": "Identifies one person's answer to one survey.",
    "survey_date": "Day of the answer.",
    "enps_score": "From 0 to 10, how readily the person would recommend the employer.",
    "response_category": "Promoter, passive or detractor, as the survey tool stored it.",
    "is_promoter": "Whether the stored category is promoter.",
    "is_passive": "Whether the stored category is passive.",
    "is_detractor": "Whether the stored category is detractor.",
    "engagement_score": "Commitment to the work, from 1 to 5. As a feature, the mean so far.",
    "manager_relationship_score": "Trust in the manager, 1 to 5. As a feature, the mean so far.",
    # Succession
    "succession_id": "Identifies a succession plan. A revised plan has the greater id.",
    "successor_readiness_count": "How many people could take over the role now.",
    "is_succession_risk": "Whether the role is critical and nobody could take it over.",
    # Calendar
    "date_day": "The day.",
    "year": "Calendar year.",
    "quarter_of_year": "Quarter of the year, from 1 to 4.",
    "month_of_year": "Month of the year, from 1 to 12.",
    "month_start": "First day of the month.",
    "quarter_start": "First day of the quarter.",
    "year_start": "First day of the year.",
    "day_of_week": "Day of the week, from 1 for Sunday to 7.",
    "day_name": "The weekday in English.",
    "month_label": "The month as an axis label, such as Jan 2024.",
    "quarter_label": "The quarter as an axis label, such as 2024-Q1.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
    "is_in_observation_window": "Whether the event log covers the day.",
    "observation_window_start": "First day of the month of the first logged hire.",
    "observation_window_end": "Last day of the month of the last logged event.",
    # Marts
    "hire_month": "First day of the month of the hires.",
    "exit_month": "First day of the month of the exit.",
    "headcount": "People employed on the first of the month. Never sum it over months.",
    "hire_count": "Hires logged in the month.",
    "voluntary_term_count": "Resignations logged in the month.",
    "involuntary_term_count": "Dismissals logged in the month.",
    "total_term_count": "Resignations and dismissals logged in the month.",
    "net_change": "The month's hires less its exits.",
    "tenure_months": "Month boundaries crossed from the hire to the exit or snapshot.",
    "tenure_years": "Tenure in years, to two decimals.",
    "last_performance_rating": "Mark of the last review before the exit day.",
    "last_potential_flag": "Potential noted in the last review before the exit day.",
    "snapshot_date": "The day that the features describe.",
    "successor_count": "Ready successors in the plan in force today; 0 without a plan.",
    "age_at_window_close": "Age on the snapshot date, to the nearest year. A protected attribute.",
    "enps": "Promoter less detractor share of the person's answers so far, from -100 to 100.",
    "voluntary_exit_label": "Whether the person resigned within twelve months of the snapshot.",
}


def with_descriptions(df: DataFrame) -> DataFrame:
    """Add glossary descriptions as column comments, preserving other column metadata."""
    column_metadata = {
        field.name: field.metadata | {DESCRIPTION_KEY: DESCRIPTIONS[field.name]}
        for field in df.schema
        if field.name in DESCRIPTIONS
    }
    return df.select(
        *[
            col(c).alias(c, metadata=column_metadata[c]) if c in column_metadata else c
            for c in df.columns
        ]
    )
