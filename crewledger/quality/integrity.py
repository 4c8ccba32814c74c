"""Key integrity checks and consistency checks for the employee roster and the event log."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from crewledger.functions.dates import MonthRange
from crewledger.functions.workforce import DAYS_PER_YEAR
from crewledger.operators.frames import Tables, alias_columns, total, union_all
from crewledger.operators.latest import smallest
from crewledger.operators.rules import (
    Relationship,
    Unique,
    evaluate_key_rules,
    describe_rules,
)
from crewledger.operators.skew import lookup
from crewledger.quality.suites import FOREIGN_KEYS, MANAGER_FOREIGN_KEY
from crewledger.schemas import RAW_SCHEMAS
from crewledger.sources.scratch import materialize
from crewledger.warehouse.overview import monthly_flows, compute_monthly_headcount
from crewledger.warehouse.staging import events_from_roster

LEGAL_HIRING_AGE = 18
MAX_ORPHAN_EXAMPLES = 5

UNIQUE_KEYS = (
    *[Unique(table, schema.names[0]) for table, schema in RAW_SCHEMAS.items()],
    Unique("succession_plan", "employee_id"),
)


def find_duplicate_keys(
    tables: Tables, rules: Sequence[Unique] = UNIQUE_KEYS
) -> DataFrame:
    """Return each duplicate key value with its row count."""
    duplicates = evaluate_key_rules(dict(enumerate(rules)), tables)
    return duplicates.join(
        broadcast(describe_rules(rules, tables)), "rule_id"
    ).selectExpr("table_name", "column_name", "value AS key_value", "n AS occurrences")


def orphan_keys(
    tables: Tables, rules: Sequence[Relationship] = (*FOREIGN_KEYS, MANAGER_FOREIGN_KEY)
) -> DataFrame:
    """Report the checked row count, distinct orphan count and sample orphans per foreign key.

    A key is reported as ``SKIP`` if its column is missing from the child or parent table.
    """

    def has_key_columns(rule: Relationship) -> bool:
        key_columns = ((rule.table, rule.column), (rule.parent, rule.parent_column))
        return all(column in tables[table].columns for table, column in key_columns)

    checkable_rules = {
        rule_id: rule for rule_id, rule in enumerate(rules) if has_key_columns(rule)
    }
    report = describe_rules(rules, tables)
    if checkable_rules:
        report = report.join(
            _find_orphan_keys(checkable_rules, tables), "rule_id", "left"
        )
    else:
        report = report.selectExpr(
            "*", "0L AS rows", "0L AS orphans", "string(NULL) AS examples"
        )
    is_checked = col("rule_id").isin(list(checkable_rules))
    verdict = (
        when(~is_checked, "SKIP").when(col("orphans") > 0, "FAIL").otherwise("PASS")
    )
    return report.select(
        "table_name",
        "column_name",
        *alias_columns(
            checked_rows=zeroifnull("rows"), orphan_values=zeroifnull("orphans")
        ),
        "examples",
        verdict.alias("verdict"),
    )


def _find_orphan_keys(rules: Mapping[int, Relationship], tables: Tables) -> DataFrame:
    """Count and sample orphans in one scan by collapsing matched values to one row per rule."""
    orphan_value = when(col("offends"), col("value")).alias("value")
    counts = (
        evaluate_key_rules(rules, tables)
        .groupBy("rule_id", orphan_value)
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts, "orphans")
    examples = (
        smallest(
            counts.dropna(subset="value"),
            ["rule_id"],
            "value",
            MAX_ORPHAN_EXAMPLES,
            "place",
        )
        .groupBy("rule_id")
        .agg(array_join(sort_array(collect_list("value")), "|").alias("examples"))
    )
    totals = counts.groupBy("rule_id").agg(
        *alias_columns(rows=F.sum("n"), orphans=count("value"))
    )
    return totals.join(examples, "rule_id", "left")


def find_event_timeline_issues(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row per event and timeline ``problem``.

    An event is flagged if it precedes the hire date, shares its date with another event for the
    same employee, or references an unknown employee. All three checks depend only on the employee
    and date, so they are evaluated once per pair.
    """
    join_key = struct("employee_id", "event_date").alias("employee_day")
    roster = employees.selectExpr("employee_id", "hire_date", "true AS is_known")
    conditions = {
        "before_hire": expr("event_date < hire_date"),
        "same_day": expr("count > 1 AND event_date IS NOT NULL"),
        "unknown_employee": isnull("is_known"),
    }
    issues = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    flagged_days = (
        events.groupBy("employee_id", "event_date")
        .count()
        .join(roster, "employee_id", "left")
        .select(join_key, issues.alias("problems"))
        .filter("size(problems) > 0")
    )
    return (
        lookup(events.select("*", join_key), flagged_days, "employee_day")
        .selectExpr(
            "event_id",
            "explode(problems) AS problem",
            "employee_id",
            "event_date",
            "event_type",
        )
        .distinct()
    )


def find_underage_hires(
    employees: DataFrame, legal_age: int = LEGAL_HIRING_AGE
) -> DataFrame:
    """Return employees hired below ``legal_age``, based on their stated age or birth date.

    If either ``age_at_hire`` or ``birth_date`` is missing from the schema, only the other is used.
    """
    for name, data_type in (("age_at_hire", "long"), ("birth_date", "date")):
        if name not in employees.columns:
            employees = employees.withColumn(name, lit(None).cast(data_type))
    age_in_days = datediff("hire_date", "birth_date").cast("long")
    return employees.select(
        "employee_id",
        "age_at_hire",
        *alias_columns(
            days_to_hire=age_in_days,
            stated_under_age=(col("age_at_hire") < legal_age).eqNullSafe(True),
            dates_under_age=(age_in_days < int(legal_age * DAYS_PER_YEAR)).eqNullSafe(
                True
            ),
        ),
    ).filter("stated_under_age OR dates_under_age")


def reconcile_roster_with_events(
    employees: DataFrame, events: DataFrame, log_start: date
) -> DataFrame:
    """Return hires and exits present in only the roster or only the log, as given by ``found_in``."""
    key_columns = ("employee_id", "event_type", "event_date")
    sources = {
        "roster": events_from_roster(employees, log_start),
        "log": events.filter("is_hire OR is_any_term"),
    }
    return (
        union_all(
            df.select(*key_columns, lit(source).alias("side"))
            for source, df in sources.items()
        )
        .groupBy(*key_columns)
        .agg(*alias_columns(found_in=F.min("side"), also_in=F.max("side")))
        .filter("found_in = also_in")
        .drop("also_in")
    )


def headcount_rollforward(
    employees: DataFrame, event_fact: DataFrame, months: MonthRange
) -> DataFrame:
    """Reconcile headcount changes against logged hires and exits, per department and month.

    An event on the first of a month is already reflected in that day's headcount, so it is
    attributed to the previous month.
    """
    headcount = compute_monthly_headcount(
        employees, MonthRange(months.start, months.stop + 1), ["dept_id"]
    )
    balances = headcount.selectExpr(
        "dept_id",
        "stack(2, month_start, headcount, 0L, add_months(month_start, -1), 0L, headcount)"
        " AS (month_start, opening, closing)",
    ).filter(months.contains("month_start"))
    shifted_events = event_fact.filter("is_hire OR is_any_term").withColumn(
        "event_date", date_sub("event_date", 1)
    )
    return (
        union_all([balances, monthly_flows(shifted_events, months, ["dept_id"])])
        .groupBy("month_start", "dept_id")
        .agg(
            *alias_columns(
                opening=total("opening"),
                hires=total("hire_count"),
                exits=total("total_term_count"),
                closing=total("closing"),
            )
        )
        .withColumn("unexplained", expr("closing - opening - hires + exits"))
    )
