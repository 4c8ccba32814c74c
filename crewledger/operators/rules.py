"""Declarative data quality tests.

A suite is a list of rules. Regardless of its size, it runs as one query that scans each table at
most twice: once for row-level rules, and once for key columns, where a single aggregation checks
both uniqueness and referential integrity. Nulls violate only ``NotNull``. For a table that is being
written, ``RuleObserver`` avoids the first scan. A table with a ``RowCount`` is scanned once.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    every,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    split,
    struct,
    when,
    zeroifnull,
)

from crewledger.datatypes import BIGINT, STRING, build_schema
from crewledger.operators.frames import Tables, any_of, alias_columns, union_all
from crewledger.operators.latest import smallest
from crewledger.operators.skew import lookup
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize

RULE_COLUMNS = ("table_name", "column_name", "rule")
_ROW_RULES_ID = -1


@dataclass(frozen=True)
class Rule(ABC):
    """A data quality test on one column of one table."""

    name: ClassVar[str]
    table: str
    column: str

    @abstractmethod
    def offending_rows(self, tables: Tables) -> DataFrame:
        """Return the rows that violate the rule."""


@dataclass(frozen=True)
class RowRule(Rule):
    """A rule evaluated on each row independently. Subclass it to add a new test type."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a condition that is true for violating rows and false or null otherwise."""

    def offending_rows(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.is_broken())


@dataclass(frozen=True)
class NotNull(RowRule):
    """Checks that the column contains no nulls."""

    name = "not_null"

    def is_broken(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowRule):
    """Checks that the column contains only the listed values."""

    name = "accepted_values"
    values: tuple

    def is_broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class AcceptedRange(RowRule):
    """Checks that the column is within inclusive bounds for rows matching the SQL filter ``where``."""

    name = "accepted_range"
    lowest: float
    highest: float
    where: str = "true"

    def is_broken(self) -> Column:
        return expr(self.where) & ~col(self.column).between(self.lowest, self.highest)


@dataclass(frozen=True)
class RowCount(Rule):
    """A pseudo-rule that fails every row, so the suite's scan also yields the table's row count."""

    name = "row_count"
    column: str = "*"

    def is_broken(self) -> Column:
        """Return a condition that is true for every row."""
        return lit(True)

    def offending_rows(self, tables: Tables) -> DataFrame:
        return tables[self.table]


@dataclass(frozen=True)
class Unique(Rule):
    """Checks that the column has no duplicates. Each duplicated value counts as one failure."""

    name = "unique"

    def offending_rows(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        duplicate_flags = df.groupBy(self.column).agg(
            (count("*") > 1).alias("_repeated")
        )
        flagged_df = lookup(df, duplicate_flags.filter("_repeated"), self.column)
        return flagged_df.filter("_repeated").select(*df.columns)


@dataclass(frozen=True)
class Relationship(Rule):
    """Checks referential integrity: every value must exist in a column of the parent table."""

    name = "relationships"
    parent: str
    parent_column: str

    def with_verdict(self, df: DataFrame, tables: Tables, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` that is true for orphan rows."""
        parent_keys = (
            tables[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        joined_df = lookup(
            df, parent_keys.withColumn(flag_col, lit(False)), self.column
        )
        return joined_df.select(
            *df.columns, coalesce(flag_col, isnotnull(self.column)).alias(flag_col)
        )

    def offending_rows(self, tables: Tables) -> DataFrame:
        flagged_df = self.with_verdict(tables[self.table], tables, "_orphan")
        return flagged_df.filter("_orphan").drop("_orphan")


class RuleObserver:
    """Counts a table's row-level rule failures during the write, avoiding an extra scan."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = [rule for rule in rules if isinstance(rule, RowRule)]
        self._observation = Observation()

    def over(self, df: DataFrame) -> DataFrame:
        """Attach failure counters to ``df``.

        Write the result directly: if a shuffle follows, a retry would double-count.
        """
        counts = [
            count_if(rule.is_broken()).alias(str(i))
            for i, rule in enumerate(self.rules)
        ]
        return df.observe(self._observation, *counts) if counts else df

    def failures(self) -> dict[Rule, int]:
        """Return the number of failing rows per rule. Call only after the write completes."""
        counts = self._observation.get if self.rules else {}
        return {rule: counts[str(i)] for i, rule in enumerate(self.rules)}


def run_rules(rules: Sequence[Rule], tables: Tables) -> DataFrame:
    """Run the suite and return one row per rule with its ``failures`` count and ``passed`` flag."""
    counts = (
        _find_violations(rules, tables, False)
        .groupBy("rule_id")
        .agg(F.sum("n").alias("failures"))
    )
    failures = zeroifnull("failures")
    return (
        describe_rules(rules, tables)
        .join(counts, "rule_id", "left")
        .select(*RULE_COLUMNS, *alias_columns(failures=failures, passed=failures == 0))
    )


def sample_violations(rules: Sequence[Rule], tables: Tables, k: int = 5) -> DataFrame:
    """Return the ``k`` smallest violating row keys and the distinct key count for each failed rule.

    The row key is the table's first column; for ``Unique`` it is the duplicated value.
    """
    keys = _find_violations(rules, tables, True).select("rule_id", "row_key").distinct()
    counts = keys.groupBy("rule_id").agg(count("*").alias("offending_keys"))
    return (
        smallest(keys, ["rule_id"], "row_key", k, "sample_rank")
        .join(counts, "rule_id")
        .join(describe_rules(rules, tables), "rule_id")
        .select(*RULE_COLUMNS, "sample_rank", "row_key", "offending_keys")
    )


def describe_rules(rules: Sequence[Rule], tables: Tables) -> DataFrame:
    """Return each rule's table, column and name, keyed by ``rule_id`` (its index in the suite)."""
    return create_literal_df(
        tables[rules[0].table].sparkSession,
        [
            (rule_id, rule.table, rule.column, rule.name)
            for rule_id, rule in enumerate(rules)
        ],
        build_schema(
            rule_id=BIGINT, table_name=STRING, column_name=STRING, rule=STRING
        ),
    )


def evaluate_key_rules(rules: Mapping[int, Rule], tables: Tables) -> DataFrame:
    """Return the row count ``n`` and violation flag ``offends`` per ``rule_id`` and ``value``.

    For ``Unique`` rules, only duplicated values are returned. Values are aggregated before they
    are matched to parent keys, so a hot key costs just one row per rule.

    Row-level rules share the scan. They are reported under a single reserved ``rule_id``, whose
    ``value`` is the comma-separated ids of the rules that a row violates.
    """
    parent_ids: dict[tuple[str, str], int] = {}
    key_columns, checks_by_table = [], defaultdict(list)
    for rule_id, rule in rules.items():
        if isinstance(rule, RowRule | RowCount):
            checks_by_table[rule.table].append(when(rule.is_broken(), str(rule_id)))
            continue
        parent_id = None
        if isinstance(rule, Relationship):
            parent_id = parent_ids.setdefault(
                (rule.parent, rule.parent_column), len(parent_ids)
            )
        key_columns.append(_KeyColumn(rule.table, rule.column, rule_id, parent_id))
    key_columns += [
        _KeyColumn(*parent, None, parent_id) for parent, parent_id in parent_ids.items()
    ]
    key_columns += [
        _KeyColumn(table, "_broken", _ROW_RULES_ID) for table in checks_by_table
    ]
    source_dfs = {key.table: tables[key.table] for key in key_columns}
    for table, checks in checks_by_table.items():
        failed_rule_ids = nullif(concat_ws(",", *checks), lit(""))
        source_dfs[table] = source_dfs[table].withColumn("_broken", failed_rule_ids)
    rule_counts = collect_list(struct("rule_id", "n"))
    return (
        _extract_key_values(key_columns, source_dfs)
        .groupBy("rule_id", "parent_id", "value")
        .agg(count("*").alias("n"))
        .filter(f"parent_id IS NOT NULL OR n > 1 OR rule_id = {_ROW_RULES_ID}")
        .groupBy("parent_id", "value")
        .agg(*alias_columns(uses=rule_counts, offends=every(isnotnull("rule_id"))))
        .select(inline("uses"), "value", "offends")
        .filter("rule_id IS NOT NULL")
    )


class _KeyColumn(NamedTuple):
    """One use of a key column. Parent keys have no ``rule_id``; unique keys have no ``parent_id``."""

    table: str
    column: str
    rule_id: int | None
    parent_id: int | None = None


def _extract_key_values(key_columns: Iterable[_KeyColumn], tables: Tables) -> DataFrame:
    """Unpivot the key columns to one row per non-null ``value``, scanning each table once."""
    structs_by_table = defaultdict(list)
    for table, column, *ids in key_columns:
        rule_id, parent_id = (f"int({'NULL' if id_ is None else id_})" for id_ in ids)
        value = _cast_to_string_sql(column, "value")
        structs_by_table[table].append(
            f"struct({rule_id} AS rule_id, {parent_id} AS parent_id, {value})"
        )
    return union_all(
        tables[table].selectExpr(
            f"inline(array({', '.join(structs)}))", _row_key_sql(tables[table])
        )
        for table, structs in structs_by_table.items()
    ).filter("value IS NOT NULL")


def _cast_to_string_sql(column: str, alias: str) -> str:
    return f"CAST(`{column}` AS STRING) AS {alias}"


def _row_key_sql(df: DataFrame) -> str:
    return _cast_to_string_sql(df.columns[0], "row_key")


def _find_violations(
    rules: Sequence[Rule], tables: Tables, with_keys: bool
) -> DataFrame:
    """Return violations with their ``rule_id``, failure count ``n`` and, if requested, ``row_key``."""
    # Filtering for violations lets the scan skip clean row groups, unless all rows must be counted.
    counted_tables = {
        rule.table for rule in rules if isinstance(rule, RowCount) and not with_keys
    }
    row_rules = defaultdict(dict)
    shared_scan_rules = {}
    unique_rules = {}
    relationship_rules = {}
    for rule_id, rule in enumerate(rules):
        if isinstance(rule, RowRule | RowCount) and rule.table in counted_tables:
            shared_scan_rules[rule_id] = rule
        elif isinstance(rule, RowRule):
            row_rules[rule.table][rule_id] = rule
        elif isinstance(rule, Unique):
            unique_rules[rule_id] = rule
        elif isinstance(rule, Relationship):
            relationship_rules[rule_id] = rule
        else:
            raise TypeError(f"{rule!r} is neither a RowRule, Unique nor a Relationship")

    dfs = [
        _find_row_violations(table_rules, tables[table])
        for table, table_rules in row_rules.items()
    ]
    if relationship_rules and with_keys:
        dfs.append(_find_orphan_rows(relationship_rules, tables))
    key_rules = (
        unique_rules
        if with_keys
        else unique_rules | relationship_rules | shared_scan_rules
    )
    if key_rules:
        failures = when(col("rule_id").isin(list(unique_rules)), 1).otherwise(col("n"))
        violations_df = evaluate_key_rules(key_rules, tables).filter("offends")
        if shared_scan_rules:
            row_rule_ids = split("value", ",").cast("array<int>")
            ids = when(col("rule_id") == _ROW_RULES_ID, row_rule_ids).otherwise(
                array("rule_id")
            )
            violations_df = violations_df.withColumn("rule_id", explode(ids))
        dfs.append(
            violations_df.select(
                "rule_id", *alias_columns(row_key=col("value"), n=failures)
            )
        )
    return union_all(dfs)


def _find_row_violations(rules: Mapping[int, RowRule], df: DataFrame) -> DataFrame:
    conditions = {rule_id: rule.is_broken() for rule_id, rule in rules.items()}
    rule_ids = array(
        *[when(condition, rule_id) for rule_id, condition in conditions.items()]
    )
    return (
        df.filter(any_of(conditions.values()))
        .select(
            explode(rule_ids).alias("rule_id"), expr(_row_key_sql(df)), expr("1L AS n")
        )
        .filter("rule_id IS NOT NULL")
    )


def _find_orphan_rows(rules: Mapping[int, Relationship], tables: Tables) -> DataFrame:
    """Return the child rows that have no matching parent key.

    Orphan values are usually few. Materializing them exposes their size, so they can be broadcast
    instead of shuffling the child rows.
    """
    join_key_sql = "concat(rule_id, ':', value) AS link"
    violations_df = evaluate_key_rules(rules, tables).filter("offends")
    orphans_df = materialize(
        violations_df.selectExpr(join_key_sql, "1L AS n"), "orphans"
    )
    key_columns = [
        _KeyColumn(rule.table, rule.column, rule_id) for rule_id, rule in rules.items()
    ]
    child_df = _extract_key_values(key_columns, tables)
    return lookup(
        child_df.selectExpr("rule_id", "row_key", join_key_sql), orphans_df, "link"
    ).filter("n = 1")
