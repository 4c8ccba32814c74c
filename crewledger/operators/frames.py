"""Helpers for combining DataFrames and estimating their size."""

import re
from collections.abc import Iterable
from functools import reduce
from typing import Protocol

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

_ROW_MULTIPLYING_PATTERN = re.compile(r"\b(Generate|Expand|Join (Inner|Cross))\b")


class Tables(Protocol):
    """Protocol for looking up a DataFrame by name, e.g. in a dict, data directory or warehouse."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(lambda left, right: left | right, conditions)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so the optimizer does not inline them at each use."""
    return rows.select("*", inline(array(struct(*alias_columns(**columns)))))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is estimated to fit within the session's broadcast threshold.

    Spark estimates a join's size as the product of its inputs. Left joins in this library match
    at most one row, so the total input size of such a plan also bounds its output. This fallback
    is never applied to plans that can multiply rows in other ways.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = rows._jdf.queryExecution().optimizedPlan()
    if _estimate_size_bytes(plan) <= threshold:
        return True
    leaves = plan.collectLeaves()
    input_bytes = sum(
        _estimate_size_bytes(leaves.apply(i)) for i in range(leaves.size())
    )
    return input_bytes <= threshold and not _ROW_MULTIPLYING_PATTERN.search(
        plan.toString()
    )


def _estimate_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
