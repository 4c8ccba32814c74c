"""OLS estimation of a binary treatment effect with categorical controls.

With categorical regressors, the count, mean and variance of each combination of categories (a cell)
are sufficient statistics. Spark aggregates the data to these cells and absorbs the control with the
highest cardinality by demeaning, so that control can have any number of values. The driver collects
a cross-product matrix with one row per category of the remaining controls, so these should be
low-cardinality, such as attributes of a lookup table.
"""

from collections.abc import Sequence
from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    inline,
    lit,
    max_by,
    struct,
    to_json,
    var_pop,
    when,
)

from crewledger.datatypes import BIGINT, DOUBLE, build_schema
from crewledger.operators.frames import alias_columns
from crewledger.session import run_concurrently
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize

_RESULT_SCHEMA = build_schema(
    spec=BIGINT, n=BIGINT, coefficient=DOUBLE, std_error=DOUBLE, r_squared=DOUBLE
)
_TREATMENT, _OUTCOME = "treatment", "outcome"
# Relative tolerance below which a difference of sums is treated as floating-point error.
_EPSILON = 1e-12


def estimate_treatment_effects(
    df: DataFrame, outcome_col: str, treatment_col: str, specs: Sequence[Sequence[str]]
) -> DataFrame:
    """Fit one model per list of controls in ``specs``, using a single pass over the input.

    Returns one row per spec, numbered from 1. Null is treated as a separate category.
    ``std_error`` is the classical standard error, with degrees of freedom equal to ``n`` minus the
    rank of the design matrix. Statistics that cannot be estimated from the data are null.
    """
    controls = list(dict.fromkeys(name for spec in specs for name in spec))
    is_constant = F.min(outcome_col) == F.max(outcome_col)
    cell_stats = alias_columns(
        _n=count("*"),
        _mean=when(is_constant, F.min(outcome_col)).otherwise(avg(outcome_col)),
        _scatter=var_pop(outcome_col) * count("*"),
    )
    valid_df = df.dropna(subset=[outcome_col, treatment_col])
    categories = [to_json(create_map(lit(name), name)).alias(name) for name in controls]
    grouped = valid_df.groupBy(col(treatment_col).alias("_treated"), *categories)
    cells_df = materialize(grouped.agg(*cell_stats), "cells")
    centre, *cardinalities = cells_df.agg(
        max_by("_mean", "_n"), *map(approx_count_distinct, controls)
    ).first()
    cells_df = cells_df.withColumn("_mean", col("_mean") - (centre or 0.0))
    totals = cells_df.selectExpr(
        "sum(_n) AS n",
        "sum(_scatter) AS scatter",
        "sum(_scatter + _n * _mean * _mean) - pow(sum(_n * _mean), 2) / sum(_n) AS squares",
    ).first()

    def fit_spec(spec_number: int) -> tuple:
        if not totals.n:
            return spec_number, 0, None, None, None
        sorted_controls = sorted(
            specs[spec_number - 1],
            key=lambda name: -cardinalities[controls.index(name)],
        )
        return (
            spec_number,
            totals.n,
            *_fit_ols(cells_df, sorted_controls[:1], sorted_controls[1:], totals),
        )

    results = run_concurrently(df.sparkSession, fit_spec, range(1, len(specs) + 1))
    return create_literal_df(df.sparkSession, results.values(), _RESULT_SCHEMA)


def _fit_ols(
    cells_df: DataFrame,
    absorbed_controls: Sequence[str],
    other_controls: Sequence[str],
    totals: Row,
) -> tuple:
    """Return the treatment coefficient, its standard error and the model's R squared."""
    grouped_df = cells_df.withColumn("_group", concat_ws("", *absorbed_controls))
    n_cells, n_groups = grouped_df.agg(count("*"), count_distinct("_group")).first()
    weighted, unweighted = _within_group_cross_products(grouped_df, other_controls)

    # Use the unweighted matrix for rank, so a single-row category is not mistaken for rounding error.
    def compute_basis(stop: int) -> np.ndarray:
        eigenvalues, eigenvectors = np.linalg.eigh(unweighted[:stop, :stop])
        return eigenvectors[:, eigenvalues > _EPSILON * n_cells]

    basis = compute_basis(-1)
    pseudo_inverse = (
        basis @ np.linalg.inv(basis.T @ weighted[:-1, :-1] @ basis) @ basis.T
    )
    beta = pseudo_inverse @ weighted[:-1, -1]
    lack_of_fit_ss = weighted[-1, -1] - beta @ weighted[:-1, -1]
    residual_ss = totals.scatter + lack_of_fit_ss * (
        lack_of_fit_ss > _EPSILON * totals.squares
    )

    coefficient = std_error = None
    residual_dof = totals.n - n_groups - basis.shape[1]
    if basis.shape[1] > compute_basis(-2).shape[1]:
        coefficient = float(beta[-1])
        std_error = (
            sqrt(residual_ss / residual_dof * pseudo_inverse[-1, -1])
            if residual_dof
            else None
        )
    r_squared = float(1 - residual_ss / totals.squares) if totals.squares > 0 else None
    return coefficient, std_error, r_squared


def _within_group_cross_products(
    cells_df: DataFrame, controls: Sequence[str]
) -> np.ndarray:
    """Return the group-demeaned cross-product matrices, weighted by cell row count and unweighted.

    Terms are ordered as the control categories, then the treatment, then the outcome.
    """

    def build_term(name: Column, value: Column) -> Column:
        value = value.cast("double")
        return struct(
            *alias_columns(name=name, weighted=value * col("_n"), unweighted=value)
        )

    terms = array(
        *[build_term(col(name), lit(1)) for name in controls],
        build_term(lit(_TREATMENT), col("_treated")),
        build_term(lit(_OUTCOME), col("_mean")),
    )
    cell_terms_df = cells_df.select(
        "_group", *alias_columns(terms=terms, rows=col("_n"), cells=lit(1))
    )
    sums = [
        F.sum(name).alias(name) for name in ("weighted", "unweighted", "rows", "cells")
    ]
    group_terms_df = (
        cell_terms_df.select("*", inline("terms"))
        .groupBy("_group", "name")
        .agg(*sums)
        .groupBy("_group")
        .agg(
            collect_list(struct("name", "weighted", "unweighted")).alias("terms"),
            # Negate the counts so that the group products are subtracted from the cell products.
            *alias_columns(rows=-F.max("rows"), cells=-F.max("cells")),
        )
    )
    entries = (
        cell_terms_df.unionByName(group_terms_df)
        .withColumn("a", explode("terms"))
        .withColumn("b", explode("terms"))
        .groupBy("a.name", "b.name")
        .agg(
            expr("sum(a.weighted * b.weighted / rows)"),
            expr("sum(a.unweighted * b.unweighted / cells)"),
        )
        .collect()
    )
    category_names = sorted({entry[0] for entry in entries} - {_TREATMENT, _OUTCOME})
    term_index = {
        name: i for i, name in enumerate([*category_names, _TREATMENT, _OUTCOME])
    }
    products = np.zeros((2, len(term_index), len(term_index)))
    for a, b, *values in entries:
        products[:, term_index[a], term_index[b]] = values
    return products
