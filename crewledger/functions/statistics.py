"""Statistical expressions that Spark does not have built in."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, try_divide, when


def t_critical_value(degrees_of_freedom: Column, alpha: float = 0.05) -> Column:
    """Approximate the two-sided critical value of Student's t-distribution.

    Uses the Cornish-Fisher expansion around the normal quantile (Technometrics 2, 1960).
    At the 5% level it is accurate to five decimal places for eight or more degrees of freedom.
    """
    z = NormalDist().inv_cdf(1 - alpha / 2)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
        (27 * z**11 + 339 * z**9 + 930 * z**7 - 1782 * z**5 - 765 * z**3 + 17955 * z)
        / 368640,
    )
    value = lit(terms[-1])
    for term in reversed(terms[:-1]):
        value = try_divide(value, degrees_of_freedom) + term
    return value


def correlation_is_significant(rho: Column, n: Column, alpha: float = 0.05) -> Column:
    """Check whether a correlation over ``n`` observations is significant in a two-sided t-test."""
    dof = n - 2
    return rho**2 * dof > t_critical_value(dof, alpha) ** 2 * (1 - rho**2)


def round_half_away_from_zero(value: Column) -> Column:
    """Round half away from zero, avoiding the string conversion in Spark's ``round``."""
    integer_part = value.cast("long")
    return integer_part + (2 * (value - integer_part)).cast("long")


def nearly_equal(a: Column, b: Column, tolerance: float) -> Column:
    """Check whether ``b`` is within a relative ``tolerance`` of ``a``; null if either is null."""
    return F.abs(a - b) / greatest(F.abs(a), lit(1e-12)) < tolerance


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based bin of ``value``, or null for null. The outer bins are open-ended.

    Comparing directly against the edges puts a value equal to an edge in the higher bin, which
    dividing by the bin width does not guarantee in floating point.
    """
    inner_edges = edges[1:-1]
    bin_expr = when(value.isNull(), None)
    for position, edge in enumerate(inner_edges, start=1):
        bin_expr = bin_expr.when(value < edge, position)
    return bin_expr.otherwise(len(inner_edges) + 1).cast("long")


def normal_bin_masses(
    edges: Sequence[float], mean: float, stddev: float
) -> list[float]:
    """Return the probability of each ``bin_number`` bin under a normal distribution."""
    cdf_values = [
        0.0,
        *(NormalDist(mean, stddev).cdf(edge) for edge in edges[1:-1]),
        1.0,
    ]
    return [upper - lower for lower, upper in zip(cdf_values, cdf_values[1:])]
