"""Maximum-likelihood estimation of a log-normal distribution from right-censored durations."""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crewledger.datatypes import BIGINT, DOUBLE, build_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NEWTON_STEPS = 200
_LOG_SQRT_TWO_PI = 0.5 * math.log(2 * math.pi)


def fit_lognormal(
    df: DataFrame, keys: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Return ``subjects``, ``exits``, and the ``mu`` and ``sigma`` of the log duration per group.

    Durations must be positive and discrete, such as whole days. They are pre-aggregated, so the
    solver receives at most two rows per distinct duration regardless of population size. The
    estimates are null for groups with fewer than two distinct exit durations.
    """

    def fit_group(key: tuple, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        durations, is_observed, weights = (
            counts_pdf[name].to_numpy() for name in (duration_col, event_col, "count")
        )
        mu = sigma = None
        if len(np.unique(durations[is_observed])) >= 2:
            mu, sigma = _fit_censored_normal(
                np.log(durations), is_observed, weights / weights.sum()
            )
        return pd.DataFrame(
            [(*key, weights.sum(), weights[is_observed].sum(), mu, sigma)]
        )

    estimates_schema = build_schema(
        subjects=BIGINT, exits=BIGINT, mu=DOUBLE, sigma=DOUBLE
    )
    schema = StructType([*df.select(*keys).schema, *estimates_schema])
    return (
        df.groupBy(*keys, duration_col, event_col)
        .count()
        .groupBy(*keys)
        .applyInPandas(fit_group, schema)
    )


def _normal_log_sf(z: float) -> float:
    """Return log P(Z > z) for a standard normal Z, even where the probability itself underflows."""
    if z < 30:
        return math.log(0.5 * math.erfc(z / math.sqrt(2)))
    return (
        -z * z / 2 - math.log(z) - _LOG_SQRT_TWO_PI + math.log1p(-(z**-2) + 3 * z**-4)
    )


def _fit_censored_normal(
    values: np.ndarray, is_observed: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Estimate the mean and standard deviation of a normal distribution from right-censored data.

    Values are exact where ``is_observed`` is true and lower bounds otherwise. The log-likelihood
    is concave in mu / sigma and 1 / sigma (Olsen, Econometrica 46, 1978), so Newton's method with
    step halving finds the unique maximum.
    """
    mean = weights @ values
    scale = math.sqrt(weights @ (values - mean) ** 2)
    design = np.column_stack([-np.ones_like(values), (values - mean) / scale])
    observed_weight = weights[is_observed].sum()
    log_sf = np.vectorize(_normal_log_sf)

    def log_likelihood(params: np.ndarray) -> float:
        if params[1] <= 0:
            return -math.inf
        z = design @ params
        terms = np.where(is_observed, math.log(params[1]) - z * z / 2, log_sf(z))
        return weights @ terms

    params = np.array([0.0, 1.0])
    for _ in range(_MAX_NEWTON_STEPS):
        z = design @ params
        hazard = np.exp(-z * z / 2 - _LOG_SQRT_TWO_PI - log_sf(z))
        slope = np.where(is_observed, z, hazard)
        curvature = np.where(is_observed, 1, hazard * (hazard - z))
        gradient = [0, observed_weight / params[1]] - (weights * slope) @ design
        information = (design.T * weights * curvature) @ design
        information[1, 1] += observed_weight / params[1] ** 2
        step = np.linalg.solve(information, gradient)
        current_loglik = log_likelihood(params)
        if np.abs(step).max() < 1e-7 * np.abs(params).max():
            mu_over_sigma, inv_sigma = params + step
            return float(mean + scale * mu_over_sigma / inv_sigma), float(
                scale / inv_sigma
            )
        while log_likelihood(params + step) < current_loglik - 1e-14:
            step = step / 2
        params = params + step
    raise ArithmeticError("the log-normal fit did not converge")
