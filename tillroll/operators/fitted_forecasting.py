"""Exponential smoothing with parameters fitted per series.

Spark distributes the series across tasks. All series have the same length, so each task fits a whole
Arrow batch as a single matrix, with one row per month and one column per series.
"""

import sys
from itertools import product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    element_at,
    greatest,
    lit,
    pandas_udf,
    posexplode_outer,
    sqrt,
    transform,
)

from tillroll.functions.dates import MONTHS_PER_YEAR
from tillroll.operators.forecasting import month_ahead
from tillroll.operators.series import get_series_keys

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SmoothingParams(NamedTuple):
    """Smoothing parameters for level, trend and seasonality, plus the monthly trend damping factor."""

    alpha: float
    beta: float
    gamma: float
    damping: float

    def fitted_count(self) -> int:
        """Count the fitted parameters: a level, eleven seasonal terms, alpha, gamma, and three more with a trend."""
        return MONTHS_PER_YEAR + (5 if self.damping else 2)


# Parameter grid, subject to the usual constraints: beta <= alpha and gamma <= 1 - alpha.
# A damping factor of 0 disables the trend.
SEASONAL_CANDIDATES = sorted(
    {
        (
            alpha,
            round(alpha * beta_ratio, 4),
            round((1 - alpha) * gamma_ratio, 4),
            damping,
        )
        for alpha, gamma_ratio, (beta_ratio, damping) in product(
            (0.0, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9),
            (0.0, 0.15, 0.4),
            ((0.0, 0.0), (0.0, 0.9), (0.1, 0.9)),
        )
    }
)


def forecast_simple_smoothing(series: DataFrame) -> DataFrame:
    """Return, per series, the ``alpha`` that minimises one-step-ahead ``squared_error`` and its ``forecast``."""
    fit_udf = pandas_udf(
        _fit_simple, "alpha double, squared_error double, forecast double"
    )
    fitted = series.withColumn("fit", fit_udf(col("history").cast("array<double>")))
    return fitted.select(*get_series_keys(series), "month_count", "fit.*")


def forecast_seasonal_smoothing(series: DataFrame, coverage: float = 0.95) -> DataFrame:
    """Return twelve months of damped Holt-Winters forecasts with prediction intervals.

    Requires two years of history. The model is fitted to square-root-transformed values, so seasonal
    amplitude and errors scale with the level and a single bulk order cannot dominate the fit. As a
    result, ``forecast`` is the median rather than the mean, and ``error_sd`` is on the square-root scale.
    """
    params_schema = ", ".join(f"{name} double" for name in SmoothingParams._fields)
    fit_udf = pandas_udf(
        _fit_seasonal,
        f"{params_schema}, error_sd double, means array<double>, spreads array<double>",
    )
    horizon, mean = col("index") + 1, col("mean")
    margin = element_at("fit.spreads", horizon) * NormalDist().inv_cdf(
        (1 + coverage) / 2
    )
    estimates = {
        "forecast": mean,
        "lower_bound": mean - margin,
        "upper_bound": mean + margin,
    }
    return (
        series.where(col("month_count") >= 2 * MONTHS_PER_YEAR)
        .withColumn("fit", fit_udf(transform("history", sqrt)))
        .select("*", posexplode_outer("fit.means").alias("index", "mean"))
        .select(
            *get_series_keys(series),
            horizon.alias("horizon"),
            month_ahead(horizon).alias("month_start"),
            *[
                (greatest(value, lit(0.0)) ** 2).alias(name)
                for name, value in estimates.items()
            ],
            *[f"fit.{name}" for name in (*SmoothingParams._fields, "error_sd")],
        )
    )


def _fit_simple(histories: pd.Series) -> pd.DataFrame:
    """Fit alpha with a coarse grid search over [0, 1], refined twice around each series' best value."""
    values = np.stack(histories, axis=1)
    best_alpha = np.full(len(histories), 0.5)
    for step in (0.05, 0.005, 0.0005):
        alpha = np.clip(best_alpha + step * np.arange(-10, 11)[:, None], 0, 1).round(4)
        level = np.broadcast_to(values[0], alpha.shape)
        squared_error = np.zeros(alpha.shape)
        for value in values[1:]:
            error = value - level
            level = level + alpha * error
            squared_error = squared_error + error**2
        best_index = squared_error.argmin(axis=0), np.arange(len(histories))
        best_alpha = alpha[best_index]
    return pd.DataFrame(
        {
            "alpha": best_alpha,
            "squared_error": squared_error[best_index],
            "forecast": level[best_index],
        }
    )


def _fit_seasonal(histories: pd.Series) -> pd.DataFrame:
    """Select each series' parameters by the Bayesian information criterion, which penalises adding a trend."""
    values = np.stack(histories, axis=1)
    best_params = np.zeros((len(histories), len(SmoothingParams._fields)))
    best_loss, best_sd = np.full((2, len(histories)), np.inf)
    best_means, best_std_errors = np.zeros((2, len(histories), MONTHS_PER_YEAR))
    for candidate in SEASONAL_CANDIDATES:
        params = SmoothingParams(*candidate)
        squared_error, means, sd_multipliers = _fit_initial_state(values, params)
        loss = squared_error * len(values) ** (params.fitted_count() / len(values))
        improved = loss < best_loss
        best_params[improved], best_loss[improved], best_means[improved] = (
            params,
            loss[improved],
            means.T[improved],
        )
        best_sd[improved] = np.sqrt(
            squared_error[improved] / (len(values) - params.fitted_count())
        )
        best_std_errors[improved] = np.outer(best_sd[improved], sd_multipliers)
    params_pdf = pd.DataFrame(best_params, columns=SmoothingParams._fields)
    return params_pdf.assign(
        error_sd=best_sd, means=list(best_means), spreads=list(best_std_errors)
    )


def _fit_initial_state(
    values: np.ndarray, params: SmoothingParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the initial state and return the squared error, forecasts and standard deviation multiplier per horizon.

    Smoothing is linear in the initial state. Each component's effect is found by smoothing an all-zero
    series from its basis vector, then least squares solves for the initial states of all series at once.
    """
    # Level, trend and eleven free seasonal terms; the twelfth is constrained so that the terms sum to 0.
    basis_states = np.eye(2 + MONTHS_PER_YEAR, 1 + MONTHS_PER_YEAR)
    basis_states[-1, 2:] = -1
    basis_errors, basis_means = _smooth(
        np.zeros((len(values), basis_states.shape[1])), basis_states, params
    )
    errors, means = _smooth(
        values, np.zeros((len(basis_states), values.shape[1])), params
    )

    pseudoinverse = np.linalg.pinv(basis_errors)
    initial_states = -pseudoinverse @ errors
    squared_error = ((errors + basis_errors @ initial_states) ** 2).sum(axis=0)

    # Forecast variance combines the month's own error, propagated earlier errors and initial state uncertainty.
    error_weights = params.alpha + params.beta * _cumulative_damping(params)[:-1]
    variance = (
        1
        + np.append(0, np.cumsum(error_weights**2))
        + ((basis_means @ pseudoinverse) ** 2).sum(axis=1)
    )
    return squared_error, means + basis_means @ initial_states, np.sqrt(variance)


def _smooth(
    values: np.ndarray, initial_states: np.ndarray, params: SmoothingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-step-ahead errors and next year's forecasts, given the initial level, trend and seasonal terms."""
    level = initial_states[0]
    trend = initial_states[1]
    seasonals = initial_states[2:].copy()
    errors = np.empty_like(values)
    for month, value in enumerate(values):
        trend = params.damping * trend
        errors[month] = error = (
            value - level - trend - seasonals[month % MONTHS_PER_YEAR]
        )
        level = level + trend + params.alpha * error
        trend = trend + params.beta * error
        seasonals[month % MONTHS_PER_YEAR] += params.gamma * error
    return errors, level + np.outer(_cumulative_damping(params), trend) + np.roll(
        seasonals, -len(values), axis=0
    )


def _cumulative_damping(params: SmoothingParams) -> np.ndarray:
    """Return the cumulative damped trend multiplier for each of the next twelve months."""
    return np.cumsum(params.damping ** np.arange(1, MONTHS_PER_YEAR + 1))
