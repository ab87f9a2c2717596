"""Trend and exponential smoothing expressions for a monthly time series stored as an array, oldest first."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    lit,
    size,
    struct,
    transform,
    try_divide,
)

from tillroll.functions.dates import MONTHS_PER_YEAR


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)


def trend_slope(values: Column) -> Column:
    """Return the monthly slope of the least-squares line, which passes through the mean at the series midpoint."""
    length = size(values).cast("double")
    weighted_values = transform(
        values, lambda value, index: value * (index - (length - 1) / 2)
    )
    return try_divide(array_mean(weighted_values), (length * length - 1) / 12)


def smoothed_level(values: Column, alpha: float) -> Column:
    """Return the final level of simple exponential smoothing, initialised with the first value."""
    return aggregate(
        values,
        values[0].cast("double"),
        lambda level, value: level + alpha * (value - level),
    )


def holt_winters_state(
    values: Column, alpha: float, beta: float, gamma: float
) -> Column:
    """Return the final ``level``, ``trend`` and ``seasons`` of additive Holt-Winters smoothing.

    The state is initialised from the first two years. ``seasons`` is a queue with next month's seasonal
    component at its head, so it stays aligned with the calendar regardless of the series' start month.
    """
    first_year = F.slice(values, 1, MONTHS_PER_YEAR)
    remaining_values = F.slice(values, MONTHS_PER_YEAR + 1, size(values))
    initial_level = array_mean(first_year)
    initial_state = struct(
        initial_level.alias("level"),
        (
            (array_mean(F.slice(remaining_values, 1, MONTHS_PER_YEAR)) - initial_level)
            / MONTHS_PER_YEAR
        ).alias("trend"),
        transform(first_year, lambda value: value - initial_level).alias("seasons"),
    )

    def update_state(state: Column, value: Column) -> Column:
        season = state["seasons"][0]
        level = alpha * (value - season) + (1 - alpha) * (
            state["level"] + state["trend"]
        )
        trend = beta * (level - state["level"]) + (1 - beta) * state["trend"]
        remaining_seasons = F.slice(state["seasons"], 2, MONTHS_PER_YEAR - 1)
        seasons = concat(
            remaining_seasons, array(gamma * (value - level) + (1 - gamma) * season)
        )
        return struct(
            level.alias("level"), trend.alias("trend"), seasons.alias("seasons")
        )

    return aggregate(remaining_values, initial_state, update_state)
