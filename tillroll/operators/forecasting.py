"""Fixed-parameter forecasting methods and their out-of-sample evaluation.

All functions take ``series.to_series`` rows and operate row by row, so they add no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tillroll.functions.arithmetic import safe_divide
from tillroll.functions.dates import MONTHS_PER_YEAR, month_from_number
from tillroll.functions.labels import first_match
from tillroll.functions.smoothing import (
    array_mean,
    holt_winters_state,
    smoothed_level,
    trend_slope,
)
from tillroll.operators.series import get_series_keys

METHODS = ("seasonal_naive", "linear_trend", "exp_smoothing")
SHORT_NAMES = dict(zip(METHODS, ("naive", "trend", "smoothing"), strict=True))
LEVEL_WEIGHT = 0.3
TREND_WEIGHT = 0.05
SEASON_WEIGHT = 0.2

# Tolerances for treating errors as tied: one for selecting a product's method, one for rounding error only.
MAPE_TOLERANCE = 1e-6
FLOAT_EPSILON = 1e-12


def forecast_baselines(
    series: DataFrame,
    origin: Column,
    horizons: int = MONTHS_PER_YEAR,
    alpha: float = LEVEL_WEIGHT,
) -> DataFrame:
    """Return one row per series, origin and ``horizon``, with a forecast column for each of the ``METHODS``.

    ``origin`` is the length of the training window in months and must be at least a year.
    ``actual`` is the observed value, or null beyond the end of the series.
    """
    history = col("history")
    train_size = col("origin")
    horizon = col("horizon")
    training = F.slice(history, 1, train_size).cast("array<double>")
    return (
        series.withColumn("origin", origin)
        .filter(train_size >= MONTHS_PER_YEAR)
        .withColumn("training", training)
        .withColumns(
            {
                "mean": array_mean(col("training")),
                "slope": trend_slope(col("training")),
                "exp_smoothing": smoothed_level(col("training"), alpha),
            }
        )
        .withColumn("horizon", _explode_horizons(horizons))
        .select(
            *get_series_keys(series),
            "horizon",
            month_from_number(col("first_month") + train_size + horizon - 1).alias(
                "month_start"
            ),
            get(history, train_size + horizon - 1).alias("actual"),
            get(
                history, train_size - MONTHS_PER_YEAR + (horizon - 1) % MONTHS_PER_YEAR
            ).alias("seasonal_naive"),
            (col("mean") + col("slope") * (horizon + (train_size - 1) / 2)).alias(
                "linear_trend"
            ),
            "exp_smoothing",
        )
    )


def forecast_next_year(series: DataFrame) -> DataFrame:
    """Return each method's forecast for the twelve months after the series ends."""
    return forecast_baselines(series, col("month_count")).select(
        *get_series_keys(series), "month_start", *METHODS
    )


def compare_on_holdout(series: DataFrame) -> DataFrame:
    """Hold out the last twelve months and return each method's forecasts and MAPE, flagging the best method."""
    keys = get_series_keys(series)
    mapes = {
        method: avg(percent_error(method)).over(Window.partitionBy(*keys))
        for method in METHODS
    }
    return (
        _forecast_holdout(series)
        .withColumn("best_method", _argmin_error(mapes, FLOAT_EPSILON))
        .unpivot(
            [*keys, "month_start", "actual", "best_method"],
            list(METHODS),
            "method",
            "forecast",
        )
        .select(
            *keys,
            "method",
            "month_start",
            "actual",
            "forecast",
            avg(percent_error("forecast"))
            .over(Window.partitionBy(*keys, "method"))
            .alias("mape"),
            col("method").eqNullSafe(col("best_method")).alias("is_best"),
        )
    )


def select_best_methods(series: DataFrame) -> DataFrame:
    """Return one row per series with each method's MAPE on the last twelve months and the lowest-MAPE method."""
    return (
        _forecast_holdout(series)
        .groupBy(*get_series_keys(series))
        .agg(
            count_if(col("actual") == 0).cast("int").alias("zero_months"),
            *[
                avg(percent_error(method)).alias(f"{name}_mape")
                for method, name in SHORT_NAMES.items()
            ],
        )
        .withColumn(
            "best_method",
            _argmin_error({name: col(f"{name}_mape") for name in SHORT_NAMES.values()}),
        )
    )


def outlook(series: DataFrame) -> DataFrame:
    """Forecast the next twelve months with each series' best method, floored at 0. Requires two years of history.

    A series with no sales in the last twelve months has no best method and falls back to seasonal naive.
    """
    method = coalesce("best_method", lit("naive"))
    forecast = coalesce(
        *[
            when(method == name, col(column).cast("double"))
            for column, name in SHORT_NAMES.items()
        ]
    )
    keys = get_series_keys(series)
    return (
        forecast_next_year(series)
        .join(select_best_methods(series), keys)
        .select(
            *keys,
            "month_start",
            method.alias("method"),
            greatest(forecast, lit(0.0)).alias("forecast"),
        )
    )


def run_rolling_backtest(
    series: DataFrame, first_origin: int = 2 * MONTHS_PER_YEAR, horizons: int = 3
) -> DataFrame:
    """Return seasonal naive and linear trend errors per horizon from a monthly rolling-origin backtest."""
    origins = explode(sequence(lit(first_origin), col("month_count") - 1))
    keys = get_series_keys(series)
    return (
        forecast_baselines(
            series.filter(col("month_count") > first_origin), origins, horizons
        )
        .dropna(subset="actual")
        .unpivot(
            [*keys, "horizon", "actual"],
            ["seasonal_naive", "linear_trend"],
            "method",
            "forecast",
        )
        .groupBy(*keys, "method", "horizon")
        .agg(
            count("*").alias("forecast_count"),
            avg(F.abs(col("actual") - col("forecast"))).alias("mae"),
            avg(percent_error("forecast")).alias("mape"),
        )
    )


def holt_winters(
    series: DataFrame,
    alpha: float = LEVEL_WEIGHT,
    beta: float = TREND_WEIGHT,
    gamma: float = SEASON_WEIGHT,
) -> DataFrame:
    """Return twelve months of additive Holt-Winters forecasts for series with at least two years of history."""
    state, horizon = col("state"), col("horizon")
    return (
        series.filter(col("month_count") >= 2 * MONTHS_PER_YEAR)
        .withColumn(
            "state",
            holt_winters_state(
                col("history").cast("array<double>"), alpha, beta, gamma
            ),
        )
        .withColumn("horizon", _explode_horizons(MONTHS_PER_YEAR))
        .select(
            *get_series_keys(series),
            "horizon",
            month_ahead(horizon).alias("month_start"),
            (
                state["level"]
                + horizon * state["trend"]
                + element_at(state["seasons"], horizon)
            ).alias("forecast"),
        )
    )


def percent_error(forecast_col: str) -> Column:
    """Return the absolute percentage error. It is null where ``actual`` is 0, so averages exclude that month."""
    return safe_divide(100 * F.abs(col("actual") - col(forecast_col)), "actual")


def month_ahead(horizon: Column) -> Column:
    """Return the first day of the month ``horizon`` months after the end of a series."""
    return month_from_number(col("first_month") + col("month_count") + horizon - 1)


def _explode_horizons(horizons: int) -> Column:
    return explode(sequence(lit(1), lit(horizons)))


def _forecast_holdout(series: DataFrame) -> DataFrame:
    return forecast_baselines(series, col("month_count") - MONTHS_PER_YEAR)


def _argmin_error(
    errors: Mapping[str, Column], tolerance: float = MAPE_TOLERANCE
) -> Column:
    """Return the name with the lowest error, breaking ties alphabetically, or null if all errors are null."""
    min_error = least(*errors.values())
    return first_match(
        (name, errors[name] <= min_error + tolerance) for name in sorted(errors)
    )
