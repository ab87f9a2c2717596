"""Classical decomposition of monthly time series into trend, seasonal and residual components.

Seasonal effects are keyed by calendar month rather than position in the series, so a series that starts
in December is not labelled one month off. Windows are partitioned by series, so their size is bounded by
the number of months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lead, month, row_number, when

from tillroll.functions.arithmetic import safe_divide
from tillroll.functions.dates import MONTHS_PER_YEAR
from tillroll.operators.series import get_series_keys, to_months

_HALF_YEAR = MONTHS_PER_YEAR // 2
_TREND_WEIGHT = 2 * MONTHS_PER_YEAR


def decompose(series: DataFrame) -> DataFrame:
    """Decompose ``value`` into additive ``trend``, ``seasonal`` and ``residual`` components.

    Series shorter than two years are dropped. The first and last six months have a null trend and
    therefore a null residual. The twelve seasonal effects of a series sum to 0.
    """
    keys = get_series_keys(series)
    series_window = Window.partitionBy(*keys)
    in_first_year = (
        row_number().over(series_window.orderBy("month_start")) <= MONTHS_PER_YEAR
    )
    return (
        _with_trend_numerator(series.filter(col("month_count") >= 2 * MONTHS_PER_YEAR))
        .withColumn(
            "excess",
            safe_divide(
                col("value") * _TREND_WEIGHT - col("weighted_year"), _TREND_WEIGHT
            ),
        )
        .withColumn(
            "effect",
            avg("excess").over(Window.partitionBy(*keys, month("month_start"))),
        )
        .withColumn("effect_once", when(in_first_year, col("effect")))
        .withColumn("seasonal", col("effect") - avg("effect_once").over(series_window))
        .select(
            *keys,
            "month_start",
            "value",
            safe_divide("weighted_year", _TREND_WEIGHT).alias("trend"),
            "seasonal",
            (col("excess") - col("seasonal")).alias("residual"),
        )
    )


def compute_seasonal_indices(series: DataFrame) -> DataFrame:
    """Compute each calendar month's mean ratio to trend, normalised so that the indices average 1.

    A series is included only if all twelve calendar months have an observation with a positive trend.
    """
    keys = get_series_keys(series)
    series_window = Window.partitionBy(*keys)
    return (
        _with_trend_numerator(series)
        .filter(col("weighted_year") > 0)
        .groupBy(*keys, month("month_start").alias("month_of_year"))
        .agg(
            avg(safe_divide(col("value") * _TREND_WEIGHT, "weighted_year")).alias(
                "multiple"
            )
        )
        .withColumns(
            {
                "months": count("*").over(series_window),
                "typical": avg("multiple").over(series_window),
            }
        )
        .filter((col("months") == MONTHS_PER_YEAR) & (col("typical") > 0))
        .select(
            *keys,
            "month_of_year",
            safe_divide("multiple", "typical").alias("seasonal_index"),
        )
    )


def _with_trend_numerator(series: DataFrame) -> DataFrame:
    """Return monthly rows with the exact trend numerator: a centred 13-month sum with the inner 11 weighted by 2."""
    month_window = Window.partitionBy(*get_series_keys(series)).orderBy("month_start")
    inner_sum = F.sum("value").over(
        month_window.rowsBetween(1 - _HALF_YEAR, _HALF_YEAR - 1)
    )
    endpoint_sum = lag("value", _HALF_YEAR).over(month_window) + lead(
        "value", _HALF_YEAR
    ).over(month_window)
    return to_months(series).withColumn("weighted_year", inner_sum * 2 + endpoint_sum)
