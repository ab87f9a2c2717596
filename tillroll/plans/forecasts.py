"""Jobs that build, decompose and forecast monthly time series."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import month

from tillroll.functions.arithmetic import cast_to_doubles
from tillroll.functions.labels import coalesce_to_unknown
from tillroll.operators import (
    fitted_forecasting,
    forecasting,
    products,
    seasonality,
    series,
)
from tillroll.session import run_concurrently
from tillroll.sources.inputs import read_input
from tillroll.sources.sales import read_sales
from tillroll.sources.tables import Output


def sales_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare three forecast methods on the last 12 months of revenue and flag the one with the lowest MAPE.

    Returns one row per method and holdout month. The methods are seasonal naive, linear trend and simple
    exponential smoothing. Requires two full years of sales.
    """
    return write_forecast(read_sales(spark, data_dir), Output(spark, output_dir))


def product_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly time series for each product, excluding the final partial month.

    All products cover the same months; ``is_filled`` flags months without sales.
    """
    return series.aggregate_product_months(read_sales(spark, data_dir)).withColumns(
        cast_to_doubles("revenue")
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's monthly revenue into additive trend, seasonal and residual components.

    The trend is a centred 12-month moving average, so it is undefined for the first and last six months.
    Requires two full years of sales.
    """
    return _decompose_revenue(_load_country_revenue_series(spark, data_dir))


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index for each product category and calendar month.

    An index of 1.2 means 20% above trend. Products without a category are grouped under 'Unknown'.
    """
    categories = products.get_latest_catalog_attribute(
        read_input(spark, data_dir, "stock_catalog"), "category"
    )
    category_totals = (
        series.aggregate_monthly_totals(
            read_sales(spark, data_dir), F.sum("amount"), ["stock_code"]
        )
        .join(categories, "stock_code", "left")
        .groupBy(coalesce_to_unknown("category"), "month")
        .agg(F.sum("value").cast("decimal(31,2)").alias("value"))
    )
    return seasonality.compute_seasonal_indices(series.to_series(category_totals))


def product_baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 months of unit sales per product using seasonal naive, linear trend and exponential smoothing.

    Returns one row per product and month, with a column for each method. The trend is not clipped at 0.
    """
    return forecasting.forecast_next_year(_load_product_unit_series(spark, data_dir))


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 months of unit sales per product using additive Holt-Winters.

    The smoothing parameters are fixed. Level, trend and seasonality are initialised from the first two years.
    """
    return forecasting.holt_winters(_load_product_unit_series(spark, data_dir))


def fitted_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit simple exponential smoothing per product and forecast next month's unit sales.

    Returns one row per product with the smoothing parameter ``alpha`` that minimises squared one-step-ahead error.
    """
    return fitted_forecasting.forecast_simple_smoothing(
        _load_product_unit_series(spark, data_dir)
    )


def fitted_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seasonal smoothing parameters and initial states per product, and forecast the next 12 months.

    Returns one row per product and month with the median forecast, 95% prediction interval and fitted parameters.
    """
    return fitted_forecasting.forecast_seasonal_smoothing(
        _load_product_unit_series(spark, data_dir)
    )


def forecast_best_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the forecast method with the lowest MAPE over the last 12 months for each product.

    Percentage error is undefined for months without sales, so they are counted in ``zero_months`` instead.
    """
    return forecasting.select_best_methods(_load_product_unit_series(spark, data_dir))


def forecast_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast methods per country with a rolling-origin backtest, to avoid relying on a single holdout.

    Each month from the 24th onwards is the origin of a three-month forecast. Returns one row per country,
    method and horizon with the MAE and MAPE.
    """
    return forecasting.run_rolling_backtest(
        _load_country_revenue_series(spark, data_dir)
    )


def revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 months of revenue per country using the method that performed best on its last 12 months."""
    return forecasting.outlook(_load_country_revenue_series(spark, data_dir))


def write_forecast(sales: DataFrame, output: Output) -> DataFrame:
    """Overwrite the forecast comparison, monthly revenue and decomposition tables, and return the comparison."""
    revenue = series.build_revenue_series(sales)
    tables = {
        "forecast_comparison": forecasting.compare_on_holdout(revenue).withColumns(
            cast_to_doubles("actual")
        ),
        "monthly_revenue": series.to_months(revenue).withColumnRenamed(
            "value", "revenue"
        ),
        "revenue_decomposition": _decompose_revenue(revenue).withColumn(
            "month_of_year", month("month_start")
        ),
    }
    write_tasks = [
        partial(output.table(table_name).replace, df)
        for table_name, df in tables.items()
    ]
    return run_concurrently(output.spark, write_tasks)[0]


def _decompose_revenue(revenue: DataFrame) -> DataFrame:
    return (
        seasonality.decompose(revenue)
        .withColumns(cast_to_doubles("value"))
        .withColumnRenamed("value", "revenue")
    )


def _load_product_unit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_product_unit_series(read_sales(spark, data_dir))


def _load_country_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_revenue_series(
        read_sales(spark, data_dir), [coalesce_to_unknown("country")]
    )
