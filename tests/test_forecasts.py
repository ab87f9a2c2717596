"""Test monthly time series and forecasts on data with known patterns."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support.compare import to_sorted_rows, run_duckdb
from tests.support.jobs import REFERENCE_SQL
from tests.support.tables import append_input_files, line, create_sales_df
from tillroll.operators import fitted_forecasting, forecasting, seasonality, series
from tillroll.plans import forecasts
from tillroll.sources.sales import read_sales

JANUARY_2022 = 2022 * 12

# Additive seasonal effects for January through December; they sum to 0.
SEASONAL_OFFSETS = np.array([-30, -20, -10, 0, 0, -10, -20, 0, 10, 20, 40, 20])


def create_series_df(spark, histories, first_month: int = JANUARY_2022):
    rows = [
        (n, [float(value) for value in values], first_month, len(values))
        for n, values in enumerate(histories)
    ]
    return spark.createDataFrame(
        rows, "id int, history array<double>, first_month int, month_count int"
    )


def test_series_fills_gaps_and_excludes_incomplete_month(spark):
    sales_df = create_sales_df(
        spark,
        [
            line(at="2023-12-31"),
            line(at="2024-02-01", quantity=2),
            line(at="2024-03-01"),
        ],
    )
    assert to_sorted_rows(series.build_product_unit_series(sales_df)) == [
        ("A", [1, 0, 2], 2023 * 12 + 11, 3)
    ]


@pytest.mark.parametrize(
    "first_month", [JANUARY_2022, JANUARY_2022 - 1], ids=["january", "december"]
)
def test_seasonality_aligns_with_calendar_for_any_start_month(spark, first_month):
    series_df = create_series_df(
        spark,
        [[100 + 2 * n + SEASONAL_OFFSETS[(first_month + n) % 12] for n in range(40)]],
        first_month,
    )
    components = seasonality.decompose(series_df).toPandas()
    assert np.allclose(
        components["seasonal"],
        [SEASONAL_OFFSETS[month.month - 1] for month in components["month_start"]],
    )
    assert np.allclose(components["residual"].dropna(), np.zeros(40 - 12))


def test_selects_best_method_for_each_series_pattern(spark):
    histories = [
        100 + np.tile(SEASONAL_OFFSETS, 3),
        10 + np.arange(36),
        [50] * 14 + [9] * 22,
        [5] * 24 + [0] * 12,
    ]
    best_methods_df = forecasting.select_best_methods(
        create_series_df(spark, histories)
    )
    assert to_sorted_rows(best_methods_df, "id", "best_method", "zero_months") == [
        (0, "naive", 0),
        (1, "trend", 0),
        (2, "smoothing", 0),
        (3, None, 12),
    ]


def test_short_series_get_no_seasonal_forecast(spark):
    series_df = create_series_df(spark, [np.arange(23)])
    for forecast in (
        seasonality.decompose,
        forecasting.holt_winters,
        forecasting.outlook,
    ):
        assert forecast(series_df).isEmpty()
    assert fitted_forecasting.forecast_seasonal_smoothing(series_df).isEmpty()


def test_sales_forecast_writes_series_and_decomposition(spark, data_dir, output):
    months = [date(2021 + (11 + n) // 12, (11 + n) % 12 + 1, 1) for n in range(26)]
    lines = [
        line(month, quantity=100 + int(SEASONAL_OFFSETS[month.month - 1]), at=month)
        for month in months
    ]
    comparison_df = forecasts.sales_forecast(
        spark, append_input_files(data_dir, invoice_lines=lines), output.path
    )
    assert set(to_sorted_rows(comparison_df.where("is_best"), "method", "mape")) == {
        ("seasonal_naive", 0.0)
    }
    assert output.table("monthly_revenue").read().count() == 25
    seasonal_by_month = dict(
        to_sorted_rows(
            output.table("revenue_decomposition").read(), "month_of_year", "seasonal"
        )
    )
    assert seasonal_by_month == pytest.approx(dict(enumerate(SEASONAL_OFFSETS, 1)))


@pytest.mark.parametrize("shop_name", ["small_shop", "awkward_shop"])
def test_fitted_alpha_is_no_worse_than_grid_search(spark, request, shop_name):
    def smooth(values: list[int], alpha: float) -> tuple[float, float]:
        level, squared_error = values[0], 0.0
        for value in values[1:]:
            level, squared_error = (
                level + alpha * (value - level),
                squared_error + (value - level) ** 2,
            )
        return squared_error, level

    shop = request.getfixturevalue(shop_name)
    sql = f"SELECT stock_code, list(units ORDER BY month_start) FROM ({REFERENCE_SQL['product_month_series']}) GROUP BY 1"
    histories = dict(to_sorted_rows(run_duckdb(shop, sql)))
    for code, month_count, alpha, *fit in to_sorted_rows(
        forecasts.fitted_smoothing_forecast(spark, shop)
    ):
        values = histories.pop(code)
        assert 0 <= alpha <= 1 and month_count == len(values)
        assert fit == pytest.approx(smooth(values, alpha))
        assert fit[0] <= min(smooth(values, step / 20)[0] for step in range(21)) * (
            1 + 1e-12
        )
    assert not histories


def test_seasonal_smoothing_extrapolates_noiseless_pattern_exactly(spark):
    series_df = create_series_df(
        spark, [100 + np.tile(SEASONAL_OFFSETS, 3)[:31], np.zeros(31)]
    )
    predictions = (
        fitted_forecasting.forecast_seasonal_smoothing(series_df)
        .withColumn("month", F.month("month_start"))
        .toPandas()
    )
    expected = np.where(
        predictions["id"] == 0, 100 + SEASONAL_OFFSETS[predictions["month"] - 1], 0
    )
    for name in ("lower_bound", "forecast", "upper_bound"):
        assert np.allclose(predictions[name], expected, atol=1e-6)


def test_seasonal_smoothing_beats_seasonal_naive_and_intervals_cover_holdout(spark):
    rng = np.random.default_rng(5)
    drift = np.cumsum(rng.normal(0.3, 1.5, (300, 60)), axis=1)
    values = 200 + drift + np.tile(SEASONAL_OFFSETS, 5) + rng.normal(0, 10, drift.shape)
    predictions = fitted_forecasting.forecast_seasonal_smoothing(
        create_series_df(spark, values[:, :48])
    ).toPandas()
    predictions = predictions.sort_values(["id", "horizon"]).assign(
        actual=values[:, 48:].ravel()
    )

    assert (predictions["actual"] - predictions["forecast"]).abs().mean() < np.abs(
        values[:, 48:] - values[:, 36:48]
    ).mean()
    assert (
        0.9
        <= predictions["actual"]
        .between(predictions["lower_bound"], predictions["upper_bound"])
        .mean()
        <= 0.99
    )


@pytest.mark.parametrize("origin", [24, 36])
def test_seasonal_smoothing_beats_seasonal_naive_on_sample_data(
    spark, sample_shop, origin
):
    """The square-root transform was selected using errors at origin 36; errors at origin 24 were not used for tuning."""
    series_df = series.build_product_unit_series(read_sales(spark, sample_shop))
    train_df = series_df.withColumns(
        {"history": F.slice("history", 1, origin), "month_count": lit(origin)}
    )
    baselines_df = forecasting.forecast_baselines(series_df, origin=lit(origin)).drop(
        "month_start"
    )
    predictions = (
        fitted_forecasting.forecast_seasonal_smoothing(train_df)
        .join(baselines_df, ["stock_code", "horizon"])
        .toPandas()
    )

    mae = (
        predictions[["forecast", "seasonal_naive"]]
        .sub(predictions["actual"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast"] < mae["seasonal_naive"]
    assert (
        predictions["actual"]
        .between(predictions["lower_bound"], predictions["upper_bound"])
        .mean()
        >= 0.9
    )
