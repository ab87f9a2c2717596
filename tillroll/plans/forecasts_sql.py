"""DuckDB SQL for the monthly time series and the fixed-rule forecasts."""

from tillroll.plans.shared_sql import LATEST_CATALOG_ENTRIES, SALES

_CALENDAR = f"""
{SALES},
calendar AS (
    SELECT month_start, row_number() OVER (ORDER BY month_start) AS t, count(*) OVER () AS months
    FROM (SELECT unnest(range(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM sales)
)
"""


def _series_sql(key: str, value: str, source: str = "sales") -> str:
    """Build the ``series`` CTE: the total ``y`` per ``id`` and complete month, with a 1-based month index ``t``."""
    return f"""
    {_CALENDAR},
    totals AS (SELECT {key} AS id, t, sum({value}) AS y FROM {source} JOIN calendar USING (month_start) GROUP BY ALL),
    series AS (
        SELECT id, month_start, t, months, coalesce(y, 0) AS y
        FROM (SELECT id, unnest((SELECT list(t) FROM calendar)) AS t FROM totals GROUP BY id)
        JOIN calendar USING (t) LEFT JOIN totals USING (id, t)
    )
    """


def _year_ahead_sql(origin: str) -> str:
    """Build the ``ahead`` CTE: forecasts from all three methods for the 12 months after month index ``origin``."""
    return f"""
    fits AS (
        SELECT id, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
               sum(y::DOUBLE * if(t = 1, 1, 0.3) * pow(0.7, {origin} - t)) AS exp_smoothing
        FROM series WHERE t <= {origin} GROUP BY id HAVING count(*) >= 12
    ),
    ahead AS (
        SELECT s.id, (s.month_start + INTERVAL 12 MONTH)::DATE AS month_start, later.y::DOUBLE AS actual,
               s.y::DOUBLE AS seasonal_naive, intercept + slope * (s.t + 12) AS linear_trend, exp_smoothing
        FROM (FROM series WHERE t BETWEEN {origin} - 11 AND {origin}) s JOIN fits USING (id)
        LEFT JOIN series later ON later.id = s.id AND later.t = s.t + 12
    )
    """


def _percent_error_sql(forecast_col: str) -> str:
    return f"100 * abs(actual - {forecast_col}) / nullif(actual, 0)"


def _best_methods_sql(series_cte: str) -> str:
    return f"""
    WITH {series_cte}, {_year_ahead_sql("(months - 12)")},
    scored AS (
        SELECT id, (count(*) FILTER (actual = 0))::INT AS zero_months,
               avg({_percent_error_sql("seasonal_naive")}) AS naive_mape,
               avg({_percent_error_sql("linear_trend")}) AS trend_mape,
               avg({_percent_error_sql("exp_smoothing")}) AS smoothing_mape,
               least(naive_mape, trend_mape, smoothing_mape) + 0.000001 AS good_enough
        FROM ahead GROUP BY id
    )
    SELECT * EXCLUDE (good_enough),
           CASE WHEN naive_mape <= good_enough THEN 'naive' WHEN smoothing_mape <= good_enough THEN 'smoothing'
                WHEN trend_mape <= good_enough THEN 'trend' END AS best_method
    FROM scored
    """


_SHOP_REVENUE = _series_sql("'shop'", "amount")
_PRODUCT_UNITS = _series_sql("stock_code", "quantity")
_COUNTRY_REVENUE = _series_sql("coalesce(country, 'Unknown')", "amount")

_TRENDED = """
trended AS (
    SELECT s.id, s.month_start, month(s.month_start)::INT AS month_of_year, s.months, s.y::DOUBLE AS revenue,
           if(count(*) = 13, sum(around.y * if(abs(around.t - s.t) = 6, 1, 2))::DOUBLE / 24, NULL) AS trend
    FROM series s JOIN series around ON around.id = s.id AND around.t BETWEEN s.t - 6 AND s.t + 6
    GROUP BY s.id, s.month_start, s.months, s.y
)
"""

SALES_FORECAST = f"""
WITH {_SHOP_REVENUE}, {_year_ahead_sql("(months - 12)")},
scored AS (
    SELECT method, month_start, actual, forecast, avg({_percent_error_sql("forecast")}) OVER (PARTITION BY method) AS mape
    FROM ahead UNPIVOT (forecast FOR method IN (seasonal_naive, linear_trend, exp_smoothing))
)
SELECT *, mape IS NOT NULL AND rank() OVER (ORDER BY round(mape, 8), method) = 1 AS is_best FROM scored
"""

PRODUCT_MONTH_SERIES = f"""
WITH {_PRODUCT_UNITS}
SELECT id AS stock_code, series.month_start, y::BIGINT AS units, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       count(DISTINCT invoice) AS order_count, count(invoice) = 0 AS is_filled
FROM series LEFT JOIN sales ON sales.stock_code = id AND sales.month_start = series.month_start
GROUP BY id, series.month_start, y
"""

SEASONAL_DECOMPOSITION = f"""
WITH {_COUNTRY_REVENUE}, {_TRENDED},
seasons AS (
    SELECT id, month_of_year, avg(revenue - trend) - avg(avg(revenue - trend)) OVER (PARTITION BY id) AS seasonal
    FROM trended GROUP BY id, month_of_year
)
SELECT id AS country, month_start, revenue, trend, seasonal, revenue - trend - seasonal AS residual
FROM trended JOIN seasons USING (id, month_of_year) WHERE months >= 24
"""

SEASONAL_INDICES = f"""
WITH {LATEST_CATALOG_ENTRIES},
{_series_sql("coalesce(category, 'Unknown')", "amount", "sales LEFT JOIN latest_entries USING (stock_code)")}, {_TRENDED},
multiples AS (SELECT id, month_of_year, avg(revenue / trend) AS multiple FROM trended WHERE trend > 0 GROUP BY ALL)
SELECT id AS category, month_of_year, multiple / avg(multiple) OVER own AS seasonal_index
FROM multiples WINDOW own AS (PARTITION BY id) QUALIFY count(*) OVER own = 12 AND max(multiple) OVER own > 0
"""

PRODUCT_BASELINE_FORECASTS = f"""
WITH {_PRODUCT_UNITS}, {_year_ahead_sql("months")}
SELECT id AS stock_code, month_start, seasonal_naive::BIGINT AS seasonal_naive, linear_trend, exp_smoothing FROM ahead
"""

HOLT_WINTERS_FORECAST = f"""
WITH RECURSIVE {_PRODUCT_UNITS},
histories AS (SELECT id, list(y::DOUBLE ORDER BY t) AS y FROM series WHERE months >= 24 GROUP BY id),
states(id, y, t, level, trend, seasons) AS (
    SELECT id, y, 12, level, (list_avg(y[13:24]) - level) / 12, list_transform(y[1:12], lambda units: units - level)
    FROM (SELECT *, list_avg(y[1:12]) AS level FROM histories)
    UNION ALL
    SELECT id, y, t + 1, new_level, 0.05 * (new_level - level) + 0.95 * trend,
           list_append(seasons, 0.2 * (y[t + 1] - new_level) + 0.8 * seasons[t - 11])
    FROM (SELECT *, 0.3 * (y[t + 1] - seasons[t - 11]) + 0.7 * (level + trend) AS new_level FROM states)
    WHERE t < len(y)
)
SELECT id AS stock_code, horizon, ((SELECT max(month_start) FROM calendar) + to_months(horizon))::DATE AS month_start,
       level + horizon * trend + seasons[t - 12 + horizon] AS forecast
FROM (SELECT *, unnest(generate_series(1, 12))::INT AS horizon FROM states WHERE t = len(y))
"""

FORECAST_BEST_METHOD = (
    f"SELECT * RENAME (id AS stock_code) FROM ({_best_methods_sql(_PRODUCT_UNITS)})"
)

SHOP_FORECAST_ERRORS = _best_methods_sql(_SHOP_REVENUE)

REVENUE_OUTLOOK = f"""
SELECT id AS country, month_start, coalesce(best_method, 'naive') AS method,
       greatest(CASE method WHEN 'naive' THEN seasonal_naive WHEN 'trend' THEN linear_trend ELSE exp_smoothing END, 0)
           AS forecast
FROM (WITH {_COUNTRY_REVENUE}, {_year_ahead_sql("months")} FROM ahead) JOIN ({_best_methods_sql(_COUNTRY_REVENUE)}) USING (id)
"""

FORECAST_ROLLING_BACKTEST = f"""
WITH {_COUNTRY_REVENUE},
origins AS (
    SELECT id, t, regr_slope(y, t) OVER so_far AS slope, regr_intercept(y, t) OVER so_far AS intercept
    FROM series WINDOW so_far AS (PARTITION BY id ORDER BY t) QUALIFY t >= 24
),
tried AS (
    SELECT o.id, (target.t - o.t)::INT AS horizon, target.y::DOUBLE AS actual, year_before.y::DOUBLE AS seasonal_naive,
           intercept + slope * target.t AS linear_trend
    FROM origins o JOIN series target ON target.id = o.id AND target.t BETWEEN o.t + 1 AND o.t + 3
    JOIN series year_before ON year_before.id = o.id AND year_before.t = target.t - 12
)
SELECT id AS country, method, horizon, count(*) AS forecast_count, avg(abs(actual - forecast)) AS mae,
       avg({_percent_error_sql("forecast")}) AS mape
FROM tried UNPIVOT (forecast FOR method IN (seasonal_naive, linear_trend)) GROUP BY ALL
"""
