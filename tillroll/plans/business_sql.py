"""DuckDB reference queries for the sales, order, product and return reports."""

from tillroll.plans.forecasts_sql import SHOP_FORECAST_ERRORS
from tillroll.plans.retention_sql import LEFT_TRUNCATION_BIAS, REPURCHASE_RATE
from tillroll.plans.shared_sql import LATEST_CATALOG_ENTRIES, SALES

_ORDERS = """
orders_made AS (
    SELECT invoice, min(invoice_ts) AS order_ts, min(customer_id) AS customer_id, min(country) AS country,
           count(customer_id) > 0 AS is_known, count(*) AS line_count, count(DISTINCT stock_code) AS product_count,
           sum(quantity)::BIGINT AS units, sum(amount) AS order_value
    FROM sales GROUP BY invoice
)
"""

_RANKED_CUSTOMERS = """
ranked AS (
    SELECT customer_id, sum(amount) AS revenue, row_number() OVER best_first AS revenue_rank,
           sum(sum(amount)) OVER best_first AS earned, count(*) OVER () AS customers, sum(sum(amount)) OVER () AS total
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
    WINDOW best_first AS (ORDER BY sum(amount) DESC, customer_id)
)
"""

BUSINESS_REPORT = f"""
WITH {SALES},
labelled AS (
    SELECT 'total' AS question, 'all' AS label, * FROM sales
    UNION ALL SELECT 'buyer', if(customer_id IS NULL, 'anonymous', 'known'), * FROM sales
    UNION ALL SELECT 'month', strftime(invoice_ts, '%Y-%m'), * FROM sales
    UNION ALL SELECT 'weekday', isodow(invoice_ts)::VARCHAR, * FROM sales
    UNION ALL SELECT 'country', coalesce(country, 'Unknown'), * FROM sales
    UNION ALL SELECT 'product', stock_code, * FROM sales
    UNION ALL SELECT 'customer', customer_id::VARCHAR, * FROM sales WHERE customer_id IS NOT NULL
)
SELECT question, label, count(*) AS line_count, count(DISTINCT invoice) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount)::DOUBLE AS revenue,
       sum(amount)::DOUBLE / count(DISTINCT invoice) AS avg_order_value,
       sum(amount)::DOUBLE / (SELECT sum(amount)::DOUBLE FROM sales) AS revenue_share
FROM labelled GROUP BY question, label
QUALIFY question NOT IN ('product', 'customer') OR row_number() OVER (
    PARTITION BY question ORDER BY sum(amount) DESC, if(question = 'customer', min(customer_id), 0), label
) <= 20
"""

KPI_OVERVIEW = f"""
WITH {SALES}
SELECT count(*) AS line_count, count(DISTINCT invoice) AS order_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT stock_code) AS product_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0)::DOUBLE AS revenue, sum(amount)::DOUBLE / count(DISTINCT invoice) AS avg_order_value,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM sales
"""

SALES_BY_COUNTRY = f"""
WITH {SALES}
SELECT coalesce(country, 'Unknown') AS country, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS revenue, count(DISTINCT invoice) AS order_count,
       count(DISTINCT customer_id) AS customer_count, revenue / order_count AS avg_order_value,
       sum(if(customer_id IS NULL, amount, 0))::DOUBLE / revenue AS anonymous_share,
       revenue / (SELECT sum(amount)::DOUBLE FROM sales) AS revenue_share
FROM sales GROUP BY 1
"""

MONTHLY_SALES_GROWTH = f"""
WITH {SALES},
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM sales
),
monthly AS (
    SELECT month_start, coalesce(sum(amount), 0)::DOUBLE AS revenue, count(DISTINCT invoice) AS order_count
    FROM calendar LEFT JOIN sales USING (month_start) GROUP BY month_start
)
SELECT *, revenue / nullif(lag(revenue) OVER (ORDER BY month_start), 0) AS vs_last_month,
       revenue / nullif(lag(revenue, 12) OVER (ORDER BY month_start), 0) AS vs_last_year,
       sum(revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start) AS year_to_date,
       month_start = max(month_start) OVER () AS is_partial
FROM monthly
"""

ORDER_TOTALS = f"WITH {SALES}, {_ORDERS} SELECT * REPLACE (order_value::DOUBLE AS order_value) FROM orders_made"

ANONYMOUS_VS_KNOWN = f"""
WITH {SALES}, {_ORDERS}
SELECT if(is_known, 'known', 'anonymous') AS buyer, count(*) AS order_count, sum(order_value)::DOUBLE AS revenue,
       revenue / (SELECT sum(amount)::DOUBLE FROM sales) AS revenue_share, revenue / order_count AS avg_order_value,
       median(order_value::DOUBLE) AS median_order_value, avg(line_count) AS lines_per_order,
       avg_order_value / (SELECT avg(order_value)::DOUBLE FROM orders_made WHERE is_known) AS value_ratio
FROM orders_made GROUP BY is_known
"""

ORDER_TIMING = f"""
WITH {SALES}, {_ORDERS}
SELECT month(order_ts)::INT AS month_of_year, isodow(order_ts)::INT AS weekday, hour(order_ts)::INT AS hour_of_day,
       count(*) AS order_count, sum(order_value)::DOUBLE AS revenue,
       count(*) / (SELECT count(*) FROM orders_made) AS order_share
FROM orders_made GROUP BY 1, 2, 3
"""

ORDERS_VS_CUSTOMER_AVERAGE = f"""
WITH {SALES},
bought AS (
    SELECT customer_id, invoice, min(invoice_ts) AS order_ts, sum(amount) AS amount
    FROM sales WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, invoice, order_ts, amount::DOUBLE AS order_value, row_number() OVER history AS order_no,
       (order_ts::DATE - lag(order_ts::DATE) OVER history)::INT AS days_since_previous,
       (sum(amount) OVER history)::DOUBLE AS running_revenue,
       (avg(amount) OVER (PARTITION BY customer_id))::DOUBLE AS customer_average,
       order_value / customer_average AS value_ratio
FROM bought WINDOW history AS (PARTITION BY customer_id ORDER BY order_ts, invoice)
"""

REVENUE_CONCENTRATION = f"""
WITH {SALES}, {_RANKED_CUSTOMERS}
SELECT customer_id, revenue::DOUBLE AS revenue, revenue_rank, revenue_rank / customers AS customer_share,
       earned::DOUBLE / total::DOUBLE AS cumulative_share, (earned - ranked.revenue) * 5 < total * 4 AS in_top_80
FROM ranked
"""

TOP_CUSTOMER_SHARES = f"""
WITH {SALES}, {_RANKED_CUSTOMERS}
SELECT top_percent, revenue_rank AS customer_count, earned::DOUBLE AS revenue,
       earned::DOUBLE / total::DOUBLE AS revenue_share, ranked.revenue::DOUBLE AS entry_revenue
FROM ranked JOIN (SELECT unnest([1, 5, 10, 20, 50]) AS top_percent)
  ON revenue_rank = ceil(customers * top_percent / 100)
"""

REPORT_FINDINGS = f"""
SELECT finding, measured, threshold::DOUBLE AS threshold, measured > threshold AS holds
FROM (VALUES
    ('top_fifth_brings_most_revenue', (SELECT revenue_share FROM ({TOP_CUSTOMER_SHARES}) WHERE top_percent = 20), 0.5),
    ('anonymous_orders_are_dearer', (SELECT value_ratio FROM ({ANONYMOUS_VS_KNOWN}) WHERE buyer = 'anonymous'), 1),
    ('most_customers_order_again', (SELECT repurchase_rate FROM ({REPURCHASE_RATE})), 0.5),
    ('first_cohort_flatters_retention', (SELECT avg(inflation) FROM ({LEFT_TRUNCATION_BIAS})), 1),
    ('trend_misses_more_than_last_year', (SELECT trend_mape / nullif(naive_mape, 0) FROM ({SHOP_FORECAST_ERRORS})), 1)
) findings(finding, measured, threshold)
"""

TOP_PRODUCTS = f"""
WITH {SALES},
products AS (
    SELECT stock_code, sum(amount) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT invoice) AS order_count
    FROM sales GROUP BY stock_code
),
usual AS (
    SELECT stock_code, description FROM sales WHERE description IS NOT NULL GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
),
ranked AS (
    SELECT 'revenue' AS metric, row_number() OVER (ORDER BY revenue DESC, stock_code) AS place, * FROM products
    UNION ALL SELECT 'units', row_number() OVER (ORDER BY units DESC, stock_code), * FROM products
)
SELECT metric, place::INT AS product_rank, stock_code, description, revenue::DOUBLE AS revenue, units, order_count
FROM ranked LEFT JOIN usual USING (stock_code) WHERE place <= 50
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
WITH {SALES}, {LATEST_CATALOG_ENTRIES},
products AS (SELECT coalesce(country, 'Unknown') AS country, stock_code, sum(amount) AS amount FROM sales GROUP BY 1, 2)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY amount DESC, stock_code)::INT AS product_rank,
       stock_code, brand, amount::DOUBLE AS revenue,
       amount::DOUBLE / (sum(amount) OVER (PARTITION BY country))::DOUBLE AS country_share
FROM products LEFT JOIN latest_entries USING (stock_code) QUALIFY product_rank <= 10
"""

RETURN_RATES = """
WITH moved AS (
    SELECT stock_code, greatest(quantity, 0)::BIGINT AS sold, -least(quantity, 0)::BIGINT AS returned, price
    FROM invoice_lines WHERE quantity <> 0 AND price > 0
)
SELECT stock_code, sum(sold)::BIGINT AS sold_units, sum(returned)::BIGINT AS returned_units,
       sum(sold * price)::DOUBLE AS revenue, sum(returned * price)::DOUBLE AS refunds,
       sum((sold - returned) * price)::DOUBLE AS net_revenue, returned_units / nullif(sold_units, 0) AS return_rate
FROM moved GROUP BY stock_code
"""

MATCH_RETURNS = f"""
WITH {SALES},
returned AS (
    SELECT invoice, customer_id, stock_code, min(invoice_ts) AS return_ts, -sum(quantity)::BIGINT AS returned_units
    FROM invoice_lines WHERE quantity < 0 AND price > 0 AND customer_id IS NOT NULL GROUP BY ALL
)
SELECT r.*, s.invoice AS sale_invoice, s.invoice_ts AS sale_ts, (return_ts::DATE - s.day)::INT AS days_between
FROM returned r
LEFT JOIN sales s ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_ts <= r.return_ts
QUALIFY row_number() OVER (
    PARTITION BY r.invoice, r.customer_id, r.stock_code ORDER BY s.invoice_ts DESC, s.invoice DESC
) = 1
"""
