"""DuckDB SQL equivalents of the data quality jobs."""

import string

from tillroll.plans.shared_sql import LINE_COLUMNS, SALES


def _column_profile_sql(name: str) -> str:
    to_string_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S')" if name == "invoice_ts" else "{}::VARCHAR"
    )
    count_template = (
        f"count(*) FILTER ({name} {{}} 0)"
        if name in ("quantity", "price")
        else "NULL::BIGINT"
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           {to_string_template.format(f"min({name})")} AS min_value, {to_string_template.format(f"max({name})")} AS max_value,
           {count_template.format("<")} AS negative_count, {count_template.format("=")} AS zero_count
    FROM invoice_lines
    """


def _normalize_text_sql(name: str) -> str:
    return f"translate(trim({name}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


PROFILE_RAW_LINES = f"""
SELECT *, row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS duplicate_rows
FROM ({" UNION ALL ".join(map(_column_profile_sql, LINE_COLUMNS.split(", ")))})
"""

DUPLICATE_LINES = f"""
SELECT {LINE_COLUMNS}, count(*) AS copy_count,
       if(quantity > 0 AND price > 0, (count(*) - 1) * quantity * price, 0)::DOUBLE AS surplus_revenue
FROM invoice_lines GROUP BY {LINE_COLUMNS} HAVING count(*) > 1
"""

CLEANING_IMPACT = f"""
WITH {SALES},
counted AS (
    SELECT 'as_cleaned' AS policy, invoice, amount FROM sales
    UNION ALL SELECT 'without_anonymous', invoice, amount FROM sales WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'without_repeats', invoice, amount FROM (SELECT DISTINCT * FROM sales)
    UNION ALL SELECT 'net_of_returns', invoice, amount FROM sales
    UNION ALL SELECT 'net_of_returns', NULL, quantity::BIGINT * price
              FROM invoice_lines WHERE quantity < 0 AND price > 0
    UNION ALL SELECT unnest(['as_cleaned', 'without_anonymous', 'without_repeats', 'net_of_returns']), NULL, 0
)
SELECT policy, count(invoice) AS line_count, count(DISTINCT invoice) AS order_count, sum(amount)::DOUBLE AS revenue,
       revenue / nullif(order_count, 0) AS avg_order_value,
       revenue / (SELECT sum(amount)::DOUBLE FROM sales) AS revenue_ratio
FROM counted GROUP BY policy
"""

QUALITY_BY_MONTH = f"""
SELECT date_trunc('month', invoice_ts)::DATE AS month_start, count(*) AS line_count,
       count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantity_count,
       count(*) FILTER (quantity > 0 AND coalesce(price, 0) <= 0) AS bad_price_count,
       count(*) FILTER (quantity > 0 AND price > 0) AS valid_count,
       count(*) FILTER (customer_id IS NULL) AS anonymous_count,
       count(*) FILTER (country IS NULL) AS no_country_count,
       count(*) FILTER (coalesce(replace(description, ' ', ''), '') = '') AS no_description_count,
       count(*) FILTER (stock_code NOT IN (SELECT stock_code FROM stock_catalog)) AS uncatalogued_count,
       count(*) - count(DISTINCT ({LINE_COLUMNS})) AS duplicate_count
FROM invoice_lines GROUP BY month_start
"""

NUMERIC_DISTRIBUTIONS = """
WITH observed AS (
    SELECT 'quantity' AS measure, quantity::DECIMAL(30, 6) AS v FROM invoice_lines
    UNION ALL SELECT 'price', price::DECIMAL(30, 6) FROM invoice_lines
    UNION ALL SELECT 'amount', (quantity::DECIMAL(19, 0) * price)::DECIMAL(30, 6) FROM invoice_lines
    UNION ALL SELECT unnest(['quantity', 'price', 'amount']), NULL
),
quartiles AS (
    SELECT measure, round(quantile_cont(v, 0.25), 4) AS low, round(quantile_cont(v, 0.75), 4) AS high
    FROM observed GROUP BY measure
)
SELECT measure, count(v) AS value_count, avg(v)::DOUBLE AS mean_value, stddev_samp(v) AS std_dev,
       min(v)::DOUBLE AS min_value, quantile_cont(v::DOUBLE, 0.25) AS p25, quantile_cont(v::DOUBLE, 0.5) AS p50,
       quantile_cont(v::DOUBLE, 0.75) AS p75, quantile_cont(v::DOUBLE, 0.99) AS p99, max(v)::DOUBLE AS max_value,
       count(*) FILTER (v < low - 1.5 * (high - low) OR v > high + 1.5 * (high - low)) AS outlier_count
FROM observed JOIN quartiles USING (measure) GROUP BY measure
"""

INVOICE_CONFLICTS = """
SELECT invoice, count(*) AS line_count, count(DISTINCT [customer_id]) AS customer_values,
       count(DISTINCT [country]) AS country_values, count(DISTINCT invoice_ts::DATE) AS date_values,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM invoice_lines GROUP BY invoice HAVING greatest(customer_values, country_values, date_values) > 1
"""

PRODUCT_NAMES = f"""
WITH tidy AS (
    SELECT stock_code, invoice_ts, {_normalize_text_sql("stock_code")} AS product_code,
           nullif(regexp_replace({_normalize_text_sql("description")}, ' +', ' ', 'g'), '') AS wording
    FROM invoice_lines
),
chosen AS (
    SELECT product_code, wording AS product_name FROM tidy WHERE wording IS NOT NULL GROUP BY product_code, wording
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, max(invoice_ts) DESC, wording) = 1
)
SELECT product_code, product_name, count(DISTINCT wording) AS name_count,
       count(DISTINCT stock_code) AS code_variants, count(*) AS line_count
FROM tidy LEFT JOIN chosen USING (product_code) GROUP BY ALL
"""
