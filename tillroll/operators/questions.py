"""SQL queries over the cleaned sales table that answer the business report's seven questions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.functions.labels import UNKNOWN
from tillroll.sources.scratch import materialise

# Pre-aggregate in a single pass, both per product and at the grain shared by the other six questions.
_PREAGGREGATE_SQL = """
SELECT grouping(stock_code) = 0 AS per_product, stock_code, invoice, customer_id, country, sale_date,
       count(*) AS line_count, sum(amount) AS amount
FROM (SELECT stock_code, invoice, customer_id, country, CAST(invoice_ts AS DATE) AS sale_date, amount FROM {sales})
GROUP BY GROUPING SETS ((stock_code), (invoice, customer_id, country, sale_date))
"""

_KPI_AGGREGATES_SQL = """
sum(line_count) AS line_count,
count(DISTINCT invoice) AS order_count,
count(DISTINCT customer_id) AS customer_count,
sum(amount) AS revenue
"""

_REPORT_SQL = f"""
WITH order_days AS (
    SELECT invoice, customer_id, line_count, amount,
           if(customer_id IS NULL, 'anonymous', 'known') AS buyer,
           substring_index(CAST(sale_date AS STRING), '-', 2) AS month,
           CAST(weekday(sale_date) + 1 AS STRING) AS weekday,
           coalesce(country, :unknown_country) AS country
    FROM {{sums}} WHERE NOT per_product
), best_products AS (
    SELECT stock_code AS best_code FROM {{sums}} WHERE per_product
    ORDER BY amount DESC, stock_code LIMIT :top_count
), best_customers AS (
    SELECT customer_id AS best_id FROM order_days WHERE customer_id IS NOT NULL
    GROUP BY customer_id ORDER BY sum(amount) DESC, customer_id LIMIT :top_count
), answers AS (
    SELECT CASE 0 WHEN grouping(buyer) THEN 'buyer' WHEN grouping(month) THEN 'month'
                  WHEN grouping(weekday) THEN 'weekday' WHEN grouping(country) THEN 'country'
                  ELSE 'total' END AS question,
           coalesce(buyer, month, weekday, country, 'all') AS label, {_KPI_AGGREGATES_SQL}
    FROM order_days
    GROUP BY GROUPING SETS ((), (buyer), (month), (weekday), (country))
    UNION ALL
    SELECT /*+ BROADCAST(best_products) */ 'product', stock_code, {_KPI_AGGREGATES_SQL}
    FROM (SELECT stock_code, invoice, customer_id, 1 AS line_count, amount FROM {{sales}})
    JOIN best_products ON stock_code = best_code
    GROUP BY stock_code
    UNION ALL
    SELECT /*+ BROADCAST(best_customers) */ 'customer', CAST(customer_id AS STRING), {_KPI_AGGREGATES_SQL}
    FROM order_days JOIN best_customers ON customer_id = best_id
    GROUP BY customer_id
)
SELECT *,
       CAST(revenue AS DOUBLE) / order_count AS avg_order_value,
       CAST(revenue AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM {{sums}} WHERE per_product) AS revenue_share
FROM answers
WHERE line_count > 0
"""


def run_sql(
    query: str, parameters: Mapping[str, object], **tables: DataFrame
) -> DataFrame:
    """Run a parameterised query, where ``{name}`` refers to a table and ``:name`` to a bound parameter.

    Values are never interpolated into the query, so quotes and placeholders inside them are treated as data.
    """
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(query, args=dict(parameters), **tables)


def build_business_report(
    sales: DataFrame, top_n: int = 20, unknown_country: str = UNKNOWN
) -> DataFrame:
    """Compute KPIs overall and by buyer type, month, weekday, country, top product and top customer.

    The pre-aggregation runs eagerly. The result scans ``sales`` once more for the top products' orders.
    """
    parameters = {"top_count": top_n, "unknown_country": unknown_country}
    return run_sql(
        _REPORT_SQL,
        parameters,
        sales=sales,
        sums=materialise(run_sql(_PREAGGREGATE_SQL, {}, sales=sales)),
    )
