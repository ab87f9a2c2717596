"""DuckDB reference queries that compute exact dashboard KPIs."""

from tillroll.plans.shared_sql import SALES

DASHBOARD_MART = f"""
WITH {SALES}
SELECT CASE grouping(month_start, country, is_known)
           WHEN 0 THEN 'month_country_known' WHEN 1 THEN 'month_country' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       month_start, country, is_known, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS revenue, count(DISTINCT invoice) AS order_count,
       count(DISTINCT customer_id) AS customer_count, revenue / order_count AS avg_order_value
FROM (SELECT *, customer_id IS NOT NULL AS is_known FROM sales)
GROUP BY ROLLUP (month_start, country, is_known) HAVING count(*) > 0
"""

DASHBOARD_SLICE = f"""
WITH {SALES}
SELECT month_start, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
       count(DISTINCT invoice) AS order_count, count(DISTINCT customer_id) AS customer_count,
       revenue / order_count AS avg_order_value
FROM sales WHERE day BETWEEN DATE '2024-12-01' AND DATE '2025-11-30'
GROUP BY ROLLUP (month_start) HAVING count(*) > 0
"""

DASHBOARD_VIEW_KPIS = f"""
WITH {SALES},
matches AS (
    SELECT view_id, invoice, customer_id, amount
    FROM dashboard_views v JOIN sales s
      ON (date_from IS NULL OR day >= date_from) AND (date_to IS NULL OR day <= date_to)
     AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
     AND (is_known IS NULL OR is_known = (customer_id IS NOT NULL))
     AND (v.stock_code IS NULL OR v.stock_code = s.stock_code)
)
SELECT view_id, count(invoice) AS line_count, count(DISTINCT invoice) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       revenue / nullif(order_count, 0) AS avg_order_value
FROM dashboard_views LEFT JOIN matches USING (view_id) GROUP BY view_id
"""

EXACT_SKETCH_ROLLUPS = f"""
WITH {SALES},
labelled AS (
    SELECT 'month' AS grain, strftime(day, '%Y-%m') AS label, * FROM sales
    UNION ALL SELECT 'year', strftime(day, '%Y'), * FROM sales
    UNION ALL SELECT 'country', coalesce(country, 'Unknown'), * FROM sales
    UNION ALL SELECT 'total', 'all', * FROM sales
)
SELECT grain, label, sum(amount)::DOUBLE AS revenue, count(DISTINCT invoice) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM labelled GROUP BY grain, label
"""
