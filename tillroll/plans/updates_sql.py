"""Equivalent DuckDB SQL queries for the update jobs, each a full rebuild from all received data."""

from tillroll.plans.shared_sql import (
    ALL_SALES,
    LINE_COLUMNS,
    SALES,
    LATEST_REVISIONS,
    valid_sales_sql,
)

APPEND_FEED_TO_SALES = f"""
WITH {ALL_SALES}
SELECT month_start, count(*) AS line_count, count(*) FILTER (from_feed) AS feed_line_count,
       count(DISTINCT invoice) AS order_count, sum(amount)::DOUBLE AS revenue
FROM all_sales GROUP BY month_start
"""

UPSERT_CUSTOMER_TOTALS = f"""
WITH {ALL_SALES}
SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts, count(DISTINCT invoice) AS order_count,
       sum(amount)::DOUBLE AS revenue,
       CASE WHEN bool_and(from_feed) THEN 'inserted' WHEN bool_or(from_feed) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM all_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

MERGE_INVOICE_REVISIONS = f"""
WITH {LATEST_REVISIONS}
SELECT {LINE_COLUMNS}, NULL::BIGINT AS revision_id FROM invoice_lines ANTI JOIN winners USING (invoice)
UNION ALL
SELECT invoice, line.stock_code, line.description, line.quantity, invoice_ts, line.price, customer_id, country,
       revision_id
FROM (SELECT *, unnest(new_lines) AS line FROM winners WHERE NOT voided)
"""

REFRESH_MART_AFTER_REVISIONS = f"""
WITH {SALES}, merged AS ({MERGE_INVOICE_REVISIONS}),
both_states AS (
    SELECT *, true AS is_old FROM sales UNION ALL BY NAME SELECT *, false AS is_old FROM ({valid_sales_sql("merged")})
)
SELECT month_start, country,
       sum(if(is_old, amount, 0))::DOUBLE AS old_revenue, sum(if(is_old, 0, amount))::DOUBLE AS new_revenue,
       count(DISTINCT invoice) FILTER (is_old) AS old_orders, count(DISTINCT invoice) FILTER (NOT is_old) AS new_orders
FROM both_states GROUP BY month_start, country
HAVING sum(if(is_old, amount, -amount)) <> 0 OR old_orders <> new_orders
"""
