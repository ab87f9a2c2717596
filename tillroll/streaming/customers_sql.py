"""DuckDB SQL for the expected output of the customer streams once the whole feed has been processed."""

from tillroll.plans.shared_sql import ALL_SALES, FEED_SALES

STREAM_CUSTOMER_RFM = f"""
WITH {FEED_SALES}
SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts, count(DISTINCT invoice) AS frequency,
       sum(amount)::DOUBLE AS monetary, ((SELECT max(day) FROM feed_sales) + 1 - max(day))::INT AS recency_days
FROM feed_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_REACTIVATIONS = f"""
WITH {ALL_SALES},
days AS (
    SELECT customer_id, day AS return_date, lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS previous_date,
           (day - previous_date)::INT AS silent_days, (sum(amount) FILTER (from_feed))::DOUBLE AS revenue
    FROM all_sales WHERE customer_id IS NOT NULL GROUP BY customer_id, day
)
FROM days WHERE silent_days > 180 AND revenue IS NOT NULL
"""
