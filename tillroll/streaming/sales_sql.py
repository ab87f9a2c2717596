"""DuckDB SQL for the expected output of the sales streams once the whole feed has been processed."""

from tillroll.plans.shared_sql import FEED_SALES, SALES, SEGMENTS

STREAM_DAILY_KPIS = f"""
WITH {FEED_SALES}
SELECT day AS sale_date, coalesce(country, 'Unknown') AS country, count(*) FILTER (NOT late) AS line_count,
       count(DISTINCT invoice) FILTER (NOT late) AS order_count,
       count(DISTINCT customer_id) FILTER (NOT late) AS customer_count, sum(if(late, 0, amount))::DOUBLE AS revenue,
       count(*) FILTER (late) AS late_count, sum(if(late, amount, 0))::DOUBLE AS late_revenue
FROM (SELECT *, sent_ts > invoice_ts + INTERVAL 48 HOUR AS late FROM feed_sales) GROUP BY 1, 2
"""

STREAM_ORDER_TOTALS = f"""
WITH {FEED_SALES}
SELECT invoice, min(invoice_ts) AS order_ts, min(customer_id) AS customer_id, count(*) AS line_count,
       count(DISTINCT stock_code) AS product_count, sum(amount)::DOUBLE AS order_value, min(sent_ts) AS first_sent,
       max(sent_ts) AS last_sent
FROM feed_sales GROUP BY invoice
"""

STREAM_SEGMENT_SALES = f"""
WITH {SALES}, {SEGMENTS}, {FEED_SALES}
SELECT date_trunc('week', day)::DATE AS week_start,
       if(customer_id IS NULL, 'anonymous', coalesce(segments.segment, 'unseen')) AS segment, count(*) AS line_count,
       count(DISTINCT invoice) AS order_count, sum(amount)::DOUBLE AS revenue
FROM feed_sales LEFT JOIN segments USING (customer_id) GROUP BY 1, 2
"""
