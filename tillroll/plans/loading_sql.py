"""DuckDB SQL equivalents of the cleaning and loading jobs."""

from tillroll.plans.shared_sql import LINE_COLUMNS, REJECT_REASON

CLEAN_AND_SPLIT = f"""
SELECT {LINE_COLUMNS}, (quantity::DECIMAL(19, 0) * price)::DECIMAL(21, 2) AS amount,
       customer_id IS NOT NULL AS is_known, {REJECT_REASON} AS reject_reason
FROM invoice_lines
"""

LOAD_SALES_TABLES = f"""
WITH cleaned AS ({CLEAN_AND_SPLIT}),
loaded AS (
    SELECT if(reject_reason IS NULL, 'valid', 'rejected') AS table_name, * FROM cleaned
    UNION ALL SELECT 'known', * FROM cleaned WHERE reject_reason IS NULL AND is_known
)
SELECT table_name, date_trunc('month', invoice_ts)::DATE AS month_start, count(*) AS line_count,
       count(DISTINCT invoice) AS invoice_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(amount), 0)::DOUBLE AS amount
FROM loaded GROUP BY ALL
"""
