"""Common table expressions shared by the DuckDB queries of several jobs."""

LINE_COLUMNS = "invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country"

REJECT_REASON = """
CASE WHEN quantity IS NULL THEN 'missing_quantity' WHEN quantity <= 0 THEN 'bad_quantity'
     WHEN price IS NULL THEN 'missing_price' WHEN price <= 0 THEN 'bad_price' END
"""


def valid_sales_sql(lines: str) -> str:
    """Build a query for the valid rows of ``lines``, adding ``amount``, ``day`` and ``month_start``."""
    return f"""
    SELECT *, (quantity::DECIMAL(19, 0) * price)::DECIMAL(21, 2) AS amount, invoice_ts::DATE AS day,
           date_trunc('month', invoice_ts)::DATE AS month_start
    FROM {lines} WHERE quantity > 0 AND price > 0
    """


def rfm_segments_sql(sales: str) -> str:
    """Build a query for the totals, RFM scores and segment of each known customer in ``sales``."""
    return f"""
    SELECT *, concat((r_score >= 4)::INT, (f_score >= 4)::INT, (m_score >= 4)::INT) AS segment
    FROM (
        SELECT customer_id, max(day) AS last_date, count(DISTINCT invoice) AS frequency, sum(amount) AS monetary,
               ntile(5) OVER (ORDER BY max(day), customer_id)::INT AS r_score,
               ntile(5) OVER (ORDER BY count(DISTINCT invoice), customer_id)::INT AS f_score,
               ntile(5) OVER (ORDER BY sum(amount), customer_id)::INT AS m_score
        FROM {sales} WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
    """


SALES = f"sales AS ({valid_sales_sql('invoice_lines')})"
FEED_SALES = f"feed_sales AS ({valid_sales_sql('(SELECT DISTINCT * FROM line_feed)')})"
SEGMENTS = f"segments AS ({rfm_segments_sql('sales')})"

ALL_SALES = f"""
{SALES}, {FEED_SALES},
all_sales AS (SELECT *, false AS from_feed FROM sales UNION ALL BY NAME SELECT *, true AS from_feed FROM feed_sales)
"""

LATEST_CATALOG_ENTRIES = """
latest_entries AS (
    SELECT * FROM stock_catalog QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY entry_id DESC) = 1
)
"""

LATEST_REVISIONS = """
winners AS (
    SELECT * FROM invoice_revisions
    QUALIFY row_number() OVER (PARTITION BY invoice ORDER BY revised_ts DESC, revision_id DESC) = 1
)
"""
