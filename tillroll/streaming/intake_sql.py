"""DuckDB SQL for the expected output of the ingestion streams once all input has been processed."""

from tillroll.plans.ingest_sql import PARSED_RECORDS
from tillroll.plans.shared_sql import REJECT_REASON, LATEST_REVISIONS

STREAM_EXPORT_FILES = f"""
WITH {PARSED_RECORDS}
SELECT file_name, count(*) AS record_count, count(*) FILTER (status = 'ok') AS accepted_count,
       count(*) FILTER (quantity > 0 AND price > 0) AS sale_count,
       sum(if(quantity > 0 AND price > 0, quantity::BIGINT * price, 0))::DOUBLE AS revenue
FROM parsed GROUP BY file_name
"""

STREAM_CLEAN_SPLIT = f"""
SELECT line_id, invoice, stock_code, invoice_ts, customer_id,
       (quantity::DECIMAL(19, 0) * price)::DECIMAL(21, 2) AS amount,
       CASE WHEN reject_reason IS NOT NULL THEN 'rejected' WHEN customer_id IS NULL THEN 'anonymous'
            ELSE 'known' END AS route,
       reject_reason
FROM (SELECT DISTINCT *, {REJECT_REASON} AS reject_reason FROM line_feed)
"""

STREAM_INVOICE_REVISIONS = f"""
WITH {LATEST_REVISIONS},
sold AS (
    SELECT invoice, line.quantity::BIGINT * line.price AS amount
    FROM (SELECT invoice, unnest(new_lines) AS line FROM winners WHERE NOT voided)
    WHERE line.quantity > 0 AND line.price > 0
),
received AS (SELECT invoice, count(DISTINCT revision_id) AS revision_count FROM invoice_revisions GROUP BY invoice)
SELECT invoice, revision_id, revised_ts, voided, customer_id, revision_count, count(amount) AS sale_count,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM winners JOIN received USING (invoice) LEFT JOIN sold USING (invoice) GROUP BY ALL
"""
