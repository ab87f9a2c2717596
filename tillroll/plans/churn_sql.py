"""DuckDB reference queries for the churn jobs that do not require a fitted model."""

from tillroll.plans.shared_sql import ALL_SALES, SALES, rfm_segments_sql

_LABELLED_FEATURES = f"""
{SALES},
earlier AS (FROM sales WHERE day < DATE '2025-06-01'),
stayers AS (
    SELECT DISTINCT customer_id FROM sales
    WHERE day >= DATE '2025-06-01' AND day < DATE '2025-12-01' AND customer_id IS NOT NULL
),
frame AS (
    SELECT customer_id, (DATE '2025-06-01' - max(day))::INT AS recency_days,
           (DATE '2025-06-01' - min(day))::INT AS tenure_days, count(DISTINCT invoice) AS frequency,
           sum(amount) AS monetary, count(DISTINCT stock_code) AS product_count,
           monetary::DOUBLE / frequency AS avg_order_value,
           count(DISTINCT invoice) FILTER (day >= DATE '2025-03-01') AS recent_orders, customer_id % 5 = 0 AS is_test,
           (customer_id NOT IN (FROM stayers))::INT AS churned
    FROM earlier WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""

_FEATURES = ("recency_days", "tenure_days", "frequency", "monetary")

_Z_SCORES = ", ".join(
    f"""coalesce(({name} - avg({name}) FILTER (NOT is_test) OVER ())
        / nullif(stddev_pop({name}) FILTER (NOT is_test) OVER (), 0), 0) AS {name.removesuffix("_days")}_z"""
    for name in _FEATURES
)

_RANK_SUMS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) FILTER (churned = 1) AS churner_count,
           count(*) FILTER (churned = 0) AS stayer_count, sum(churned * mean_rank) AS rank_sum
    FROM (SELECT churned, (rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2 AS mean_rank FROM frame)
    """ for name in _FEATURES)

CHURN_TRAINING_FRAME = f"WITH {_LABELLED_FEATURES} SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM frame"

CHURN_SCALED_FEATURES = (
    f"WITH {_LABELLED_FEATURES} SELECT customer_id, is_test, {_Z_SCORES} FROM frame"
)

CHURN_FEATURE_AUC = f"""
WITH {_LABELLED_FEATURES}
SELECT feature, churner_count, stayer_count,
       (rank_sum - churner_count * (churner_count + 1) / 2) / nullif(churner_count * stayer_count, 0) AS auc
FROM ({_RANK_SUMS})
"""

CHURN_RATE_BY_SEGMENT = f"""
WITH {_LABELLED_FEATURES}, segments AS ({rfm_segments_sql("earlier")})
SELECT segment, count(*) AS customer_count, sum(churned)::BIGINT AS churn_count, avg(churned) AS churn_rate,
       sum(churned * segments.monetary)::DOUBLE AS churned_revenue
FROM segments JOIN frame USING (customer_id) GROUP BY segment
"""

CHURN_LEAKAGE_AUDIT = f"""
WITH {ALL_SALES},
counted AS (
    SELECT *, from_feed AND sent_ts >= TIMESTAMP '2026-01-01' AS leaked
    FROM all_sales WHERE day < DATE '2026-01-01' AND customer_id IS NOT NULL
)
SELECT customer_id, count(*) FILTER (leaked) AS leaked_lines, sum(if(leaked, amount, 0))::DOUBLE AS leaked_revenue,
       sum(if(leaked, 0, amount))::DOUBLE AS safe_revenue, count(DISTINCT invoice) FILTER (NOT leaked) AS safe_orders,
       max(invoice_ts) FILTER (NOT leaked) AS safe_last_ts,
       CASE WHEN NOT bool_or(leaked) THEN 'clean' WHEN bool_and(leaked) THEN 'list_leak'
            ELSE 'feature_leak' END AS verdict
FROM counted GROUP BY customer_id
"""
