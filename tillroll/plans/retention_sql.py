"""DuckDB SQL equivalents of the cohort and lifecycle jobs."""

from tillroll.plans.shared_sql import SALES

_ACTIVITY = f"""
{SALES},
span AS (SELECT min(month_start) AS first_month, max(month_start) AS last_month FROM sales),
members AS (
    SELECT customer_id, min(month_start) AS cohort_month FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
),
activity AS (
    SELECT customer_id, cohort_month, month_start, date_diff('month', cohort_month, month_start)::INT AS month_offset,
           sum(amount) AS amount
    FROM sales JOIN members USING (customer_id) GROUP BY ALL
),
cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size,
           date_diff('month', cohort_month, (SELECT last_month FROM span)) AS last_offset
    FROM members WHERE cohort_month > (SELECT first_month FROM span) GROUP BY cohort_month
)
"""

_MATRIX_CELLS = ", ".join(
    f"if({offset} <= max(last_offset), count(*) FILTER (month_offset = {offset}) / cohort_size, NULL) AS m{offset}"
    for offset in range(13)
)

COHORT_RETENTION = f"""
WITH {_ACTIVITY}
SELECT cohort_month, month_offset, cohort_size, count(*) AS active_count, count(*) / cohort_size AS retention_rate,
       month_offset = last_offset AS is_partial
FROM activity JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month_offset, cohort_size, last_offset
"""

COHORT_MATRIX = f"""
WITH {_ACTIVITY}
SELECT cohort_month, cohort_size, {_MATRIX_CELLS}
FROM activity JOIN cohorts USING (cohort_month) GROUP BY cohort_month, cohort_size
"""

COHORT_REVENUE = f"""
WITH {_ACTIVITY},
ages AS (SELECT cohort_month, cohort_size, unnest(generate_series(0, last_offset))::INT AS month_offset FROM cohorts)
SELECT cohort_month, month_offset, cohort_size, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       (sum(sum(amount)) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DOUBLE AS cumulative_revenue,
       cumulative_revenue / cohort_size AS value_per_customer
FROM ages LEFT JOIN activity USING (cohort_month, month_offset) GROUP BY cohort_month, month_offset, cohort_size
"""

LEFT_TRUNCATION_BIAS = f"""
WITH {_ACTIVITY},
offsets AS (SELECT unnest(generate_series(1, 12))::INT AS month_offset),
observed AS (
    SELECT customer_id, month_offset, cohort_month = (SELECT first_month FROM span) AS is_first
    FROM members JOIN offsets ON cohort_month + to_months(month_offset) < (SELECT last_month FROM span)
)
SELECT month_offset, count(*) FILTER (is_first) AS first_size, count(*) FILTER (NOT is_first) AS later_size,
       count(amount) FILTER (is_first) / nullif(first_size, 0) AS first_rate,
       count(amount) FILTER (NOT is_first) / nullif(later_size, 0) AS later_rate,
       first_rate / nullif(later_rate, 0) AS inflation
FROM offsets LEFT JOIN (observed LEFT JOIN activity USING (customer_id, month_offset)) USING (month_offset)
GROUP BY month_offset
"""

REPURCHASE_RATE = f"""
WITH {SALES},
buyers AS (
    SELECT count(DISTINCT invoice) > 1 AS repeats, count(DISTINCT day) AS days, sum(amount) AS amount
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT count(*) AS customer_count, count(*) FILTER (repeats) AS repeat_count, avg(repeats::INT) AS repurchase_rate,
       avg((repeats AND days > 1)::INT) AS later_day_rate,
       sum(if(repeats, amount, 0))::DOUBLE / sum(amount)::DOUBLE AS repeat_revenue_share
FROM buyers
"""

LIFECYCLE_FUNNEL = f"""
WITH {SALES},
numbered AS (
    SELECT row_number() OVER (PARTITION BY customer_id ORDER BY min(invoice_ts)) AS order_no,
           min(day) - min(min(day)) OVER (PARTITION BY customer_id) AS days
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id, invoice
)
SELECT min_orders, count(days) AS customer_count,
       count(days) / nullif(first(count(days)) OVER along, 0) AS share_of_all,
       count(days) / nullif(lag(count(days)) OVER along, 0) AS step_conversion, median(days::DOUBLE) AS median_days
FROM (SELECT unnest([1, 2, 3, 5, 10]) AS min_orders) LEFT JOIN numbered ON order_no = min_orders
GROUP BY min_orders WINDOW along AS (ORDER BY min_orders)
"""

SECOND_PURCHASE_CURVE = f"""
WITH {SALES},
visits AS (
    SELECT list_sort(list(DISTINCT day)) AS days FROM sales WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING min(month_start) > (SELECT min(month_start) FROM sales)
),
waits AS (
    SELECT (coalesce(days[2], (SELECT max(day) FROM sales)) - days[1])::INT AS wait_days, len(days) > 1 AS came_back
    FROM visits
),
steps AS (
    SELECT wait_days, (sum(count(*)) OVER (ORDER BY wait_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (came_back) AS repurchased, count(*) FILTER (NOT came_back) AS censored
    FROM waits GROUP BY wait_days
)
SELECT *, product(1 - repurchased / at_risk) OVER (ORDER BY wait_days) AS still_waiting FROM steps
"""

MONTHLY_CUSTOMER_FLOW = f"""
WITH {_ACTIVITY},
calendar AS (SELECT unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start FROM span),
seen AS (
    SELECT c.month_start, list(date_diff('month', a.month_start, c.month_start)) AS ages
    FROM calendar c JOIN activity a ON a.month_start <= c.month_start GROUP BY c.month_start, customer_id
)
SELECT month_start, count(*) FILTER (0 IN ages) AS active_count, count(*) FILTER (ages = [0]) AS new_count,
       count(*) FILTER (0 IN ages AND 1 IN ages) AS retained_count,
       active_count - new_count - retained_count AS returning_count,
       count(*) FILTER (1 IN ages AND 0 NOT IN ages) AS lapsed_count,
       count(*) FILTER (list_min(ages) < 12) AS active_12m,
       month_start = (SELECT first_month FROM span) AS is_truncated
FROM calendar LEFT JOIN seen USING (month_start) GROUP BY month_start
"""
