"""Equivalent DuckDB SQL queries for the exact segmentation jobs."""

from tillroll.plans.shared_sql import SALES, SEGMENTS, rfm_segments_sql

_WITHIN_BOUNDS = " AND ".join(
    f"coalesce({dimension}_score >= {dimension}_min, true) AND coalesce({dimension}_score <= {dimension}_max, true)"
    for dimension in "rfm"
)

RFM_SEGMENTATION = f"""
WITH {SALES}, {SEGMENTS}
SELECT customer_id, ((SELECT max(day) FROM sales) + 1 - last_date)::INT AS recency_days, frequency,
       monetary::DOUBLE AS monetary, r_score, f_score, m_score, segment,
       CASE segment WHEN '111' THEN 'champions' WHEN '110' THEN 'loyal_small' WHEN '101' THEN 'big_recent'
                    WHEN '100' THEN 'new' WHEN '011' THEN 'must_win_back' WHEN '010' THEN 'fading_regular'
                    WHEN '001' THEN 'lapsed_big' WHEN '000' THEN 'dormant' END AS segment_name
FROM segments
"""

RFM_SEGMENT_SUMMARY = f"""
WITH {SALES}, {SEGMENTS}
SELECT segment, count(*) AS customer_count, sum(monetary)::DOUBLE AS revenue,
       count(*) / (SELECT count(*) FROM segments) AS customer_share,
       revenue / (SELECT sum(monetary)::DOUBLE FROM segments) AS revenue_share,
       revenue / (SELECT sum(amount)::DOUBLE FROM sales) AS share_of_all_revenue, avg(frequency) AS avg_frequency
FROM segments GROUP BY segment
"""

RFM_RULE_SEGMENTS = f"""
WITH {SALES}, {SEGMENTS}
SELECT customer_id, r_score, f_score, m_score, min(rule_id) AS rule_id,
       coalesce(arg_min(segment_name, rule_id), 'unmatched') AS segment_name, count(rule_id) AS match_count
FROM segments LEFT JOIN segment_rules ON {_WITHIN_BOUNDS} GROUP BY ALL
"""

SEGMENT_RULE_USAGE = f"""
WITH {SALES}, {SEGMENTS},
combinations AS (SELECT n // 25 + 1 AS r_score, n // 5 % 5 + 1 AS f_score, n % 5 + 1 AS m_score FROM range(125) t(n)),
cells AS (
    SELECT r_score, f_score, m_score, count(customer_id) AS customers
    FROM combinations LEFT JOIN segments USING (r_score, f_score, m_score) GROUP BY ALL
),
matches AS (
    SELECT rule_id, customers, rule_id = min(rule_id) OVER (PARTITION BY r_score, f_score, m_score) AS wins
    FROM cells JOIN segment_rules ON {_WITHIN_BOUNDS}
)
SELECT rule_id, segment_name, count(wins) AS matched_scores, count(*) FILTER (wins) AS won_scores,
       coalesce(sum(customers), 0)::BIGINT AS matched_customers,
       coalesce(sum(customers) FILTER (wins), 0)::BIGINT AS won_customers,
       CASE WHEN matched_scores = 0 THEN 'impossible' WHEN won_scores = 0 THEN 'shadowed'
            WHEN won_customers = 0 THEN 'unused' ELSE 'active' END AS verdict
FROM segment_rules LEFT JOIN matches USING (rule_id) GROUP BY rule_id, segment_name
"""

RFM_SEGMENT_MIGRATION = f"""
WITH {SALES},
at_start AS ({rfm_segments_sql("(FROM sales WHERE day < DATE '2024-12-01')")}),
at_end AS ({rfm_segments_sql("(FROM sales WHERE day < DATE '2025-12-01')")}),
moves AS (
    SELECT coalesce(a.segment, 'none') AS from_segment, b.segment AS to_segment,
           b.monetary - coalesce(a.monetary, 0) AS spent
    FROM at_end b LEFT JOIN at_start a USING (customer_id)
)
SELECT from_segment, to_segment, count(*) AS customer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS from_share, sum(spent)::DOUBLE AS revenue_between
FROM moves GROUP BY from_segment, to_segment
"""

SEGMENT_PRODUCT_AFFINITY = f"""
WITH {SALES}, {SEGMENTS},
buyers AS (
    SELECT segment, stock_code, count(DISTINCT customer_id) AS buyer_count
    FROM sales JOIN segments USING (customer_id) GROUP BY ALL
),
sizes AS (SELECT segment, count(*) AS members FROM segments GROUP BY segment),
overall AS (
    SELECT stock_code, count(DISTINCT customer_id) / (SELECT count(*) FROM segments) AS reach
    FROM sales GROUP BY stock_code
)
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY buyer_count DESC, stock_code)::INT AS product_rank,
       stock_code, buyer_count, buyer_count / members AS penetration, buyer_count / members / reach AS affinity
FROM buyers JOIN sizes USING (segment) JOIN overall USING (stock_code) QUALIFY product_rank <= 10
"""

WINBACK_LIST = f"""
WITH {SALES}, {SEGMENTS},
favourites AS (
    SELECT customer_id, stock_code AS offer_code FROM sales
    WHERE stock_code IN (SELECT stock_code FROM sales WHERE day >= (SELECT max(day) - 89 FROM sales))
    GROUP BY customer_id, stock_code
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT invoice) DESC, stock_code) = 1
)
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS list_rank, monetary::DOUBLE AS revenue,
       last_date, offer_code
FROM segments LEFT JOIN favourites USING (customer_id) WHERE m_score >= 4 AND r_score <= 3
"""
