"""DuckDB SQL for the expected output of the pair stream once the whole feed has been processed."""

from tillroll.plans.baskets_sql import pair_rules_sql
from tillroll.plans.shared_sql import FEED_SALES

STREAM_PAIR_COUNTS = f"""
WITH {FEED_SALES}, items AS (SELECT DISTINCT invoice, stock_code AS item FROM feed_sales)
SELECT antecedent AS code_a, consequent AS code_b, pair_count, support, lift
FROM ({pair_rules_sql("items")}) WHERE antecedent < consequent AND pair_count >= 2 AND pair_count * 500 >= total
"""
