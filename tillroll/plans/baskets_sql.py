"""DuckDB reference queries for the exact basket jobs. They use brute-force self-joins, so suit only small data."""

from tillroll.plans.shared_sql import FEED_SALES, LATEST_CATALOG_ENTRIES, SALES


def pair_rules_sql(items_table: str) -> str:
    """Build SQL for the rule metrics of every co-occurring ordered pair, given distinct (``invoice``, ``item``) rows."""
    return f"""
    WITH singles AS (SELECT item, count(*) AS baskets FROM {items_table} GROUP BY item),
    pairs AS (
        SELECT a.item AS antecedent, b.item AS consequent, count(*) AS pair_count
        FROM {items_table} a JOIN {items_table} b ON a.invoice = b.invoice AND a.item <> b.item GROUP BY ALL
    ),
    counted AS (
        SELECT pairs.*, a.baskets AS antecedent_count, c.baskets AS consequent_count,
               (SELECT count(DISTINCT invoice) FROM {items_table}) AS total
        FROM pairs JOIN singles a ON a.item = antecedent JOIN singles c ON c.item = consequent
    )
    SELECT *, pair_count / total AS support, pair_count / antecedent_count AS confidence,
           pair_count * total / (antecedent_count * consequent_count) AS lift
    FROM counted
    """


_ITEMS = f"""
{SALES},
items AS (SELECT DISTINCT invoice, stock_code AS item FROM sales),
baskets AS (SELECT invoice, list(item ORDER BY item) AS stock_codes, count(*)::INT AS item_count FROM items GROUP BY 1)
"""

_RULES = f"{_ITEMS}, rules AS (FROM ({pair_rules_sql('items')}) WHERE pair_count * 500 >= total)"

_ITEMSETS = f"""
RECURSIVE {_ITEMS},
needed AS (SELECT greatest(count(*) / 200, 10) FROM baskets),
common AS (FROM items QUALIFY count(*) OVER (PARTITION BY item) >= (FROM needed)),
held(codes, invoice) AS (
    SELECT [item], invoice FROM common
    UNION ALL
    SELECT list_append(codes, item), invoice FROM held JOIN common USING (invoice) WHERE item > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, item) >= (FROM needed)
),
frequent AS (
    SELECT codes, count(*) AS basket_count, count(*) / (SELECT count(*) FROM baskets) AS support
    FROM held GROUP BY codes
)
"""

BASKET_RULES = f"WITH {_RULES} SELECT * EXCLUDE (total) FROM rules"

ORDER_BASKETS = f"WITH {_ITEMS} SELECT *, item_count > 100 AS is_oversize FROM baskets"

ITEM_SUPPORT = f"""
WITH {_ITEMS}
SELECT item AS stock_code, count(*) AS basket_count, count(*) / (SELECT count(*) FROM baskets) AS support,
       count(*) FILTER (item_count = 1) AS solo_count, avg(item_count) AS avg_basket_size
FROM items JOIN baskets USING (invoice) GROUP BY item
"""

FREQUENT_ITEMSETS = f"""
WITH {_ITEMSETS}
SELECT codes AS stock_codes, len(codes)::INT AS item_count, basket_count, support,
       NOT EXISTS (FROM frequent larger WHERE larger.codes <> f.codes AND list_has_all(larger.codes, f.codes))
           AS is_maximal
FROM frequent f
"""

MULTI_ITEM_RULES = f"""
WITH {_ITEMSETS},
candidates AS (SELECT *, unnest(codes) AS consequent FROM frequent WHERE len(codes) >= 3)
SELECT a.codes AS antecedent, consequent, whole.basket_count, whole.support,
       whole.basket_count / a.basket_count AS confidence, confidence / c.support AS lift
FROM candidates whole
JOIN frequent a ON a.codes = list_filter(whole.codes, lambda code: code <> consequent)
JOIN frequent c ON c.codes = [consequent]
WHERE whole.basket_count * 2 >= a.basket_count
"""

TOP_RULES_EXPORT = f"""
WITH {_RULES}, {LATEST_CATALOG_ENTRIES}
SELECT row_number() OVER (ORDER BY lift DESC, pair_count DESC, antecedent, consequent)::INT AS rule_rank,
       antecedent, consequent, a.title AS antecedent_title, c.title AS consequent_title, support, confidence, lift
FROM rules
LEFT JOIN latest_entries a ON a.stock_code = antecedent LEFT JOIN latest_entries c ON c.stock_code = consequent
QUALIFY rule_rank <= 100
"""

BRAND_RULES = f"""
WITH {SALES}, {LATEST_CATALOG_ENTRIES},
brands AS (
    SELECT DISTINCT invoice, brand AS item FROM sales JOIN latest_entries USING (stock_code) WHERE brand IS NOT NULL
)
SELECT antecedent, consequent, pair_count, support, confidence, lift FROM ({pair_rules_sql("brands")})
"""

RULE_STABILITY = f"""
WITH {_ITEMS},
early AS (FROM sales WHERE day < DATE '2024-12-01'),
old_items AS (FROM items SEMI JOIN early USING (invoice)),
new_items AS (FROM items ANTI JOIN early USING (invoice)),
new_singles AS (SELECT item, count(*) AS baskets FROM new_items GROUP BY item)
SELECT antecedent, consequent, o.pair_count AS old_count, o.confidence AS old_confidence, o.lift AS old_lift,
       coalesce(n.pair_count, 0) AS new_count, new_count / a.baskets AS new_confidence,
       new_confidence * (SELECT count(DISTINCT invoice) FROM new_items) / c.baskets AS new_lift
FROM ({pair_rules_sql("old_items")}) o LEFT JOIN ({pair_rules_sql("new_items")}) n USING (antecedent, consequent)
LEFT JOIN new_singles a ON a.item = antecedent LEFT JOIN new_singles c ON c.item = consequent
WHERE o.pair_count * 500 >= o.total
"""

CROSS_SELL_OFFERS = f"""
WITH {_RULES}, {FEED_SALES},
carts AS (SELECT DISTINCT invoice, stock_code FROM feed_sales),
candidates AS (
    SELECT invoice, consequent AS offer_code, antecedent AS because_of, confidence
    FROM carts JOIN rules ON stock_code = antecedent
    WHERE pair_count * total > antecedent_count * consequent_count
      AND NOT EXISTS (FROM carts own WHERE own.invoice = carts.invoice AND own.stock_code = consequent)
    QUALIFY row_number() OVER (PARTITION BY invoice, consequent ORDER BY confidence DESC, antecedent) = 1
)
SELECT invoice, row_number() OVER (PARTITION BY invoice ORDER BY confidence DESC, offer_code)::INT AS offer_rank,
       offer_code, because_of, confidence
FROM candidates QUALIFY offer_rank <= 3
"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_RULES},
links AS (FROM rules WHERE pair_count * total >= 3 * antecedent_count * consequent_count),
reachable(stock_code, other) AS (
    SELECT antecedent, consequent FROM links
    UNION SELECT stock_code, consequent FROM reachable JOIN links ON other = antecedent
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE antecedent = stock_code) AS link_count
FROM reachable GROUP BY stock_code
"""
