"""DuckDB SQL equivalents of the ingestion jobs."""

from tillroll.plans.shared_sql import LINE_COLUMNS

_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_NAMES = LINE_COLUMNS.split(", ")
_RECORD = ",".join([_FIELD] * len(_NAMES))
_UNQUOTED = ", ".join(
    f"""nullif(if(starts_with(f.{name}, '"'), replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in _NAMES
)

PARSED_RECORDS = rf"""
fields AS (
    SELECT record_id, file_name, raw_text, {_UNQUOTED}
    FROM (SELECT *, regexp_extract(raw_text, '^{_RECORD}$', {_NAMES}) AS f FROM export_rows)
),
judged AS (
    SELECT *, CASE
        WHEN raw_text IS NULL OR NOT regexp_full_match(raw_text, '{_RECORD}') THEN 'layout'
        WHEN invoice IS NULL OR stock_code IS NULL OR invoice_ts IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(quantity, '-?[0-9]{{1,9}}')
          OR strftime(try_strptime(invoice_ts, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM invoice_ts
          OR starts_with(invoice_ts, '0000')
          OR NOT regexp_full_match(price, '-?[0-9]{{1,8}}(\.[0-9]{{1,2}})?')
          OR NOT regexp_full_match(customer_id, '[0-9]{{1,18}}(\.0)?') THEN 'value'
        ELSE 'ok' END AS status
    FROM fields
),
parsed AS (
    SELECT record_id, file_name, status, invoice, stock_code, description, quantity::INT AS quantity,
           invoice_ts::TIMESTAMP AS invoice_ts, price::DECIMAL(10, 2) AS price,
           split_part(customer_id, '.', 1)::BIGINT AS customer_id, country
    FROM (SELECT record_id, file_name, status FROM judged)
    LEFT JOIN (SELECT record_id, {LINE_COLUMNS} FROM judged WHERE status = 'ok') USING (record_id)
)
"""

INGEST_EXPORT = f"""
WITH {PARSED_RECORDS},
headers AS (SELECT record_id, 'header' AS status FROM export_rows WHERE starts_with(raw_text, 'Invoice,'))
SELECT * EXCLUDE (file_name) FROM parsed ANTI JOIN headers USING (record_id) UNION ALL BY NAME FROM headers
"""

CACHE_RAW_LINES = f"SELECT {LINE_COLUMNS} FROM invoice_lines"

CONFORM_ORDER_TABLES = """
SELECT l_orderkey::VARCHAR AS invoice, l_partkey::VARCHAR AS stock_code, p_name AS description, p_brand AS brand,
       l_quantity AS quantity, l_extendedprice AS amount, o_orderdate AS invoice_ts, c_custkey AS customer_id,
       n_name AS country,
       coalesce(o_orderdate IS NOT NULL AND isfinite(l_quantity) AND l_quantity > 0
                AND isfinite(l_extendedprice) AND l_extendedprice > 0, false) AS is_valid
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN part ON l_partkey = p_partkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
"""
