"""DuckDB SQL for the headline metrics that do not require a trained model."""

from tillroll.plans.baskets_sql import BASKET_RULES
from tillroll.plans.business_sql import KPI_OVERVIEW
from tillroll.plans.forecasts_sql import SALES_FORECAST
from tillroll.plans.retention_sql import REPURCHASE_RATE
from tillroll.plans.segments_sql import RFM_SEGMENT_SUMMARY

HEADLINE_FIGURES = f"""
WITH shares AS ({RFM_SEGMENT_SUMMARY})
SELECT (SELECT count(*) FROM invoice_lines) AS raw_lines, line_count AS valid_lines, order_count, revenue,
       avg_order_value, customer_count,
       (SELECT repurchase_rate FROM ({REPURCHASE_RATE})) AS repurchase_rate,
       (SELECT sum(if(segment = '111', customer_share, 0)) FROM shares) AS core_customer_share,
       (SELECT sum(if(segment = '111', revenue_share, 0)) FROM shares) AS core_revenue_share,
       (SELECT count(*) FROM ({BASKET_RULES})) AS rule_count,
       (SELECT min(mape) FROM ({SALES_FORECAST})) AS best_mape
FROM ({KPI_OVERVIEW})
"""
