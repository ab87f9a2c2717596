"""Net sales and return analysis, based on the return lines that cleaning filters out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when

from tillroll.functions.arithmetic import safe_divide, sum_if
from tillroll.functions.dates import to_date
from tillroll.functions.lines import amount, is_return, is_sale
from tillroll.operators.cleaning import known
from tillroll.operators.lookups import lookup_join
from tillroll.operators.ordering import with_running_aggregates
from tillroll.sources.scratch import materialise


def aggregate_product_returns(lines: DataFrame) -> DataFrame:
    """Aggregate units sold and returned, revenue, refunds, net revenue and return rate per product."""
    return (
        lines.filter(is_sale() | is_return())
        .groupBy("stock_code")
        .agg(
            sum_if(is_sale(), "quantity").alias("sold_units"),
            (-sum_if(is_return(), "quantity")).alias("returned_units"),
            sum_if(is_sale(), amount()).alias("revenue"),
            (-sum_if(is_return(), amount())).alias("refunds"),
        )
        .withColumn("net_revenue", col("revenue") - col("refunds"))
        .withColumn("return_rate", safe_divide("returned_units", "sold_units"))
    )


def match_returns_to_purchases(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product at or before the return time.

    This is an as-of join. Purchases and returns are unioned into one timeline per customer and product,
    and each return takes the latest preceding purchase, which avoids a many-to-many join.
    """
    key_cols = ["customer_id", "stock_code"]
    returns = materialise(
        known(lines)
        .filter(is_return())
        .groupBy(*key_cols, "invoice")
        .agg(
            F.min("invoice_ts").alias("invoice_ts"),
            (-F.sum("quantity")).alias("returned_units"),
        )
    )
    join_key = struct(*key_cols).alias("key")
    keyed_sales = (
        known(lines).filter(is_sale()).select(join_key, "invoice", "invoice_ts")
    )
    candidate_sales = lookup_join(
        keyed_sales, returns.select(join_key).distinct(), "key", "left_semi"
    )
    purchases = candidate_sales.select("key.*", "invoice", "invoice_ts").distinct()

    is_purchase = col("returned_units").isNull()
    timeline = with_running_aggregates(
        returns.unionByName(purchases, allowMissingColumns=True),
        order=["invoice_ts", ~is_purchase, "invoice"],
        by=key_cols,
        purchase=(F.max, when(is_purchase, struct("invoice_ts", "invoice"))),
    )
    latest_purchase = col("purchase_before")
    return timeline.filter(~is_purchase).select(
        "invoice",
        *key_cols,
        col("invoice_ts").alias("return_ts"),
        "returned_units",
        latest_purchase["invoice"].alias("sale_invoice"),
        latest_purchase["invoice_ts"].alias("sale_ts"),
        datediff(to_date(), to_date(latest_purchase["invoice_ts"])).alias(
            "days_between"
        ),
    )
