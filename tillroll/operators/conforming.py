"""Denormalise an order database into flat order lines."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillroll.operators.lookups import lookup_join
from tillroll.sources.scratch import materialise


def flatten_orders(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
) -> DataFrame:
    """Return one denormalised line per ``lineitem`` row, with nulls for unmatched lookups.

    Orders with no matching customer become anonymous. Customers are joined at the order level, so the
    much larger line item table goes through only two joins.
    """
    countries = nation.withColumnRenamed("n_nationkey", "c_nationkey")
    customer_lookup = lookup_join(
        customer, countries, "c_nationkey", "left"
    ).withColumn("o_custkey", col("c_custkey"))
    order_headers = lookup_join(orders, customer_lookup, "o_custkey", "left").select(
        col("o_orderkey").alias("l_orderkey"),
        col("o_orderdate").alias("invoice_ts"),
        col("c_custkey").alias("customer_id"),
        col("n_name").alias("country"),
    )
    lines_with_headers = lookup_join(
        lineitem, materialise(order_headers), "l_orderkey", "left"
    )
    lines = lookup_join(
        lines_with_headers,
        part.withColumnRenamed("p_partkey", "l_partkey"),
        "l_partkey",
        "left",
        keys_from=lineitem,
    )

    is_valid = (
        col("invoice_ts").isNotNull()
        & _is_positive_finite("l_quantity")
        & _is_positive_finite("l_extendedprice")
    )
    return lines.select(
        col("l_orderkey").cast("string").alias("invoice"),
        col("l_partkey").cast("string").alias("stock_code"),
        col("p_name").alias("description"),
        col("p_brand").alias("brand"),
        col("l_quantity").alias("quantity"),
        col("l_extendedprice").alias("amount"),
        "invoice_ts",
        "customer_id",
        "country",
        coalesce(is_valid, lit(False)).alias("is_valid"),
    )


def _is_positive_finite(col_name: str) -> Column:
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return (col(col_name) > 0) & (col(col_name) < math.inf)
