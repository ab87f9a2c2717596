"""Order-level aggregations, where an order is all the sales lines of one invoice."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hour,
    month,
    percentile_approx,
    when,
)

from tillroll.functions.arithmetic import coalesce_to_zero, safe_divide, share_of_total
from tillroll.functions.dates import to_date, iso_weekday, month_start
from tillroll.functions.labels import classify_buyer
from tillroll.functions.lines import is_known
from tillroll.functions.sketches import QUANTILE_ACCURACY
from tillroll.operators.baskets import compute_basket_sizes
from tillroll.operators.cleaning import known
from tillroll.operators.customers import aggregate_customer_orders
from tillroll.operators.kpis import preaggregate_orders
from tillroll.operators.ordering import exact_quantiles, with_running_aggregates
from tillroll.sources.scratch import materialise

VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def orders(sales: DataFrame) -> DataFrame:
    """Return each invoice's earliest timestamp, line count, value and whether any line has a customer ID."""
    return sales.groupBy("invoice").agg(
        F.min("invoice_ts").alias("order_ts"),
        F.max(is_known()).alias("is_known"),
        count("*").alias("line_count"),
        F.sum("amount").alias("order_value"),
    )


def build_order_details(sales: DataFrame) -> DataFrame:
    """Return ``orders`` with buyer, product count and units. Conflicts resolve to the minimum customer and country."""
    preaggregated = preaggregate_orders(
        sales, ["country"], also=[F.min("invoice_ts").alias("first_ts")]
    )
    return (
        preaggregated.unionByName(compute_basket_sizes(sales), allowMissingColumns=True)
        .groupBy("invoice")
        .agg(
            F.min("first_ts").alias("order_ts"),
            F.min("customer_id").alias("customer_id"),
            F.min("country").alias("country"),
            F.min("customer_id").isNotNull().alias("is_known"),
            *[
                F.sum(name).alias(name)
                for name in ("line_count", "product_count", "units")
            ],
            F.sum("revenue").alias("order_value"),
        )
    )


def order_days(sales: DataFrame) -> DataFrame:
    """Sum sales by customer, invoice and day, giving a much smaller input when product and time are not needed."""
    day = to_date().cast("timestamp_ntz").alias("invoice_ts")
    return sales.groupBy("customer_id", "invoice", day).agg(
        F.sum("amount").alias("amount")
    )


def compare_buyer_types(sales: DataFrame) -> DataFrame:
    """Compare order size and value between anonymous and known customers."""
    histogram = materialise(
        orders(sales)
        .groupBy("is_known", col("order_value").alias("value"))
        .agg(count("*").alias("occurrences"), F.sum("line_count").alias("line_count"))
    )
    totals = histogram.groupBy("is_known").agg(
        F.sum("occurrences").alias("order_count"),
        F.sum(col("value") * col("occurrences")).alias("revenue"),
        F.sum("line_count").alias("line_count"),
    )
    avg_order_value = safe_divide("revenue", "order_count")
    known_avg_order_value = F.max(when(col("is_known"), avg_order_value)).over(
        Window.partitionBy()
    )
    return totals.join(
        exact_quantiles(histogram, {"median": 0.5}, by=["is_known"]), "is_known"
    ).select(
        classify_buyer(col("is_known")).alias("buyer"),
        "order_count",
        "revenue",
        share_of_total("revenue").alias("revenue_share"),
        avg_order_value.alias("avg_order_value"),
        col("median").alias("median_order_value"),
        safe_divide("line_count", "order_count").alias("lines_per_order"),
        safe_divide(avg_order_value, known_avg_order_value).alias("value_ratio"),
    )


def aggregate_by_order_time(sales: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by the month of year, weekday and hour of each order's earliest line."""
    return (
        orders(sales)
        .groupBy(
            month(to_date("order_ts")).alias("month_of_year"),
            iso_weekday("order_ts").alias("weekday"),
            hour("order_ts").alias("hour_of_day"),
        )
        .agg(count("*").alias("order_count"), F.sum("order_value").alias("revenue"))
        .withColumn("order_share", share_of_total("order_count"))
    )


def compute_monthly_value_quantiles(sales: DataFrame) -> DataFrame:
    """Compute approximate median and tail order values per month and buyer type."""
    approx_quantiles = percentile_approx(
        col("order_value").cast("double"),
        [*VALUE_QUANTILES.values()],
        QUANTILE_ACCURACY,
    )
    return (
        orders(sales)
        .groupBy(month_start("order_ts").alias("month_start"), "is_known")
        .agg(
            count("*").alias("order_count"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(VALUE_QUANTILES)
            ],
        )
    )


def compare_to_customer_history(sales: DataFrame) -> DataFrame:
    """Compare each order to its customer's history. Skewed keys, such as resellers, are split across tasks."""
    customer_orders = aggregate_customer_orders(known(sales)).withColumnsRenamed(
        {"first_ts": "order_ts", "amount": "order_value"}
    )
    history = with_running_aggregates(
        customer_orders.drop("last_ts"),
        order=["order_ts", "invoice"],
        by=["customer_id"],
        orders=(F.sum, 1),
        spend=(F.sum, "order_value"),
        day=(F.max, to_date("order_ts")),
    ).withColumns(coalesce_to_zero("orders_before", "spend_before"))
    avg_order_value = safe_divide("spend_total", "orders_total")
    return history.select(
        "customer_id",
        "invoice",
        "order_ts",
        "order_value",
        (col("orders_before") + 1).alias("order_no"),
        datediff(to_date("order_ts"), "day_before").alias("days_since_previous"),
        (col("spend_before") + col("order_value")).alias("running_revenue"),
        avg_order_value.alias("customer_average"),
        safe_divide("order_value", avg_order_value).alias("value_ratio"),
    )
