"""Jobs that report on sales, orders, products and returns."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.arithmetic import cast_to_doubles
from tillroll.operators import (
    customers,
    findings,
    kpis,
    orders,
    products,
    questions,
    returns,
)
from tillroll.sources.inputs import read_input, read_lines
from tillroll.sources.sales import read_sales
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Output


def business_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales KPIs overall and by buyer type, month, weekday, country, product and customer.

    Returns one row per ``question`` and ``label`` with line, order and customer counts, revenue, average order
    value and revenue share. Products and customers are limited to the top 20 by revenue.
    """
    return write_business_report(read_sales(spark, data_dir), Output(spark, output_dir))


def report_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate common retail report findings against the data.

    Returns one row per finding with the measured value, the threshold it must exceed, and whether it holds.
    """
    return findings.evaluate_findings(
        materialise(orders.order_days(read_sales(spark, data_dir)))
    )


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of overall KPIs: line, order, customer and product counts, revenue and average order value."""
    return kpis.compute_overview(read_sales(spark, data_dir)).withColumns(
        cast_to_doubles("revenue")
    )


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's KPIs, share of total revenue and anonymous revenue share."""
    return kpis.aggregate_by_country(read_sales(spark, data_dir)).withColumns(
        cast_to_doubles("revenue")
    )


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios, and year-to-date revenue.

    Months without sales are zero-filled, and the last month is flagged as partial.
    """
    return kpis.compute_monthly_growth(read_sales(spark, data_dir)).withColumns(
        cast_to_doubles("revenue", "year_to_date")
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items to one row per invoice with its customer, timestamp, size and value.

    Conflicts between an invoice's lines are resolved by taking the minimum timestamp, customer ID and country.
    """
    return orders.build_order_details(read_sales(spark, data_dir)).withColumns(
        cast_to_doubles("order_value")
    )


def anonymous_vs_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order values between anonymous and known customers.

    Returns one row per buyer type with the mean and exact median. An order is known if any of its lines has a
    customer ID. ``value_ratio`` is the mean order value divided by the mean for known orders.
    """
    comparison = orders.compare_buyer_types(read_sales(spark, data_dir))
    return comparison.withColumns(cast_to_doubles("revenue", "median_order_value"))


def order_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by month of year, weekday and hour.

    Each order and its full value are attributed to the timestamp of its earliest line. Monday is weekday 1.
    """
    return orders.aggregate_by_order_time(read_sales(spark, data_dir)).withColumns(
        cast_to_doubles("revenue")
    )


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of order value by month and buyer type.

    Each estimate is an observed order value with a rank error of at most 0.05%.
    """
    return orders.compute_monthly_value_quantiles(read_sales(spark, data_dir))


def orders_vs_customer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order with the customer's order history to help identify unusually large or late orders.

    Returns one row per known customer and invoice with its sequence number, days since the previous order,
    cumulative revenue and ratio to the customer's average order value.
    """
    order_history = orders.compare_to_customer_history(read_sales(spark, data_dir))
    return order_history.withColumns(cast_to_doubles("order_value", "running_revenue"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank known customers by revenue and compute the cumulative revenue share (Pareto curve).

    Ties are broken by customer ID. ``in_top_80`` flags the smallest set of customers that accounts for 80%
    of revenue from known customers.
    """
    return customers.compute_pareto_curve(read_sales(spark, data_dir)).withColumns(
        cast_to_doubles("revenue")
    )


def top_customer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share and minimum spend of the top 1, 5, 10, 20 and 50 percent of customers."""
    shares = customers.compute_top_customer_shares(read_sales(spark, data_dir))
    return shares.withColumns(cast_to_doubles("revenue", "entry_revenue"))


def top_products(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the top products by revenue and by units sold, each with its most frequent description.

    There is one row per ``metric`` and rank, with ties broken by ascending stock code. Charges such as freight
    count as products.
    """
    return products.get_best_sellers(read_sales(spark, data_dir), count).withColumns(
        cast_to_doubles("revenue")
    )


def top_products_per_country(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each country's top products by revenue, with their brand and share of the country's revenue.

    Sales with a null country are grouped under 'Unknown'. The brand comes from the latest catalogue entry.
    """
    catalog = read_input(spark, data_dir, "stock_catalog")
    best_sellers = products.get_best_sellers_by_country(
        read_sales(spark, data_dir), catalog, count
    )
    return best_sellers.withColumns(cast_to_doubles("revenue"))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate, refunds and net revenue per product.

    A return is a line with a negative quantity and a positive price; unpriced stock adjustments are excluded.
    """
    rates = returns.aggregate_product_returns(read_lines(spark, data_dir))
    return rates.withColumns(cast_to_doubles("revenue", "refunds", "net_revenue"))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's most recent prior purchase of the product (an as-of join).

    Returns one row per credit note, known customer and product, with the days between purchase and return.
    The sale columns are null for unmatched returns.
    """
    return returns.match_returns_to_purchases(read_lines(spark, data_dir))


def write_business_report(sales: DataFrame, output: Output) -> DataFrame:
    """Overwrite the ``business_report`` table, partitioned by ``question``."""
    report_df = questions.build_business_report(sales)
    report_table = output.table("business_report", partition_by=["question"])
    return report_table.replace(report_df.withColumns(cast_to_doubles("revenue")))
