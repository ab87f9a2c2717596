"""Sales KPIs. Orders are always counted as distinct invoices, not as invoice lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
    year,
)

from tillroll.functions.arithmetic import coalesce_to_zero, safe_divide, total
from tillroll.functions.dates import MONTHS_PER_YEAR, month_from_number, month_number
from tillroll.functions.labels import coalesce_to_unknown
from tillroll.operators.grouping import estimate_partition_count, deduplicate_with_count
from tillroll.operators.series import get_month_span, build_month_spine
from tillroll.sources.scratch import materialise


def preaggregate_orders(
    sales: DataFrame,
    group_cols: Sequence[Column | str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate sales by invoice, customer and ``group_cols``, with any extra aggregates in ``also``.

    The result has far fewer rows but still supports exact distinct counts of orders and customers.
    """
    return sales.groupBy("invoice", "customer_id", *group_cols).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("revenue"),
        *also
    )


def kpi_aggregates() -> list[Column]:
    """Return aggregates over ``preaggregate_orders``: lines, units, revenue, orders, customers and order value."""
    order_count = count_distinct("invoice")
    return [
        total("line_count").alias("line_count"),
        total("units").alias("units"),
        total("revenue").alias("revenue"),
        order_count.alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        safe_divide(F.sum("revenue"), order_count).alias("avg_order_value"),
    ]


def roll_up_kpis(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the ``kpi_aggregates`` metrics by the first ``depth`` dimensions, for every depth from none to all.

    Spark's built-in rollup would hold every invoice and customer once per depth in the scan task. Instead,
    they are first repartitioned according to data volume, and only their counts are shuffled afterwards.
    """
    preaggregated = materialise(preaggregate_orders(sales, dimensions))
    depths = range(len(dimensions) + 1)
    num_partitions = estimate_partition_count(
        sales.sparkSession, preaggregated.count() * len(depths)
    )

    def build_grouping_key(depth: int) -> Column:
        values = [
            when(lit(index < depth), col(name)).alias(name)
            for index, name in enumerate(dimensions)
        ]
        return struct(lit(depth).alias("depth"), *values)

    grouping_keys = inline(array(*map(build_grouping_key, depths)))

    def deduplicate_per_group(id_col: str, count_col: str) -> DataFrame:
        deduplicated = deduplicate_with_count(
            preaggregated.select(id_col, *dimensions).filter(isnotnull(id_col)),
            num_partitions,
        )
        return (
            deduplicated.repartition(num_partitions, id_col)
            .select(id_col, grouping_keys)
            .distinct()
            .withColumn(count_col, lit(1))
        )

    return (
        preaggregated.select(grouping_keys, "line_count", "units", "revenue")
        .unionByName(
            deduplicate_per_group("invoice", "order_count"), allowMissingColumns=True
        )
        .unionByName(
            deduplicate_per_group("customer_id", "customer_count"),
            allowMissingColumns=True,
        )
        .groupBy("depth", *dimensions)
        .agg(
            *[
                total(name).alias(name)
                for name in (
                    "line_count",
                    "units",
                    "revenue",
                    "order_count",
                    "customer_count",
                )
            ]
        )
        .withColumn("avg_order_value", safe_divide("revenue", "order_count"))
    )


def compute_overview(sales: DataFrame) -> DataFrame:
    """Return a single row with the overall KPIs, the distinct product count and the period covered."""
    preaggregated = preaggregate_orders(
        sales,
        also=[
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        ],
    )
    kpis = preaggregated.agg(
        *kpi_aggregates(),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts")
    )
    return kpis.select(
        "line_count",
        "order_count",
        "customer_count",
        sales.agg(count_distinct("stock_code")).scalar().alias("product_count"),
        "units",
        "revenue",
        "avg_order_value",
        "first_ts",
        "last_ts",
    )


def aggregate_by_country(sales: DataFrame) -> DataFrame:
    """Return each country's KPIs, its share of total revenue and the anonymous share of its own revenue."""
    anonymous_revenue = F.sum(
        when(col("customer_id").isNull(), col("revenue")).otherwise(0)
    )
    country_kpis = materialise(
        preaggregate_orders(sales, [coalesce_to_unknown("country")])
        .groupBy("country")
        .agg(
            *kpi_aggregates(),
            safe_divide(anonymous_revenue, F.sum("revenue")).alias("anonymous_share")
        )
    )
    return country_kpis.withColumn(
        "revenue_share",
        safe_divide("revenue", country_kpis.agg(F.sum("revenue")).scalar()),
    )


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Return monthly revenue and order counts, with month-over-month and year-over-year revenue ratios.

    The last month is flagged as partial. The windows process only one row per calendar month.
    """
    monthly_totals = materialise(
        preaggregate_orders(sales, [month_number().alias("month")])
        .groupBy("month")
        .agg(
            F.sum("revenue").alias("revenue"),
            count_distinct("invoice").alias("order_count"),
        )
    )
    span = get_month_span(monthly_totals)
    month_window = Window.orderBy("month")
    ytd_window = Window.partitionBy(year(month_from_number("month"))).orderBy("month")
    return (
        build_month_spine(sales.sparkSession, span)
        .join(monthly_totals, "month", "left")
        .withColumns(coalesce_to_zero("revenue", "order_count"))
        .select(
            month_from_number("month").alias("month_start"),
            "revenue",
            "order_count",
            safe_divide("revenue", lag("revenue").over(month_window)).alias(
                "vs_last_month"
            ),
            safe_divide(
                "revenue", lag("revenue", MONTHS_PER_YEAR).over(month_window)
            ).alias("vs_last_year"),
            F.sum("revenue").over(ytd_window).alias("year_to_date"),
            (col("month") == span.last).alias("is_partial"),
        )
    )
