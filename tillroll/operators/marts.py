"""Dashboard datasets: a KPI mart with subtotals, saved filters and mergeable daily summaries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_get,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from tillroll.functions.arithmetic import safe_divide, total
from tillroll.functions.dates import to_date, start_of_day, month_start
from tillroll.functions.labels import first_match, coalesce_to_unknown
from tillroll.functions.lines import is_known
from tillroll.functions.sketches import distinct_sketch, estimate_distinct_count
from tillroll.operators.kpis import kpi_aggregates, preaggregate_orders, roll_up_kpis
from tillroll.operators.lookups import lookup_join
from tillroll.sources.scratch import materialise

# Grain labels indexed by rollup depth: how many of month, country and buyer type a row is grouped by.
_GRAINS = ("total", "month", "month_country", "month_country_known")


def build_kpi_mart(sales: DataFrame) -> DataFrame:
    """Roll up KPIs by month, country and buyer type, with exact distinct counts in the subtotals."""
    dimensions = ["month_start", "country", "is_known"]
    grain = first_match(
        (name, col("depth") == depth) for depth, name in enumerate(_GRAINS)
    )
    mart = roll_up_kpis(sales.withColumn("month_start", month_start()), dimensions)
    return mart.select(grain.alias("grain"), *mart.columns[1:])


@dataclass(frozen=True)
class DashboardFilter:
    """Filter criteria selected by a dashboard user. Unset fields match all rows; dates are inclusive."""

    date_from: date | None = None
    date_to: date | None = None
    countries: Sequence[str] = ()
    known_buyers: bool | None = None
    stock_code: str | None = None

    def apply(self, sales: DataFrame) -> DataFrame:
        """Return matching sales. Values are pushed down to the scan as literals, never interpolated into SQL."""
        if self.date_from is not None:
            sales = sales.filter(col("invoice_ts") >= start_of_day(self.date_from))
        if self.date_to is not None and self.date_to < date.max:
            sales = sales.filter(
                col("invoice_ts") < start_of_day(self.date_to + timedelta(days=1))
            )
        if self.countries:
            sales = sales.filter(col("country").isin(list(self.countries)))
        if self.known_buyers is not None:
            sales = sales.filter(is_known() if self.known_buyers else ~is_known())
        if self.stock_code is not None:
            sales = sales.filter(col("stock_code") == self.stock_code)
        return sales


def compute_monthly_kpis(sales: DataFrame) -> DataFrame:
    """Compute KPIs per month, plus a grand total row with a null ``month_start``."""
    return (
        preaggregate_orders(sales, [month_start().alias("month_start")])
        .rollup("month_start")
        .agg(*kpi_aggregates())
    )


def compute_view_kpis(sales: DataFrame, views: DataFrame) -> DataFrame:
    """Compute KPIs for every saved view in a single pass over the sales.

    Views are keyed by country and product, where an empty key is a wildcard. Sales are exploded to
    their exact and wildcard keys, so this is an equi-join and filter values are treated only as data.
    """
    # Products that no view filters on share a null code, so most lines pre-aggregate to one row per order.
    view_products = views.select(
        "stock_code", col("stock_code").alias("watched_code")
    ).distinct()
    tagged_sales = lookup_join(sales, view_products, "stock_code", "left")
    preaggregated = materialise(
        preaggregate_orders(
            tagged_sales, [to_date().alias("day"), "country", "watched_code"]
        ).drop("units")
    )
    keyed_sales = _explode_join_keys(
        preaggregated,
        _exact_and_wildcard_keys("watched_code"),
        _exact_and_wildcard_keys("country"),
    )

    country_keys = transform(
        array_distinct(array_compact("countries")), lambda country: array(country)
    )
    keyed_views = _explode_join_keys(
        views,
        products=array(array_compact(array("stock_code"))),
        countries=when(size("countries") > 0, country_keys).otherwise(
            array(_wildcard_key())
        ),
    ).select(
        "key", "view_id", "date_from", "date_to", col("is_known").alias("known_buyers")
    )

    in_date_range = col("day").between(
        coalesce("date_from", "day"), coalesce("date_to", "day")
    )
    matches_buyer_type = coalesce(col("known_buyers") == is_known(), lit(True))
    matches = lookup_join(keyed_sales, keyed_views, "key").filter(
        in_date_range & matches_buyer_type
    )
    partial_metrics = [
        views.select("view_id"),
        matches.select("view_id", "line_count", "revenue"),
        _count_distinct_per_view(matches, "invoice", "order_count"),
        _count_distinct_per_view(matches, "customer_id", "customer_count"),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            partial_metrics,
        )
        .groupBy("view_id")
        .agg(
            *[
                total(name).alias(name)
                for name in ("line_count", "order_count", "customer_count", "revenue")
            ]
        )
        .withColumn("avg_order_value", safe_divide("revenue", "order_count"))
    )


def daily_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct-count sketches of orders and customers by day and country."""
    return (
        preaggregate_orders(
            sales, [to_date().alias("sale_date"), coalesce_to_unknown("country")]
        )
        .groupBy("sale_date", "country")
        .agg(
            F.sum("revenue").alias("revenue"),
            distinct_sketch("invoice").alias("order_sketch"),
            distinct_sketch("customer_id").alias("customer_sketch"),
        )
    )


def roll_up_sketches(daily_summaries: DataFrame) -> DataFrame:
    """Roll up revenue and estimated order and customer counts by month, year, country and overall."""
    date_str = col("sale_date").cast("string")
    labels = [
        substring_index(date_str, "-", 2).alias("month"),
        substring_index(date_str, "-", 1).alias("year"),
        col("country"),
        lit("all").alias("total"),
    ]
    measures = ["revenue", "order_sketch", "customer_sketch"]
    return (
        daily_summaries.select(*measures, *labels)
        .unpivot(measures, None, "grain", "label")
        .groupBy("grain", "label")
        .agg(
            F.sum("revenue").alias("revenue"),
            estimate_distinct_count("order_sketch").alias("order_estimate"),
            estimate_distinct_count("customer_sketch").alias("customer_estimate"),
        )
    )


def _count_distinct_per_view(
    matches: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Return partial counts that sum to each view's exact number of distinct non-null ``value_col`` values.

    Each value's views are packed into bitmasks before the shuffle, so the value is shuffled once per
    64 views instead of once per view.
    """
    return (
        matches.dropna(subset=value_col)
        .groupBy(value_col, shiftright("view_id", 6).alias("block"))
        .agg(expr("bit_or(shiftleft(1L, CAST(view_id & 63 AS INT)))").alias("views"))
        .groupBy("block", "views")
        .count()
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("views", "bit") == 1)
        .select(
            expr("block * 64 + bit").alias("view_id"), col("count").alias(output_col)
        )
    )


def _explode_join_keys(df: DataFrame, products: Column, countries: Column) -> DataFrame:
    """Explode each row into one row per pair from ``products`` and ``countries``, adding the pair as ``key``."""
    exploded = df.withColumn("product_key", explode(products)).withColumn(
        "country_key", explode(countries)
    )
    return exploded.withColumn("key", struct("product_key", "country_key"))


def _wildcard_key() -> Column:
    return array().cast("array<string>")


def _exact_and_wildcard_keys(col_name: str) -> Column:
    return when(col(col_name).isNull(), array(_wildcard_key())).otherwise(
        array(_wildcard_key(), array(col_name))
    )
