"""Gap-filled monthly time series.

Each series is one row whose ``history`` array holds a value for every month. Its length depends on the
date range rather than the number of sales, so millions of series distribute across tasks without skew.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from tillroll.functions.arithmetic import coalesce_to_zero
from tillroll.functions.dates import month_from_number, month_number
from tillroll.sources.scratch import materialise

MONTHS_PER_TASK = 2_000_000


class MonthSpan(NamedTuple):
    """The month numbers of the first and last sale. If there are no sales, ``last`` is less than ``first``."""

    first: int
    last: int


def get_month_span(monthly: DataFrame) -> MonthSpan:
    """Return the range of the ``month`` column of a materialised aggregate."""
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    return MonthSpan(0, -1) if first is None else MonthSpan(first, last)


def build_month_spine(spark: SparkSession, span: MonthSpan) -> DataFrame:
    """Return one row for each ``month`` in the span."""
    return spark.range(span.first, span.last + 1, numPartitions=1).select(
        col("id").cast("int").alias("month")
    )


def aggregate_monthly_totals(
    sales: DataFrame, agg_expr: Column, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate sales into one ``value`` per series and ``month``. Months without sales have no row."""
    return sales.groupBy(*by, month_number().alias("month")).agg(
        agg_expr.alias("value")
    )


def to_series(totals: DataFrame, fill: int | None = 0) -> DataFrame:
    """Collect the output of ``aggregate_monthly_totals`` into one row per series.

    Each row has ``history``, ``first_month`` and ``month_count``. All series cover the same months, with
    ``fill`` for months without sales. The month of the last sale is excluded, because a partial month
    would look like a drop in sales.
    """
    keys = [name for name in totals.columns if name not in ("month", "value")]
    totals = materialise(totals)
    span = get_month_span(totals)
    month_count = max(span.last - span.first, 0)
    months = F.slice(sequence(lit(span.first), lit(span.last)), 1, month_count)
    month_spine = map_from_arrays(months, months)
    values_by_month = map_from_entries(collect_list(struct("month", "value")))
    filled = map_zip_with(
        month_spine,
        values_by_month,
        lambda _month, _spine_value, value: coalesce(value, lit(fill)),
    )
    return (
        _repartition_series(totals.filter(col("month") < span.last), keys)
        .groupBy(*keys)
        .agg(sort_array(map_entries(filled))["value"].alias("history"))
        .withColumns({"first_month": lit(span.first), "month_count": lit(month_count)})
    )


def get_series_keys(series: DataFrame) -> list[str]:
    """Return the key columns that identify a series."""
    return [
        name
        for name in series.columns
        if name not in ("history", "first_month", "month_count")
    ]


def to_months(series: DataFrame) -> DataFrame:
    """Explode each series into one row per ``month_start`` with its ``value``."""
    exploded = series.select("*", posexplode("history").alias("index", "value"))
    month = month_from_number(col("first_month") + col("index"))
    return exploded.select(
        *get_series_keys(series), month.alias("month_start"), "value"
    )


def build_revenue_series(
    sales: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Build the monthly revenue series, overall or per ``by`` group."""
    return to_series(aggregate_monthly_totals(sales, F.sum("amount"), by))


def build_product_unit_series(sales: DataFrame) -> DataFrame:
    """Build a monthly series of units sold for each product."""
    return to_series(aggregate_monthly_totals(sales, F.sum("quantity"), ["stock_code"]))


def aggregate_product_months(sales: DataFrame) -> DataFrame:
    """Aggregate units, revenue and orders per product and complete month; gaps are zero-filled and flagged."""
    monthly = sales.groupBy("stock_code", month_number().alias("month"))
    # Count distinct orders separately, so that the shuffle with a row per order does not include the sums.
    totals = (
        monthly.agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
        .join(
            monthly.agg(count_distinct("invoice").alias("order_count")),
            ["stock_code", "month"],
        )
        .select(
            "stock_code",
            "month",
            struct("units", "revenue", "order_count").alias("value"),
        )
    )
    return (
        to_months(to_series(totals, fill=None))
        .select(
            "stock_code",
            "month_start",
            "value.*",
            col("value").isNull().alias("is_filled"),
        )
        .withColumns(coalesce_to_zero("units", "revenue", "order_count"))
    )


def _repartition_series(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series key to use every core and bound task size.

    The input is small in bytes, so Spark would otherwise process it in a single task.
    """
    if not keys:
        return totals
    parallelism = totals.sparkSession.sparkContext.defaultParallelism
    return totals.repartition(
        max(parallelism, 1 + totals.count() // MONTHS_PER_TASK), *keys
    )
