"""Streaming jobs that maintain sales aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    make_dt_interval,
    trunc,
    when,
)

from tillroll.functions.arithmetic import cast_to_doubles, sum_if
from tillroll.functions.dates import to_date
from tillroll.functions.labels import coalesce_to_unknown
from tillroll.functions.lines import is_known
from tillroll.operators import rfm
from tillroll.operators.lookups import lookup_join
from tillroll.sources.increments import get_latest_records
from tillroll.sources.inputs import require_unchanged_history
from tillroll.sources.sales import read_sales, stream_feed_sales
from tillroll.sources.tables import Output
from tillroll.streaming.runner import Flow, run_flows
from tillroll.streaming.sightings import get_first_occurrences, is_new, is_new_line

LATE_AFTER_HOURS = 48


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily KPIs per country. Sales over 48 hours late are counted separately and stored in ``late_sales``.

    Lateness compares the line's ``sent_ts`` with its ``invoice_ts``, so it does not depend on processing time.
    """
    output = Output(spark, output_dir)
    daily_table = output.table("daily_kpis")
    key = ["sale_date", "country"]
    is_late = col("is_late")
    sales = stream_feed_sales(spark, data_dir).withColumn(
        "is_late",
        col("sent_ts")
        > col("invoice_ts") + make_dt_interval(hours=lit(LATE_AFTER_HOURS)),
    )
    keyed_sales = sales.select(
        "line_id",
        to_date().alias("sale_date"),
        coalesce_to_unknown("country"),
        "is_late",
        "invoice",
        "customer_id",
        "amount",
    )
    daily_kpis = (
        get_first_occurrences(
            keyed_sales, [*key, "is_late"], ["invoice", "customer_id"]
        )
        .groupBy(*key)
        .agg(
            count_if(~is_late & is_new_line()).alias("line_count"),
            count_if(~is_late & is_new("invoice")).alias("order_count"),
            count_if(~is_late & is_new("customer_id")).alias("customer_count"),
            sum_if(~is_late & is_new_line(), "amount").alias("revenue"),
            count_if(is_late & is_new_line()).alias("late_count"),
            sum_if(is_late & is_new_line(), "amount").alias("late_revenue"),
        )
    )
    late_sales = sales.filter(is_late).drop("is_late").dropDuplicates(["line_id"])
    flows = Flow(daily_kpis, daily_table, versioned=True), Flow(
        late_sales, output.table("late_sales")
    )
    run_flows(spark, *flows, interval=interval)
    return get_latest_records(daily_table.read(), key).withColumns(
        cast_to_doubles("revenue", "late_revenue")
    )


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate separately arriving lines into order totals; a line updates its order however late it arrives."""
    orders_table = Output(spark, output_dir).table("live_orders")
    key = ["invoice"]
    sales = stream_feed_sales(spark, data_dir).select(
        "line_id",
        "sent_ts",
        "invoice",
        "stock_code",
        "invoice_ts",
        "customer_id",
        "amount",
    )
    totals = (
        get_first_occurrences(sales, key, ["stock_code"])
        .groupBy(*key)
        .agg(
            F.min("invoice_ts").alias("order_ts"),
            F.min("customer_id").alias("customer_id"),
            count_if(is_new_line()).alias("line_count"),
            count_if(is_new("stock_code")).alias("product_count"),
            sum_if(is_new_line(), "amount").alias("order_value"),
            F.min("sent_ts").alias("first_sent"),
            F.max("sent_ts").alias("last_sent"),
        )
    )
    run_flows(spark, Flow(totals, orders_table, versioned=True), interval=interval)
    return get_latest_records(orders_table.read(), key).withColumns(
        cast_to_doubles("order_value")
    )


def stream_segment_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain weekly sales by historical RFM segment; unmatched customers are 'unseen' or 'anonymous'.

    Segments are computed once, on the first run. The lines and orders seen so far are kept in streaming
    state, so a micro-batch never reads a table that grows with the feed.
    """
    output = Output(spark, output_dir)
    history = read_sales(spark, data_dir)
    segments_table = output.table("weekly/segments")
    weekly_table = output.table("weekly/segment_sales")
    key = ["week_start", "segment"]
    require_unchanged_history(data_dir, segments_table.location)
    if not segments_table.exists():
        segments_table.replace(rfm.segments(history).select("customer_id", "segment"))

    feed = stream_feed_sales(spark, data_dir).select(
        "line_id",
        "invoice",
        trunc(to_date(), "week").alias("week_start"),
        "customer_id",
        "amount",
    )
    segmented_sales = lookup_join(
        feed, segments_table.read(), "customer_id", "left", keys_from=history
    ).withColumn(
        "segment",
        coalesce("segment", when(is_known(), "unseen").otherwise("anonymous")),
    )
    weekly_totals = (
        get_first_occurrences(segmented_sales, key, ["invoice"])
        .groupBy(*key)
        .agg(
            count_if(is_new_line()).alias("line_count"),
            count_if(is_new("invoice")).alias("order_count"),
            sum_if(is_new_line(), "amount").alias("revenue"),
        )
    )
    run_flows(
        spark, Flow(weekly_totals, weekly_table, versioned=True), interval=interval
    )
    return get_latest_records(weekly_table.read(), key).withColumns(
        cast_to_doubles("revenue")
    )
