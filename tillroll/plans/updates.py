"""Jobs that incrementally update stored tables from the feed and from invoice revisions.

Each job initializes its table from the raw lines on its first run. Later runs with the same
``output_dir`` apply only new data, and an interrupted run is safe to retry. If the raw lines
have changed between runs, the mart is rebuilt and the other jobs raise an error.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, trunc

from tillroll.functions.arithmetic import cast_to_doubles
from tillroll.functions.dates import to_date, month_start
from tillroll.functions.labels import first_match
from tillroll.operators import cleaning, revisions
from tillroll.plans.customer_ledger import CustomerLedger
from tillroll.session import run_concurrently
from tillroll.sources.catalog import MONTH_COLUMN, laid_out_for_lookups
from tillroll.sources.increments import (
    INITIAL_LOAD,
    append_unseen,
    get_pending_loads,
    upsert,
)
from tillroll.sources.inputs import (
    input_version,
    read_input,
    read_lines,
    require_unchanged_history,
)
from tillroll.sources.sales import read_feed_sales, read_sales
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Output

LOAD_PERIOD = "quarter"


class FeedLoad(NamedTuple):
    """The feed lines first sent in one period. ``sent_in`` filters any table of feed lines to that period."""

    label: str
    sent_in: Column
    lines: DataFrame


def append_feed_to_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = LOAD_PERIOD,
) -> DataFrame:
    """Deduplicate and append each feed load to the sales table; return the table's monthly totals.

    Lines are partitioned by invoice month, even if they arrive late. Invalid lines are written to
    ``feed_quarantine`` with their reject reason.
    """
    output = Output(spark, output_dir)
    feed = read_input(spark, data_dir, "line_feed")
    sales = output.table("sales", partition_by=[MONTH_COLUMN])
    quarantine = output.table("feed_quarantine")
    require_unchanged_history(data_dir, sales.location)
    history = cleaning.sales(
        feed.limit(0).unionByName(read_lines(spark, data_dir), allowMissingColumns=True)
    )
    sales.replace(laid_out_for_lookups(history), INITIAL_LOAD)

    for load in split_feed_into_loads(feed, period):
        append_load = partial(
            append_unseen, key=["line_id"], load=load.label, among=load.sent_in
        )
        run_concurrently(
            spark,
            [
                partial(
                    append_load,
                    sales,
                    cleaning.sales(load.lines),
                    arrange=laid_out_for_lookups,
                ),
                partial(
                    append_load, quarantine, cleaning.get_rejected_lines(load.lines)
                ),
            ],
        )

    return (
        sales.read()
        .groupBy(MONTH_COLUMN)
        .agg(
            count("*").alias("line_count"),
            count("line_id").alias("feed_line_count"),
            count_distinct("invoice").alias("order_count"),
            F.sum("amount").cast("double").alias("revenue"),
        )
    )


def upsert_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = LOAD_PERIOD,
) -> DataFrame:
    """Upsert each customer's first and last purchase time, order count and revenue from the feed.

    Returns one row per known customer, with a ``change_kind`` of 'inserted', 'updated' or 'unchanged' for
    the feed's effect on it. Redelivered lines and invoices that span several loads are counted once.
    """
    output = Output(spark, output_dir)
    ledger = CustomerLedger(output)
    received_table = output.table("received_sales")
    require_unchanged_history(data_dir, ledger.totals.location)
    ledger.start_from(read_sales(spark, data_dir))

    feed_sales = cleaning.known(read_feed_sales(spark, data_dir))
    for load in split_feed_into_loads(
        feed_sales.select("line_id", "sent_ts", *CustomerLedger.INPUT), period
    ):
        append_unseen(received_table, load.lines, ["line_id"], load.label, load.sent_in)
    for label in get_pending_loads(received_table, ledger.totals):
        ledger.add(received_table.read_load(label), label)

    change_kind = first_match(
        [("inserted", ~col("in_history")), ("updated", col("in_feed"))], "unchanged"
    )
    return cleaning.known(ledger.current()).select(
        "customer_id",
        "first_ts",
        "last_ts",
        "order_count",
        col("revenue").cast("double"),
        change_kind.alias("change_kind"),
    )


def merge_invoice_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge reissued, new and voided invoices into a working copy of the lines, and return that copy.

    ``applied_revisions`` tracks the merged revisions, so that a late-arriving older revision
    is ignored, even if the invoice has since been voided.
    """
    output = Output(spark, output_dir)
    lines_table = output.table("current_lines", partition_by=[MONTH_COLUMN])
    applied_table = output.table("applied_revisions")
    require_unchanged_history(data_dir, lines_table.location)
    history = read_lines(spark, data_dir).withColumn(
        "revision_id", lit(None).cast("bigint")
    )
    lines_table.replace(history.withColumn(MONTH_COLUMN, month_start()), INITIAL_LOAD)

    latest_revisions = revisions.get_latest_revisions(
        read_input(spark, data_dir, "invoice_revisions")
    )
    if applied_table.exists():
        latest_revisions = revisions.filter_newer_revisions(
            latest_revisions, applied_table.read()
        )
    applied_table.append(
        latest_revisions, input_version(spark, data_dir, "invoice_revisions")
    )
    for label in get_pending_loads(applied_table, lines_table):
        pending_revisions = applied_table.read_load(label)
        restated_lines = revisions.get_restated_lines(pending_revisions).withColumn(
            MONTH_COLUMN, month_start()
        )
        upsert(lines_table, restated_lines, pending_revisions.select("invoice"), label)
    return lines_table.read().drop(MONTH_COLUMN)


def refresh_mart_after_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply invoice revisions to the month-by-country mart, and return the rows that they changed.

    ``invoice_cells`` stores each invoice's contribution, so later refreshes do not rescan the lines.
    Only months that differ from the stored mart are written, so repeating a refresh writes nothing.
    """
    output = Output(spark, output_dir)
    version = input_version(spark, data_dir, "invoice_lines")
    invoice_totals = output.table("invoice_cells").replace(
        revisions.invoice_cells(read_lines(spark, data_dir)), version
    )
    mart = output.table("country_mart", partition_by=["month_start"])
    baseline_mart = mart.replace(revisions.country_mart(invoice_totals), version)

    latest_revisions = materialise(
        revisions.get_latest_revisions(read_input(spark, data_dir, "invoice_revisions"))
    )
    changes = materialise(
        revisions.diff_marts(
            mart.read(),
            revisions.apply_revisions_to_mart(
                baseline_mart, invoice_totals, latest_revisions
            ),
        )
    )
    if not changes.isEmpty():
        key = revisions.MART_KEY
        updated_rows = changes.select(
            *key, col("new_revenue").alias("revenue"), col("new_orders").alias("orders")
        )
        upsert(mart, updated_rows.filter(col("orders") > 0), changes.select(*key))
    return revisions.diff_marts(baseline_mart, mart.read()).withColumns(
        cast_to_doubles("old_revenue", "new_revenue")
    )


def split_feed_into_loads(feed: DataFrame, period: str) -> Iterator[FeedLoad]:
    """Yield one load per 'week', 'month', 'quarter' or 'year' of ``sent_ts``, oldest first.

    Duplicates of a line share a ``sent_ts``, so they fall in the same load. The label includes the row
    count, so a period that has received more lines since it was loaded is not skipped as complete.
    """
    sent_date = to_date("sent_ts")
    periods = feed.groupBy(trunc(sent_date, period)).agg(
        F.min(sent_date), F.max(sent_date), count("*")
    )
    for period_start, first_day, last_day, row_count in sorted(periods.collect()):
        period_filter = sent_date.between(first_day, last_day)
        yield FeedLoad(
            f"{period}-{period_start}-{row_count}",
            period_filter,
            feed.filter(period_filter),
        )
