"""Streaming jobs that ingest export files, feed lines and invoice revisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillroll.functions.arithmetic import cast_to_doubles
from tillroll.functions.labels import classify_buyer
from tillroll.operators import cleaning, export_records, revisions
from tillroll.operators.cleaning import CleanedLines
from tillroll.session import run_concurrently
from tillroll.sources.increments import accumulate_totals, get_latest_records
from tillroll.sources.inputs import stream_input
from tillroll.sources.tables import Output
from tillroll.streaming.runner import Flow, run_flows


def stream_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming export records, store valid and rejected ones separately, and return control totals.

    Returns one row per file with its record count, accepted count, sale count and sales revenue.
    """
    output = Output(spark, output_dir)
    records_table = output.table("streamed_records", partition_by=["route"])
    totals_table = output.table("file_totals")
    key = ["file_name"]

    def update_file_totals(batch_df: DataFrame, label: str) -> None:
        accumulate_totals(
            totals_table, export_records.file_totals(batch_df), key, label
        )

    parsed_records = export_records.parse_records(
        stream_input(spark, data_dir, "export_rows"), spot_headers=False
    )
    run_flows(
        spark,
        Flow(export_records.routed(parsed_records), records_table, update_file_totals),
        interval=interval,
    )
    return get_latest_records(totals_table.read(), key).withColumns(
        cast_to_doubles("revenue")
    )


def stream_clean_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the feed and route its lines to the valid, known-customer and rejected tables.

    Returns one row per ``line_id`` with its ``route``: 'known', 'anonymous' or 'rejected'.
    """
    output = Output(spark, output_dir)
    tables = {name: output.table(f"live/{name}") for name in CleanedLines._fields}

    def split_and_append(batch_df: DataFrame, label: str) -> None:
        splits = cleaning.split_lines(batch_df).named()
        run_concurrently(
            spark, [partial(tables[name].append, df, label) for name, df in splits]
        )

    deduped_lines = stream_input(spark, data_dir, "line_feed").dropDuplicates(
        ["line_id"]
    )
    run_flows(
        spark,
        Flow(deduped_lines, output.table("live/received"), split_and_append),
        interval=interval,
    )

    route = when(col("reject_reason").isNotNull(), "rejected").otherwise(
        classify_buyer(col("is_known"))
    )
    return (
        tables["valid"]
        .read()
        .unionByName(tables["rejected"].read(), allowMissingColumns=True)
        .withColumn("route", route)
        .select(
            "line_id",
            "invoice",
            "stock_code",
            "invoice_ts",
            "customer_id",
            "amount",
            "route",
            "reject_reason",
        )
    )


def stream_invoice_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest state of each revised invoice, even when revisions arrive out of order.

    Returns one row per invoice. A voided invoice remains as a zero-revenue tombstone, so that an older revision
    cannot restore it.
    """
    invoices_table = Output(spark, output_dir).table("current_invoices")
    summaries = revisions.summarise_revisions(
        stream_input(spark, data_dir, "invoice_revisions")
    )
    deduped_revisions = summaries.dropDuplicates(["revision_id"])
    run_flows(
        spark,
        Flow(
            revisions.compute_current_state(deduped_revisions),
            invoices_table,
            versioned=True,
        ),
        interval=interval,
    )
    return get_latest_records(invoices_table.read(), ["invoice"]).withColumns(
        cast_to_doubles("revenue")
    )
