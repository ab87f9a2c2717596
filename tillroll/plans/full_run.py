"""End-to-end pipeline from raw invoice lines to headline metrics."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillroll.functions.arithmetic import safe_divide, total, sum_if
from tillroll.operators.churn_features import CUTOFF
from tillroll.operators.cleaning import CleanedLines
from tillroll.operators.orders import order_days
from tillroll.operators.rfm import CORE_SEGMENT
from tillroll.operators.spines import single_row_df
from tillroll.plans import (
    baskets,
    business,
    churn,
    forecasts,
    loading,
    quality,
    retention,
    segments,
)
from tillroll.sources.files import Location
from tillroll.sources.inputs import input_version, read_lines
from tillroll.sources.sales import get_loaded_table
from tillroll.sources.tables import Output

logger = logging.getLogger(__name__)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Profile, clean and load the invoice lines, run every analysis, and return the headline metrics.

    A failed stage aborts the run. Rerunning with the same input, ``cutoff`` and ``output_dir``
    skips the stages that already completed.
    """
    output = Output(spark, output_dir)
    valid_lines_table = get_loaded_table(output, "valid")
    order_days_table = output.table("warehouse/order_days")

    def load_warehouse() -> None:
        cleaned = CleanedLines(
            *[
                loading.get_cleaned_table(output, name).read()
                for name in CleanedLines._fields
            ]
        )
        expected_counts = {name: df.count() for name, df in cleaned.named()}
        order_days_table.replace(
            order_days(
                loading.publish_sql_tables(cleaned, output, expected_counts).valid
            )
        )

    def run_on_valid_lines(write_fn: Callable[[DataFrame, Output], DataFrame]) -> None:
        write_fn(valid_lines_table.read(), output)

    def run_on_order_days(write_fn: Callable[[DataFrame, Output], DataFrame]) -> None:
        write_fn(order_days_table.read(), output)

    stages = {
        "profile": partial(quality.profile_raw_lines, spark, data_dir, output.path),
        "clean": partial(loading.write_cleaned, read_lines(spark, data_dir), output),
        "load": load_warehouse,
        "business": partial(run_on_valid_lines, business.write_business_report),
        "segments": partial(run_on_order_days, segments.write_segments),
        "retention": partial(run_on_order_days, retention.write_retention),
        "churn": partial(
            run_on_order_days, partial(churn.write_model_comparison, cutoff=cutoff)
        ),
        "baskets": partial(run_on_valid_lines, baskets.write_rules),
        "forecast": partial(run_on_order_days, forecasts.write_forecast),
        "headline": partial(_write_headline, output),
    }
    _run_pending_stages(
        stages,
        output.file("progress.txt"),
        f"{input_version(spark, data_dir, 'invoice_lines')}@{cutoff}",
    )
    return output.table("headline").read()


def _run_pending_stages(
    stages: Mapping[str, Callable], progress_file: Location, run_id: str
) -> None:
    """Run the stages not yet recorded as completed.

    ``progress_file`` lists the run ID followed by its completed stages. A different run ID resets it.
    """
    progress_entries = (
        progress_file.read_text().splitlines() if progress_file.exists() else []
    )
    if progress_entries[:1] != [run_id]:
        progress_entries = [run_id]
        progress_file.write_text(run_id)
    for name, stage in stages.items():
        if name in progress_entries:
            logger.info("Stage %s finished earlier", name)
            continue
        logger.info("Stage %s starts", name)
        stage()
        progress_entries.append(name)
        progress_file.write_text("\n".join(progress_entries))


def _write_headline(output: Output) -> None:
    def query_scalar(table_name: str, agg_expr: Column) -> Column:
        return output.table(table_name).read().agg(agg_expr).scalar()

    def get_total_row_value(col_name: str) -> Column:
        return when(col("question") == "total", col(col_name))

    def compute_core_share(col_name: str) -> Column:
        return safe_divide(
            sum_if(col("segment") == CORE_SEGMENT, col_name), F.sum(col_name)
        )

    metrics = {
        "raw_lines": query_scalar("raw_profile", F.max("row_count")),
        "valid_lines": query_scalar(
            "business_report", total(get_total_row_value("line_count"))
        ),
        "order_count": query_scalar(
            "business_report", total(get_total_row_value("order_count"))
        ),
        "revenue": query_scalar(
            "business_report", total(get_total_row_value("revenue"))
        ),
        "avg_order_value": query_scalar(
            "business_report", F.max(get_total_row_value("avg_order_value"))
        ),
        "customer_count": query_scalar("repurchase_rate", F.max("customer_count")),
        "repurchase_rate": query_scalar("repurchase_rate", F.max("repurchase_rate")),
        "core_customer_share": query_scalar(
            "segment_shares", compute_core_share("customer_count")
        ),
        "core_revenue_share": query_scalar(
            "segment_shares", compute_core_share("revenue")
        ),
        "rule_count": query_scalar("basket_rules", count("*")),
        "churn_auc": query_scalar("churn_model_comparison", F.max("auc")),
        "best_mape": query_scalar("forecast_comparison", F.min("mape")),
    }
    headline_df = single_row_df(output.spark).select(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    output.table("headline").replace(headline_df)
