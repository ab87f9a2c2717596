"""Validate the expected findings of a retail report against the data.

A written conclusion can become outdated without raising an error, so each finding is defined as a
metric and a threshold that the metric must exceed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when

from tillroll.functions.arithmetic import safe_divide
from tillroll.operators import cohorts, customers, forecasting, orders, series
from tillroll.operators.spines import single_row_df


class Finding(NamedTuple):
    """A named threshold check. ``evidence`` holds the metric in one column and at most one row."""

    name: str
    threshold: float
    evidence: DataFrame


def evaluate_findings(order_days: DataFrame) -> DataFrame:
    """Return one row per finding from materialised ``order_days``. ``holds`` is null if data is insufficient."""
    finding_structs = [
        struct(
            lit(name).alias("finding"),
            evidence.scalar().alias("measured"),
            lit(threshold).alias("threshold"),
        )
        for name, threshold, evidence in _build_findings(order_days)
    ]
    results = (
        single_row_df(order_days.sparkSession)
        .select(array(*finding_structs).alias("rows"))
        .select(inline("rows"))
    )
    return results.withColumn("holds", col("measured") > col("threshold"))


def _build_findings(order_days: DataFrame) -> list[Finding]:
    top_quintile = customers.compute_top_customer_shares(order_days, [20])
    order_value = col("order_value").cast("double")
    anonymous_value = when(~col("is_known"), order_value)
    known_value = when(col("is_known"), order_value)
    bias = cohorts.CohortGrid.from_activity(
        cohorts.compute_monthly_activity(order_days)
    ).truncation_bias()
    forecast_errors = forecasting.select_best_methods(
        series.build_revenue_series(order_days)
    )
    return [
        Finding(
            "top_fifth_brings_most_revenue", 0.5, top_quintile.select("revenue_share")
        ),
        Finding(
            "anonymous_orders_are_dearer",
            1.0,
            orders.orders(order_days).agg(
                safe_divide(avg(anonymous_value), avg(known_value))
            ),
        ),
        Finding(
            "most_customers_order_again",
            0.5,
            customers.compute_repurchase_stats(order_days).select("repurchase_rate"),
        ),
        Finding("first_cohort_flatters_retention", 1.0, bias.agg(avg("inflation"))),
        Finding(
            "trend_misses_more_than_last_year",
            1.0,
            forecast_errors.select(safe_divide("trend_mape", "naive_mape")),
        ),
    ]
