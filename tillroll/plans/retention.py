"""Jobs that analyse cohorts, repeat purchases and the customer lifecycle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.arithmetic import cast_to_doubles
from tillroll.operators import cohorts, customers, lifecycle
from tillroll.operators.cohorts import CohortGrid
from tillroll.operators.orders import order_days
from tillroll.session import run_concurrently
from tillroll.sources.sales import read_sales
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Output


def cohort_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention by first-purchase cohort, excluding the left-truncated first cohort.

    Returns one row per cohort and month with at least one purchase. Customers who bought in the first month
    of the data are excluded because most of them are not actually new.
    """
    return write_retention(
        materialise(order_days(read_sales(spark, data_dir))), Output(spark, output_dir)
    )


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each cohort's first year of retention into a matrix for a heat map.

    Columns ``m0`` to ``m12`` hold the retention rate: 0 if no customers were active, null if not yet observed.
    """
    return _build_cohort_grid(spark, data_dir).matrix()


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value as cumulative revenue per acquired customer, by cohort and month offset.

    Every month up to the end of the data has a row. The left-truncated first cohort is excluded.
    """
    return (
        _build_cohort_grid(spark, data_dir)
        .lifetime_value()
        .withColumns(cast_to_doubles("revenue", "cumulative_revenue"))
    )


def left_truncation_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the left-truncated first cohort overstates new-customer retention.

    Returns one row per month offset from 1 to 12. ``inflation`` is the ratio of the first cohort's retention
    rate to that of the later cohorts.
    """
    return _build_cohort_grid(spark, data_dir).truncation_bias()


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repurchase rate of known customers and the revenue share of repeat customers.

    A repeat customer has at least two invoices. ``later_day_rate`` also requires two distinct purchase dates,
    which excludes split orders.
    """
    return customers.compute_repurchase_stats(read_sales(spark, data_dir))


def lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who reach their 1st, 2nd, 3rd, 5th and 10th order.

    Returns one row per stage, with the conversion rate from the previous stage and the median days since
    the first order.
    """
    return lifecycle.compute_funnel(read_sales(spark, data_dir))


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate new customers' time to second purchase, accounting for right censoring.

    Returns one row per duration in days. ``still_waiting`` is the Kaplan-Meier estimate of the share of
    customers who have not repurchased by then.
    """
    return lifecycle.compute_second_purchase_survival(read_sales(spark, data_dir))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's active customers into new, retained and returning, and count those who lapsed.

    Retained and lapsed are relative to the previous month. ``active_12m`` counts the customers active in the
    trailing 12 months.
    """
    return lifecycle.compute_monthly_customer_flow(
        cohorts.compute_monthly_activity(read_sales(spark, data_dir))
    )


def write_retention(days: DataFrame, output: Output) -> DataFrame:
    """Overwrite the retention, cohort, repurchase and funnel tables from materialised ``order_days``.

    Returns the cohort retention DataFrame.
    """
    activity_df = cohorts.compute_monthly_activity(days)
    retention_df, *_ = run_concurrently(
        output.spark,
        [
            lambda: output.table("cohort_retention").replace(
                CohortGrid.from_activity(activity_df).retention()
            ),
            partial(
                output.table("customer_cohorts").replace,
                cohorts.customer_cohorts(activity_df),
            ),
            partial(
                output.table("repurchase_rate").replace,
                customers.compute_repurchase_stats(days),
            ),
            partial(
                output.table("lifecycle_funnel").replace, lifecycle.compute_funnel(days)
            ),
        ],
    )
    return retention_df


def _build_cohort_grid(spark: SparkSession, data_dir: str) -> CohortGrid:
    return CohortGrid.from_activity(
        cohorts.compute_monthly_activity(read_sales(spark, data_dir))
    )
