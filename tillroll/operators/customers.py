"""Customer-level aggregates and revenue concentration metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, lit, when

from tillroll.functions.arithmetic import integer_divide, safe_divide, sum_if
from tillroll.functions.dates import to_date, days_since
from tillroll.functions.lines import is_known
from tillroll.operators.cleaning import known
from tillroll.operators.ordering import with_running_sums
from tillroll.sources.scratch import materialise

PARETO_PERCENT = 80


def aggregate_customer_orders(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``first_ts``, ``last_ts`` and ``amount`` per customer and invoice, with one row for anonymous sales.

    A shared invoice yields one row per customer. Pre-aggregating by order avoids skew by distributing
    a reseller's lines across all tasks.
    """
    return sales.groupBy(
        *by, "customer_id", when(is_known(), col("invoice")).alias("invoice")
    ).agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("amount").alias("amount"),
    )


def aggregate_customer_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``first_date``, ``last_date``, distinct orders (``frequency``) and revenue (``monetary``) per customer.

    Anonymous sales are aggregated into an extra row with a null ID, so the overall last trading day
    and total revenue can be derived from the result.
    """
    return (
        aggregate_customer_orders(sales, by)
        .groupBy(*by, "customer_id")
        .agg(
            to_date(F.min("first_ts")).alias("first_date"),
            to_date(F.max("last_ts")).alias("last_date"),
            count("invoice").alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )


def with_recency(customer_totals: DataFrame) -> DataFrame:
    """Filter materialised totals to known customers and add ``recency_days`` as of the day after the last trading day."""
    last_trading_day = customer_totals.agg(F.max("last_date")).scalar()
    return known(customer_totals).withColumn(
        "recency_days", days_since("last_date", last_trading_day)
    )


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for every known customer."""
    return with_recency(
        materialise(aggregate_customer_totals(sales).drop("first_date"))
    )


def compute_repurchase_stats(sales: DataFrame) -> DataFrame:
    """Return one row with the repeat customer count, repurchase rates and repeat share of known-customer revenue."""
    is_repeat = col("frequency") > 1
    is_later_day_repeat = is_repeat & (col("last_date") > col("first_date"))
    return aggregate_customer_totals(known(sales)).agg(
        count("*").alias("customer_count"),
        count_if(is_repeat).alias("repeat_count"),
        safe_divide(count_if(is_repeat), count("*")).alias("repurchase_rate"),
        safe_divide(count_if(is_later_day_repeat), count("*")).alias("later_day_rate"),
        safe_divide(sum_if(is_repeat, "monetary"), F.sum("monetary")).alias(
            "repeat_revenue_share"
        ),
    )


def compute_pareto_curve(sales: DataFrame) -> DataFrame:
    """Rank known customers by descending revenue, with cumulative customer and revenue shares."""
    rank = col("customers_before") + 1
    return _compute_cumulative_revenue(sales).select(
        "customer_id",
        "revenue",
        rank.alias("revenue_rank"),
        safe_divide(rank, "customers_total").alias("customer_share"),
        safe_divide(col("earned_before") + col("revenue"), "earned_total").alias(
            "cumulative_share"
        ),
        (col("earned_before") * 100 < col("earned_total") * PARETO_PERCENT).alias(
            "in_top_80"
        ),
    )


def compute_top_customer_shares(
    sales: DataFrame, percents: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Compute the share of known-customer revenue from the top N percent of customers, rounding their count up."""
    rank = col("customers_before") + 1
    cumulative_revenue = col("earned_before") + col("revenue")
    percents_at_rank = F.filter(
        lit(list(percents)),
        lambda p: integer_divide(col("customers_total") * p + 99, 100) == rank,
    )
    return _compute_cumulative_revenue(sales).select(
        explode(percents_at_rank).alias("top_percent"),
        rank.alias("customer_count"),
        cumulative_revenue.alias("revenue"),
        safe_divide(cumulative_revenue, "earned_total").alias("revenue_share"),
        col("revenue").alias("entry_revenue"),
    )


def _compute_cumulative_revenue(sales: DataFrame) -> DataFrame:
    customer_revenue = (
        known(sales).groupBy("customer_id").agg(F.sum("amount").alias("revenue"))
    )
    return with_running_sums(
        customer_revenue,
        [desc("revenue"), "customer_id"],
        customers=1,
        earned="revenue",
    )
