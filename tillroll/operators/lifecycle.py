"""Customer lifecycle metrics: repeat purchases, retention, churn and reactivation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    get,
    lag,
    lead,
    least,
    lit,
    median,
    product,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.functions.arithmetic import coalesce_to_zero, safe_divide, sum_if
from tillroll.functions.dates import (
    MONTHS_PER_YEAR,
    to_date,
    month_from_number,
    month_number,
)
from tillroll.operators.cleaning import known
from tillroll.operators.customers import aggregate_customer_orders
from tillroll.operators.ordering import top_per_group
from tillroll.operators.series import get_month_span, build_month_spine
from tillroll.operators.spines import reindex_by_key
from tillroll.sources.scratch import materialise

FUNNEL_STAGES = (1, 2, 3, 5, 10)
INACTIVITY_DAYS = 180


def compute_funnel(
    sales: DataFrame, stages: Sequence[int] = FUNNEL_STAGES
) -> DataFrame:
    """Count the customers who reach each order number, with the median days since their first order.

    Only each customer's first few orders are shuffled, and the median keeps one counter per distinct
    number of days. The final windows process only one row per stage.
    """
    order_dates = aggregate_customer_orders(known(sales)).select(
        "customer_id", to_date("first_ts").alias("day")
    )
    first_day = F.min("day").over(Window.partitionBy("customer_id"))
    stage_stats = (
        top_per_group(order_dates, "min_orders", ["day"], ["customer_id"], max(stages))
        .withColumn("days", datediff("day", first_day))
        .groupBy("min_orders")
        .agg(count("*").alias("customer_count"), median("days").alias("median_days"))
    )
    stage_window = Window.orderBy("min_orders")
    return (
        reindex_by_key(stage_stats, "min_orders", stages)
        .withColumns(coalesce_to_zero("customer_count"))
        .select(
            "min_orders",
            "customer_count",
            safe_divide(
                "customer_count", first("customer_count").over(stage_window)
            ).alias("share_of_all"),
            safe_divide(
                "customer_count", lag("customer_count").over(stage_window)
            ).alias("step_conversion"),
            "median_days",
        )
    )


def compute_second_purchase_survival(sales: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for the time to a second purchase day.

    Customers who have not repurchased are right-censored at the end of the data rather than dropped
    or treated as churned. The first month's cohort is excluded because its true first purchase dates
    are unknown. Each window partition holds at most one row per calendar day.
    """
    purchase_days = sales.select("customer_id", to_date().alias("day")).distinct()
    visit_number = row_number().over(Window.partitionBy("customer_id").orderBy("day"))
    customer_dates = materialise(
        purchase_days.withColumn("visit", visit_number)
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_day"),
            F.min(when(col("visit") == 2, col("day"))).alias("second_day"),
            F.max("day").alias("last_day"),
        )
    )
    first_month, end_date = customer_dates.agg(
        month_number(F.min("first_day")), F.max("last_day")
    ).first()
    event_counts = (
        known(customer_dates)
        .filter(month_number("first_day") > lit(first_month))
        .groupBy(
            datediff(coalesce("second_day", lit(end_date)), "first_day").alias(
                "wait_days"
            )
        )
        .agg(
            count("second_day").alias("repurchased"),
            count_if(col("second_day").isNull()).alias("censored"),
        )
    )
    at_risk = F.sum(col("repurchased") + col("censored")).over(
        Window.orderBy(desc("wait_days"))
    )
    survival_probability = product(1 - safe_divide("repurchased", "at_risk")).over(
        Window.orderBy("wait_days")
    )
    risk_table = event_counts.select(
        "wait_days", at_risk.alias("at_risk"), "repurchased", "censored"
    )
    return risk_table.withColumn("still_waiting", survival_probability)


def silences(sales: DataFrame, inactivity_days: int = INACTIVITY_DAYS) -> DataFrame:
    """List each known customer's purchase gaps longer than ``inactivity_days`` as ``silences``. Supports streaming.

    Each gap has a ``return_date``, ``previous_date`` and ``silent_days``. State per customer is bounded
    by the number of calendar days.
    """
    days = col("days")

    def build_gap(day: Column, index: Column) -> Column:
        previous_day = get(days, index - 1)
        gap = {
            "return_date": day,
            "previous_date": previous_day,
            "silent_days": datediff(day, previous_day),
        }
        return struct(*[value.alias(name) for name, value in gap.items()])

    long_gaps = F.filter(
        transform(days, build_gap), lambda gap: gap["silent_days"] > inactivity_days
    )
    purchases = (
        known(sales)
        .groupBy("customer_id")
        .agg(sort_array(collect_set(to_date())).alias("days"))
    )
    return purchases.select("customer_id", long_gaps.alias("silences"))


def compute_monthly_customer_flow(activity: DataFrame) -> DataFrame:
    """Count new, retained, returning, lapsed and trailing-twelve-month active customers per month.

    ``activity`` comes from ``cohorts.compute_monthly_activity``. Each active month is forward-filled until
    the customer's next one, for at most a year, which reduces the rolling distinct count to a sum.
    """
    month = col("month")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    pattern_counts = materialise(
        activity.select(
            "customer_id",
            "month",
            least(month - lag("month").over(customer_window), lit(2)).alias("gap"),
            (month == col("cohort")).alias("is_new"),
            least(
                lead("month").over(customer_window) - month, lit(MONTHS_PER_YEAR)
            ).alias("reach"),
        )
        .groupBy("month", "gap", "is_new", "reach")
        .agg(count("customer_id").alias("customers"))
    )
    span = get_month_span(pattern_counts)
    is_active = col("age") == 0
    count_conditions = {
        "active_count": is_active,
        "new_count": is_active & col("is_new"),
        "retained_count": is_active & (col("gap") == 1),
        "returning_count": is_active & (col("gap") > 1) & ~col("is_new"),
        "lapsed_count": col("age") == 1,
        "active_12m": lit(True),
    }
    monthly_counts = (
        pattern_counts.withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy((month + col("age")).alias("month"))
        .agg(
            *[
                sum_if(condition, "customers").alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    return (
        build_month_spine(activity.sparkSession, span)
        .join(monthly_counts, "month", "left")
        .withColumns(coalesce_to_zero(*count_conditions))
        .select(
            month_from_number("month").alias("month_start"),
            *count_conditions,
            (month == span.first).alias("is_truncated")
        )
    )
