"""Cohort analysis, grouping customers by the month of their first purchase.

Customers active in the dataset's first month appear new, although most have purchased before. That
cohort is left-truncated and would inflate retention, so the reports exclude it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from tillroll.functions.arithmetic import coalesce_to_zero, safe_divide, sum_if
from tillroll.functions.dates import month_from_number, month_number
from tillroll.functions.lines import is_known
from tillroll.operators.cleaning import known
from tillroll.operators.series import MonthSpan, get_month_span
from tillroll.operators.spines import reindex_by_key
from tillroll.sources.scratch import materialise


def compute_monthly_activity(sales: DataFrame) -> DataFrame:
    """Return one row per customer and active ``month``, with its ``revenue`` and the customer's ``cohort``.

    Anonymous sales are aggregated into one row per month with a null cohort. Each customer has at most
    one row per month, so windows partitioned by customer are safe from skew.
    """
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        sales.groupBy("customer_id", month_number().alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("cohort", when(is_known(), first_month))
    )


def customer_cohorts(activity: DataFrame) -> DataFrame:
    """Return each known customer's ``cohort_month`` from the output of ``compute_monthly_activity``."""
    first_months = known(activity).filter(col("month") == col("cohort"))
    return first_months.select(
        "customer_id", month_from_number("cohort").alias("cohort_month")
    )


@dataclass(frozen=True)
class CohortGrid:
    """Active customer count and revenue per cohort for every observed month since acquisition."""

    cells: DataFrame
    span: MonthSpan
    warmup_months: int

    @classmethod
    def from_activity(cls, activity: DataFrame, warmup_months: int = 1) -> CohortGrid:
        """Build the grid from the output of ``compute_monthly_activity``.

        Cohorts in the first ``warmup_months`` are treated as left-truncated.
        """
        cohort_totals = materialise(
            activity.groupBy("cohort", "month").agg(
                count("*").alias("active_count"), F.sum("revenue").alias("revenue")
            )
        )
        span = get_month_span(cohort_totals)
        month_spine = cohort_totals.filter(col("month") == col("cohort")).select(
            "cohort",
            col("active_count").alias("cohort_size"),
            explode(sequence("cohort", lit(span.last))).alias("month"),
        )
        cells = (
            month_spine.join(cohort_totals, ["cohort", "month"], "left")
            .withColumns(coalesce_to_zero("active_count", "revenue"))
            .withColumn("cohort_month", month_from_number("cohort"))
            .withColumn("month_offset", col("month") - col("cohort"))
        )
        return cls(cells, span, warmup_months)

    def true_cohorts(self) -> DataFrame:
        """Return the grid cells, excluding left-truncated cohorts."""
        return self.cells.filter(col("cohort") >= self.span.first + self.warmup_months)

    def retention(self) -> DataFrame:
        """Compute each cohort's retention rate for every month in which it has active customers."""
        return (
            self.true_cohorts()
            .filter(col("active_count") > 0)
            .select(
                "cohort_month",
                "month_offset",
                "cohort_size",
                "active_count",
                safe_divide("active_count", "cohort_size").alias("retention_rate"),
                (col("month") == self.span.last).alias("is_partial"),
            )
        )

    def matrix(self, max_offset: int = 12) -> DataFrame:
        """Pivot retention by month offset: 0 if no customer was active, null if the month is not yet observed."""
        offsets = list(range(max_offset + 1))
        return (
            self.true_cohorts()
            .groupBy("cohort_month", "cohort_size")
            .pivot("month_offset", offsets)
            .agg(F.max(safe_divide("active_count", "cohort_size")))
            .withColumnsRenamed({str(offset): f"m{offset}" for offset in offsets})
        )

    def lifetime_value(self) -> DataFrame:
        """Compute each cohort's monthly revenue, cumulative revenue and cumulative revenue per customer."""
        cumulative_revenue = F.sum("revenue").over(
            Window.partitionBy("cohort").orderBy("month")
        )
        return self.true_cohorts().select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "revenue",
            cumulative_revenue.alias("cumulative_revenue"),
            safe_divide(cumulative_revenue, "cohort_size").alias("value_per_customer"),
        )

    def truncation_bias(self, max_offset: int = 12) -> DataFrame:
        """Compute the retention ratio of left-truncated cohorts to later cohorts, using complete months only."""
        is_truncated = col("cohort") < self.span.first + self.warmup_months
        cohort_filters = {"first": is_truncated, "later": ~is_truncated}
        rates = (
            self.cells.filter(col("month") < self.span.last)
            .groupBy("month_offset")
            .agg(
                *[
                    sum_if(condition, "cohort_size").alias(f"{name}_size")
                    for name, condition in cohort_filters.items()
                ],
                *[
                    safe_divide(
                        sum_if(condition, "active_count"),
                        sum_if(condition, "cohort_size"),
                    ).alias(f"{name}_rate")
                    for name, condition in cohort_filters.items()
                ],
            )
        )
        return (
            reindex_by_key(rates, "month_offset", range(1, max_offset + 1))
            .withColumns(coalesce_to_zero("first_size", "later_size"))
            .withColumn("inflation", safe_divide("first_rate", "later_rate"))
        )
