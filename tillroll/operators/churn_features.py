"""Point-in-time churn features and labels.

To prevent data leakage, both the customer population and the features are derived only from sales
before the cutoff date. Only the label uses later sales.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    pmod,
    stddev_pop,
    struct,
    when,
)

from tillroll.functions.arithmetic import safe_divide, sum_if
from tillroll.functions.dates import MONTHS_PER_YEAR, to_date, start_of_day
from tillroll.functions.labels import first_match
from tillroll.operators.cleaning import known
from tillroll.operators.customers import aggregate_customer_orders
from tillroll.validation import ValidationError

CUTOFF = date(2025, 6, 1)
HORIZON_MONTHS = 6
RECENT_MONTHS = 3
FOLDS = 5

BASIC_FEATURES = ("recency_days", "tenure_days", "frequency", "monetary")
MODEL_FEATURES = (*BASIC_FEATURES, "recent_orders", "yearly_orders")


def fold() -> Column:
    """Return the customer's fold, derived from the ID so that assignments are stable across runs."""
    return pmod("customer_id", lit(FOLDS)).cast("int")


def is_held_out() -> Column:
    """Return whether the customer is in the holdout set."""
    return fold() == 0


def before(sales: DataFrame, cutoff: date) -> DataFrame:
    """Filter to sales strictly before the cutoff date."""
    return sales.filter(col("invoice_ts") < start_of_day(cutoff))


def filter_to_horizon(
    sales: DataFrame, cutoff: date, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Filter to the sales needed for features and labels: those of known customers before the horizon ends."""
    return known(sales).filter(col("invoice_ts") < _add_months(cutoff, horizon_months))


def build_features_as_of(sales: DataFrame, cutoff: date) -> DataFrame:
    """Compute ``MODEL_FEATURES`` for every customer with a purchase before the cutoff."""
    orders = aggregate_customer_orders(known(before(sales, cutoff)))
    return orders.groupBy("customer_id").agg(
        datediff(lit(cutoff), to_date(F.max("last_ts"))).alias("recency_days"),
        datediff(lit(cutoff), to_date(F.min("first_ts"))).alias("tenure_days"),
        count("*").alias("frequency"),
        F.sum("amount").alias("monetary"),
        count_if(col("last_ts") >= _add_months(cutoff, -RECENT_MONTHS)).alias(
            "recent_orders"
        ),
        count_if(col("last_ts") >= _add_months(cutoff, -MONTHS_PER_YEAR)).alias(
            "yearly_orders"
        ),
    )


def labelled_features(
    sales: DataFrame, cutoff: date, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Build features as of the cutoff, with ``churned`` set to 1 for customers with no purchase within the horizon."""
    invoice_ts = col("invoice_ts")
    in_horizon = (invoice_ts >= start_of_day(cutoff)) & (
        invoice_ts < _add_months(cutoff, horizon_months)
    )
    retained = (
        known(sales)
        .filter(in_horizon)
        .select("customer_id", lit(0).alias("churned"))
        .distinct()
    )
    return (
        build_features_as_of(sales, cutoff)
        .join(retained, "customer_id", "left")
        .fillna({"churned": 1})
    )


def training_table(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build ``labelled_features`` for external use, adding product count, average order value and a test flag."""
    product_counts = (
        known(before(sales, cutoff))
        .groupBy("customer_id")
        .agg(count_distinct("stock_code").alias("products"))
    )
    return (
        labelled_features(sales, cutoff)
        .join(product_counts, "customer_id")
        .select(
            "customer_id",
            *BASIC_FEATURES,
            col("products").alias("product_count"),
            safe_divide("monetary", "frequency").alias("avg_order_value"),
            "recent_orders",
            is_held_out().alias("is_test"),
            "churned",
        )
    )


def check_no_leak(
    frame: DataFrame,
    build: Callable[[DataFrame, date], DataFrame],
    sales: DataFrame,
    cutoff: date,
) -> None:
    """Raise ``ValidationError`` unless ``build`` yields the same customers and features from pre-cutoff sales alone."""
    rebuilt = build(before(sales, cutoff), cutoff)
    compare_cols = [name for name in frame.columns if name != "churned"]
    combined = frame.withColumn("side", lit(1)).unionByName(
        rebuilt.withColumn("side", lit(-1))
    )
    mismatch_count = (
        combined.groupBy(*compare_cols)
        .agg(F.sum("side").alias("balance"))
        .filter(col("balance") != 0)
        .count()
    )
    if mismatch_count:
        raise ValidationError(
            f"{mismatch_count} feature rows depend on sales from {cutoff} on"
        )


def validate_cutoff_spacing(cutoffs: Sequence[date]) -> None:
    """Raise ``ValueError`` if a label horizon extends past the next cutoff, when its labels would not yet be known."""
    for earlier, later in pairwise(cutoffs):
        months = (
            (later.year - earlier.year) * MONTHS_PER_YEAR + later.month - earlier.month
        )
        if (months, later.day) < (HORIZON_MONTHS, earlier.day):
            raise ValueError(
                f"the cutoffs {earlier} and {later} are less than {HORIZON_MONTHS} months apart"
            )


def standardise_features(frame: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """Add z-scores, named by ``output_cols``, to a materialised DataFrame, using training set statistics only."""
    statistics = frame.filter(~is_held_out()).agg(
        *[
            struct(avg(value), stddev_pop(value), F.min(value) < F.max(value))
            for value in map(_as_double, output_cols)
        ]
    )
    z_scores = {
        output_col: (_as_double(feature) - mean) / stddev if has_variance else lit(0.0)
        for (feature, output_col), (mean, stddev, has_variance) in zip(
            output_cols.items(), statistics.first(), strict=True
        )
    }
    return frame.withColumns(z_scores)


def audit_late_arrivals(
    sales: DataFrame, feed_sales: DataFrame, cutoff: date
) -> DataFrame:
    """Summarise each customer's pre-cutoff sales, split into those available at the cutoff and late arrivals.

    The ``verdict`` is 'clean', 'feature_leak' if late-arriving lines would change the features, or
    'list_leak' if the customer appears only in late-arriving lines.
    """
    is_leaked = col("is_leaked")
    arrivals = before(
        sales.unionByName(feed_sales, allowMissingColumns=True), cutoff
    ).withColumn(
        "is_leaked", coalesce(col("sent_ts") >= start_of_day(cutoff), lit(False))
    )
    leak_status = first_match(
        [("clean", col("leaked_lines") == 0), ("list_leak", col("safe_orders") == 0)],
        default="feature_leak",
    )
    return (
        known(arrivals)
        .groupBy("customer_id", "invoice", "is_leaked")
        .agg(
            count("*").alias("lines"),
            F.sum("amount").alias("amount"),
            F.max("invoice_ts").alias("last_ts"),
        )
        .groupBy("customer_id")
        .agg(
            sum_if(is_leaked, "lines").alias("leaked_lines"),
            sum_if(is_leaked, "amount").alias("leaked_revenue"),
            sum_if(~is_leaked, "amount").alias("safe_revenue"),
            count_if(~is_leaked).alias("safe_orders"),
            F.max(when(~is_leaked, col("last_ts"))).alias("safe_last_ts"),
        )
        .withColumn("verdict", leak_status)
    )


def _add_months(day: date, months: int) -> Column:
    return add_months(lit(day), months).cast("timestamp_ntz")


def _as_double(name: str) -> Column:
    return col(name).cast("double")
