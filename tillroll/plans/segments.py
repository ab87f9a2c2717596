"""Jobs that segment known customers by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillroll.functions.arithmetic import cast_to_doubles, safe_divide
from tillroll.operators import customers, learning, rfm, segment_rules
from tillroll.operators.cleaning import known
from tillroll.session import run_concurrently
from tillroll.sources.inputs import read_input
from tillroll.sources.sales import read_sales
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Output
from tillroll.validation import require_equal

MEASURES = ("recency_days", "frequency", "monetary")


def rfm_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every known customer from 1 to 5 on each RFM metric and assign one of eight segments.

    Scores are quintiles of recency, order count and revenue, with ties broken by customer ID. ``segment``
    has one digit per score, which is 1 where the score is 4 or 5.
    """
    return write_segments(
        read_sales(spark, data_dir), Output(spark, output_dir)
    ).withColumns(cast_to_doubles("monetary"))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's share of customers, known-customer revenue and total revenue including anonymous sales."""
    customer_totals_df = materialise(
        customers.aggregate_customer_totals(read_sales(spark, data_dir)).drop(
            "first_date"
        )
    )
    return rfm.segment_shares(
        rfm.with_segment(rfm.with_scores(known(customer_totals_df)))
    ).select(
        "segment",
        "customer_count",
        col("revenue").cast("double"),
        "customer_share",
        "revenue_share",
        safe_divide(
            "revenue", customer_totals_df.agg(F.sum("monetary")).scalar()
        ).alias("share_of_all_revenue"),
        "avg_frequency",
    )


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers against approximate quintile boundaries, so that equal values get the same score.

    This avoids a sort, but a metric with many ties, such as frequency, can leave a score unused.
    """
    customer_totals_df = materialise(
        customers.aggregate_customer_totals(known(read_sales(spark, data_dir))).drop(
            "first_date"
        )
    )
    return rfm.with_approximate_scores(customer_totals_df).withColumns(
        cast_to_doubles("monetary")
    )


def rfm_rule_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign customer segments from the ordered rule table, and report coverage gaps and unreachable rules.

    A rule matches when all three scores are within its bounds, and the lowest rule ID takes precedence.
    Customers with no matching rule are labelled 'unmatched'.
    """
    output = Output(spark, output_dir)
    rules_df = read_input(spark, data_dir, "segment_rules")
    scored_df, *_ = run_concurrently(
        spark,
        [
            partial(rfm.segments, read_sales(spark, data_dir)),
            partial(
                output.table("uncovered_scores").replace,
                segment_rules.uncovered_scores(rules_df),
            ),
            partial(
                output.table("dead_rules").replace, segment_rules.dead_rules(rules_df)
            ),
        ],
    )
    return segment_rules.apply_rules(
        scored_df.select("customer_id", *rfm.SCORES), rules_df
    )


def segment_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers matched and assigned by each segment rule, and flag unreachable rules."""
    rules_df = read_input(spark, data_dir, "segment_rules")
    return segment_rules.compute_rule_coverage(
        rfm.segments(read_sales(spark, data_dir)), rules_df
    )


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 12, 1),
    end: date = date(2025, 12, 1),
) -> DataFrame:
    """Compute customer transitions between segments from ``start`` to ``end``.

    Each segmentation uses only the sales before its date. Returns one row per transition with the customer
    count and their revenue between the two dates. New customers transition from 'none'.
    """
    return rfm.compute_segment_migration(
        read_sales(spark, data_dir), start, end
    ).withColumns(cast_to_doubles("revenue_between"))


def segment_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each segment's top ten products by penetration, with their lift over all customers.

    ``penetration`` is the share of the segment that bought the product, and ``affinity`` is the ratio of
    that share to the share among all known customers.
    """
    return rfm.product_affinity(read_sales(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into eight k-means clusters, as a data-driven alternative to the fixed segments.

    Returns one row per known customer. The features are the log-transformed, standardised RFM metrics.
    """
    rfm_df = customers.compute_rfm_metrics(read_sales(spark, data_dir)).select(
        "customer_id", *MEASURES
    )
    return learning.with_cluster(
        materialise(rfm_df.withColumns(cast_to_doubles("monetary"))), MEASURES
    )


def winback_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the win-back campaign list of lapsed high-value customers, each with a product to offer.

    Targets have a high monetary score but not a high recency score, and are ranked by revenue. The offer is
    the customer's most frequently ordered product among those sold in the last 90 days of the data.
    """
    targets_df = rfm.winback_targets(read_sales(spark, data_dir)).withColumns(
        cast_to_doubles("revenue")
    )
    return Output(spark, output_dir).table("winback_list").replace(targets_df)


def write_segments(sales: DataFrame, output: Output) -> DataFrame:
    """Overwrite ``customer_segments`` and ``segment_shares`` after validating exactly one segment per customer."""
    rfm_df = customers.compute_rfm_metrics(sales)

    def validate_one_segment_per_customer(written_df: DataFrame) -> None:
        counts = written_df.agg(
            count("*"), count_distinct("customer_id"), count("segment_name")
        ).first()
        require_equal(
            "rows, customers and segment names",
            tuple(counts),
            (rfm_df.count(),) * len(counts),
        )

    segmented_df = rfm.with_segment(rfm.with_scores(rfm_df))
    written_df = output.table("customer_segments").replace(
        segmented_df.select(
            "customer_id", *MEASURES, *rfm.SCORES, "segment", "segment_name"
        ),
        check=validate_one_segment_per_customer,
    )
    output.table("segment_shares").replace(rfm.segment_shares(written_df))
    return written_df
