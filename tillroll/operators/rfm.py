"""RFM (recency, frequency, monetary) scoring, customer segmentation and segment-level analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    datediff,
    desc,
    explode,
    lit,
    percentile_approx,
    posexplode,
    unix_date,
    when,
)

from tillroll.functions.arithmetic import safe_divide, share_of_total, tile
from tillroll.functions.dates import to_date, start_of_day
from tillroll.functions.labels import first_match
from tillroll.functions.sketches import QUANTILE_ACCURACY
from tillroll.operators.cleaning import known
from tillroll.operators.customers import aggregate_customer_totals
from tillroll.operators.lookups import lookup_join
from tillroll.operators.ordering import with_running_sums, top_per_group, with_rank
from tillroll.operators.orders import order_days
from tillroll.sources.scratch import materialise

SCORE_LEVELS = 5
HIGH_SCORE = 4
SCORES = ("r_score", "f_score", "m_score")

# A segment code has one digit each for recency, frequency and monetary value: 1 where the score is high.
SEGMENT_NAMES = {
    "111": "champions",
    "110": "loyal_small",
    "101": "big_recent",
    "100": "new",
    "011": "must_win_back",
    "010": "fading_regular",
    "001": "lapsed_big",
    "000": "dormant",
}
CORE_SEGMENT = "111"


def with_scores(
    customers: DataFrame, by: Sequence[str] = (), levels: int = SCORE_LEVELS
) -> DataFrame:
    """Score ``last_date``, ``frequency`` and ``monetary`` by exact rank into equal-sized buckets (1 is worst).

    Ties are broken by customer id, so scores never depend on how the data is partitioned. The three
    metrics are unpivoted so that their rankings share one distributed sort.
    """
    metrics = [unix_date("last_date"), col("frequency"), col("monetary")]
    unpivoted = customers.select(
        "*", posexplode(array(*metrics)).alias("measure", "value")
    )
    ranked = with_running_sums(
        unpivoted, ["value", "customer_id"], [*by, "measure"], customers=1
    )
    score = tile(col("customers_before"), col("customers_total"), levels)
    return ranked.groupBy(*customers.columns).agg(
        *[
            F.max(when(col("measure") == index, score)).alias(name)
            for index, name in enumerate(SCORES)
        ]
    )


def with_approximate_scores(
    customers: DataFrame, levels: int = SCORE_LEVELS
) -> DataFrame:
    """Score materialised customers by approximate quantiles, avoiding a sort. Equal values get equal scores."""
    metrics = [unix_date("last_date"), col("frequency"), col("monetary").cast("double")]
    probabilities = [level / levels for level in range(1, levels)]
    quantiles = [
        percentile_approx(metric, probabilities, QUANTILE_ACCURACY)
        for metric in metrics
    ]
    boundaries = customers.agg(*quantiles).first()
    return customers.withColumns(
        {
            name: sum(
                [(metric > cutoff).cast("int") for cutoff in cutoffs or []], lit(1)
            )
            for name, metric, cutoffs in zip(SCORES, metrics, boundaries, strict=True)
        }
    )


def with_segment(scored: DataFrame, high_threshold: int = HIGH_SCORE) -> DataFrame:
    """Add the ``segment`` code and ``segment_name`` derived from the RFM scores."""
    segment = concat(
        *[when(col(name) >= high_threshold, "1").otherwise("0") for name in SCORES]
    )
    segment_name = first_match(
        (name, col("segment") == code) for code, name in SEGMENT_NAMES.items()
    )
    return scored.withColumn("segment", segment).withColumn(
        "segment_name", segment_name
    )


def segments(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the totals, RFM scores and segment of each identified customer."""
    return with_segment(
        with_scores(aggregate_customer_totals(known(sales), by).drop("first_date"), by)
    )


def segment_shares(segmented: DataFrame) -> DataFrame:
    """Aggregate customer count and revenue per segment, with their shares among identified customers."""
    return (
        segmented.groupBy("segment")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("monetary").alias("revenue"),
            avg("frequency").alias("avg_frequency"),
        )
        .withColumns(
            {
                "customer_share": share_of_total("customer_count"),
                "revenue_share": share_of_total("revenue"),
            }
        )
    )


def compute_segment_migration(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Aggregate customers and revenue by segment at ``start`` and at ``end``; new customers start in 'none'."""
    snapshot_flags = when(
        col("invoice_ts") < start_of_day(start), lit([False, True])
    ).otherwise(lit([True]))
    snapshots = order_days(
        sales.filter(col("invoice_ts") < start_of_day(end))
    ).withColumn("at_end", explode(snapshot_flags))
    at_end = col("at_end")
    monetary = col("monetary")
    transitions = (
        segments(snapshots, by=["at_end"])
        .groupBy("customer_id")
        .agg(
            coalesce(F.max(when(~at_end, col("segment"))), lit("none")).alias(
                "from_segment"
            ),
            F.max(when(at_end, col("segment"))).alias("to_segment"),
            F.sum(when(at_end, monetary).otherwise(-monetary)).alias("revenue_between"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("revenue_between").alias("revenue_between"),
        )
    )
    from_share = safe_divide(
        "customer_count",
        F.sum("customer_count").over(Window.partitionBy("from_segment")),
    )
    return transitions.select(
        "from_segment",
        "to_segment",
        "customer_count",
        from_share.alias("from_share"),
        "revenue_between",
    )


def product_affinity(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return each segment's top ``count`` products by buyer count, comparing segment and overall penetration."""
    customer_segments = materialise(segments(sales).select("customer_id", "segment"))
    segment_sizes = customer_segments.groupBy("segment").agg(
        F.count("*").alias("segment_size")
    )
    customer_products = known(sales).select("customer_id", "stock_code").distinct()
    buyer_counts = (
        lookup_join(
            customer_products, customer_segments, "customer_id", keys_from=sales
        )
        .groupBy("segment", "stock_code")
        .agg(F.count("*").alias("buyer_count"))
        .withColumn(
            "all_buyers", F.sum("buyer_count").over(Window.partitionBy("stock_code"))
        )
    )
    penetration = safe_divide("buyer_count", "segment_size")
    overall_penetration = safe_divide(
        "all_buyers", customer_segments.agg(F.count("*")).scalar()
    )
    return (
        top_per_group(
            buyer_counts,
            "product_rank",
            [desc("buyer_count"), "stock_code"],
            ["segment"],
            count,
        )
        .join(segment_sizes, "segment")
        .select(
            "segment",
            "product_rank",
            "stock_code",
            "buyer_count",
            penetration.alias("penetration"),
            safe_divide(penetration, overall_penetration).alias("affinity"),
        )
    )


def winback_targets(sales: DataFrame, on_sale_days: int = 90) -> DataFrame:
    """Rank lapsed high-value customers by revenue, each with their most frequently ordered active product.

    A product is active if it last sold fewer than ``on_sale_days`` days before the latest sale in the data.
    """
    lapsed = segments(sales).filter(
        (col("m_score") >= HIGH_SCORE) & (col("r_score") < HIGH_SCORE)
    )
    targets = materialise(
        lapsed.select("customer_id", col("monetary").alias("revenue"), "last_date")
    )
    last_sold = materialise(
        sales.groupBy("stock_code").agg(to_date(F.max("invoice_ts")).alias("day"))
    )
    active_products = last_sold.filter(
        datediff(last_sold.agg(F.max("day")).scalar(), "day") < on_sale_days
    )
    target_sales = lookup_join(
        sales, targets.select("customer_id"), "customer_id", "left_semi"
    )
    eligible_sales = lookup_join(
        target_sales,
        active_products.select("stock_code"),
        "stock_code",
        "left_semi",
        keys_from=sales,
    )
    order_counts = eligible_sales.groupBy("customer_id", "stock_code").agg(
        count_distinct("invoice").alias("order_count")
    )
    top_products = top_per_group(
        order_counts, "choice", [desc("order_count"), "stock_code"], ["customer_id"], 1
    )
    return (
        with_rank(targets, "list_rank", [desc("revenue"), "customer_id"])
        .join(top_products, "customer_id", "left")
        .select(
            "customer_id",
            "list_rank",
            "revenue",
            "last_date",
            col("stock_code").alias("offer_code"),
        )
    )
