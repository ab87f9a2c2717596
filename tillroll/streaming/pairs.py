"""Streaming job that maintains product pair co-occurrence counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillroll.functions.arithmetic import exact_product, safe_divide
from tillroll.operators.baskets import min_basket_count, collect_sorted_set
from tillroll.operators.cooccurrence import count_cooccurrences
from tillroll.operators.lookups import lookup_join
from tillroll.operators.rules import MIN_SUPPORT
from tillroll.sources.sales import stream_feed_sales
from tillroll.sources.tables import Output
from tillroll.streaming.runner import Flow, run_flows
from tillroll.streaming.sightings import deduplicate_stream

MIN_SHARED_BASKETS = 2


def stream_pair_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the support and lift of product pairs as new order lines arrive.

    Returns one row per pair found in at least 1 in 500 baskets, with a minimum of two baskets. Lines of the same
    invoice are paired across micro-batches.
    """
    pair_counts = PairCounts(Output(spark, output_dir))
    running_counts = _running_counts(stream_feed_sales(spark, data_dir))
    run_flows(
        spark, Flow(running_counts, pair_counts.log, pair_counts.add), interval=interval
    )
    return pair_counts.frequent_pairs()


def _running_counts(sales: DataFrame) -> DataFrame:
    """Emit each new (invoice, product), plus null-invoice rows with the per-product and overall ``basket_count``."""
    basket_keys = sales.select(
        "invoice", explode(array("stock_code", lit(None))).alias("stock_code")
    )
    stack_expr = "stack(3, invoice, stock_code, 1, NULL, stock_code, 1, NULL, NULL, 0) AS (invoice, stock_code, baskets)"
    return (
        deduplicate_stream(basket_keys, *basket_keys.columns)
        .selectExpr(stack_expr)
        .filter(isnull("invoice") | isnotnull("stock_code"))
        .groupBy("invoice", "stock_code")
        .agg(F.sum("baskets").alias("basket_count"))
    )


class PairCounts:
    """Manages the tables that back the streaming pair counts.

    A pair can only be frequent if both its products are (the Apriori property), so pairs are counted only among
    ``tracked`` products. A product is tracked from the batch in which it becomes frequent, when its
    earlier baskets are backfilled from the ``log``, until it falls below half the minimum support. This keeps
    the counts exact at all times, and the number of stored pairs does not grow with the length of the stream.
    """

    def __init__(self, output: Output):
        self.log = output.table("live_baskets/log")
        self.tracked = output.table("live_baskets/tracked_products")
        self.pairs = output.table("live_baskets/pair_counts")

    def add(self, batch_df: DataFrame, label: str) -> None:
        """Update the tracked products and pair counts from a micro-batch of running counts."""
        total, *invoice_range = batch_df.agg(
            F.max("basket_count"), F.min("invoice"), F.max("invoice")
        ).first()
        if total is None and self.pairs.exists():
            return
        tracked = self.tracked.replace(self._now_tracked(batch_df, total or 0), label)
        counts = self._pair_increments(batch_df.dropna(), tracked, invoice_range)
        if self.pairs.exists():
            codes = tracked.select("stock_code")
            existing = (
                self.pairs.read()
                .join(codes.toDF("code_a"), "code_a")
                .join(codes.toDF("code_b"), "code_b")
            )
            grouped = counts.unionByName(existing).groupBy("code_a", "code_b")
            counts = grouped.agg(F.sum("pair_count").alias("pair_count"))
        self.pairs.replace(counts, label)

    def frequent_pairs(self) -> DataFrame:
        """Return the currently frequent pairs with their support and lift."""
        total = self.tracked.read().agg(F.max("basket_total")).first()[0] or 0
        products = self.tracked.read().select("stock_code", "basket_count")
        return (
            self.pairs.read()
            .filter(
                col("pair_count")
                >= min_basket_count(total, MIN_SUPPORT, MIN_SHARED_BASKETS)
            )
            .join(products.toDF("code_a", "count_a"), "code_a")
            .join(products.toDF("code_b", "count_b"), "code_b")
            .select(
                "code_a",
                "code_b",
                "pair_count",
                safe_divide("pair_count", total).alias("support"),
                safe_divide(
                    exact_product("pair_count", total),
                    exact_product("count_a", "count_b"),
                ).alias("lift"),
            )
        )

    def _now_tracked(self, batch_df: DataFrame, total: int) -> DataFrame:
        products = batch_df.filter(
            isnull("invoice") & isnotnull("stock_code")
        ).withColumn("is_new", lit(True))
        if self.tracked.exists():
            existing = self.tracked.read().withColumn("is_new", lit(False))
            products = products.unionByName(existing, allowMissingColumns=True)
        min_count = min_basket_count(total, MIN_SUPPORT, MIN_SHARED_BASKETS)
        return (
            products.groupBy("stock_code")
            .agg(
                F.max("basket_count").alias("basket_count"),
                F.min("is_new").alias("is_new"),
            )
            .filter(
                col("basket_count")
                >= when(col("is_new"), min_count).otherwise(min_count / 2)
            )
            .withColumn("basket_total", lit(total).cast("long"))
        )

    def _pair_increments(
        self, new_items: DataFrame, tracked: DataFrame, invoice_range: list[str]
    ) -> DataFrame:
        """Compute pair count deltas: the current pairs of each updated basket minus its previous pairs."""
        log_df, newly_tracked = self.log.read().dropna(), tracked.filter("is_new")
        if newly_tracked.isEmpty():
            # Min/max statistics let Spark skip files whose invoices all lie outside the batch's range.
            log_df = log_df.filter(col("invoice").between(*invoice_range))
        items, batch_items = (
            lookup_join(df, tracked, "stock_code", "left_semi")
            for df in (log_df, new_items)
        )
        added_items = batch_items.unionByName(
            lookup_join(items, newly_tracked, "stock_code", "left_semi")
        )
        updated_baskets = (
            items.join(added_items.select("invoice").distinct(), "invoice", "left_semi")
            .unionByName(
                added_items.withColumn("gained_code", col("stock_code")),
                allowMissingColumns=True,
            )
            .groupBy("invoice")
            .agg(
                collect_sorted_set("stock_code").alias("now"),
                collect_set("gained_code").alias("gained"),
            )
            .select("now", array_except("now", "gained").alias("before"))
        )
        sign = when(col("group") == "now", 1).otherwise(-1)
        return (
            count_cooccurrences(updated_baskets.unpivot([], None, "group", "items"))
            .filter(col("item_a") != col("item_b"))
            .groupBy(col("item_a").alias("code_a"), col("item_b").alias("code_b"))
            .agg(F.sum(sign * col("basket_count")).alias("pair_count"))
            .filter(col("pair_count") > 0)
        )
