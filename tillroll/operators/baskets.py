"""Basket operators. A basket is the set of distinct products on an invoice; large baskets are never dropped."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    grouping,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillroll.functions.arithmetic import integer_divide, safe_divide, sum_if
from tillroll.operators.lookups import lookup_join
from tillroll.sources.scratch import materialise

OVERSIZE_ITEMS = 100

# Invoices with more lines than this are salted, so no single task collects them to compute basket size.
MAX_LINES_PER_PART = 10_000


class MiningBaskets(NamedTuple):
    """Baskets encoded as item IDs, with the product lookup, total basket count and minimum support count."""

    rows: DataFrame
    products: DataFrame
    total: int
    min_count: int


def collect_sorted_set(col_name: str) -> Column:
    """Collect a group's distinct non-null values in ascending order, deduplicating before the shuffle."""
    return sort_array(collect_set(col_name))


def build_baskets(sales: DataFrame, oversize_items: int = OVERSIZE_ITEMS) -> DataFrame:
    """Collect each invoice's sorted ``stock_codes``. Oversized baskets are flagged, not truncated."""
    return (
        sales.groupBy("invoice")
        .agg(collect_sorted_set("stock_code").alias("stock_codes"))
        .withColumn("item_count", size("stock_codes"))
        .withColumn("is_oversize", col("item_count") > oversize_items)
    )


def min_basket_count(
    total_baskets: int, min_support: Fraction, min_baskets: int = 1
) -> int:
    """Return the minimum basket count that meets ``min_support`` and ``min_baskets``, using exact arithmetic."""
    return max(math.ceil(total_baskets * min_support), min_baskets)


def find_candidate_items(sales: DataFrame, min_count: int) -> DataFrame:
    """Return the ``stock_code`` and ``item`` ID, rarest first, of each product with at least ``min_count`` lines.

    A product's line count is an upper bound on its basket count, so no frequent item is pruned. At most
    (lines per basket / support) products qualify, regardless of data volume. This also bounds the
    size of a basket of candidate items.
    """
    return _assign_item_ids(sales.groupBy("stock_code").count(), min_count)


def prepare_mining_baskets(
    sales: DataFrame, min_support: Fraction, min_baskets: int = 1
) -> MiningBaskets:
    """Encode baskets for mining frequent itemsets that meet both ``min_support`` and ``min_baskets``."""
    counts = materialise(_count_lines_and_baskets(sales))
    total_baskets = counts.agg(sum_if(col("of_baskets"), "count")).first()[0]
    min_count = min_basket_count(total_baskets, min_support, min_baskets)
    products = _assign_item_ids(counts.filter(~col("of_baskets")), min_count)
    baskets = (
        lookup_join(sales, products, "stock_code")
        .groupBy("invoice")
        .agg(collect_sorted_set("item").alias("items"))
    )
    return MiningBaskets(baskets.select("items"), products, total_baskets, min_count)


def with_codes(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Add the stock codes ``code_a`` and ``code_b`` for the IDs ``item_a`` and ``item_b``."""
    return pairs.join(products.toDF("code_a", "item_a"), "item_a").join(
        products.toDF("code_b", "item_b"), "item_b"
    )


def compute_basket_sizes(sales: DataFrame) -> DataFrame:
    """Count distinct products per invoice. Skewed invoices span several rows, whose ``product_count`` must be summed."""
    salted_baskets = _build_salted_baskets(sales, _find_skewed_invoices(sales))
    return salted_baskets.select("invoice", col("size").alias("product_count"))


def compute_product_support(sales: DataFrame) -> DataFrame:
    """Compute each product's basket count, support, single-item basket count and mean basket size."""
    skewed_invoices = _find_skewed_invoices(sales)
    salted_baskets = _build_salted_baskets(sales, skewed_invoices)
    if not skewed_invoices.isEmpty():
        salted_baskets = materialise(salted_baskets)
        sizes = (
            salted_baskets.filter(col("part_count") > 1)
            .groupBy("invoice")
            .agg(F.sum("size").alias("whole_size"))
        )
        salted_baskets = lookup_join(
            salted_baskets, sizes, "invoice", "left"
        ).withColumn("size", coalesce("whole_size", "size"))

    counts_by_size = materialise(
        salted_baskets.withColumn("stock_code", explode("codes"))
        .groupBy("stock_code", "size")
        .count()
    )
    baskets_per_size = counts_by_size.groupBy("size").agg(
        integer_divide(F.sum("count"), "size").alias("baskets")
    )
    products = counts_by_size.groupBy("stock_code").agg(
        F.sum("count").alias("basket_count"),
        sum_if(col("size") == 1, "count").alias("solo_count"),
        safe_divide(F.sum(col("size") * col("count")), F.sum("count")).alias(
            "avg_basket_size"
        ),
    )
    support = safe_divide(
        "basket_count", baskets_per_size.agg(F.sum("baskets")).scalar()
    )
    return products.select(
        "stock_code",
        "basket_count",
        support.alias("support"),
        "solo_count",
        "avg_basket_size",
    )


def _count_lines_and_baskets(sales: DataFrame) -> DataFrame:
    """Count lines per product and total invoices in one scan. ``of_baskets`` flags the invoice total row."""
    grouping_sets = sales.groupingSets(
        [["stock_code"], ["invoice"]], "stock_code", "invoice"
    )
    line_counts = grouping_sets.agg(
        count("*").alias("lines"), (grouping("stock_code") == 1).alias("of_baskets")
    )
    weight = when(col("of_baskets"), 1).otherwise(col("lines"))
    return line_counts.groupBy("of_baskets", "stock_code").agg(
        F.sum(weight).alias("count")
    )


def _assign_item_ids(line_counts: DataFrame, min_count: int) -> DataFrame:
    products = line_counts.filter(col("count") >= min_count).orderBy(
        "count", "stock_code"
    )
    return materialise(
        products.select("stock_code", monotonically_increasing_id().alias("item"))
    )


def _find_skewed_invoices(sales: DataFrame) -> DataFrame:
    """Return invoices exceeding ``MAX_LINES_PER_PART``, with their number of salt buckets as ``part_count``."""
    part_counts = sales.groupBy("invoice").agg(
        ceil(count("*") / MAX_LINES_PER_PART).alias("part_count")
    )
    return materialise(part_counts.filter(col("part_count") > 1))


def _build_salted_baskets(sales: DataFrame, skewed_invoices: DataFrame) -> DataFrame:
    """Collect each invoice's distinct ``codes`` and their ``size``, salting skewed invoices across several rows."""
    salt = pmod(xxhash64("stock_code"), col("part_count")).alias("part")
    return (
        lookup_join(sales, skewed_invoices, "invoice", "left")
        .groupBy("invoice", "part_count", salt)
        .agg(collect_set("stock_code").alias("codes"))
        .withColumn("size", size("codes").cast("bigint"))
    )
