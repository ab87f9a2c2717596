"""Product display names, catalogue attributes and best-seller rankings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct, desc, lit, max_by

from tillroll.functions.arithmetic import safe_divide
from tillroll.functions.labels import (
    coalesce_to_unknown,
    normalize_code,
    normalize_name,
)
from tillroll.operators.ordering import top_per_group
from tillroll.sources.scratch import materialise


def get_latest_catalog_attribute(catalog: DataFrame, attribute: str) -> DataFrame:
    """Return ``attribute`` from the latest catalogue entry for each stock code, even if it is null."""
    return catalog.groupBy("stock_code").agg(
        max_by(attribute, "entry_id").alias(attribute)
    )


def resolve_display_names(lines: DataFrame) -> DataFrame:
    """Select each product's most frequent name after normalising case and whitespace, breaking ties by recency."""
    name_variants = materialise(
        lines.groupBy("stock_code", "description")
        .agg(count("*").alias("line_count"), F.max("invoice_ts").alias("last_ts"))
        .withColumns(
            {
                "product_code": normalize_code("stock_code"),
                "product_name": normalize_name("description"),
            }
        )
        .drop("description")
    )
    product_stats = name_variants.groupBy("product_code").agg(
        count_distinct("product_name").alias("name_count"),
        count_distinct("stock_code").alias("code_variants"),
        F.sum("line_count").alias("line_count"),
    )
    name_counts = (
        name_variants.dropna(subset="product_name")
        .groupBy("product_code", "product_name")
        .agg(F.sum("line_count").alias("uses"), F.max("last_ts").alias("last_ts"))
    )
    display_names = top_per_group(
        name_counts,
        "choice",
        [desc("uses"), desc("last_ts"), "product_name"],
        ["product_code"],
        1,
    )
    return product_stats.join(display_names, "product_code", "left").select(
        "product_code", "product_name", "name_count", "code_variants", "line_count"
    )


def get_best_sellers(sales: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by revenue and by units, each with its most frequent description.

    Products are ranked on simple sums first, so only the top products' lines are shuffled for the order counts.
    """
    product_totals = materialise(
        sales.groupBy("stock_code").agg(
            F.sum("amount").alias("revenue"), F.sum("quantity").alias("units")
        )
    )

    def get_top_products(metric: str) -> DataFrame:
        ranked = top_per_group(
            product_totals, "product_rank", [desc(metric), "stock_code"], [], top_n
        )
        return ranked.withColumn("metric", lit(metric))

    top_products = reduce(
        DataFrame.unionByName, map(get_top_products, ["revenue", "units"])
    )
    top_product_sales = sales.join(
        broadcast(top_products.select("stock_code")), "stock_code", "left_semi"
    )
    order_counts = top_product_sales.groupBy("stock_code").agg(
        count_distinct("invoice").alias("order_count")
    )
    description_counts = (
        top_product_sales.dropna(subset="description")
        .groupBy("stock_code", "description")
        .count()
    )
    top_descriptions = top_per_group(
        description_counts, "choice", [desc("count"), "description"], ["stock_code"], 1
    )
    return (
        top_products.join(order_counts, "stock_code")
        .join(top_descriptions, "stock_code", "left")
        .select(
            "metric",
            "product_rank",
            "stock_code",
            "description",
            "revenue",
            "units",
            "order_count",
        )
    )


def get_best_sellers_by_country(
    sales: DataFrame, catalog: DataFrame, top_n: int
) -> DataFrame:
    """Return each country's ``top_n`` products by revenue, with brand and share of the country's revenue."""
    product_totals = sales.groupBy(coalesce_to_unknown("country"), "stock_code").agg(
        F.sum("amount").alias("revenue")
    )
    country_totals = product_totals.groupBy("country").agg(
        F.sum("revenue").alias("country_revenue")
    )
    return (
        top_per_group(
            product_totals,
            "product_rank",
            [desc("revenue"), "stock_code"],
            ["country"],
            top_n,
        )
        .join(country_totals, "country")
        .join(get_latest_catalog_attribute(catalog, "brand"), "stock_code", "left")
        .select(
            "country",
            "product_rank",
            "stock_code",
            "brand",
            "revenue",
            safe_divide("revenue", "country_revenue").alias("country_share"),
        )
    )
