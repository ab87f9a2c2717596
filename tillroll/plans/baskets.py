"""Market basket analysis jobs: frequent itemsets, association rules and recommendations."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, itemsets, rules
from tillroll.sources.csv_files import export_top
from tillroll.sources.inputs import read_input
from tillroll.sources.sales import read_feed_sales, read_sales
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Output

EXPORTED_RULES = 100


def basket_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: Fraction = rules.MIN_SUPPORT,
) -> DataFrame:
    """Mine product-to-product association rules with confidence and lift; minimum support defaults to 1/500.

    Returns one row per direction of each frequent pair. A lift above 1 means that the two products are bought
    together more often than expected by chance.
    """
    return write_rules(
        read_sales(spark, data_dir), Output(spark, output_dir), min_support
    )


def order_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group sales lines into baskets of distinct products, one row per invoice with its sorted stock codes.

    Baskets with more than 100 products are flagged as oversize. They stay in the result and are also written
    to a separate table.
    """
    output = Output(spark, output_dir)
    baskets_df = output.table("baskets").replace(
        baskets.build_baskets(read_sales(spark, data_dir))
    )
    output.table("oversize_baskets").replace(baskets_df.filter("is_oversize"))
    return baskets_df


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's support, single-item basket count and average basket size."""
    return baskets.compute_product_support(read_sales(spark, data_dir))


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: Fraction = itemsets.MIN_SUPPORT
) -> DataFrame:
    """Mine itemsets of any size that occur in at least ten baskets and meet ``min_support`` (default 1/200).

    Returns one row per itemset, including single products. ``is_maximal`` flags itemsets with no frequent
    proper superset.
    """
    return itemsets.with_maximal_flag(
        itemsets.mine_frequent_itemsets(read_sales(spark, data_dir), min_support)
    )


def multi_item_rules(
    spark: SparkSession, data_dir: str, min_support: Fraction = itemsets.MIN_SUPPORT
) -> DataFrame:
    """Mine rules with a multi-item antecedent, a single consequent and a confidence of at least 0.5.

    Each frequent itemset of three or more products yields one candidate rule per item.
    """
    return itemsets.generate_association_rules(
        materialise(
            itemsets.mine_frequent_itemsets(read_sales(spark, data_dir), min_support)
        )
    )


def frequent_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairs with at least 1.2% support, underestimating support by at most 0.0015."""
    return rules.estimate_frequent_pairs(read_sales(spark, data_dir))


def top_rules_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the 100 rules with the highest lift, with product titles, as ``top_rules_report.csv``.

    Equal lifts go by support and then by code.
    """
    top_rules = rules.get_top_rules_by_lift(
        rules.mine_pair_rules(read_sales(spark, data_dir)), EXPORTED_RULES
    )
    report = materialise(
        rules.with_titles(
            top_rules, read_input(spark, data_dir, "stock_catalog")
        ).select(
            "rule_rank",
            "antecedent",
            "consequent",
            "antecedent_title",
            "consequent_title",
            "support",
            "confidence",
            "lift",
        )
    )
    export_top(
        report,
        ["rule_rank"],
        EXPORTED_RULES,
        Output(spark, output_dir).file("top_rules_report.csv"),
    )
    return report


def brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine brand-level rules, which reveal patterns where product-level data is too sparse.

    Products without a brand in their latest catalogue entry are excluded from the baskets.
    """
    catalog = read_input(spark, data_dir, "stock_catalog")
    rules_df = rules.mine_brand_rules(read_sales(spark, data_dir), catalog)
    return rules_df.select(
        "antecedent", "consequent", "pair_count", "support", "confidence", "lift"
    )


def rule_stability(
    spark: SparkSession, data_dir: str, split: date = date(2024, 12, 1)
) -> DataFrame:
    """Validate rules mined from orders before ``split`` against a holdout of later orders.

    Returns one row per rule with its count, confidence and lift in both periods.
    """
    return rules.evaluate_stability(read_sales(spark, data_dir), split)


def cross_sell_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three products for each order in the feed, using rules mined from historical sales.

    Each offer is a product not already in the order, from a rule with a lift above 1 whose antecedent
    (``because_of``) is in the order. Offers are ranked by descending confidence.
    """
    new_sales = read_feed_sales(spark, data_dir)
    return rules.recommend_products(
        rules.mine_pair_rules(read_sales(spark, data_dir)), new_sales
    )


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strongly associated products into connected components for bundling and shelf placement.

    Each frequent pair with a lift of 3 or more is an edge. Returns one row per connected product, labelled
    with the smallest stock code in its group.
    """
    return rules.find_connected_products(
        rules.mine_pair_rules(read_sales(spark, data_dir))
    )


def write_rules(
    sales: DataFrame, output: Output, min_support: Fraction = rules.MIN_SUPPORT
) -> DataFrame:
    """Replace the full rule table and ``top_rules.csv``, and return the former."""
    rules_df = output.table("basket_rules").replace(
        rules.mine_pair_rules(sales, min_support).drop("basket_total")
    )
    export_top(
        rules.get_top_rules_by_lift(rules_df, EXPORTED_RULES),
        ["rule_rank"],
        EXPORTED_RULES,
        output.file("top_rules.csv"),
    )
    return rules_df
