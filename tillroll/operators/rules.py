"""Pairwise association rule mining, evaluation and product recommendations."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    size,
    struct,
    when,
)

from tillroll.functions.arithmetic import (
    exact_product,
    integer_divide,
    safe_divide,
    sum_if,
)
from tillroll.functions.dates import start_of_day
from tillroll.operators.baskets import (
    min_basket_count,
    prepare_mining_baskets,
    find_candidate_items,
    collect_sorted_set,
    with_codes,
)
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import count_cooccurrences
from tillroll.operators.lookups import lookup_join
from tillroll.operators.ordering import top_per_group
from tillroll.operators.products import get_latest_catalog_attribute
from tillroll.sources.scratch import materialise

MIN_SUPPORT = Fraction(1, 500)


def mine_pair_rules(sales: DataFrame, min_support: Fraction = MIN_SUPPORT) -> DataFrame:
    """Mine rules in both directions for every frequent pair, with counts, support, confidence and lift."""
    baskets = prepare_mining_baskets(sales, min_support)
    frequent = count_cooccurrences(baskets.rows).filter(
        col("basket_count") >= baskets.min_count
    )
    return _compute_rule_metrics(with_codes(frequent, baskets.products), baskets.total)


def mine_brand_rules(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mine rules between all co-occurring brands. Basket size is bounded by the catalogue's brand count."""
    brands = get_latest_catalog_attribute(catalog, "brand").dropna(subset="brand")
    invoice_brands = (
        lookup_join(sales, brands, "stock_code")
        .groupBy("invoice")
        .agg(collect_sorted_set("brand").alias("items"))
    )
    baskets = materialise(invoice_brands.select("items"))
    return _compute_rule_metrics(
        count_cooccurrences(baskets).toDF("code_a", "code_b", "basket_count"),
        baskets.count(),
    )


def get_top_rules_by_lift(rules: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` rules with the highest lift, ranked in ``rule_rank``.

    Lift is inversely proportional to (antecedent count x consequent count / pair count). That ratio is
    sorted by integer quotient and remainder, so equal lifts tie even if the product exceeds double precision.
    """
    count_product = exact_product("antecedent_count", "consequent_count")
    pair_count = col("pair_count")
    sort_keys = [
        integer_divide(count_product, pair_count),
        safe_divide(count_product % pair_count, pair_count),
        pair_count.desc(),
        "antecedent",
        "consequent",
    ]
    return top_per_group(rules, "rule_rank", sort_keys, [], top_n)


def with_titles(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``antecedent_title`` and ``consequent_title`` from the catalogue."""
    titles = get_latest_catalog_attribute(catalog, "title")
    for side in ("antecedent", "consequent"):
        rules = rules.join(titles.toDF(side, f"{side}_title"), side, "left")
    return rules


def estimate_frequent_pairs(
    sales: DataFrame,
    min_support: Fraction = Fraction(12, 1000),
    max_error: Fraction = Fraction(15, 10000),
) -> DataFrame:
    """Estimate frequent pairs by lossy counting, which scans every basket but prunes low counts before the shuffle.

    No estimate is above the true support or more than ``max_error`` below it. Every pair that reaches
    ``min_support`` is returned, and no pair with support below ``min_support - max_error`` is.
    """
    baskets = prepare_mining_baskets(sales, min_support)
    is_frequent = col("basket_count") >= min_basket_count(
        baskets.total, min_support - max_error
    )
    pairs = count_cooccurrences(baskets.rows, slack=float(max_error)).filter(
        is_frequent & (col("item_a") != col("item_b"))
    )
    return with_codes(pairs, baskets.products).select(
        least("code_a", "code_b").alias("code_a"),
        greatest("code_a", "code_b").alias("code_b"),
        safe_divide("basket_count", baskets.total).alias("support_estimate"),
        lit(baskets.total).cast("bigint").alias("basket_total"),
    )


def evaluate_stability(
    sales: DataFrame, split: date, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Mine rules from baskets started before ``split`` and compute their metrics before and after it."""
    period_sales, totals = _with_period(sales, split)
    min_count = min_basket_count(totals["old"], min_support)
    products = find_candidate_items(
        period_sales.filter(col("group") == "old"), min_count
    )
    baskets = lookup_join(
        period_sales, products, "stock_code", keys_from=sales
    ).groupBy("invoice", "group")
    period_counts = struct(
        *[
            sum_if(col("group") == period, "basket_count").alias(period)
            for period in totals
        ]
    )
    counts = (
        count_cooccurrences(baskets.agg(collect_sorted_set("item").alias("items")))
        .groupBy("item_a", "item_b")
        .agg(period_counts.alias("basket_count"))
        .filter(col("basket_count.old") >= min_count)
        .transform(with_codes, products)
    )

    def build_metric_columns(period: str) -> list[Column]:
        confidence = safe_divide(f"pair_count.{period}", f"antecedent_count.{period}")
        return [
            col(f"pair_count.{period}").alias(f"{period}_count"),
            confidence.alias(f"{period}_confidence"),
            safe_divide(
                confidence * totals[period], f"consequent_count.{period}"
            ).alias(f"{period}_lift"),
        ]

    return _build_directed_rules(counts).select(
        "antecedent",
        "consequent",
        *build_metric_columns("old"),
        *build_metric_columns("new"),
    )


def recommend_products(
    rules: DataFrame, new_sales: DataFrame, top_n: int = 3
) -> DataFrame:
    """Recommend the ``top_n`` additional products per new invoice by confidence, using rules with lift above 1."""
    confidence_window = Window.partitionBy("antecedent").orderBy(
        desc("confidence"), "consequent"
    )
    positive_rules = materialise(
        rules.filter(_lift_numerator() > _lift_denominator())
        .select("antecedent", "consequent", "confidence")
        .withColumn("rule_no", row_number().over(confidence_window))
    )
    # Lift is symmetric, so every consequent is also an antecedent and carts can safely be filtered to antecedents.
    antecedents = positive_rules.select(
        col("antecedent").alias("stock_code")
    ).distinct()
    carts = (
        lookup_join(new_sales, antecedents, "stock_code", "left_semi")
        .groupBy("invoice")
        .agg(collect_set("stock_code").alias("cart"))
    )
    # Each other cart item excludes at most one of an antecedent's rules, so rules past this rank cannot reach the top N.
    within_rank_limit = col("rule_no") < size("cart") + top_n
    best_rule = F.min(struct((-col("confidence")).alias("doubt"), "antecedent"))
    candidates = (
        carts.withColumn("antecedent", explode("cart"))
        .join(positive_rules, "antecedent")
        .filter(within_rank_limit & ~array_contains("cart", col("consequent")))
        .groupBy("invoice", col("consequent").alias("offer_code"))
        .agg(
            best_rule["antecedent"].alias("because_of"),
            F.max("confidence").alias("confidence"),
        )
    )
    ranked = top_per_group(
        candidates, "offer_rank", [desc("confidence"), "offer_code"], ["invoice"], top_n
    )
    return ranked.select(
        "invoice", "offer_rank", "offer_code", "because_of", "confidence"
    )


def find_connected_products(rules: DataFrame, min_lift: int = 3) -> DataFrame:
    """Find connected components of products linked by high-lift rules, each labelled by its smallest stock code."""
    edges = materialise(
        rules.filter(_lift_numerator() >= _lift_denominator() * min_lift).select(
            "antecedent", "consequent"
        )
    )
    degrees = edges.groupBy(col("antecedent").alias("node")).agg(
        count("*").alias("link_count")
    )
    node_components = materialise(connected_components(edges))
    groups = node_components.groupBy("component").agg(
        F.min("node").alias("group_code"), count("*").alias("group_size")
    )
    return (
        node_components.join(groups, "component")
        .join(degrees, "node")
        .select(
            col("node").alias("stock_code"), "group_code", "group_size", "link_count"
        )
    )


def _with_period(sales: DataFrame, split: date) -> tuple[DataFrame, dict[str, int]]:
    """Return sales with their invoice's period ('old' or 'new') in ``group``, and the invoice count per period."""
    is_before_split = col("invoice_ts") < start_of_day(split)
    invoices = sales.groupBy("invoice").agg(
        F.max(is_before_split).alias("is_old"),
        F.min(is_before_split).alias("is_all_early"),
    )
    # Keep ids only for the few invoices whose lines span the split; the others only need to be counted.
    is_old = col("is_old")
    spanning_invoice = when(is_old & ~col("is_all_early"), col("invoice")).alias(
        "invoice"
    )
    invoice_counts = materialise(invoices.groupBy(spanning_invoice, "is_old").count())
    totals = invoice_counts.agg(
        sum_if(is_old, "count").alias("old"), sum_if(~is_old, "count").alias("new")
    ).first()
    flagged_sales = lookup_join(sales, invoice_counts.drop("count"), "invoice", "left")
    return (
        flagged_sales.withColumn(
            "group", when(is_before_split | is_old, "old").otherwise("new")
        ),
        totals.asDict(),
    )


def _lift_numerator() -> Column:
    """Return the numerator of lift using exact arithmetic."""
    return exact_product("pair_count", "basket_total")


def _lift_denominator() -> Column:
    """Return the denominator of lift using exact arithmetic."""
    return exact_product("antecedent_count", "consequent_count")


def _compute_rule_metrics(counts: DataFrame, basket_total: int) -> DataFrame:
    return (
        _build_directed_rules(counts)
        .withColumn("basket_total", lit(basket_total).cast("bigint"))
        .withColumn("support", safe_divide("pair_count", "basket_total"))
        .withColumn("confidence", safe_divide("pair_count", "antecedent_count"))
        .withColumn("lift", safe_divide(_lift_numerator(), _lift_denominator()))
    )


def _build_directed_rules(counts: DataFrame) -> DataFrame:
    """Expand co-occurrence counts into two directed rules per pair, with antecedent and consequent counts."""
    counts = materialise(counts.select("code_a", "code_b", "basket_count"))
    is_singleton = col("code_a") == col("code_b")
    item_counts = counts.filter(is_singleton).select("code_a", "basket_count")
    directions = [
        struct(col(antecedent).alias("antecedent"), col(consequent).alias("consequent"))
        for antecedent, consequent in (("code_a", "code_b"), ("code_b", "code_a"))
    ]
    rules = counts.filter(~is_singleton).select(
        inline(array(*directions)), col("basket_count").alias("pair_count")
    )
    for side in ("antecedent", "consequent"):
        rules = rules.join(item_counts.toDF(side, f"{side}_count"), side)
    return rules.select(
        "antecedent", "consequent", "pair_count", "antecedent_count", "consequent_count"
    )
