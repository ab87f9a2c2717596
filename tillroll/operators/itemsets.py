"""Mine frequent itemsets of any size and derive association rules from them.

The level-wise search keeps baskets distributed across tasks and shuffles only counts. MLlib's
FP-growth finds the same itemsets, but sends all baskets containing a product to a single task.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    array_union,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    size,
    sort_array,
    to_json,
)

from tillroll.functions.arithmetic import safe_divide
from tillroll.operators.baskets import prepare_mining_baskets, with_codes
from tillroll.operators.cooccurrence import count_cooccurrences
from tillroll.sources.scratch import materialise

MIN_SUPPORT = Fraction(1, 200)
MIN_BASKETS = 10
MIN_CONFIDENCE = Fraction(1, 2)


def mine_frequent_itemsets(
    sales: DataFrame, min_support: Fraction = MIN_SUPPORT, at_least: int = MIN_BASKETS
) -> DataFrame:
    """Return each frequent itemset as sorted ``stock_codes``, with its size, basket count and support.

    A ``group`` is a frequent itemset encoded as a JSON array of codes. Its projected baskets are those
    containing the itemset, restricted to the products that extend it to another frequent itemset.
    Counting pairs across all groups in one pass therefore finds the itemsets with two more products.
    """
    baskets = prepare_mining_baskets(sales, min_support, at_least)
    is_pair = col("item_a") != col("item_b")

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return materialise(
            with_codes(
                counts.filter(col("basket_count") >= baskets.min_count),
                baskets.products,
            )
        )

    projected_baskets = materialise(baskets.rows.withColumn("group", lit("[]")))
    levels = [filter_frequent(count_cooccurrences(projected_baskets))]
    while True:
        projected_baskets = materialise(
            _extend_groups(projected_baskets, levels[-1].filter(is_pair))
        )
        if projected_baskets.isEmpty():
            break
        levels.append(
            filter_frequent(count_cooccurrences(projected_baskets).filter(is_pair))
        )

    stock_codes = sort_array(
        array_union(_parse_group_members(), array("code_a", "code_b"))
    )
    return reduce(DataFrame.unionByName, levels).select(
        stock_codes.alias("stock_codes"),
        size(stock_codes).alias("item_count"),
        "basket_count",
        safe_divide("basket_count", baskets.total).alias("support"),
    )


def with_maximal_flag(itemsets: DataFrame) -> DataFrame:
    """Add ``is_maximal``, which is true for itemsets with no frequent proper superset."""
    non_maximal = _leave_one_out(itemsets).select(
        col("antecedent").alias("stock_codes"), lit(False).alias("is_maximal")
    )
    return itemsets.join(non_maximal.distinct(), "stock_codes", "left").fillna(
        {"is_maximal": True}
    )


def generate_association_rules(
    itemsets: DataFrame, min_confidence: Fraction = MIN_CONFIDENCE, min_items: int = 3
) -> DataFrame:
    """Return the association rules with a single-item consequent that meet ``min_confidence``."""
    antecedents = itemsets.select(
        col("stock_codes").alias("antecedent"),
        col("basket_count").alias("antecedent_count"),
    )
    consequents = itemsets.filter(col("item_count") == 1).select(
        col("stock_codes")[0].alias("consequent"),
        col("support").alias("consequent_support"),
    )
    confidence = safe_divide("basket_count", "antecedent_count")
    numerator, denominator = min_confidence.as_integer_ratio()
    return (
        _leave_one_out(itemsets.filter(col("item_count") >= min_items))
        .join(antecedents, "antecedent")
        .filter(
            col("basket_count") * denominator >= col("antecedent_count") * numerator
        )
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "basket_count",
            "support",
            confidence.alias("confidence"),
            safe_divide(confidence, "consequent_support").alias("lift"),
        )
    )


def _parse_group_members() -> Column:
    return from_json("group", "array<string>")


def _extend_groups(
    projected_baskets: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Extend each group by one product, keeping only projected baskets that still contain a pair."""
    extensions = (
        frequent_pairs.groupBy("group", "item_a", "code_a")
        .agg(collect_list("item_b").alias("partners"))
        .filter(size("partners") > 1)
        .withColumn(
            "subgroup", to_json(array_append(_parse_group_members(), col("code_a")))
        )
    )
    return (
        projected_baskets.withColumn("item_a", explode("items"))
        .join(extensions, ["group", "item_a"])
        .select(
            col("subgroup").alias("group"),
            array_intersect("items", "partners").alias("items"),
        )
        .filter(size("items") > 1)
    )


def _leave_one_out(itemsets: DataFrame) -> DataFrame:
    exploded = itemsets.withColumn("consequent", explode("stock_codes"))
    return exploded.withColumn(
        "antecedent", array_remove("stock_codes", col("consequent"))
    )
