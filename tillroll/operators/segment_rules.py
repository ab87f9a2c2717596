"""Segment assignment from a priority-ordered rule table.

The first matching rule wins, so a rule list can leave gaps and earlier rules can shadow later ones. The
rules are resolved once for each of the 125 score combinations, then applied to customers with one equi-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
)

from tillroll.functions.arithmetic import coalesce_to_zero, total, sum_if
from tillroll.functions.labels import first_match
from tillroll.operators.rfm import SCORES, SCORE_LEVELS

UNMATCHED = "unmatched"


def apply_rules(scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each customer's first matching ``rule_id``, its ``segment_name`` and the ``match_count`` across all rules."""
    first_matches = (
        _expand_rule_matches(rules)
        .filter("wins")
        .select(*SCORES, "rule_id", "segment_name", "match_count")
    )
    return (
        scored.join(broadcast(first_matches), list(SCORES), "left")
        .fillna({"segment_name": UNMATCHED, "match_count": 0})
        .select(*scored.columns, "rule_id", "segment_name", "match_count")
    )


def uncovered_scores(rules: DataFrame) -> DataFrame:
    """Return the score combinations that no rule matches."""
    combinations = rules.sparkSession.range(1)
    for score in SCORES:
        combinations = combinations.withColumn(score, explode(_all_levels()))
    return combinations.select(*SCORES).join(
        _expand_rule_matches(rules), list(SCORES), "left_anti"
    )


def dead_rules(rules: DataFrame) -> DataFrame:
    """Return unreachable rules: those that are not the first match for any score combination."""
    return rules.join(
        _expand_rule_matches(rules).filter("wins"), "rule_id", "left_anti"
    )


def compute_rule_coverage(scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the score combinations and customers that each rule matches and wins, and add a ``verdict``.

    The verdict is 'impossible' if the rule's bounds match nothing, 'shadowed' if earlier rules cover all
    of its matches, 'unused' if it is reachable but applies to no customer, and otherwise 'active'.
    """
    customer_counts = scored.groupBy(*SCORES).agg(count("*").alias("customers"))
    aggregations = {
        "matched_scores": count("*"),
        "won_scores": count_if("wins"),
        "matched_customers": total("customers"),
        "won_customers": sum_if(col("wins"), "customers"),
    }
    usage = (
        _expand_rule_matches(rules)
        .join(customer_counts, list(SCORES), "left")
        .groupBy("rule_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    verdict = first_match(
        [
            ("impossible", col("matched_scores") == 0),
            ("shadowed", col("won_scores") == 0),
            ("unused", col("won_customers") == 0),
        ],
        default="active",
    )
    coverage = rules.select("rule_id", "segment_name").join(usage, "rule_id", "left")
    return coverage.withColumns(coalesce_to_zero(*aggregations)).withColumn(
        "verdict", verdict
    )


def _all_levels() -> Column:
    return sequence(lit(1), lit(SCORE_LEVELS))


def _expand_rule_matches(rules: DataFrame) -> DataFrame:
    """Expand each rule into one row per score combination within its bounds; a null bound means unbounded."""
    matches = rules
    for score in SCORES:
        lower_bound, upper_bound = (
            coalesce(score.replace("score", bound), score) for bound in ("min", "max")
        )
        matches = matches.withColumn(score, explode(_all_levels())).filter(
            col(score).between(lower_bound, upper_bound)
        )
    score_window = Window.partitionBy(*SCORES)
    return matches.select(
        *SCORES,
        "rule_id",
        "segment_name",
        (col("rule_id") == F.min("rule_id").over(score_window)).alias("wins"),
        count("*").over(score_window).alias("match_count"),
    )
