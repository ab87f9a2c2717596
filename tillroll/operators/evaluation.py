"""Evaluation metrics for how well a score ranks churned customers above retained ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
)

from tillroll.functions.arithmetic import (
    exact_product,
    coalesce_to_zero,
    safe_divide,
    tile,
)
from tillroll.operators.ordering import with_running_sums
from tillroll.operators.spines import reindex_by_key

THRESHOLDS = tuple(tenth / 10 for tenth in range(1, 10))


def auc(
    scored: DataFrame, score_col: str = "churn_score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half, along with the churned and retained customer counts.

    Avoids pairwise comparison and binning: each distinct score only needs the count of retained customers below it.
    """
    counts_by_score = scored.groupBy(*by, score_col).agg(
        F.sum("churned").alias("churners"), F.sum(1 - col("churned")).alias("stayers")
    )
    doubled_concordance = exact_product(
        "churners", 2 * col("stayers_before") + col("stayers")
    )
    return (
        with_running_sums(counts_by_score, [score_col], by, stayers="stayers")
        .groupBy(*by)
        .agg(
            F.sum("churners").alias("churner_count"),
            F.sum("stayers").alias("stayer_count"),
            safe_divide(
                F.sum(doubled_concordance),
                2 * exact_product(F.sum("churners"), F.sum("stayers")),
            ).alias("auc"),
        )
    )


def compute_auc_per_column(
    df: DataFrame, score_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Return one ``auc`` row for each of ``score_cols``, with the column's name in ``name_col``."""
    auc_by_column = auc(
        df.unpivot("churned", list(score_cols), name_col, "score"),
        "score",
        by=[name_col],
    )
    return reindex_by_key(auc_by_column, name_col, score_cols).withColumns(
        coalesce_to_zero("churner_count", "stayer_count")
    )


def compute_threshold_metrics(
    scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute classification metrics and ROC points, flagging customers with ``churn_score`` at or above each threshold."""
    is_flagged = col("churn_score") >= col("threshold")
    is_churned = col("churned") == 1
    predicted_positives = count_if(is_flagged)
    true_positives = count_if(is_flagged & is_churned)
    actual_positives = count_if(is_churned)
    return (
        scored.withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy(*by, "threshold")
        .agg(
            predicted_positives.alias("flagged_count"),
            true_positives.alias("caught_count"),
            safe_divide(true_positives, predicted_positives).alias("precision"),
            safe_divide(true_positives, actual_positives).alias("recall"),
            safe_divide(
                predicted_positives - true_positives, count_if(~is_churned)
            ).alias("false_alarm_rate"),
            safe_divide(
                2 * true_positives, predicted_positives + actual_positives
            ).alias("f1_score"),
        )
    )


def compute_gains_table(scored: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Compute predicted churn, actual churn and cumulative gain for equal-sized buckets of descending score."""
    ranked = with_running_sums(
        scored.select("customer_id", "churned", "churn_score"),
        [desc("churn_score"), "customer_id"],
        customers=1,
    )
    # Clamp the mean: rounding error could push the mean of tied scores above that score, and so above an earlier bucket.
    mean_score = greatest(
        F.min("churn_score"), least(avg("churn_score"), F.max("churn_score"))
    )
    deciles = ranked.groupBy(
        tile(col("customers_before"), col("customers_total"), n_buckets).alias("decile")
    ).agg(
        count("*").alias("customer_count"),
        F.sum("churned").alias("churn_count"),
        mean_score.alias("mean_score"),
    )
    cumulative_churners = F.sum("churn_count").over(Window.orderBy("decile"))
    total_churners = F.sum("churn_count").over(Window.partitionBy())
    return deciles.withColumns(
        {
            "captured_share": safe_divide(cumulative_churners, total_churners),
            "total_churners": total_churners,
        }
    )
