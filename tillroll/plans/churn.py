"""Jobs that train, apply and evaluate churn models, where churn means no purchases for six months."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    desc,
    desc_nulls_last,
    lit,
)

from tillroll.functions.arithmetic import cast_to_doubles, safe_divide, sum_if
from tillroll.functions.dates import to_date
from tillroll.operators import churn_features, churn_models, cleaning, evaluation, rfm
from tillroll.operators.churn_features import (
    BASIC_FEATURES,
    CUTOFF,
    is_held_out,
    labelled_features,
)
from tillroll.operators.churn_models import (
    fit_logistic_and_forest,
    fit_logistic,
    with_score,
)
from tillroll.operators.ordering import with_rank
from tillroll.operators.orders import order_days
from tillroll.session import run_concurrently
from tillroll.sources.models import load_model, publish_model
from tillroll.sources.sales import read_feed_sales, read_sales
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Output

BACKTEST_CUTOFFS = (
    date(2023, 12, 1),
    date(2024, 6, 1),
    date(2024, 12, 1),
    date(2025, 6, 1),
)
FOREST_DEPTHS = (3, 5, 8)
MODELS = ("logistic", "forest")


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train a logistic regression and a random forest, and compare them on the same holdout set.

    The holdout set contains the customers whose ID is a multiple of five. Returns one row per holdout
    customer with both scores, both AUCs and the name of the better model.
    """
    order_days_df = materialise(
        order_days(
            churn_features.filter_to_horizon(read_sales(spark, data_dir), cutoff)
        )
    )
    return write_model_comparison(order_days_df, Output(spark, output_dir), cutoff)


def churn_training_frame(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write the training table: features from before the cutoff and the label from the six months after it.

    Returns one row per customer with a purchase before the cutoff. To prevent data leakage, the table is
    published only if rebuilding it from pre-cutoff sales produces the same customers and features.
    """
    sales = read_sales(spark, data_dir)
    build_table = churn_features.training_table
    leakage_check = partial(
        churn_features.check_no_leak, build=build_table, sales=sales, cutoff=cutoff
    )
    training_df = (
        Output(spark, output_dir)
        .table("churn_training")
        .replace(build_table(sales, cutoff), check=leakage_check)
    )
    return training_df.withColumns(cast_to_doubles("monetary"))


def churn_leakage_audit(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Flag customers whose features, or inclusion in the dataset, depend on late-arriving records.

    A backdated line has an event time before the cutoff but was not available at prediction time. Each
    customer's ``verdict`` is 'clean', 'feature_leak' or 'list_leak'.
    """
    feed_sales = read_feed_sales(spark, data_dir).drop("description").distinct()
    audit = churn_features.audit_late_arrivals(
        read_sales(spark, data_dir), feed_sales, cutoff
    )
    return audit.withColumns(cast_to_doubles("leaked_revenue", "safe_revenue"))


def churn_scaled_features(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Standardise the churn features using statistics from the training set only."""
    z_score_columns = dict(
        zip(
            BASIC_FEATURES,
            ("recency_z", "tenure_z", "frequency_z", "monetary_z"),
            strict=True,
        )
    )
    features_df = materialise(
        churn_features.build_features_as_of(read_sales(spark, data_dir), cutoff).select(
            "customer_id", *z_score_columns
        )
    )
    scaled_df = churn_features.standardise_features(features_df, z_score_columns)
    return scaled_df.select(
        "customer_id", is_held_out().alias("is_test"), *z_score_columns.values()
    )


def churn_feature_auc(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the exact AUC of each individual feature as a baseline for the churn models.

    An AUC below 0.5 means the feature tends to be higher for retained customers.
    """
    return evaluation.compute_auc_per_column(
        labelled_features(read_sales(spark, data_dir), cutoff),
        BASIC_FEATURES,
        "feature",
    )


def churn_logistic_fit(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit the logistic regression to convergence and report each feature's effect on the odds of churn.

    Returns one row per term with the odds ratio per standard deviation of the log-transformed feature. The
    result is empty unless the training set contains both churned and retained customers.
    """
    return churn_models.compute_odds_ratios(
        _materialise_labelled_features(spark, data_dir, cutoff).filter(~is_held_out()),
        BASIC_FEATURES,
    )


def churn_forest_tuning(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    depths: Sequence[int] = FOREST_DEPTHS,
) -> DataFrame:
    """Tune the random forest's maximum depth with five-fold cross-validation.

    Returns one out-of-fold score per customer and depth. ``cv_auc`` is the depth's AUC pooled across folds.
    ``is_best`` flags the depth with the highest AUC, with ties broken by the smallest depth.
    """
    scores = materialise(
        churn_models.compute_out_of_fold_scores(
            _materialise_labelled_features(spark, data_dir, cutoff), depths
        )
    )
    auc_by_depth = materialise(
        evaluation.auc(scores, by=["max_depth"]).select(
            "max_depth", col("auc").alias("cv_auc")
        )
    )
    best_depth = (
        auc_by_depth.orderBy(desc_nulls_last("cv_auc"), "max_depth")
        .limit(1)
        .select("max_depth")
        .scalar()
    )
    return scores.join(broadcast(auc_by_depth), "max_depth").select(
        *scores.columns, "cv_auc", (col("max_depth") == best_depth).alias("is_best")
    )


def churn_drivers(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Report feature importances for both models and the top churn drivers for current high-risk customers.

    Rows with ``scope`` 'forest' or 'logistic' hold that model's feature importances. Rows with ``scope``
    'customer' list up to three features with the largest positive contributions to the log-odds of churn.
    """
    order_days_df = materialise(order_days(read_sales(spark, data_dir)))
    models = fit_logistic_and_forest(
        materialise(labelled_features(order_days_df, cutoff))
    )
    return churn_models.explain_models(
        materialise(_build_current_features(order_days_df, cutoff)), *models
    )


def churn_score_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train and save a churn model, rank current customers by risk, and flag those with no sales in the feed.

    The model is trained as of the cutoff and applied to current features. The feed is not used for scoring,
    so ``silent_in_feed`` can serve as an independent validation label.
    """
    output = Output(spark, output_dir)
    order_days_df = materialise(order_days(read_sales(spark, data_dir)))
    model_dir = output.file("churn_model")
    publish_model(
        fit_logistic(materialise(labelled_features(order_days_df, cutoff))), model_dir
    )

    scored_df = with_score(
        _build_current_features(order_days_df, cutoff), load_model(model_dir)
    ).select("customer_id", "churn_score")
    ranked_df = with_rank(scored_df, "risk_rank", [desc("churn_score"), "customer_id"])
    feed_sales = cleaning.known(read_feed_sales(spark, data_dir))
    active_customers = feed_sales.select(
        "customer_id", lit(0).alias("silent_in_feed")
    ).distinct()
    saved_scores = output.table("churn_scores").replace(ranked_df)
    return saved_scores.join(active_customers, "customer_id", "left").fillna(
        {"silent_in_feed": 1}
    )


def churn_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
) -> DataFrame:
    """Run a walk-forward backtest, write the AUC per cutoff and return the scores.

    Each cutoff is scored by a model trained at the previous one, so the first is used only for training.
    """
    churn_features.validate_cutoff_spacing(cutoffs)
    order_days_df = materialise(
        order_days(
            churn_features.filter_to_horizon(read_sales(spark, data_dir), max(cutoffs))
        )
    )
    labelled_dfs = run_concurrently(
        spark,
        [
            partial(materialise, labelled_features(order_days_df, cutoff))
            for cutoff in cutoffs
        ],
    )

    def fit_and_score(
        cutoff: date, train_df: DataFrame, test_df: DataFrame
    ) -> DataFrame:
        scored_df = with_score(test_df, fit_logistic(train_df))
        return scored_df.select(
            lit(cutoff).alias("cutoff_date"), "customer_id", "churned", "churn_score"
        )

    scoring_tasks = [
        partial(fit_and_score, cutoff, *split)
        for cutoff, split in zip(cutoffs[1:], pairwise(labelled_dfs), strict=True)
    ]
    scores = materialise(
        reduce(DataFrame.unionByName, run_concurrently(spark, scoring_tasks))
    )
    Output(spark, output_dir).table("churn_backtest_auc").replace(
        evaluation.auc(scores, by=["cutoff_date"])
    )
    return scores


def churn_gains_table(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute gains and calibration by churn score decile on the holdout set.

    Returns one row per decile, highest risk first. For a well-calibrated model, ``mean_score`` is close to
    the decile's observed churn rate.
    """
    labelled_df = _materialise_labelled_features(spark, data_dir, cutoff)
    return evaluation.compute_gains_table(
        with_score(
            labelled_df.filter(is_held_out()),
            fit_logistic(labelled_df.filter(~is_held_out())),
        )
    )


def churn_threshold_report(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Report both models' precision, recall and false positives at candidate thresholds for campaign targeting.

    Returns one row per model and threshold from 0.1 to 0.9, evaluated on the holdout set.
    """
    scores = _score_holdout(_materialise_labelled_features(spark, data_dir, cutoff))
    return evaluation.compute_threshold_metrics(
        scores.unpivot("churned", list(MODELS), "model", "churn_score"), by=["model"]
    )


def churn_rate_by_segment(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the churn rate and churned customers' revenue by RFM segment as of the cutoff."""
    rfm_df = labelled_features(read_sales(spark, data_dir), cutoff).select(
        "customer_id",
        date_sub(lit(cutoff), "recency_days").alias("last_date"),
        "frequency",
        "monetary",
        "churned",
    )
    return (
        rfm.with_segment(rfm.with_scores(rfm_df))
        .groupBy("segment")
        .agg(
            count("*").alias("customer_count"),
            F.sum("churned").alias("churn_count"),
            safe_divide(F.sum("churned"), count("*")).alias("churn_rate"),
            sum_if(col("churned") == 1, "monetary")
            .cast("double")
            .alias("churned_revenue"),
        )
    )


def write_model_comparison(
    days: DataFrame, output: Output, cutoff: date = CUTOFF
) -> DataFrame:
    """Overwrite ``churn_model_comparison`` and return the holdout scores with both AUCs and the best model.

    ``days`` is the materialised output of ``order_days``.
    """
    labelled_df = materialise(labelled_features(days, cutoff))
    churn_features.check_no_leak(labelled_df, labelled_features, days, cutoff)
    scores = materialise(_score_holdout(labelled_df))

    comparison = evaluation.compute_auc_per_column(scores, MODELS, "model")
    auc_by_model = dict(
        output.table("churn_model_comparison")
        .replace(comparison)
        .select("model", "auc")
        .collect()
    )
    # Prefer the simpler logistic model unless the random forest has a strictly higher AUC.
    best_model = (
        "forest"
        if (auc_by_model["forest"] or 0) > (auc_by_model["logistic"] or 0)
        else "logistic"
    )
    return scores.select(
        "customer_id",
        "churned",
        col("logistic").alias("logistic_score"),
        col("forest").alias("forest_score"),
        lit(auc_by_model["logistic"]).cast("double").alias("logistic_auc"),
        lit(auc_by_model["forest"]).cast("double").alias("forest_auc"),
        lit(best_model).alias("best_model"),
    )


def _materialise_labelled_features(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    return materialise(labelled_features(read_sales(spark, data_dir), cutoff))


def _score_holdout(labelled_df: DataFrame) -> DataFrame:
    """Fit each model in ``MODELS`` on the training set and return the holdout set with one score column per model."""
    holdout_df = labelled_df.filter(is_held_out())
    for model_name, model in zip(
        MODELS, fit_logistic_and_forest(labelled_df.filter(~is_held_out())), strict=True
    ):
        holdout_df = with_score(holdout_df, model, model_name)
    return holdout_df.select("customer_id", "churned", *MODELS)


def _build_current_features(days: DataFrame, fallback_date: date) -> DataFrame:
    """Build features as of the day after the last sale, or as of ``fallback_date`` if there are no sales."""
    (last_sale_date,) = days.agg(to_date(F.max("invoice_ts"))).first()
    return churn_features.build_features_as_of(
        days, last_sale_date + timedelta(days=1) if last_sale_date else fallback_date
    )
